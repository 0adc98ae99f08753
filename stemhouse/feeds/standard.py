"""The standard workbook loads, run against drop folders restored from the delivery archive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.feeds.loader import (
    feed_table,
    load_feed,
    load_feeds,
    reports_to_dataframe,
)
from stemhouse.feeds.reading import PLANNING_FEEDS, restore_current_folder
from stemhouse.feeds.specs import FeedSpec, read_specs, standard_feed
from stemhouse.functions.measures import total
from stemhouse.operators.shape import union_by_name
from stemhouse.plans.budget import open_staging, resolve_staged_dates
from stemhouse.session import run_concurrently
from stemhouse.sources.deliveries import restore_folder_snapshots
from stemhouse.sources.folders import DropFolder
from stemhouse.sources.tables import Sources
from stemhouse.warehouse import Warehouse

DAILY_RELOADS = (datetime(2021, 2, 3), datetime(2021, 2, 4))


def load_current_files(
    sources: Sources,
    warehouse: Warehouse,
    feed_names: Sequence[str],
    runs: Sequence[datetime],
) -> list[DataFrame]:
    """Load the named standard feeds once per run time and return their tables."""
    specs = [standard_feed(name) for name in feed_names]
    folder = restore_current_folder(sources, specs)

    def load(spec: FeedSpec) -> DataFrame:
        for as_of in runs:
            load_feed(spec, folder, warehouse, as_of)
        return feed_table(spec, warehouse).read()

    return run_concurrently(sources.spark, load, specs)


def refresh_planning(
    folder: DropFolder, sources: Sources, warehouse: Warehouse, as_of: datetime
) -> None:
    """Load new workbooks for all three planning feeds, then resolve dates for new budget lines."""
    open_staging(sources, warehouse)
    specs = map(standard_feed, PLANNING_FEEDS)
    run_concurrently(
        sources.spark, lambda spec: load_feed(spec, folder, warehouse, as_of), specs
    )
    resolve_staged_dates(sources, warehouse, as_of)


def planning_feeds_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[datetime] = (
        datetime(2020, 6, 1),
        datetime(2021, 2, 4),
        datetime(2021, 2, 5),
    ),
) -> DataFrame:
    """Refresh the planning feeds from each run's folder snapshot and union their tables."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    specs = [standard_feed(name) for name in PLANNING_FEEDS]
    folders = restore_folder_snapshots(
        sources["drop_files"], runs, *(spec.files for spec in specs)
    )
    for as_of, folder in zip(runs, folders):
        refresh_planning(folder, sources, warehouse, as_of)
    combined_df = union_by_name(
        feed_table(spec, warehouse).read().select(lit(spec.name).alias("feed"), "*")
        for spec in specs
    )
    meta_cols = ("projected_date", "origin", "run_date", "source")
    return combined_df.select(
        *combined_df.drop("extra_cells", *meta_cols).columns, *meta_cols
    )


def run_load_specs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    specs_path: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate a JSON file of load specs, load every feed and return the load reports."""
    specs = read_specs(specs_path)
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return reports_to_dataframe(
        spark,
        load_feeds(specs, restore_current_folder(sources, specs), warehouse, as_of),
    )


def load_budget_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the budget workbooks on top of earlier submissions and return the staging table."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    open_staging(sources, warehouse)
    return load_current_files(sources, warehouse, ["ppt_"], [as_of])[0]


def load_cor_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[datetime] = (datetime(2020, 9, 1), datetime(2021, 2, 4)),
) -> DataFrame:
    """Incrementally load plan corrections on each run, replacing by key, and return the table."""
    sources = Sources(spark, data_dir)
    spec = standard_feed("cor_")
    warehouse = Warehouse(spark, root)
    folders = restore_folder_snapshots(sources["drop_files"], runs, spec.files)
    for as_of, folder in zip(runs, folders):
        load_feed(spec, folder, warehouse, as_of)
    return feed_table(spec, warehouse).read()


def load_nof_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the expected losses by key, preserving user-added columns, and return the table."""
    sources = Sources(spark, data_dir)
    return load_current_files(sources, Warehouse(spark, root), ["nof_"], [as_of])[0]


def load_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[datetime] = DAILY_RELOADS,
) -> DataFrame:
    """Reload the two stem length tables, each from a single workbook, and return their union."""
    sources = Sources(spark, data_dir)
    feed_names = ["metodo_1", "metodo_2"]
    tables = load_current_files(sources, Warehouse(spark, root), feed_names, runs)
    labelled_dfs = (
        df.select(lit(name).alias("feed"), "*") for name, df in zip(feed_names, tables)
    )
    return union_by_name(labelled_dfs).drop("source")


def load_tensiometer_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[datetime] = DAILY_RELOADS,
) -> DataFrame:
    """Reload the soil tension table from its whole folder, with dense row ids, and return it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return load_current_files(sources, warehouse, ["TENSIOMETRIA"], runs)[0]


def budget_workbooks_to_monthly_plan(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the budget workbooks, resolve their dates and aggregate the plan by farm and month."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    staging = open_staging(sources, warehouse)
    load_current_files(sources, warehouse, ["ppt_"], [as_of])
    resolve_staged_dates(sources, warehouse, as_of)
    monthly_groups = staging.read().groupBy("origin", "farm", "iso_year", "month_id")
    return monthly_groups.agg(
        count("*").alias("line_count"),
        count_if(col("projected_date").isNull()).alias("undated_lines"),
        total("stems").alias("stems"),
        total("amount").alias("amount"),
    )
