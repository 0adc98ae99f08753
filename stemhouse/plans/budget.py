"""Load the budget fact from the planning system and maintain the user-supplied staging data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from stemhouse.conventions import DEFAULT_RUN_TIME, PLACEHOLDER_DATE, SYSTEM_ORIGIN
from stemhouse.functions.dates import parse_timestamp
from stemhouse.operators.joins import anti_join
from stemhouse.operators.shape import conform_to_schema, with_constants
from stemhouse.plans.budget_extract import compute_budget_extract
from stemhouse.plans.calendar import search_year_range, week_midpoints
from stemhouse.sources.tables import Sources
from stemhouse.storage.layouts import FILED_WEEKS
from stemhouse.storage.table import Bounds, Table
from stemhouse.warehouse import FACT_BUDGET_SCHEMA, Warehouse

# Upsert key: a new batch replaces all existing rows that match on these columns.
BUDGET_KEY = ("iso_year", "iso_week", "farm", "origin")


class BadDatesError(ValueError):
    """Raised when the planning system's extract contains an unparseable projected date."""


def has_bad_date() -> Column:
    """Return a predicate for rows whose `projected_date` is non-blank and cannot be parsed."""
    raw_date = col("projected_date")
    return (
        raw_date.isNotNull()
        & (trim(raw_date) != "")
        & parse_timestamp(raw_date).isNull()
    )


def build_budget_rows(extract: DataFrame, as_of: datetime) -> DataFrame:
    """Drop extract rows with invalid dates and conform the rest to the budget fact schema."""
    valid_df = extract.filter(~has_bad_date())
    valid_df = valid_df.withColumn(
        "projected_date", parse_timestamp(col("projected_date"))
    )
    return conform_to_schema(
        with_constants(valid_df, origin=SYSTEM_ORIGIN, run_ts=as_of), FACT_BUDGET_SCHEMA
    )


def refresh_budget(
    sources: Sources, warehouse: Warehouse, as_of: datetime, strict: bool = False
) -> int:
    """Overwrite the `as_of` year in the budget fact from the planning system's extract.

    All dates are validated before the fact is written. Rows with invalid dates replace that year's
    quarantined rows or, if `strict` is set, fail the run.
    """
    year_filter = col("iso_year") == as_of.year
    extract = sources["budget_results"].filter(year_filter)
    invalid_df = extract.filter(has_bad_date())
    if strict and (example := invalid_df.select("projected_date").first()):
        raise BadDatesError(
            f"cannot read the projected date {example.projected_date!r}"
        )

    quarantine = warehouse.budget_quarantine
    num_quarantined = replace_year(
        quarantine, with_constants(invalid_df, run_ts=as_of), as_of.year
    )
    num_loaded = replace_year(
        warehouse.fact_budget, build_budget_rows(extract, as_of), as_of.year
    )
    if num_loaded and not num_quarantined:
        quarantine.delete_where([year_filter], _year_bounds(as_of.year))
    return num_loaded


def refresh_computed_budget(
    sources: Sources, warehouse: Warehouse, as_of: datetime
) -> int:
    """Overwrite the `as_of` year in the budget fact with actuals to date, then projections."""
    extract = compute_budget_extract(sources, as_of, (as_of.year, as_of.year))
    batch = with_constants(extract, origin=SYSTEM_ORIGIN, run_ts=as_of)
    return replace_year(warehouse.fact_budget, batch, as_of.year)


def replace_year(table: Table, batch: DataFrame, year: int) -> int:
    """Overwrite one year of a weekly table, scanning only that year's partitions."""
    return table.replace_where(batch, [col("iso_year") == year], _year_bounds(year))


def _year_bounds(year: int) -> Bounds:
    return {"iso_year": (year, year), "iso_week": FILED_WEEKS}


def with_week_dates(df: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Set `projected_date` and `month_id` from the week's midpoint, or null for unknown weeks."""
    weeks = week_midpoints(calendar, *search_year_range(as_of))
    return (
        df.join(weeks, ["iso_year", "iso_week"], "left")
        .withColumns({"projected_date": col("week_mid"), "month_id": col("week_month")})
        .select(*df.columns)
    )


def resolve_staged_dates(
    sources: Sources, warehouse: Warehouse, as_of: datetime
) -> int:
    """Update placeholder dates in the staging table to mid-week dates, in place."""
    return warehouse.budget_staging.update_where(
        [col("projected_date") == PLACEHOLDER_DATE],
        lambda df: with_week_dates(df, sources["week_calendar"], as_of),
    )


def open_staging(sources: Sources, warehouse: Warehouse) -> Table:
    """Return the staging table, backfilling previously staged rows on first use.

    Keys already loaded from workbooks take precedence over the backfilled rows.
    """
    staging = warehouse.budget_staging
    backfill_marker = staging.location / "_adopted"
    if not backfill_marker.exists():
        history = sources["budget_staging"]
        if staging.location.exists():
            staging.replace_by_key(
                anti_join(history, staging.settled(), BUDGET_KEY), BUDGET_KEY
            )
        else:
            staging.create(history)
        backfill_marker.write_text("")
    return staging


def _seed_budget_fact(sources: Sources, root: str | None) -> Warehouse:
    """Return the warehouse, seeding the budget fact from staged rows if it does not exist."""
    warehouse = Warehouse(sources.spark, root)
    warehouse.fact_budget.create(
        sources["budget_staging"].withColumnRenamed("run_date", "run_ts")
    )
    return warehouse


def budget_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Seed the budget fact from staging if needed, refresh the `as_of` year and return the fact."""
    sources = Sources(spark, data_dir)
    warehouse = _seed_budget_fact(sources, root)
    refresh_budget(sources, warehouse, as_of, strict)
    return warehouse.fact_budget.read()


def computed_budget_fact(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recompute the `as_of` year from movements and projections, and return the budget fact."""
    sources = Sources(spark, data_dir)
    warehouse = _seed_budget_fact(sources, root)
    refresh_computed_budget(sources, warehouse, as_of)
    return warehouse.fact_budget.read()


def resolve_budget_dates(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Replace placeholder dates in the staging table with mid-week dates, and return the table."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    staging = open_staging(sources, warehouse)
    resolve_staged_dates(sources, warehouse, as_of)
    return staging.read().drop("source")


def replace_budget_by_key(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    keys: Sequence[str] = BUDGET_KEY,
) -> DataFrame:
    """Upsert the planning system's full extract into the staging table, and return the table."""
    sources = Sources(spark, data_dir)
    staging = open_staging(sources, Warehouse(spark, root))
    batch = with_constants(
        sources["budget_results"],
        projected_date=PLACEHOLDER_DATE,
        origin=SYSTEM_ORIGIN,
        run_date=as_of.date(),
    )
    staging.replace_by_key(batch, keys)
    return staging.read().drop("source")
