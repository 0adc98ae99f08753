"""Budget reports: budget vs. actuals, reconciliation, net plan and revision history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    weekofyear,
    when,
)

from stemhouse.conventions import USER_ORIGIN
from stemhouse.feeds.loader import FILE_AGE
from stemhouse.feeds.reading import (
    PLANNING_FEEDS,
    VERSION_COLUMNS,
    read_deliveries,
    read_valid_files,
    parse_feed_rows,
)
from stemhouse.feeds.specs import standard_feed
from stemhouse.functions.dates import iso_year
from stemhouse.functions.measures import safe_ratio, total
from stemhouse.operators.changes import keep_latest_per_key
from stemhouse.operators.joins import anti_join, lookup_join
from stemhouse.operators.shape import union_by_name
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.lookups import having, weekly_farm_stems
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

FARM_WEEK_KEY = ("iso_year", "iso_week", "farm")


def budget_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each farm's production with the system budget, weekly and year to date."""
    sources = Sources(spark, data_dir)
    key_cols = ["farm", "iso_year", "iso_week"]
    budget = having(sources["budget_results"], *key_cols)
    actuals = weekly_farm_stems(sources).withColumns(
        {"iso_year": iso_year(col("week_start")), "iso_week": weekofyear("week_start")}
    )
    ytd_window = Window.partitionBy("farm", "iso_year").orderBy("iso_week")
    return (
        union_and_sum(
            key_cols,
            budget.select(*key_cols, col("stems").alias("budget_stems")),
            actuals.select(*key_cols, col("stems").alias("produced_stems")),
        )
        .withColumn("budget_to_date", F.sum("budget_stems").over(ytd_window))
        .withColumn("produced_to_date", F.sum("produced_stems").over(ytd_window))
        .withColumn(
            "attainment", safe_ratio(col("produced_to_date"), col("budget_to_date"))
        )
    )


def user_vs_system_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user-submitted and planning system budgets by year, week and farm."""
    sources = Sources(spark, data_dir)
    budgets = {
        "user": sources["budget_staging"].filter(col("origin") == USER_ORIGIN),
        "system": sources["budget_results"],
    }
    lines = union_by_name(
        df.select(
            *FARM_WEEK_KEY,
            *(
                coalesce(name, lit(0)).alias(f"{origin}_{name}")
                for name in ("stems", "amount")
            ),
        )
        for origin, df in budgets.items()
    )
    stems_match = col("user_stems") == col("system_stems")
    match_status = (
        when(col("system_stems").isNull(), "user_only")
        .when(col("user_stems").isNull(), "system_only")
        .when(stems_match & (col("user_amount") == col("system_amount")), "equal")
        .otherwise("different")
    )
    sums = (
        F.sum(name).alias(name) for name in lines.columns if name not in FARM_WEEK_KEY
    )
    return lines.groupBy(*FARM_WEEK_KEY).agg(*sums).withColumn("verdict", match_status)


def net_weekly_plan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the net plan by week, farm and product: budget + approved corrections - losses.

    Within each feed, the latest file containing a farm and week supplies all products for that key.
    """
    sources = Sources(spark, data_dir)
    specs = [standard_feed(name) for name in PLANNING_FEEDS]
    workbooks = read_valid_files(sources, specs, Warehouse(spark, root), "net_plan")
    lines = union_by_name(parse_feed_rows(workbooks, spec) for spec in specs)
    is_budget, is_correction, is_loss = (col("feed") == name for name in PLANNING_FEEDS)
    is_approved = col("approved").eqNullSafe(True)
    conditions = {
        "budget_stems": is_budget,
        "correction_stems": is_correction & is_approved,
        "unapproved_stems": is_correction & ~is_approved,
        "loss_stems": is_loss,
    }
    sums = {name: total(when(cond, col("stems"))) for name, cond in conditions.items()}
    sums["net_stems"] = (
        sums["budget_stems"] + sums["correction_stems"] - sums["loss_stems"]
    )
    return (
        keep_latest_per_key(lines, ["feed", *FARM_WEEK_KEY], FILE_AGE)
        .groupBy(*FARM_WEEK_KEY, "product")
        .agg(
            *(sums[name].alias(name) for name in sums),
            F.max(is_budget).alias("budgeted"),
        )
    )


def budget_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each farm's weekly budget across workbooks.

    The staging table is overwritten by key and keeps no history, so this reads from the archive.
    """
    spec = standard_feed("ppt_")
    scratch = Scratch.for_session(spark)
    workbooks = read_deliveries(Sources(spark, data_dir)["drop_files"], spec, scratch)
    valid_files = workbooks.files.filter(col("reason").isNull())
    latest_deliveries = valid_files.groupBy(*VERSION_COLUMNS).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    duplicate_deliveries = anti_join(valid_files, latest_deliveries, ["delivery_id"])
    revisions = (
        parse_feed_rows(workbooks, spec)
        .transform(anti_join, duplicate_deliveries, ["delivery_id"])
        .groupBy(*FARM_WEEK_KEY, "modified_ts", "delivery_id", "source")
        .agg(count("*").alias("line_count"), total("stems").alias("stems"))
    )
    return _with_revision_deltas(scratch.hold(revisions).rows)


def _with_revision_deltas(revisions: DataFrame) -> DataFrame:
    """Number each key's revisions and compute the change in stems from the previous one.

    To limit skew, revisions are ordered within each day and the days are ordered separately, so a
    hot key that appears in most workbooks is never sorted in a single task.
    """
    revisions = revisions.withColumn("day", col("modified_ts").cast("date"))
    daily_window = Window.partitionBy(*FARM_WEEK_KEY).orderBy("day")
    intraday_window = Window.partitionBy(*FARM_WEEK_KEY, "day").orderBy(
        "modified_ts", "delivery_id"
    )
    revision_count = count("*")
    closing_stems = max_by("stems", struct("modified_ts", "delivery_id"))
    daily_stats = revisions.groupBy(*FARM_WEEK_KEY, "day").agg(
        (F.sum(revision_count).over(daily_window) - revision_count).alias(
            "sent_earlier"
        ),
        lag(closing_stems).over(daily_window).alias("opening_stems"),
        lead("day").over(daily_window).isNull().alias("is_last_day"),
    )
    previous_stems = coalesce(lag("stems").over(intraday_window), "opening_stems")
    return lookup_join(revisions, daily_stats, [*FARM_WEEK_KEY, "day"]).select(
        *FARM_WEEK_KEY,
        (col("sent_earlier") + row_number().over(intraday_window))
        .cast("int")
        .alias("revision_no"),
        "delivery_id",
        "source",
        "line_count",
        "stems",
        (col("stems") - previous_stems).alias("stems_change"),
        (col("is_last_day") & lead("delivery_id").over(intraday_window).isNull()).alias(
            "is_latest"
        ),
    )
