"""Forecast reports: estimates, projections and comparisons with actual production."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    weekofyear,
    when,
    year,
)

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.dates import date_key, iso_year, start_of_week, week_start
from stemhouse.functions.measures import safe_ratio, total
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.forecasts import PROJECTION_HORIZON
from stemhouse.plans.lookups import (
    having,
    filter_production,
    with_company,
    with_variety_name,
)
from stemhouse.sources.tables import Sources

ERROR_COLUMNS = {
    "estimate": "abs_error",
    "estimate_1": "abs_error_1",
    "estimate_2": "abs_error_2",
}


def _load_history(
    sources: Sources, cutoff: date, *required_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return forecasts and actuals before `cutoff`, with their date columns renamed to `day`."""
    forecasts = sources["daily_estimates"].withColumnRenamed("production_date", "day")
    actuals = filter_production(sources["movements"]).withColumnRenamed(
        "work_date", "day"
    )
    is_past = col("day") < cutoff
    return having(forecasts.filter(is_past), *required_cols), having(
        actuals.filter(is_past), *required_cols
    )


def estimate_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Score the three daily estimates against actual production, per farm and week.

    Absolute errors are computed per day and variety, so over- and underestimates cannot cancel out.
    """
    forecasts, actuals = _load_history(
        Sources(spark, data_dir), as_of.date(), "farm_id", "variety_id"
    )
    key_cols = ["day", "farm_id", "variety_id"]
    min_error = least(*ERROR_COLUMNS.values())
    best_candidates = (
        when(col(error) == min_error, name) for name, error in ERROR_COLUMNS.items()
    )
    return (
        union_and_sum(
            key_cols,
            forecasts.select(*key_cols, *ERROR_COLUMNS),
            actuals.select(*key_cols, "stems"),
        )
        .groupBy("farm_id", week_start(col("day")).alias("week_start"))
        .agg(
            count("*").alias("cells"),
            F.sum("stems").alias("actual_stems"),
            *(
                F.sum(F.abs(col(estimate) - col("stems"))).alias(error)
                for estimate, error in ERROR_COLUMNS.items()
            ),
        )
        .withColumn("best_estimate", coalesce(*best_candidates))
        .withColumn("error_ratio", safe_ratio(col("abs_error"), col("actual_stems")))
    )


def projection_vs_production(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare projected and actual stems per variety and completed week, with a cumulative gap."""
    sources = Sources(spark, data_dir)
    forecasts, actuals = _load_history(sources, start_of_week(as_of))
    week = week_start(col("day")).alias("week_start")
    gap = col("produced_stems") - col("projected_stems")
    weekly_totals = union_and_sum(
        ["variety_id", "week_start"],
        forecasts.select(
            "variety_id", week, col("projection").alias("projected_stems")
        ),
        actuals.select("variety_id", week, col("stems").alias("produced_stems")),
    )
    cumulative_window = Window.partitionBy("variety_id").orderBy("week_start")
    return with_variety_name(weekly_totals, sources).select(
        "variety_id",
        "week_start",
        "variety",
        "projected_stems",
        "produced_stems",
        gap.alias("gap"),
        F.sum(gap).over(cumulative_window).alias("running_gap"),
        safe_ratio(col("produced_stems"), col("projected_stems")).alias("attainment"),
    )


def grade_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each variety's actual and estimated share of stems by quality grade."""
    forecasts, actuals = _load_history(
        Sources(spark, data_dir), as_of.date(), "variety_id"
    )
    key_cols = ["variety_id", "grade_id"]
    grade_totals = union_and_sum(
        key_cols,
        actuals.select(*key_cols, col("stems").alias("produced_stems")),
        forecasts.select(*key_cols, col("estimate").alias("estimated_stems")),
    )
    variety_window = Window.partitionBy("variety_id")
    numerators = {
        f"{prefix}_share": col(f"{prefix}_stems")
        for prefix in ("produced", "estimated")
    }
    return grade_totals.withColumns(
        {
            name: safe_ratio(stems, F.sum(stems).over(variety_window))
            for name, stems in numerators.items()
        }
    )


def supply_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return projected stems for the current and next eight weeks, split into domestic and export.

    A domestic share that is null or outside [0, 1] is treated as 0 and counted in
    `rows_without_share`.
    """
    sources = Sources(spark, data_dir)
    first_day = start_of_week(as_of)
    last_day = first_day + PROJECTION_HORIZON + timedelta(days=6)
    domestic_share = when(col("domestic_pct").between(0, 1), col("domestic_pct"))
    projected = total("projected")
    domestic = total("domestic").cast("decimal(28,4)")
    product_lookup = sources["varieties"].select("variety_id", "product_id")
    weeks_ahead = datediff("week_start", lit(first_day)) / 7
    return (
        sources["daily_estimates"]
        .filter(col("production_date").between(first_day, last_day))
        .groupBy(
            week_start(col("production_date")).alias("week_start"),
            "farm_id",
            "variety_id",
        )
        .agg(
            F.sum("projection").alias("projected"),
            F.sum(col("projection") * domestic_share).alias("domestic"),
            count_if(domestic_share.isNull()).alias("without_share"),
        )
        .transform(lookup_join, product_lookup, ["variety_id"])
        .transform(with_company, sources)
        .groupBy("week_start", "company_id", "product_id")
        .agg(
            weeks_ahead.cast("int").alias("weeks_ahead"),
            projected.alias("projected_stems"),
            domestic.alias("domestic_stems"),
            (projected - domestic).cast("decimal(28,4)").alias("export_stems"),
            F.sum("without_share").alias("rows_without_share"),
        )
    )


def stems_by_year_and_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum projected stems by calendar year and ISO week, flagging rows whose ISO year differs."""
    production_date = col("production_date")
    return (
        having(Sources(spark, data_dir)["daily_estimates"], "production_date")
        .groupBy(
            year(production_date).alias("calendar_year"),
            iso_year(production_date).alias("iso_year"),
            weekofyear(production_date).alias("iso_week"),
        )
        .agg(
            date_key(F.min(production_date)).alias("first_date_key"),
            date_key(F.max(production_date)).alias("last_date_key"),
            count("*").alias("row_count"),
            total("projection").alias("stems"),
        )
        .withColumn("years_differ", col("calendar_year") != col("iso_year"))
    )
