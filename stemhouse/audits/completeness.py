"""Audits of duplicate and missing source rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, datediff, lead

from stemhouse.functions.measures import total
from stemhouse.plans.lookups import having, filter_production
from stemhouse.sources.tables import Sources


def repeated_movement_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stems that duplicate movements add to the production fact, per day and farm."""
    duplicate_count = col("count") - 1
    return (
        filter_production(Sources(spark, data_dir)["movements"])
        .groupBy("movement_id", "work_date", "farm_id", "stems")
        .count()
        .filter(duplicate_count > 0)
        .groupBy("work_date", "farm_id")
        .agg(
            count("*").alias("repeated_movements"),
            F.sum(duplicate_count).alias("extra_rows"),
            total(duplicate_count * col("stems")).alias("overcounted_stems"),
        )
    )


def estimate_gaps(
    spark: SparkSession, data_dir: str, season_break_days: int = 28
) -> DataFrame:
    """Find date gaps in the daily estimates for each farm and variety.

    All gaps are returned. Those of `season_break_days` or more are flagged as `maybe_season_break`.
    """
    series_keys = ["farm_id", "variety_id"]
    day = col("production_date")
    next_day = lead(day).over(Window.partitionBy(*series_keys).orderBy(day))
    return (
        having(
            Sources(spark, data_dir)["daily_estimates"], *series_keys, "production_date"
        )
        .select(*series_keys, day)
        .distinct()
        .select(
            *series_keys,
            date_add(day, 1).alias("first_missing"),
            date_sub(next_day, 1).alias("last_missing"),
            (datediff(next_day, day) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
        .withColumn("maybe_season_break", col("missing_days") >= season_break_days)
    )
