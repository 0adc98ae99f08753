"""Audits of late-arriving movements and their impact on the ten-minute lookback."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    percentile_approx,
    when,
)

from stemhouse.functions.dates import (
    floor_day,
    floor_hour,
    month_start,
    seconds_between,
)
from stemhouse.functions.measures import total
from stemhouse.plans.lookups import having, filter_production
from stemhouse.sources.tables import Sources

# With runs at :05, :15 and so on, the last run to reread an hour starts this long after it ends.
CATCH_UP_DELAY = timedelta(minutes=5)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def arrived_in_time() -> Column:
    """Return whether a movement arrived in time to be loaded by a refresh of its own hour."""
    deadline = floor_hour(col("system_ts")) + (timedelta(hours=1) + CATCH_UP_DELAY)
    return col("arrived_ts") <= deadline


def arrived_by_catch_up() -> Column:
    """Return whether a movement arrived no later than the full-day refresh after midnight."""
    deadline = floor_day(col("system_ts")) + (timedelta(days=1) + CATCH_UP_DELAY)
    return col("arrived_ts") <= deadline


def lookback_missed_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stems per day that the lookback loads on time, recovers after midnight, or misses."""
    is_on_time = col("timely")
    is_missed = col("missed")
    stems = col("stems")
    return (
        filter_production(Sources(spark, data_dir)["movements"], "system_ts")
        .withColumn("system_date", col("system_ts").cast("date"))
        .withColumns({"timely": arrived_in_time(), "missed": ~arrived_by_catch_up()})
        .groupBy("system_date")
        .agg(
            count("*").alias("row_count"),
            count_if(is_missed).alias("missed_rows"),
            total(when(is_on_time, stems)).alias("timely_stems"),
            total(when(~is_on_time & ~is_missed, stems)).alias("caught_up_stems"),
            total(when(is_missed, stems)).alias("missed_stems"),
            count_if(~equal_null("work_date", "system_date")).alias("other_day_rows"),
        )
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly min, max and approximate quantiles of entry-to-arrival delay, in seconds."""
    delay = seconds_between(col("system_ts"), col("arrived_ts"))
    quantiles = percentile_approx("delay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        having(Sources(spark, data_dir)["movements"], "system_ts")
        .withColumn("delay", delay)
        .groupBy(month_start(col("system_ts").cast("date")).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
