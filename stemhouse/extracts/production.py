"""Read-only extracts of the intermediate steps from raw movements to the production fact."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.dates import (
    date_key,
    floor_day,
    floor_hour,
    seconds_between,
    timestamp_ntz_literal,
)
from stemhouse.functions.measures import total
from stemhouse.operators.changes import all_of
from stemhouse.operators.members import assign_new_member_ids, with_member_id
from stemhouse.operators.shape import (
    conform_to_schema,
    drop_columns_like,
    with_constants,
)
from stemhouse.plans import production
from stemhouse.plans.lookups import filter_production
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import FACT_PRODUCTION_SCHEMA

PRODUCTION_MOVEMENTS_SQL = (
    "SELECT * FROM movements WHERE movement_type_id IN ('EP', 'RI', 'AP')"
)


def production_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements with a production movement type."""
    return filter_production(Sources(spark, data_dir)["movements"])


LOOKBACK_MOVEMENTS_SQL = f"""
    {PRODUCTION_MOVEMENTS_SQL} AND arrived_ts <= TIMESTAMP '2021-02-04 00:05:00'
    AND system_ts BETWEEN TIMESTAMP '2021-02-03 00:00:00' AND TIMESTAMP '2021-02-04 00:05:00'
"""


def lookback_movements(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2021, 2, 4, 0, 5)
) -> DataFrame:
    """Return the production movements in the lookback window of a refresh at `as_of`."""
    visible_df = production.filter_visible_at(
        production_movements(spark, data_dir), as_of
    )
    return production.filter_entered_since(visible_df, production.lookback_start(as_of))


LATE_SHIFT_MOVEMENTS_SQL = """
    SELECT * FROM movements WHERE work_date >= DATE '2021-01-01' AND hour(system_ts) >= 13
"""


def late_shift_movements(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 1, 1),
    first_hour: int = 13,
) -> DataFrame:
    """Return movements with a work date from `first_day` on, entered at or after `first_hour`."""
    conditions = [col("work_date") >= first_day, hour("system_ts") >= first_hour]
    return Sources(spark, data_dir)["movements"].filter(all_of(conditions))


HOURLY_STEMS_SQL = f"""
    SELECT date_trunc('hour', system_ts) AS system_hour, work_date, movement_type_id, movement_kind,
           postharvest_id, block_id, farm_id, variety_id, grade_id, cut_type, brand,
           sum(stems)::BIGINT AS stems
    FROM ({PRODUCTION_MOVEMENTS_SQL})
    WHERE system_ts IS NOT NULL
    GROUP BY ALL
"""


def hourly_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly production totals before any lookup joins."""
    return production.hourly_totals(Sources(spark, data_dir)["movements"])


HOURLY_STEMS_WITHOUT_PLACE_SQL = (
    f"SELECT * EXCLUDE (farm_id, block_id) FROM ({HOURLY_STEMS_SQL})"
)


def hourly_stems_without_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals with the farm and block columns dropped, without re-aggregating."""
    return drop_columns_like(hourly_stems(spark, data_dir), "farm", "block")


STEMS_BY_DATE_KEY_SQL = f"""
    SELECT strftime(work_date, '%Y%m%d')::INTEGER AS date_key,
           coalesce(sum(stems), 0)::BIGINT AS stems
    FROM ({PRODUCTION_MOVEMENTS_SQL})
    GROUP BY ALL
"""


def stems_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum source stems per `date_key` for daily reconciliation with the production fact."""
    date_key_col = date_key(col("work_date")).alias("date_key")
    return (
        production_movements(spark, data_dir)
        .groupBy(date_key_col)
        .agg(total("stems").alias("stems"))
    )


STEMS_BY_HOUR_OF_DAY_SQL = f"""
    SELECT postharvest_id, hour(system_ts)::INTEGER AS hour,
           coalesce(sum(stems), 0)::BIGINT AS stems
    FROM ({PRODUCTION_MOVEMENTS_SQL})
    GROUP BY ALL
"""


def stems_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stems by packing site and hour of day across all dates."""
    hour_col = hour("system_ts").alias("hour")
    by_site_and_hour = production_movements(spark, data_dir).groupBy(
        "postharvest_id", hour_col
    )
    return by_site_and_hour.agg(total("stems").alias("stems"))


HOUR_COMPLETION_TIMES_SQL = f"""
    SELECT date_trunc('day', system_ts) AS system_day, date_trunc('hour', system_ts) AS system_hour,
           count(*) AS row_count, max(arrived_ts) AS complete_ts
    FROM ({PRODUCTION_MOVEMENTS_SQL})
    WHERE system_ts IS NOT NULL
    GROUP BY ALL
"""


def hour_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's row count and latest arrival time, after which its totals were final."""
    system_ts = col("system_ts")
    return (
        filter_production(Sources(spark, data_dir)["movements"], "system_ts")
        .groupBy(
            floor_day(system_ts).alias("system_day"),
            floor_hour(system_ts).alias("system_hour"),
        )
        .agg(count("*").alias("row_count"), F.max("arrived_ts").alias("complete_ts"))
    )


SITE_FRESHNESS_SQL = """
    SELECT postharvest_id, max(arrived_ts) AS last_arrival,
           TIMESTAMP '2021-02-04 14:05:00' AS run_ts,
           date_sub('second', last_arrival, run_ts) AS silent_seconds
    FROM movements
    WHERE arrived_ts <= TIMESTAMP '2021-02-04 14:05:00'
    GROUP BY postharvest_id
"""


def site_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the seconds between each packing site's latest movement arrival and `as_of`."""
    return (
        Sources(spark, data_dir)["movements"]
        .filter(col("arrived_ts") <= timestamp_ntz_literal(as_of))
        .groupBy("postharvest_id")
        .agg(F.max("arrived_ts").alias("last_arrival"))
        .transform(with_constants, run_ts=as_of)
        .withColumn(
            "silent_seconds", seconds_between(col("last_arrival"), col("run_ts"))
        )
    )


BRANDS_IN_USE_SQL = f"SELECT DISTINCT brand FROM ({PRODUCTION_MOVEMENTS_SQL})"


def brands_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct brands in production movements, including null."""
    return production_movements(spark, data_dir).select("brand").distinct()


UNLISTED_BRANDS_SQL = f"""
    WITH listed AS (FROM code_lists WHERE list_name = 'brand')
    SELECT brand, row_number() OVER (ORDER BY brand NULLS LAST)
                  + (SELECT coalesce(max(entry_id), 0) FROM listed) AS brand_id
    FROM ({BRANDS_IN_USE_SQL} EXCEPT SELECT entry_text FROM listed)
"""


def unlisted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands a full load would add to the dimension, with the IDs it would assign."""
    sources = Sources(spark, data_dir)
    movements_df = filter_production(sources["movements"])
    brands_df = sources.code_list("brand")
    return assign_new_member_ids(
        movements_df, brands_df, "brand", Scratch.for_session(spark)
    ).rows


MOVEMENTS_WITH_LISTED_IDS_SQL = f"""
    SELECT * EXCLUDE (cut_type, brand),
           (SELECT min(entry_id) FROM code_lists
            WHERE list_name = 'cut_type'
              AND entry_text IS NOT DISTINCT FROM cut_type) AS cut_type_id,
           (SELECT min(entry_id) FROM code_lists
            WHERE list_name = 'brand'
              AND entry_text IS NOT DISTINCT FROM brand) AS brand_id
    FROM ({PRODUCTION_MOVEMENTS_SQL})
"""


def movements_with_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production movements with cut type and brand replaced by IDs (null if unmatched)."""
    sources = Sources(spark, data_dir)
    movements_df = filter_production(sources["movements"])
    for column in production.DIMENSION_COLUMNS:
        movements_df = with_member_id(
            movements_df, sources.code_list(column), column
        ).drop(column)
    return movements_df


def production_fact_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2021, 2, 20)
) -> DataFrame:
    """Return the fact rows a backfill would write to an empty warehouse, as a dry run."""
    sources = Sources(spark, data_dir)
    scratch = Scratch.for_session(spark)
    key_pairs = production.distinct_key_pairs(sources["movements"], scratch)
    dimensions = {
        column: sources.code_list(column) for column in production.DIMENSION_COLUMNS
    }
    for column, existing_df in dimensions.items():
        new_members = assign_new_member_ids(
            key_pairs.labels, existing_df, column, scratch
        )
        dimensions[column] = existing_df.unionByName(new_members.rows)
    totals_df = production.hourly_totals(sources["movements"])
    fact_df = production.with_fact_keys(totals_df, key_pairs, sources, dimensions)
    return conform_to_schema(
        with_constants(fact_df, run_ts=as_of), FACT_PRODUCTION_SCHEMA
    )
