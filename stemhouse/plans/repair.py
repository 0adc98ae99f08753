"""Reconcile stored hourly totals with the source after late-arriving movements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stemhouse.functions.measures import total
from stemhouse.operators.joins import anti_join
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.production import hourly_production
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.warehouse import Warehouse

GROUP_KEY = ("system_hour", "farm_id", "variety_id")
VARIETY_HOURS_SCHEMA = "system_hour timestamp_ntz, farm_id bigint, variety_id bigint, row_count bigint, stems bigint"


def variety_hours_table(warehouse: Warehouse) -> Table:
    return warehouse.hourly_table("variety_hours", VARIETY_HOURS_SCHEMA)


def variety_hours(movements: DataFrame) -> DataFrame:
    """Aggregate production row counts and stems by hour, farm and variety."""
    return (
        hourly_production(movements)
        .groupBy(*GROUP_KEY)
        .agg(count("*").alias("row_count"), total("stems").alias("stems"))
    )


def find_stale_groups(stored: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the groups whose stored row count or stem total differs from the source.

    A group missing from either side counts as 0 on that side.
    """
    comparison = union_and_sum(
        GROUP_KEY,
        stored.select(
            *GROUP_KEY,
            col("row_count").alias("stored_rows"),
            col("stems").alias("stored_stems")
        ),
        hourly_production(movements).select(
            *GROUP_KEY, lit(1).alias("source_rows"), col("stems").alias("source_stems")
        ),
    )
    return comparison.filter(
        (col("stored_rows") != col("source_rows"))
        | (col("stored_stems") != col("source_stems"))
    )


def repair_hours(table: Table, movements: DataFrame) -> DataFrame:
    """Rewrite the stored hours that differ from the source, and return the stale groups found.

    Each hour is rebuilt from its unchanged and corrected groups, so the source is scanned once.
    Partitions with no stale groups are not rewritten.
    """
    stale_groups = (
        Scratch.for_session(table.spark)
        .hold(find_stale_groups(table.read(), movements))
        .rows
    )

    def apply_corrections(stored: DataFrame, differences: DataFrame) -> DataFrame:
        source_totals = differences.filter(col("source_rows") > 0).select(
            *GROUP_KEY,
            col("source_rows").alias("row_count"),
            col("source_stems").alias("stems")
        )
        return anti_join(stored, differences, GROUP_KEY).unionByName(source_totals)

    table.merge(stale_groups, apply_corrections)
    return stale_groups
