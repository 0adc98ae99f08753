"""The production fact table: hourly stems with company, geography, cut type and brand keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping

from stemhouse.functions.dates import date_key, floor_hour, timestamp_ntz_literal
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.members import with_member_id
from stemhouse.operators.shape import union_by_name, with_constants
from stemhouse.plans.lookups import latest_geography, filter_production, with_company
from stemhouse.plans.movements import arrival_batches
from stemhouse.session import run_concurrently
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

LOOKBACK = timedelta(minutes=10)
DIMENSION_COLUMNS = ("cut_type", "brand")
LOCATION_COLUMNS = ("farm_id", "block_id")
HOURLY_GROUP_SCHEMA = (
    "system_hour timestamp_ntz, work_date date, movement_type_id string, movement_kind string, "
    "postharvest_id bigint, block_id bigint, farm_id bigint, variety_id bigint, grade_id bigint, "
    "cut_type string, brand string"
)
HOURLY_GROUP = tuple(field.split()[0] for field in HOURLY_GROUP_SCHEMA.split(","))


class KeyPairs(NamedTuple):
    """The distinct (farm, block) and (cut type, brand) pairs in a set of movements."""

    places: DataFrame
    labels: DataFrame


def lookback_start(as_of: datetime) -> datetime:
    """Return the start of the refresh window: `as_of - LOOKBACK`, truncated to the hour.

    If the lookback crosses midnight, the window covers the whole previous day.
    """
    lookback_ts = as_of - LOOKBACK
    hour = lookback_ts.hour if lookback_ts.date() == as_of.date() else 0
    return datetime.combine(lookback_ts.date(), time(hour))


def filter_visible_at(movements: DataFrame, as_of: datetime) -> DataFrame:
    """Return the movements that had been entered and had arrived by `as_of`."""
    cutoff = timestamp_ntz_literal(as_of)
    return movements.filter(
        (col("system_ts") <= cutoff) & (col("arrived_ts") <= cutoff)
    )


def filter_entered_since(movements: DataFrame, start: datetime) -> DataFrame:
    """Return the movements entered at or after `start`.

    Spark cannot push `timestamp_ntz` predicates down to Parquet row groups. Partition large
    sources by `system_date`, as `MovementCopy` does, so that partition pruning limits the scan.
    """
    if "system_date" in movements.columns:
        movements = movements.filter(col("system_date") >= start.date())
    return movements.filter(col("system_ts") >= timestamp_ntz_literal(start))


def hourly_production(movements: DataFrame) -> DataFrame:
    """Filter to production movements and add `system_hour`, the hour they were entered."""
    production = filter_production(movements, "system_ts")
    return production.withColumn("system_hour", floor_hour(col("system_ts")))


def hourly_totals(movements: DataFrame) -> DataFrame:
    """Sum produced stems at the grain of the fact table, `HOURLY_GROUP`."""
    return (
        hourly_production(movements)
        .groupBy(*HOURLY_GROUP)
        .agg(F.sum("stems").alias("stems"))
    )


def update_production_dimensions(
    df: DataFrame, sources: Sources, warehouse: Warehouse, batch_no: int | None = None
) -> dict[str, DataFrame]:
    """Store surrogate keys for new cut types and brands in `df`, and return both dimensions.

    A dimension that does not exist yet is seeded from its code list.
    """

    def update_dimension(column: str) -> tuple[str, DataFrame]:
        dimension = warehouse.dimension(column)
        dimension.seed(sources.code_list(column))
        dimension.grow(df, batch_no)
        return column, dimension.table.read()

    return dict(run_concurrently(sources.spark, update_dimension, DIMENSION_COLUMNS))


def distinct_key_pairs(movements: DataFrame, scratch: Scratch) -> KeyPairs:
    """Find the distinct location and dimension pairs in a single column-pruned scan."""
    grouping_sets = [LOCATION_COLUMNS, DIMENSION_COLUMNS]
    grouped = hourly_production(movements).groupingSets(
        grouping_sets, *LOCATION_COLUMNS, *DIMENSION_COLUMNS
    )
    pairs = scratch.hold(grouped.agg((grouping("brand") == 1).alias("is_place"))).rows
    return KeyPairs(
        pairs.filter("is_place").select(*LOCATION_COLUMNS),
        pairs.filter("NOT is_place").select(*DIMENSION_COLUMNS),
    )


def with_fact_keys(
    totals: DataFrame,
    pairs: KeyPairs,
    sources: Sources,
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Add date and hour keys, the farm's company, the block's geography and the dimension keys.

    The four lookups run on the distinct key pairs, so that the totals are joined only twice.
    """
    geography = latest_geography(sources, "block_id")
    location_lookup = lookup_join(
        with_company(pairs.places, sources), geography, ["block_id"]
    )
    dimension_lookup = pairs.labels
    for column, dimension in dimensions.items():
        dimension_lookup = with_member_id(dimension_lookup, dimension, column)
    return (
        lookup_join(totals, location_lookup, LOCATION_COLUMNS)
        .transform(lookup_join, dimension_lookup, DIMENSION_COLUMNS)
        .withColumns(
            {"date_key": date_key(col("work_date")), "hour": F.hour("system_hour")}
        )
    )


def build_hourly_fact_rows(
    movements: DataFrame, sources: Sources, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Aggregate movements into hourly totals and add the fact table's keys.

    The dimensions are written before this returns, so no fact row can reference a missing member.
    They are updated from a separate column-pruned scan, which is cheaper than materializing the
    totals.
    """
    pairs = distinct_key_pairs(movements, scratch)
    dimensions = update_production_dimensions(pairs.labels, sources, warehouse)
    return with_fact_keys(hourly_totals(movements), pairs, sources, dimensions)


def rebuild_production(
    sources: Sources, warehouse: Warehouse, as_of: datetime, movements: DataFrame
) -> int:
    """Overwrite the whole fact table with the hourly totals of `movements`."""
    with Scratch(sources.spark) as scratch:
        batch = with_constants(
            build_hourly_fact_rows(movements, sources, warehouse, scratch), run_ts=as_of
        )
        return warehouse.fact_production.reload(batch)


def refresh_production(
    sources: Sources,
    warehouse: Warehouse,
    as_of: datetime,
    start: datetime | None = None,
) -> int:
    """Recompute fact rows from the hour of `start` (default: the lookback start) up to `as_of`.

    Rows are both selected and replaced by entry hour. Replacing by work date would drop or
    duplicate every movement entered on a later day.
    """
    first_hour = (start or lookback_start(as_of)).replace(
        minute=0, second=0, microsecond=0
    )
    movements = filter_entered_since(
        filter_visible_at(sources["movements"], as_of), first_hour
    )
    with Scratch(sources.spark) as scratch:
        # Materialize the small refresh window so the source is scanned once for all three tables.
        recent = scratch.hold(
            filter_production(movements).drop("movement_id", "arrived_ts")
        )
        if not recent.count:
            return 0
        batch = with_constants(
            build_hourly_fact_rows(recent.rows, sources, warehouse, scratch),
            run_ts=as_of,
        )
        return warehouse.fact_production.replace_range(
            batch, timestamp_ntz_literal(first_hour)
        )


def production_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = datetime(2021, 2, 20),
) -> DataFrame:
    """Backfill the hourly production fact table from all movements and return the stored rows."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    rebuild_production(sources, warehouse, as_of, sources["movements"])
    return warehouse.fact_production.read()


def production_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    built_at: datetime = datetime(2021, 2, 3, 14),
    refresh_times: Sequence[datetime] = (
        datetime(2021, 2, 4, 0, 5),
        datetime(2021, 2, 4, 13, 35),
        datetime(2021, 2, 4, 14, 5),
    ),
) -> DataFrame:
    """Build the production fact table, refresh it incrementally at each time, and return it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    rebuild_production(
        sources, warehouse, built_at, filter_visible_at(sources["movements"], built_at)
    )
    for as_of in refresh_times:
        refresh_production(sources, warehouse, as_of)
    return warehouse.fact_production.read()


def grow_dimensions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    boundaries: Sequence[datetime] = (datetime(2020, 9, 1),),
) -> DataFrame:
    """Add each batch's new members to the cut type and brand dimensions, and return their union."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    batches = arrival_batches(filter_production(sources["movements"]), boundaries)
    for batch_no, batch in enumerate(batches, start=1):
        update_production_dimensions(batch, sources, warehouse, batch_no)
    return union_by_name(
        warehouse.dimension(column).entries() for column in DIMENSION_COLUMNS
    )
