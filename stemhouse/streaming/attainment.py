"""Streaming job that tracks each farm's production against its daily estimate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stemhouse.functions.dates import to_utc_instant
from stemhouse.functions.measures import safe_ratio, total
from stemhouse.operators.joins import anti_join, lookup_join
from stemhouse.operators.shape import union_by_name, with_constants
from stemhouse.operators.totals import running_totals
from stemhouse.plans.lookups import having, filter_production
from stemhouse.sources.tables import Sources
from stemhouse.storage.layouts import by_date
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.streaming.runner import StreamContext, replay
from stemhouse.warehouse import Warehouse

FARM_DAY_KEY = ("farm_id", "work_date")
ATTAINMENT_SCHEMA = (
    "farm_id bigint, work_date date, produced_stems bigint, estimated_stems bigint, "
    "reached_ts timestamp_ntz, attainment double, last_arrival timestamp_ntz, batch_id bigint"
)


def attainment_table(warehouse: Warehouse) -> Table:
    """Return the farm-day attainment table. `last_arrival` and `batch_id` are high-water marks."""
    layout_factory = partial(by_date, "work_date")
    return warehouse.periodic_table(
        "estimate_attainment", ATTAINMENT_SCHEMA, layout_factory
    )


def update_attainment(
    existing: DataFrame, arrivals: DataFrame, forecasts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Update existing attainment rows with a batch of `stems` per farm, day and `arrived_ts`.

    Each existing total is treated as a single event at its `last_arrival`. A target reached at that
    timestamp is re-evaluated, since the batch may contain more rows with the same timestamp. Events
    are sorted only for farm-days whose positive stem counts could have reached the target.
    """
    is_final = col("reached_ts") < col("last_arrival")
    prior_totals = existing.select(
        *FARM_DAY_KEY,
        col("last_arrival").alias("arrived_ts"),
        col("produced_stems").alias("stems"),
        when(is_final, col("reached_ts")).alias("settled_ts"),
    )
    events = union_by_name([arrivals, prior_totals])
    totals = scratch.hold(_totals_with_estimates(events, forecasts)).rows
    candidates = totals.filter(
        isnull("settled_ts") & (col("gains") >= col("estimated_stems"))
    )
    return (
        lookup_join(totals, _first_arrival_at_goal(events, candidates), FARM_DAY_KEY)
        .withColumn("reached_ts", coalesce("settled_ts", "reached_ts"))
        .withColumn(
            "attainment", safe_ratio(col("produced_stems"), col("estimated_stems"))
        )
    )


def _totals_with_estimates(events: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Aggregate production and estimates for each farm-day that has events."""
    min_date, max_date = events.agg(F.min("work_date"), F.max("work_date")).first()
    estimates = forecasts.select(
        "farm_id", col("production_date").alias("work_date"), "estimate"
    )
    return (
        union_by_name(
            [events, estimates.filter(col("work_date").between(min_date, max_date))]
        )
        .groupBy(*FARM_DAY_KEY)
        .agg(
            F.sum("stems").alias("produced_stems"),
            F.sum(greatest("stems", lit(0))).alias("gains"),
            F.sum("estimate").alias("estimated_stems"),
            F.max("arrived_ts").alias("last_arrival"),
            F.max("settled_ts").alias("settled_ts"),
        )
        .transform(having, "last_arrival")
    )


def _first_arrival_at_goal(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Return when the running total first reached `estimated_stems`, per farm-day in `targets`."""
    keys = [*FARM_DAY_KEY, "estimated_stems"]
    matched_events = having(
        lookup_join(events, targets.select(*keys), FARM_DAY_KEY), "estimated_stems"
    )
    minute = floor(unix_seconds(to_utc_instant(col("arrived_ts"))) / 60)
    return (
        running_totals(matched_events, keys, "arrived_ts", "stems", stretch=minute)
        .filter(col("running_total") >= col("estimated_stems"))
        .groupBy(*FARM_DAY_KEY)
        .agg(F.min("arrived_ts").alias("reached_ts"))
    )


def apply_arrivals(movements: DataFrame, batch_id: int, context: StreamContext) -> None:
    """Idempotently update the farm-days affected by a micro-batch of movements."""
    arrivals = (
        filter_production(movements, *FARM_DAY_KEY)
        .groupBy(*FARM_DAY_KEY, "arrived_ts")
        .agg(total("stems").alias("stems"))
    )
    forecasts = context.sources.reopened()["daily_estimates"]
    with Scratch(context.warehouse.spark) as scratch:

        def merge_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
            pending = anti_join(
                batch, existing.filter(col("batch_id") >= batch_id), FARM_DAY_KEY
            )
            return with_constants(
                update_attainment(existing, pending, forecasts, scratch),
                batch_id=batch_id,
            )

        attainment_table(context.warehouse).merge(arrivals, merge_batch)


def start_attainment(
    movements: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain `estimate_attainment` from a stream of movements in arrival order."""
    writer = context.writer(movements, "estimate_attainment")
    return [
        writer.foreachBatch(
            lambda batch, batch_id: apply_arrivals(batch, batch_id, context)
        ).start()
    ]


def stream_estimate_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay movements against the daily estimates and return the final attainment per farm-day."""
    warehouse = replay(start_attainment, Sources(spark, data_dir), "movements")
    return attainment_table(warehouse).read().drop("last_arrival", "batch_id")
