"""Streaming job that maintains the enriched production fact table, with unbounded lateness.

A state store would grow indefinitely, so the fact table itself serves as the state: each
micro-batch is aggregated independently and merged into the few partitions it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stemhouse.operators.totals import add_batch
from stemhouse.plans.production import (
    HOURLY_GROUP,
    HOURLY_GROUP_SCHEMA,
    build_hourly_fact_rows,
)
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.streaming.runner import StreamContext, replay
from stemhouse.warehouse import Warehouse

FACT_KEYS = ("company_id", "geo_id", "cut_type_id", "brand_id")


def live_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table by farm and block. `batch_id` is the last batch that updated a row."""
    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("stems", *FACT_KEYS, "batch_id")
    )
    return warehouse.hourly_table(
        "fact_production_live", f"{HOURLY_GROUP_SCHEMA}, {bigint_fields}"
    )


def apply_movements(
    movements: DataFrame, batch_id: int, context: StreamContext
) -> None:
    """Idempotently insert a micro-batch's new dimension members, then merge its totals."""
    sources = context.sources.reopened()
    warehouse = context.warehouse
    merge_fn = partial(add_batch, keys=HOURLY_GROUP, sums=["stems"], latest=FACT_KEYS)
    with Scratch(warehouse.spark) as scratch:
        totals = build_hourly_fact_rows(movements, sources, warehouse, scratch).drop(
            "date_key", "hour"
        )
        live_fact_table(warehouse).merge(
            totals.withColumn("batch_id", lit(batch_id)), merge_fn
        )


def start_production_fact(
    movements: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain `fact_production_live` and the two incremental dimensions from a movement stream."""
    writer = context.writer(movements, "fact_production_live")
    return [
        writer.foreachBatch(
            lambda batch, batch_id: apply_movements(batch, batch_id, context)
        ).start()
    ]


def stream_production_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay movements into the enriched production fact table and return its rows."""
    warehouse = replay(start_production_fact, Sources(spark, data_dir), "movements")
    return live_fact_table(warehouse).read().drop("batch_id")
