"""Streaming aggregation of hourly stem totals, with bounded lateness.

The stored totals are the only state: each micro-batch is aggregated independently and merged into
the affected partitions. No state is kept in memory between batches. There is no watermark to close
an hourly window, so an on-time movement is counted even if its file arrives out of order.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from stemhouse.operators.totals import add_batch
from stemhouse.plans.production import (
    HOURLY_GROUP,
    HOURLY_GROUP_SCHEMA,
    hourly_production,
)
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.table import Table
from stemhouse.streaming.runner import StreamContext, replay
from stemhouse.warehouse import Warehouse

# Long enough to cover all late data that the batch refresh picks up after midnight.
ALLOWED_LATENESS = timedelta(hours=25)


def hourly_table(warehouse: Warehouse) -> Table:
    """Return the hourly totals table. `batch_id` is the last batch that updated each row."""
    schema = f"{HOURLY_GROUP_SCHEMA}, row_count bigint, stems bigint, batch_id bigint"
    return warehouse.hourly_table("hourly_totals", schema)


def apply_movements(movements: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Idempotently route each production movement to the hourly totals or `late_movements`."""
    production = hourly_production(movements).persist()
    is_late = (col("arrived_ts") > col("system_ts") + ALLOWED_LATENESS).eqNullSafe(True)
    totals = (
        production.filter(~is_late)
        .groupBy(*HOURLY_GROUP)
        .agg(count("*").alias("row_count"), F.sum("stems").alias("stems"))
        .withColumn("batch_id", lit(batch_id))
    )
    try:
        late_table = warehouse.insert_only("late_movements", SCHEMAS["movements"])
        late_table.put(production.filter(is_late), load_no=batch_id)
        merge_fn = partial(add_batch, keys=HOURLY_GROUP, sums=["row_count", "stems"])
        hourly_table(warehouse).merge(totals, merge_fn)
    finally:
        production.unpersist()


def start_hourly_rollup(
    movements: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain `hourly_totals` from a stream of movements; late rows go to `late_movements`."""
    writer = context.writer(movements, "hourly_totals")
    warehouse = context.warehouse
    return [
        writer.foreachBatch(
            lambda batch, batch_id: apply_movements(batch, batch_id, warehouse)
        ).start()
    ]


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay movements and return the hourly totals, including rows up to 25 hours late."""
    warehouse = replay(start_hourly_rollup, Sources(spark, data_dir), "movements")
    return hourly_table(warehouse).read().drop("batch_id")
