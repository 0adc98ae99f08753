"""Exactly-once ingestion of movements from a source with at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.layouts import by_time
from stemhouse.storage.table import Table
from stemhouse.streaming.runner import StreamContext, replay
from stemhouse.warehouse import Warehouse


def landed_table(warehouse: Warehouse) -> Table:
    layout_factory = partial(by_time, "arrived_ts")
    return warehouse.periodic_table(
        "landed_movements", SCHEMAS["movements"], layout_factory
    )


def land_movements(movements: DataFrame, table: Table) -> int:
    """Append movements not yet in the table. Idempotent, even after a partially written batch.

    Duplicates are identical, so they share a partition. Reading IDs from only the batch's
    partitions detects arbitrarily late duplicates without keeping every ID in a state store.
    """
    landed_ids = table.neighbours(movements).select(
        "movement_id", lit(True).alias("is_landed")
    )
    deduplicated = movements.dropDuplicates(["movement_id"])
    # Spark would push an anti join below the deduplication, sending all copies of a row to one task.
    return table.append(
        deduplicated.join(landed_ids, "movement_id", "left").filter(isnull("is_landed"))
    )


def start_landing(movements: DataFrame, context: StreamContext) -> list[StreamingQuery]:
    """Maintain `landed_movements` from a stream of movements."""
    table = landed_table(context.warehouse)
    writer = context.writer(movements, "landed_movements")
    return [writer.foreachBatch(lambda batch, _: land_movements(batch, table)).start()]


def stream_distinct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and deduplicate movements, then aggregate them by day, farm and movement type."""
    warehouse = replay(start_landing, Sources(spark, data_dir), "movements")
    return (
        landed_table(warehouse)
        .read()
        .groupBy("work_date", "farm_id", "movement_type_id")
        .agg(count("*").alias("movement_count"), F.sum("stems").alias("stems"))
    )
