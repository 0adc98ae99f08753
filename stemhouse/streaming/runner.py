"""Utilities for running streaming jobs and replaying historical data through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stemhouse.functions.dates import to_utc_instant
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.scratch import SPLITTABLE_WRITE_OPTIONS, Scratch
from stemhouse.warehouse import Warehouse

# For each streamable table, the timestamp column that records when a row became available.
ARRIVAL_COLUMNS = {"movements": "arrived_ts", "drop_files": "modified_ts"}
BATCH_BYTES = 32 << 30
MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamContext:
    """The sources, warehouse and trigger configuration of a streaming job.

    With an `interval`, such as `"1 minute"`, the job keeps running; otherwise it processes the
    available data and stops. Checkpoints live in the warehouse, as they must match its tables.
    """

    sources: Sources
    warehouse: Warehouse
    interval: str | None = None

    def writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a stream writer with this job's trigger and the checkpoint location for `name`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.warehouse.path(f"checkpoints/{name}")
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )


StreamJob = Callable[[DataFrame, StreamContext], Sequence[StreamingQuery]]


def read_inbox(
    spark: SparkSession, table: str, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's schema.

    Any backlog is processed oldest file first, in micro-batches of at most `batch_bytes`.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def run_stream(job: StreamJob, df: DataFrame, context: StreamContext) -> None:
    """Start a job and await termination. If one of its queries fails, stop the others too."""
    queries = job(df, context)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamJob, sources: Sources, table: str, batch_bytes: int = BATCH_BYTES
) -> Warehouse:
    """Replay a table through a job in arrival order, writing to a session-scoped warehouse.

    The table is split into three or more batches of roughly equal size, up to `batch_bytes`. The
    job stops after each batch and restarts from its checkpoint, simulating scheduled runs.
    """
    spark, df = sources.spark, sources[table]
    context = StreamContext(sources, Warehouse(spark))
    num_batches = max(MIN_REPLAY_BATCHES, ceil(sources.size(table) / batch_bytes))
    df = df.withColumn(
        "batch", unix_seconds(to_utc_instant(col(ARRIVAL_COLUMNS[table])))
    )
    bounds = df.approxQuantile(
        "batch", [i / num_batches for i in range(1, num_batches)], 0.03 / num_batches
    )
    exceeded_bounds = F.filter(
        lit(bounds).cast("array<double>"), lambda bound: col("batch") > bound
    )

    with Scratch(spark) as scratch:
        pending = scratch / "pending"
        inbox = scratch / "inbox"
        batched = df.withColumn("batch", size(exceeded_bounds))
        batched.write.options(**SPLITTABLE_WRITE_OPTIONS).partitionBy("batch").parquet(
            pending.uri
        )
        for batch_id in sorted(pending.numbered("batch")):
            (pending / f"batch={batch_id}").rename(inbox / str(batch_id))
            # Files within a batch are not in arrival order, so the batch must not be split further.
            run_stream(
                job, read_inbox(spark, table, inbox.uri, batch_bytes=None), context
            )
    return context.warehouse
