"""Scratch space on storage shared by all executors."""

import tempfile
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stemhouse.storage.locations import Location

# Cap the row group size: repetitive data compresses so well that a default row group, and
# therefore a single task, could contain millions of rows.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": 250_000}
MAX_BROADCAST_ROWS = 250_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stemhouse-"))
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class Materialized:
    """A DataFrame materialized to storage, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def as_join_side(self) -> DataFrame:
        """Return the rows, hinting a sort-merge join if there are too many to broadcast.

        Small file sizes could otherwise lead Spark to broadcast them.
        """
        return (
            self.rows if self.count <= MAX_BROADCAST_ROWS else self.rows.hint("merge")
        )


class Scratch(Location):
    """A uniquely named temporary directory, the only kind of path this library deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"
        )

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Scratch":
        """Create scratch space that lasts until Spark shuts down, to back a returned DataFrame."""
        scratch = cls(spark)
        scratch.make_folder()
        scratch._files.deleteOnExit(scratch._path)
        return scratch

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def hold(
        self, rows: DataFrame, name: str | None = None, /, **metrics: Column
    ) -> Materialized:
        """Materialize `rows` and truncate their lineage, so that they survive executor loss.

        `metrics` are aggregate expressions to observe during the same pass.
        """
        path = f"{self.uri}/{name or uuid4().hex}"
        observation = Observation()
        metric_exprs = (metric.alias(key) for key, metric in metrics.items())
        observed_df = rows.observe(
            observation, F.count("*").alias("count"), *metric_exprs
        )
        observed_df.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path)
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        metric_values = observation.get
        return Materialized(materialized_df, metric_values.pop("count"), metric_values)
