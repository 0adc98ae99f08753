"""Crash-safe partition overwrites for Parquet tables.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a crash in
between would lose rows that should be retained. New data is therefore fully staged and marked ready
first. If publishing is interrupted, the next change starts by publishing it again.
"""

import json
from collections.abc import Collection, Sequence
from math import inf
from secrets import randbits
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import StructType

from stemhouse.operators.shape import conform_to_schema, empty_dataframe
from stemhouse.session import run_concurrently
from stemhouse.storage.layouts import NULL_PARTITION, PartitionLayout
from stemhouse.storage.locations import Location
from stemhouse.storage.scratch import Materialized, Scratch

# Spark's readers skip directories whose name starts with an underscore.
STAGING_DIR = "_staging"
READY, DONE = "ready.json", "done.json"


def write_partitions(
    df: DataFrame, uri: str, mode: str, *partition_columns: str
) -> None:
    """Append to or overwrite only the partitions present in `df`."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    # With the default attempt ID, this job would also commit the task output of a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", randbits(31))
    writer.parquet(uri, mode=mode, partitionBy=list(partition_columns))


class Partitions:
    """A table's `<layout>=<value>` partition directories, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.layout = layout

    def stored(self) -> set[int]:
        """Return the existing partition values. Raises if any data does not match the layout."""
        visible_names = [
            name for name in self.location.names() if not name.startswith(("_", "."))
        ]
        prefix = f"{self.layout.name}="
        if unexpected := [
            name for name in visible_names if not name.startswith(prefix)
        ]:
            raise ValueError(
                f"{self.location.uri} holds {unexpected[0]}, not only {prefix}* folders"
            )
        return {int(name.removeprefix(prefix)) for name in visible_names}

    def settle(self) -> set[int]:
        """Roll forward any interrupted change and return the existing partition values."""
        if change_dir := self._interrupted_change():
            self.publish(change_dir)
        return self.stored()

    def read_all(
        self, lower_bound: float = -inf, upper_bound: float = inf
    ) -> DataFrame:
        """Read all rows, or at least the null partition and those within the inclusive bounds.

        Reads never modify the table: an interrupted change is only overlaid on the result.
        """
        selected = {
            n
            for n in self.stored()
            if lower_bound <= n <= upper_bound or n == NULL_PARTITION
        }
        if change_dir := self._interrupted_change():
            staged_df, replaced_partitions = self._open(change_dir)
            return self.read(selected - replaced_partitions).unionByName(staged_df)
        return self.read(selected)

    def read(self, partition_values: Collection[int]) -> DataFrame:
        """Read the given existing partitions without listing the files of the others."""
        return self._parquet(
            [self._folder(value) for value in sorted(partition_values)]
        )

    def count_rows(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of `df` for each partition value."""
        return dict(
            df.groupBy(self.layout.partition_of().alias("number")).count().collect()
        )

    def write(self, df: DataFrame, mode: str) -> tuple[int, set[int]]:
        """Write `df` and return the row count and the partition values written.

        Rows are rebalanced first to avoid small files and to split skewed partitions across tasks.
        """
        partition_column = self.layout.name
        observation = Observation()
        df = conform_to_schema(df, self.schema).withColumn(
            partition_column, self.layout.partition_of()
        )
        df = df.hint("rebalance", partition_column)
        df = df.observe(
            observation,
            count("*").alias("count"),
            collect_set(partition_column).alias("numbers"),
        )
        write_partitions(df, self.location.uri, mode, partition_column)
        metrics = observation.get
        return metrics["count"], set(metrics["numbers"])

    def write_columns(self) -> None:
        """Write a schema-only file so that readers can infer the schema of a new, empty table."""
        empty_dataframe(self.spark, self.schema).write.parquet(
            self._folder(NULL_PARTITION)
        )

    def empty(self, partition_values: Collection[int]) -> None:
        """Truncate the given partitions. Dynamic overwrite cannot, as it skips empty partitions."""

        def truncate_partition(partition_value: int) -> None:
            # Unlike an unpartitioned write, a partitioned one creates no data file for empty input.
            writer = (
                empty_dataframe(self.spark, "a int, b int")
                .write.partitionBy("a")
                .mode("overwrite")
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                self._folder(partition_value)
            )

        non_empty = (
            n
            for n in partition_values
            if self.location.holds(f"{self.layout.name}={n}/[^_.]*")
        )
        run_concurrently(self.spark, truncate_partition, non_empty)

    def publish(self, change_dir: Location) -> None:
        """Copy a change that is marked ready into the table. The write is idempotent."""
        staged_df, replaced_partitions = self._open(change_dir)
        _, written_partitions = self.write(staged_df, "overwrite")
        self.empty(replaced_partitions - written_partitions)
        (change_dir / READY).rename(change_dir / DONE)

    def _folder(self, partition_value: int) -> str:
        return f"{self.location.uri}/{self.layout.name}={partition_value}"

    def _parquet(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _open(self, change_dir: Location) -> tuple[DataFrame, set[int]]:
        """Return the staged rows of a change marked ready, and the partitions they replace."""
        paths = [
            f"{change_dir.uri}/{name}"
            for name in change_dir.names()
            if name.startswith("rows-")
        ]
        return self._parquet(paths), set(json.loads((change_dir / READY).read_text()))

    def _interrupted_change(self) -> Location | None:
        staging = self.location / STAGING_DIR
        change_dirs = (staging / name for name in staging.names())
        return next(
            (change_dir for change_dir in change_dirs if (change_dir / READY).exists()),
            None,
        )


class Change:
    """A context manager that stages new partition data. Nothing is applied until `commit`."""

    def __init__(self, partitions: Partitions):
        self.partitions = partitions
        self.stored = partitions.settle()
        # Existing partitions affected by the rows staged so far.
        self.touched: set[int] = set()
        self._folder = Scratch(
            partitions.spark, f"{partitions.location.uri}/{STAGING_DIR}"
        )

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, *_) -> None:
        if not (self._folder / READY).exists():
            self._folder.discard()

    def stage(self, df: DataFrame) -> Materialized:
        """Materialize `df` in the staging directory. It may read from the target table itself."""
        partition_values = collect_set(self.partitions.layout.partition_of())
        df = conform_to_schema(df, self.partitions.schema)
        staged = self._folder.hold(
            df, f"rows-{uuid4().hex}", partitions=partition_values
        )
        self.touched |= self.stored & set(staged.metrics["partitions"])
        return staged

    def commit(self, replaced_partitions: Collection[int]) -> None:
        """Publish the staged rows, overwriting `replaced_partitions` and appending to others."""
        if appended_partitions := self.touched - set(replaced_partitions):
            self.stage(self.partitions.read(appended_partitions))
        (self._folder / READY).write_text(
            json.dumps(sorted({*replaced_partitions, *appended_partitions}))
        )
        self.partitions.publish(self._folder)
