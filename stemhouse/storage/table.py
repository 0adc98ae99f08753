"""Parquet tables that support range replacement and upserts by rewriting affected partitions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from stemhouse.operators.changes import all_of, delete_where
from stemhouse.operators.joins import anti_join, semi_join
from stemhouse.operators.shape import as_schema, conform_to_schema
from stemhouse.storage.layouts import SINGLE_PARTITION, PartitionLayout
from stemhouse.storage.partitions import STAGING_DIR, Change, Partitions
from stemhouse.storage.scratch import Scratch

# Inclusive (min, max) values per column for the target rows, used for partition pruning.
Bounds = Mapping[str, tuple[int, int]]


class Table:
    """A mutable Parquet table that supports one writer at a time.

    Writes resolve columns by name and create the table if it does not exist. Every method that
    writes a batch returns its row count and is a no-op for an empty batch, because an empty extract
    is more likely to indicate a broken source than deleted data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionLayout = SINGLE_PARTITION,
    ):
        self.spark = spark
        self.schema = as_schema(schema)
        self.layout = layout
        self.partitions = Partitions(spark, path, self.schema, layout)
        self.location = self.partitions.location

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        return self.partitions.read_all()

    def settled(self) -> DataFrame:
        """Resolve any pending change and return all rows, for read-modify-write operations."""
        return self.partitions.read(self.partitions.settle())

    def count(self) -> int:
        return self.read().count()

    def read_from(self, column: str, low: Column) -> DataFrame:
        """Return rows where `column >= low`, pruning partitions if it is the layout column."""
        start_partition = (
            self._partitions_of([low]) if self.layout.columns == (column,) else ()
        )
        return self.partitions.read_all(*start_partition).filter(col(column) >= low)

    def neighbours(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions that the batch maps to."""
        existing = self.partitions.settle()
        return self.partitions.read(
            existing and existing & set(self.partitions.count_rows(batch))
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Atomically create the table with optional initial rows, unless it already exists."""
        if self.location.exists():
            return
        parent = self.location.uri.rpartition("/")[0]
        with Scratch(self.spark, f"{parent}/{STAGING_DIR}") as scratch:
            staging_table = Table(
                self.spark, f"{scratch.uri}/table", self.schema, self.layout
            )
            if df is None or not staging_table.append(df):
                staging_table.partitions.write_columns()
            staging_table.location.rename(self.location)

    def append(self, batch: DataFrame) -> int:
        """Append the batch. Unlike the other writes, retrying an append duplicates rows."""
        self.partitions.settle()
        return self.partitions.write(batch, "append")[0]

    def reload(self, batch: DataFrame) -> int:
        """Overwrite the whole table with a batch, which must not be derived from this table.

        No existing rows need preserving, so the write is not staged. Rerun it if interrupted.
        """
        existing = self.partitions.settle()
        count, written = self.partitions.write(batch, "overwrite")
        if count:
            self.partitions.empty(existing - written)
        return count

    def replace_range(
        self, batch: DataFrame, low: Column, high: Column | None = None
    ) -> int:
        """Replace rows whose layout column is in `[low, high]`; omit `high` for no upper bound.

        Partitions outside the range are never listed, and only boundary partitions are read.
        """
        (column,) = map(col, self.layout.columns)
        in_range = column >= low if high is None else column.between(low, high)
        bounds = (
            self._partitions_of([low])
            if high is None
            else self._partitions_of([low], [high])
        )
        with Change(self.partitions) as change:
            affected = {
                p
                for p in change.stored
                if p >= bounds[0] and (high is None or p <= bounds[1])
            }
            if not affected:
                return self.append(batch)
            if count := change.stage(batch).count:
                change.stage(
                    delete_where(
                        self.partitions.read(affected & set(bounds)), [in_range]
                    )
                )
                change.commit(affected)
            return count

    def replace_where(
        self,
        batch: DataFrame,
        conditions: Sequence[Column],
        bounds: Bounds | None = None,
    ) -> int:
        """Replace the rows that match all conditions with the batch.

        If the matching rows have known `bounds` on the layout columns, other partitions are pruned.
        """
        with Change(self.partitions) as change:
            affected = self._matches(conditions, bounds)
            if not affected:
                return self.append(batch)
            if count := change.stage(batch).count:
                change.stage(delete_where(self.partitions.read(affected), conditions))
                change.commit(affected)
            return count

    def replace_by_key(self, batch: DataFrame, keys: Sequence[str]) -> int:
        """Upsert the batch, replacing all existing rows with a matching key (null-safe).

        If `keys` includes the layout columns, only the batch's partitions are scanned.
        """
        with Change(self.partitions) as change:
            if not change.stored:
                return self.append(batch)
            staged = change.stage(batch)
            if staged.count:
                affected = set(change.touched)
                if not set(self.layout.columns) <= set(keys):
                    superseded = semi_join(self.read(), staged.as_join_side(), keys)
                    affected |= set(self.partitions.count_rows(superseded))
                change.stage(
                    anti_join(
                        self.partitions.read(affected), staged.as_join_side(), keys
                    )
                )
                change.commit(affected)
            return staged.count

    def update_where(
        self,
        conditions: Sequence[Column],
        update_fn: Callable[[DataFrame], DataFrame],
        bounds: Bounds | None = None,
    ) -> int:
        """Apply `update_fn` to the rows that match all conditions and return the number matched."""
        with Change(self.partitions) as change:
            if match_counts := self._matches(conditions, bounds):
                existing = self.partitions.read(match_counts)
                updated = conform_to_schema(
                    update_fn(existing.filter(all_of(conditions))), self.schema
                )
                change.stage(delete_where(existing, conditions).unionByName(updated))
                change.commit(match_counts)
            return sum(match_counts.values())

    def delete_where(
        self, conditions: Sequence[Column], bounds: Bounds | None = None
    ) -> int:
        """Delete the rows that match all conditions and return the number deleted."""
        return self.update_where(conditions, lambda matched: matched.limit(0), bounds)

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Rewrite the partitions that the batch maps to with `merge_fn(existing, batch)`.

        The batch must contain the layout columns but may otherwise have any schema.
        """
        with Scratch(self.spark) as scratch, Change(self.partitions) as change:
            materialized = scratch.hold(
                batch, partitions=collect_set(self.layout.partition_of())
            )
            if materialized.count:
                affected = change.stored & set(materialized.metrics["partitions"])
                merged = merge_fn(self.partitions.read(affected), materialized.rows)
                if affected:
                    change.stage(merged)
                    change.commit(affected)
                else:
                    self.append(merged)
            return materialized.count

    def _matches(
        self, conditions: Sequence[Column], bounds: Bounds | None
    ) -> dict[int, int]:
        """Count the rows that match all conditions, per partition."""
        bound_rows = (
            zip(*(map(lit, bounds[name]) for name in self.layout.columns))
            if bounds
            else ()
        )
        candidates = self.partitions.read_all(*self._partitions_of(*bound_rows))
        return self.partitions.count_rows(candidates.filter(all_of(conditions)))

    def _partitions_of(self, *rows: Sequence[Column]) -> tuple[int, ...]:
        """Return the partition ID for each row of literals. Constant folding avoids a Spark job."""
        partition_ids = (self.layout.partition_of(*literals) for literals in rows)
        return (
            self.spark.sql("VALUES (0)").select(*partition_ids).first() if rows else ()
        )
