"""Insert-only tables, appended to one atomic load at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from stemhouse.operators.numbering import highest, add_row_numbers
from stemhouse.operators.shape import as_schema, conform_to_schema, empty_dataframe
from stemhouse.storage.locations import Location
from stemhouse.storage.partitions import STAGING_DIR
from stemhouse.storage.scratch import Scratch

LOAD_NO = "load_no"


class InsertOnlyTable:
    """A Parquet table partitioned by `load_no`. Concurrent writers are not supported.

    Each load is staged and renamed into place, so it appears atomically and earlier loads are never
    rewritten. Columns are matched by name, and the table is created on the first write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = as_schema(schema)

    def loads(self) -> set[int]:
        return self.location.numbered(LOAD_NO)

    def next_load_no(self) -> int:
        return max(self.loads(), default=0) + 1

    def read(self) -> DataFrame:
        """Read all rows, including the `load_no` partition column."""
        schema = StructType([*self.schema, StructField(LOAD_NO, IntegerType())])
        if not self.loads():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.location.uri)

    def count(self) -> int:
        return self.read().count()

    def append(self, batch_df: DataFrame, load_no: int | None = None) -> int:
        """Append the batch, unless it is empty, and return its row count.

        Uses `load_no` if it is given and unused, otherwise the next load number.
        """
        if load_no is None or load_no in self.loads():
            load_no = self.next_load_no()
        return self._add(batch_df, load_no, keep_empty=False)

    def append_numbered(
        self, batch_df: DataFrame, id_column: str, order: Sequence[Column | str]
    ) -> int:
        """Append the batch with consecutive IDs in `id_column`, starting after the current max."""
        with Scratch(self.spark) as scratch:
            numbered = add_row_numbers(
                batch_df,
                id_column,
                order,
                scratch,
                after=highest(self.read(), id_column),
            )
            return self.append(numbered.rows)

    def put(self, batch_df: DataFrame, load_no: int) -> None:
        """Write the batch as load `load_no`, even if empty, overwriting any earlier attempt."""
        if load_no in self.loads():
            conform_to_schema(batch_df, self.schema).write.parquet(
                self._folder(load_no).uri, mode="overwrite"
            )
        else:
            self._add(batch_df, load_no, keep_empty=True)

    def _add(self, batch_df: DataFrame, load_no: int, keep_empty: bool) -> int:
        with Scratch(self.spark, f"{self.location.uri}/{STAGING_DIR}") as staging:
            row_count = staging.hold(
                conform_to_schema(batch_df, self.schema), "rows"
            ).count
            if row_count or keep_empty:
                (staging / "rows").rename(self._folder(load_no))
            return row_count

    def _folder(self, load_no: int) -> Location:
        return self.location / f"{LOAD_NO}={load_no}"
