"""Dimension tables that are extended automatically when new values appear in the fact data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stemhouse.operators.members import assign_new_member_ids
from stemhouse.storage.insert_only import InsertOnlyTable
from stemhouse.storage.scratch import Scratch


class Dimension:
    """An insert-only table of `(<column>_id, <column>)`. Surrogate keys are never reassigned."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.column = column
        self.table = InsertOnlyTable(
            spark, path, f"{column}_id bigint, {column} string"
        )

    def seed(self, members_df: DataFrame) -> None:
        """Write existing members unchanged as load 0 if the dimension has no loads yet."""
        if not self.table.loads():
            self.table.append(members_df, load_no=0)

    def grow(self, df: DataFrame, load_no: int | None = None) -> int:
        """Insert the values of `df` that are not yet members, and return the number inserted."""
        with Scratch(self.table.spark) as scratch:
            new_members = assign_new_member_ids(
                df, self.table.read(), self.column, scratch
            )
            return (
                self.table.append(new_members.rows, load_no) if new_members.count else 0
            )

    def entries(self) -> DataFrame:
        """Return the members in the code list schema, with the batch that inserted each one."""
        return self.table.read().select(
            lit(self.column).alias("list_name"),
            col(f"{self.column}_id").alias("entry_id"),
            col(self.column).alias("entry_text"),
            col("load_no").alias("batch_no"),
        )
