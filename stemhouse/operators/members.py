"""Surrogate keys for free-text values. Matching is exact and null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from stemhouse.operators.joins import anti_join, lookup_join
from stemhouse.operators.numbering import highest, add_row_numbers
from stemhouse.storage.scratch import Materialized, Scratch


def assign_new_member_ids(
    rows: DataFrame, members: DataFrame, column: str, scratch: Scratch
) -> Materialized:
    """Return `column` values missing from `members`, with consecutive ids after its maximum id.

    Ids are assigned in code point order with nulls last, so the result is deterministic.
    """
    id_column = f"{column}_id"
    new_values = anti_join(rows.groupBy(column).count(), members, [column]).select(
        column
    )
    order_by = [asc_nulls_last(column)]
    return add_row_numbers(
        new_values, id_column, order_by, scratch, after=highest(members, id_column)
    )


def with_member_id(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Add `<column>_id`. Duplicate members resolve to their lowest id to avoid join fan-out."""
    id_column = f"{column}_id"
    ids = members.groupBy(column).agg(F.min(id_column).alias(id_column))
    return lookup_join(rows, ids, [column])
