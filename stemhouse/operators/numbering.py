"""Assign consecutive, ordered ids without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from stemhouse.operators.shape import unique_column_name
from stemhouse.storage.scratch import Materialized, Scratch

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
POSITION_BITS = 33


def highest(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery, defaulting to 0."""
    return df.agg(coalesce(F.max(column), lit(0))).scalar()


def add_row_numbers(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    after: Column | int = 0,
) -> Materialized:
    """Add consecutive row numbers as `id_column`, starting at `after + 1` in `order_by` order.

    The sort key is salted with the input partition id to spread skewed values across range
    partitions.
    """
    salt = unique_column_name(df, "tie")
    sorted_df = (
        df.withColumn(salt, spark_partition_id()).orderBy(*order_by, salt).drop(salt)
    )
    return add_row_numbers_presorted(sorted_df, id_column, scratch, after)


def add_row_numbers_presorted(
    df: DataFrame, id_column: str, scratch: Scratch, after: Column | int = 0
) -> Materialized:
    """Add consecutive row numbers as `id_column` to sorted input, starting at `after + 1`.

    The rows are materialized once so that task retries cannot renumber them. Each id is the row's
    position in its partition, offset by the row count of all preceding partitions.
    """
    indexed = df.withColumn(id_column, monotonically_increasing_id())
    partition_id = shiftright(id_column, POSITION_BITS).cast("int")
    position = col(id_column).bitwiseAND((1 << POSITION_BITS) - 1)
    checkpoint = scratch.hold(indexed, last_range=F.max(partition_id))

    offsets = [0]
    if max_partition_id := checkpoint.metrics["last_range"]:
        partition_sizes = dict(checkpoint.rows.groupBy(partition_id).count().collect())
        offsets += accumulate(
            partition_sizes.get(i, 0) for i in range(max_partition_id)
        )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return Materialized(
        checkpoint.rows.withColumn(id_column, offset + position + after + 1),
        checkpoint.count,
    )
