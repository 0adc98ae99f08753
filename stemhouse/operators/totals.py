"""Multi-table aggregation, running totals and incremental aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, max_by, when

from stemhouse.functions.measures import total
from stemhouse.operators.shape import union_by_name


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum every non-key column per key, treating missing values as 0.

    This needs one shuffle of partial sums, whereas a full outer join of the aggregated inputs
    would need three. Null keys also match without special handling.
    """
    combined = union_by_name(dfs)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, value: str, stretch: Column
) -> DataFrame:
    """Return the cumulative sum of `value` as `running_total`, per key and non-null `order_by`.

    `stretch` splits each key's rows into buckets and must be a non-decreasing function of
    `order_by`. Each bucket is summed separately, offset by the total of the preceding buckets, so
    a skewed key is never sorted in a single task.
    """
    increments = (
        df.groupBy(*keys, order_by)
        .agg(total(value).alias("_step"))
        .withColumn("_stretch", stretch)
    )
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        increments.groupBy(*keys, "_stretch")
        .agg(F.sum("_step").alias("_step"))
        .withColumn("_step", F.sum("_step").over(preceding_buckets))
    )
    running_window = Window.partitionBy(*keys, "_stretch").orderBy(
        asc_nulls_first(order_by)
    )
    return (
        union_by_name([bucket_offsets, increments])
        .select(
            *keys, order_by, F.sum("_step").over(running_window).alias("running_total")
        )
        .filter(col(order_by).isNotNull())
    )


def add_batch(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Idempotently add a batch's `sums` to the stored aggregates.

    Both inputs have a `batch_id`. In `stored` it is the last batch applied to each group, so groups
    that already include the batch are skipped. `latest` columns come from the highest `batch_id`.
    """
    stored_columns = {f"stored_{name}": col(name) for name in (*sums, "batch_id")}
    is_applied = F.max("stored_batch_id") >= F.max("batch_id")
    return (
        union_by_name([stored.withColumns(stored_columns), batch])
        .groupBy(*keys)
        .agg(
            *(
                when(is_applied, F.sum(f"stored_{n}")).otherwise(F.sum(n)).alias(n)
                for n in sums
            ),
            *(max_by(name, "batch_id").alias(name) for name in latest),
            F.max("batch_id").alias("batch_id"),
        )
    )
