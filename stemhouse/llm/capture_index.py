"""Build a globally sorted index over many archives with an external merge sort.

The task that reads an archive sorts its captures and writes them as a run. Spark then splits the
key space into range partitions of bounded size, and each task merges its slices of all runs with a
loser tree. Sort keys are unique, so even a single URL's history can span many partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    unix_micros,
)

from stemhouse.llm.batches import as_bytes, run_starts
from stemhouse.llm.url_parts import url_key
from stemhouse.operators.numbering import POSITION_BITS, add_row_numbers_presorted
from stemhouse.operators.shape import unique_column_name
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Scratch

register_module_by_value(__name__)

INDEX_COLUMNS = ("url_key", "index_no", "capture_no", "n_captures")


def build_capture_index(
    records: DataFrame, scratch: Scratch, captures_per_merge: int = 250_000
) -> DataFrame:
    """Assign global and per-URL row numbers to the records from `read_archives`.

    Adds or overwrites `url_key`, `index_no` (1-based, ordered by key, time, page, archive and
    offset), `capture_no` (1-based within the key) and `n_captures` (row count for the key).
    """
    records = records.drop(*INDEX_COLUMNS).withColumn("url_key", url_key("url"))
    key_col = unique_column_name(records, "sort_key")
    position_col = unique_column_name(records, "place_in_run")
    parts = (
        _to_sortable_string(unix_micros("captured")),
        _to_sortable_string(col("page_id")),
        "archive",
    )
    runs = scratch.hold(
        records.withColumn(
            key_col,
            concat_ws(" ", "url_key", *parts, _to_sortable_string(col("offset"))),
        )
        .sortWithinPartitions(key_col)
        .withColumn(position_col, monotonically_increasing_id())
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list).sort_by(position_col)
            keyed = list(zip(as_bytes(table[key_col]), range(len(table))))
            bounds = [
                *run_starts(table[position_col].to_numpy() >> POSITION_BITS),
                len(table),
            ]
            merged = merge_runs([keyed[start:end] for start, end in pairwise(bounds)])
            order = np.fromiter((row_idx for _, row_idx in merged), np.int64)
            yield from table.drop([key_col, position_col]).take(order).to_batches()

    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(runs.count / captures_per_merge), parallelism)
    partitioned_df = runs.rows.repartitionByRange(num_partitions, key_col)
    merged_df = partitioned_df.mapInArrow(
        merge_partition, partitioned_df.drop(key_col, position_col).schema
    )
    index_df = add_row_numbers_presorted(merged_df, "index_no", scratch).rows

    url_stats = index_df.groupBy("url_key").agg(
        F.min("index_no").alias("capture_no"), count("*").alias("n_captures")
    )
    return index_df.join(scratch.hold(url_stats).as_join_side(), "url_key").withColumn(
        "capture_no", col("index_no") - col("capture_no") + 1
    )


def merge_runs[Entry](runs: Sequence[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost the comparison at that node. After an entry is
    yielded, only the comparisons on the path from its run to the root are repeated.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * len(runs)
    winners = [*losers, *range(len(runs))]
    for node in reversed(range(1, len(runs))):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + len(runs)
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed integer as an order-preserving string. Null becomes empty and sorts first."""
    unsigned = number.cast("long").bitwiseXOR(-(2**63))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit(""))
