"""Size-limited text batching and array helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already configures a size.

    A batch is stored twice off-heap and again in Python, and can reach 64 MB by default.
    The config must remain set, because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit, but should fit one chunk.
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES * 15 // 16)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into slices of about `CHUNK_BYTES` to limit memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield size-limited chunks from all batches, replacing nulls with empty strings."""
    for texts in batches:
        for chunk in chunk_slices(texts):
            yield texts[chunk].fill_null("")


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data; the inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts to group ids and within-group positions: [2, 0, 1] -> [0, 0, 2], [0, 1, 0]."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing step to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node id in their connected component.

    A task that finds many edges emits these labels instead: at most one edge per node.
    """
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels
