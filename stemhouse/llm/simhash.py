"""Near-duplicate detection with SimHash, using Golay-code keys for candidate generation.

Fingerprints are deduplicated and bucketed by fuzzy key. Candidate pairs in each bucket are verified
by Hamming distance, and each task emits only the edges needed to connect its local components.
A large cluster of near duplicates can produce an oversized bucket. Its members are then rebucketed
using their bit-flip neighbours as keys, which finds the same matches with a bounded bucket size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, struct

from stemhouse.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    label_local_components,
    run_starts,
    iter_text_chunks,
)
from stemhouse.llm.columns import document_key
from stemhouse.llm.golay import bit_flip_masks, fuzzy_keys
from stemhouse.llm.groups import assign_component_ids
from stemhouse.operators.shape import unique_column_name
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Scratch

register_module_by_value(__name__)

HASH_SEED = 42
VOTES_PER_BATCH = np.iinfo(np.uint16).max
FINGERPRINTS_PER_BATCH = 2048

# Maps fingerprints to pairs of parallel arrays: (bucket keys, corresponding fingerprints).
BucketKeyFunction = Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased first. A text shorter than `shingle_words` is a single shingle.
    Null texts and texts with no words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [_fingerprint(t, shingle_words) for t in as_bytes(texts)], pa.int64()
            )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    scratch: Scratch,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents match if their fingerprints differ in at most `max_distance` bits, and `component_id`
    is the smallest non-null `doc_id` in the connected component. Null texts, empty texts and
    duplicate rows are matched like any others. Other columns are ignored.
    """
    clustered = _cluster_documents(documents, scratch, shingle_words, max_distance)
    return clustered.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    scratch: Scratch,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Null ids sort last, ties are broken by text hash, and identical rows are deduplicated.
    """
    key_col = unique_column_name(documents, "key")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = (
        _cluster_documents(documents, scratch, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min(sort_key)["key"].alias(key_col))
    )
    # Matching key types and an inner join let the join reuse the deduplication shuffle.
    keyed = documents.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(canonical_keys.select(key_col), key_col)
        .drop(key_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, scratch: Scratch, max_distance: int = 2, crowd: int = 256
) -> DataFrame:
    """Return edges (a, b) spanning each near-duplicate group of the distinct fingerprints in `node`.

    `crowd` is the maximum Golay bucket size for pairwise comparison. It does not affect the groups.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("fingerprints can be linked over 0 to 4 bits")
    matches = _match_within_buckets(
        fingerprints,
        partial(fuzzy_keys, max_distance=max_distance),
        max_distance,
        crowd,
    )
    materialized = scratch.hold(matches, crowded=count_if(col("b").isNull()))
    edges = materialized.rows.filter(col("b").isNotNull())
    if not materialized.metrics["crowded"]:
        return edges

    overflow_nodes = (
        materialized.rows.filter(col("b").isNull())
        .select(col("a").alias("node"))
        .distinct()
    )
    masks = bit_flip_masks(64, math.ceil(max_distance / 2))
    return edges.union(
        _match_within_buckets(
            overflow_nodes,
            lambda nodes: ((nodes ^ mask, nodes) for mask in masks),
            max_distance,
            len(masks),
        )
    )


def _cluster_documents(
    documents: DataFrame, scratch: Scratch, shingle_words: int, max_distance: int
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    fingerprints = scratch.hold(
        documents.select(
            document_key().alias("key"), simhash("text", shingle_words).alias("node")
        )
    ).rows
    with Scratch(documents.sparkSession) as temp_scratch:
        nodes = temp_scratch.hold(
            fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
        ).rows
        edges = link_fingerprints(nodes, temp_scratch, max_distance)
        components = scratch.hold(assign_component_ids(nodes, edges, temp_scratch))
    return fingerprints.join(components.as_join_side(), "node")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _match_within_buckets(
    fingerprints: DataFrame, make_keys: BucketKeyFunction, max_distance: int, crowd: int
) -> DataFrame:
    """Return verified edges (a, b) within each bucket, and (a, null) for oversized bucket members."""

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy().view(np.uint64)
            for start in range(0, len(nodes), FINGERPRINTS_PER_BATCH):
                for keys, members in make_keys(
                    nodes[start : start + FINGERPRINTS_PER_BATCH]
                ):
                    yield pa.record_batch(
                        {"key": keys.view("i8"), "node": members.view("i8")}
                    )

    # Repartition first: fingerprint files are tiny relative to the rows they expand into.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.select("node")
        .repartition(n_partitions, "node")
        .mapInArrow(add_bucket_keys, "key long, node long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_verify, max_distance=max_distance, crowd=crowd), "a long, b long"
        )
    )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        # Overlap batches by `crowd` rows so each bucket is seen in full or detected as oversized.
        keys = np.r_[keys[-crowd:], batch["key"].to_numpy()]
        fingerprints = np.r_[fingerprints[-crowd:], batch["node"].to_numpy()]
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        is_oversized = np.repeat(sizes > crowd, sizes)
        bucket_end = np.repeat(starts + sizes, sizes)

        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        rows = np.flatnonzero(~is_oversized)
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, min(sizes.max(), crowd)):
            rows = rows[rows + offset < bucket_end[rows]]
            distance = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matched_rows = rows[distance <= max_distance]
            pairs.append(node_indices[np.stack([matched_rows, matched_rows + offset])])
        roots = nodes[label_local_components(len(nodes), *np.hstack(pairs))]
        yield pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
        if is_oversized.any():
            members = np.unique(fingerprints[is_oversized])
            yield pa.record_batch(
                {"a": members, "b": pa.nulls(len(members), pa.int64())}
            )
