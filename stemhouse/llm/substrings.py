"""Substring deduplication: remove passages that occur more than once in a corpus.

Recompression assigns each word window an anchor symbol, shared by identical windows. Consecutive
windows with the same anchor form an *anchor span*. Spans are shuffled instead of all windows:

1. A span whose anchor occurs once in the corpus contains no duplicate windows.
2. If all spans sharing an anchor have the same words, all their windows are duplicates.
3. The remaining spans are *unverified*. Their windows are counted individually, and unique ones
   are excluded from removal as false positives.

Symbols and windows are only counted, never paired, so a passage may occur in any number of documents.
Words are compared by 64-bit hashes, and only within the same 64-bit anchor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    size,
    struct,
    when,
)

from stemhouse.llm.batches import (
    as_bytes,
    chunk_slices,
    limit_arrow_batch_size,
    run_starts,
    expand_counts,
)
from stemhouse.llm.columns import document_key, with_struct_fields
from stemhouse.llm.recompression import window_anchors
from stemhouse.operators.shape import unique_column_name
from stemhouse.session import overridden, register_module_by_value
from stemhouse.storage.scratch import Materialized, Scratch

register_module_by_value(__name__)

WINDOWS_PER_BATCH = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
# Shuffle files are not reused between steps, so Spark can delete them immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"


def remove_repeated_passages(
    documents: DataFrame, scratch: Scratch, window: int = 35
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the input.

    All occurrences are removed from `text` along with their trailing whitespace, including the
    first occurrence and repeats within a document. Adds or replaces `n_words` (the count before
    removal), `n_removed` and `removed` (the removed word ranges).

    All rows are returned. Null, empty and short texts are unchanged, and long texts are processed
    in batches. Duplicate rows count as repeats, and `doc_id` may be null or non-unique.
    """
    if not 1 <= window <= 10_000:
        raise ValueError("a window must have between 1 and 10,000 words")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(document_key().alias("key"), "text")
    with overridden(spark, SHUFFLE_CLEANUP_CONF), Scratch(spark) as temp_scratch:
        candidates = _find_candidate_spans(texts, window, temp_scratch)
        false_positives = _find_false_positive_windows(
            texts, candidates, window, temp_scratch
        )
        matches_expr = "struct(stretches.first AS first, stretches.count AS count, cleared) AS findings"
        duplicates = scratch.hold(
            candidates.rows.join(
                false_positives.as_join_side(), "key", "left"
            ).selectExpr("key", matches_expr)
        )

    key_col = unique_column_name(documents, "key")
    matches_col = unique_column_name(documents, "findings")
    joined = documents.withColumn(key_col, document_key()).join(
        duplicates.as_join_side().toDF(key_col, matches_col), key_col, "left"
    )

    @arrow_udf(REMOVAL_RESULT_SCHEMA)
    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, matches in batches:
            for rows in chunk_slices(texts):
                yield _remove_passages_from_texts(texts[rows], matches[rows], window)

    return with_struct_fields(joined, remove_passages("text", matches_col)).drop(
        key_col, matches_col
    )


def _find_candidate_spans(
    texts: DataFrame, window: int, scratch: Scratch
) -> Materialized:
    """Find each document's spans with a repeated anchor. `anchor` is set only on unverified spans."""
    schema = (
        f"{_key_column_ddl(texts)}, first int, count int, anchor long, content long"
    )
    with Scratch(texts.sparkSession) as temp_scratch:
        spans = temp_scratch.hold(
            texts.mapInArrow(partial(_iter_anchor_spans, window=window), schema)
        )
        repeated_anchors = temp_scratch.hold(
            spans.rows.groupBy("anchor")
            .agg(
                F.count("*").alias("uses"),
                (F.min("content") < F.max("content")).alias("mixed"),
            )
            .filter(col("uses") > 1)
            .drop("uses")
        )
        unverified_anchor = when(col("mixed"), col("anchor")).alias("anchor")
        return scratch.hold(
            spans.rows.join(repeated_anchors.as_join_side(), "anchor")
            .groupBy("key")
            .agg(
                collect_set(struct("first", "count", unverified_anchor)).alias(
                    "stretches"
                )
            )
        )


def _find_false_positive_windows(
    texts: DataFrame, candidates: Materialized, window: int, scratch: Scratch
) -> Materialized:
    """Find the windows in each document's unverified spans that occur only once in the corpus."""
    unverified = (
        candidates.as_join_side()
        .withColumn(
            "stretches", F.filter("stretches", lambda span: span["anchor"].isNotNull())
        )
        .filter(size("stretches") > 0)
    )
    schema = f"{_key_column_ddl(texts)}, start int, anchor long, content long"
    return scratch.hold(
        texts.join(unverified, "key")
        .mapInArrow(partial(_iter_unverified_windows, window=window), schema)
        .groupBy("anchor", "content")
        .agg(
            F.count("*").alias("uses"),
            F.min("key.doc_id").alias("doc_id"),
            F.min("key.digest").alias("digest"),
            F.min("start").alias("start"),
        )
        .filter(col("uses") == 1)
        .groupBy(struct("doc_id", "digest").alias("key"))
        .agg(collect_list("start").alias("cleared"))
    )


def _key_column_ddl(texts: DataFrame) -> str:
    return f"key {texts.schema['key'].dataType.simpleString()}"


class _HashedWords:
    """Concatenated word hashes for a batch of texts, with prefix sums for hashing word ranges."""

    def __init__(self, texts: pa.Array):
        word_lists = [text.split() for text in as_bytes(texts.fill_null(""))]
        self.offsets = np.cumsum([0, *map(len, word_lists)])
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_lists))
        self.names = np.fromiter(hashes, np.uint64, self.offsets[-1])
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(self.names), base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        )
        self._sums = np.pad(np.cumsum(self.names * powers), (1, 0))

    def content(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each word range [start, end)."""
        return (
            (self._sums[end] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _HashedWords]]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows], _HashedWords(batch["text"][rows])


def _iter_anchor_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # An anchor depends only on its own window, so batch boundaries can fall anywhere.
    for chunk, words in _iter_word_chunks(batches):
        for batch_start in range(0, len(words.names) - window + 1, WINDOWS_PER_BATCH):
            word_hashes = words.names[
                batch_start : batch_start + WINDOWS_PER_BATCH + window - 1
            ]
            symbols, anchor_indices = window_anchors(word_hashes, window)
            start = batch_start + np.arange(len(anchor_indices))
            row = np.searchsorted(words.offsets, start, side="right") - 1
            within_text = start + window <= words.offsets[row + 1]

            span_starts = run_starts(anchor_indices, row, within_text)
            count = np.diff(span_starts, append=len(anchor_indices))[
                within_text[span_starts]
            ]
            span_starts = span_starts[within_text[span_starts]]
            start = start[span_starts]
            row = row[span_starts]
            anchors = symbols.pick(anchor_indices[span_starts])
            # Mix in a hash of the support so that common phrases cause fewer false anchor matches.
            support_hash = words.content(
                batch_start + anchors.low, batch_start + anchors.high
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row),
                    "first": (start - words.offsets[row]).astype(np.int32),
                    "count": count.astype(np.int32),
                    "anchor": anchors.name.view(np.int64) ^ support_hash,
                    "content": words.content(start, start + count + window - 1),
                }
            )


def _iter_unverified_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk, words in _iter_word_chunks(batches):
        first, count, anchor = (
            field.to_numpy() for field in chunk["stretches"].flatten().flatten()
        )
        span_indices, offsets = expand_counts(count)
        row = expand_counts(chunk["stretches"].value_lengths().to_numpy())[0][
            span_indices
        ]
        start = first[span_indices] + offsets
        start_in_chunk = words.offsets[row] + start
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row),
                "start": start.astype(np.int32),
                "anchor": anchor[span_indices],
                "content": words.content(start_in_chunk, start_in_chunk + window),
            }
        )


def _remove_passages_from_texts(
    texts: pa.Array, matches: pa.Array, window: int
) -> pa.StructArray:
    cleaned_texts = []
    n_words = []
    n_removed = []
    removed_spans = []
    for text, doc_matches in zip(as_bytes(texts), matches.to_pylist()):
        spans = _covered_spans(window, **doc_matches) if doc_matches else []
        cleaned_texts.append(_remove_spans(text, spans) if spans else text)
        n_words.append(len(text.split()) if text else 0)
        n_removed.append(sum(end - start for start, end in spans))
        removed_spans.append(spans)
    columns = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "removed": pa.array(removed_spans, pa.list_(SPAN_TYPE)),
    }
    return pa.record_batch(columns).to_struct_array()


def _covered_spans(
    window: int, first: list[int], count: list[int], cleared: list[int] | None
) -> list[tuple[int, int]]:
    """Merge candidate windows into maximal word ranges, skipping the false positives in `cleared`."""
    span_indices, offsets = expand_counts(np.array(count))
    starts = np.sort(np.array(first)[span_indices] + offsets)
    if cleared:
        starts = starts[~np.isin(starts, cleared)]
    gap_indices = np.flatnonzero(np.diff(starts) > window)
    ends = np.r_[starts[gap_indices], starts[-1:]] + window
    return list(zip(np.r_[starts[:1], starts[gap_indices + 1]].tolist(), ends.tolist()))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
