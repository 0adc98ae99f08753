"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan (Krell et al., "Efficient sequence packing without cross-contamination", 2021) needs only
the number of pieces of each length, so its size is bounded by the sequence length rather than the
corpus size. Pieces are then ranked by length and joined to the plan on that rank.
"""

import math
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from stemhouse.llm.batches import (
    chunk_slices,
    strings_to_buffers,
    limit_arrow_batch_size,
    expand_counts,
)
from stemhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachedSegmentEncoder,
    pack_ids,
    make_segment_encoder,
    broadcast_tokenizer,
)
from stemhouse.operators.numbering import add_row_numbers
from stemhouse.operators.shape import unique_column_name
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Scratch

register_module_by_value(__name__)


class Placement(NamedTuple):
    """Maps `count` consecutively ranked pieces to consecutive sequences, one each, at `offset`."""

    first_rank: int
    count: int
    first_sequence: int
    offset: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split after every `sequence_length` tokens.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids`. Null or
    empty text produces one piece containing only `eos_id`. Duplicate rows are processed
    independently, and other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    # Each worker reuses its own copy of a broadcast across tasks, which keeps the cache warm.
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_cache.value:
            worker_cache.value["memo"] = CachedSegmentEncoder(
                make_segment_encoder(tokenizer_broadcast.value)
            )
        encoder = worker_cache.value["memo"]
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            data, offsets = strings_to_buffers(
                encoder.encode(chunk["text"].fill_null(""))
            )
            ids = np.insert(
                data.view(TOKEN_ID_DTYPE),
                offsets[1:] // TOKEN_ID_DTYPE.itemsize,
                eos_id,
            )
            doc_tokens = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
            row, piece_idx = expand_counts(-(-doc_tokens // sequence_length))
            start = piece_idx * sequence_length
            length = np.minimum(doc_tokens[row] - start, sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row],
                    "ids": pack_ids(ids, np.r_[0, np.cumsum(length)]),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, scratch: Scratch, sequence_length: int = 2048
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, both starting at 0 with no gaps.

    The plan depends only on `length`. Pieces of equal length are ordered by `doc_id` and `start`,
    and any remaining ties are broken arbitrarily.
    """
    id_col = unique_column_name(pieces, "piece_no")
    materialized = scratch.hold(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    ).rows
    histogram = dict(materialized.groupBy("length").count().collect())
    if not set(histogram) <= set(range(1, sequence_length + 1)):
        raise ValueError(f"pieces must have from 1 to {sequence_length} tokens")

    # Rank only the key columns so that token ids are shuffled just once, in the final join.
    order = [desc("length"), "doc_id", "start"]
    piece_keys = materialized.select("length", "doc_id", "start", id_col)
    ranked = add_row_numbers(piece_keys, "rank", order, scratch, after=-1).rows
    placed = _apply_placements(ranked, plan_packs(histogram, sequence_length))
    return materialized.join(
        placed.select(id_col, "sequence_id", "offset"), id_col
    ).drop(id_col)


def assemble_sequences(
    packed: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and the start `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                concatenated, sequence_length * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packs(histogram: Mapping[int, int], sequence_length: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs if they fit, or else to new packs.

    Packs with the same piece lengths share a *pattern*: (tokens used, first sequence, pack count).
    Each length splits one pattern or opens at most two, so there are at most twice as many patterns
    as distinct lengths.
    """
    patterns: list[tuple[int, int, int]] = []
    plan: list[Placement] = []
    rank = n_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= sequence_length:
                used_tokens, first_sequence, n_packs = heappop(patterns)
            else:
                # Open only as many packs as this length can fill. Otherwise a frequent length
                # would leave many packs nearly empty.
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = max(remaining // (sequence_length // length), 1)
                n_sequences += n_packs
            count = min(n_packs, remaining)
            plan.append(Placement(rank, count, first_sequence, used_tokens))
            rank, remaining = rank + count, remaining - count
            heappush(patterns, (used_tokens + length, first_sequence, count))
            if count < n_packs:
                heappush(
                    patterns, (used_tokens, first_sequence + count, n_packs - count)
                )
    return plan


def _apply_placements(ranked: DataFrame, plan: list[Placement]) -> DataFrame:
    """Add the `sequence_id` and `offset` that the plan assigns to each `rank`."""
    # Bucket ranks to turn the range join into an equi-join, with at most two rows per placement.
    block_size = (
        math.ceil(sum(placement.count for placement in plan) / len(plan)) if plan else 1
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    blocks = expr(
        f"sequence(first_rank div {block_size}, (first_rank + count - 1) div {block_size})"
    )
    placements = ranked.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    relative_rank = col("rank") - col("first_rank")
    return (
        ranked.withColumn("block", expr(f"rank div {block_size}"))
        .join(broadcast(placements.withColumn("block", explode(blocks))), "block")
        .filter((relative_rank >= 0) & (relative_rank < col("count")))
        .withColumn("sequence_id", col("first_sequence") + relative_rank)
    )
