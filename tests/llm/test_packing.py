from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from stemhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packs,
)
from stemhouse.llm.queries import TRAINING_TOKENIZER, packed_pieces
from stemhouse.llm.tables import read_table
from stemhouse.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def reference_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count per sequence, asserting that sequence IDs and offsets are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@pytest.mark.parametrize("seed", range(5))
def test_histogram_plan_matches_worst_fit_decreasing(seed):
    rng = Random(seed)
    lengths = sorted((rng.randint(1, 32) for _ in range(600)), reverse=True)
    expected_sizes = []
    for length in lengths:
        if expected_sizes and min(expected_sizes) + length <= 32:
            expected_sizes[expected_sizes.index(min(expected_sizes))] += length
        else:
            expected_sizes.append(length)
    planned_sizes = Counter()
    for placement in plan_packs(Counter(lengths), 32):
        for i in range(placement.count):
            assert planned_sizes[placement.first_sequence + i] == placement.offset
            planned_sizes[placement.first_sequence + i] += lengths[
                placement.first_rank + i
            ]
    assert sorted(planned_sizes.values()) == sorted(expected_sizes)


def test_plan_size_is_independent_of_corpus_size():
    small_corpus_plan, large_corpus_plan = (
        plan_packs({5: count, 3: count, 1: 7}, 8) for count in (10, 10**12)
    )
    assert len(small_corpus_plan) == len(large_corpus_plan) == 9


def test_equal_length_pieces_fill_sequences():
    plan = plan_packs({2: 4000}, 8)
    assert max(placement.first_sequence + placement.count for placement in plan) == 1000


def test_edge_case_rows_are_packed_and_assembled_without_loss(spark, scratch):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        *(random_text(rng, size) for size in range(60)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "one"), (None, "nameless")]
    pieces = tokenize_and_split(
        make_documents(spark, rows, "start"), tokenizer_file(TRAINING_TOKENIZER), 64
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "rank", "piece_no", "tie", "offset"),
        scratch,
        64,
    )
    assert_same_rows(packed.select(pieces.columns), reference_pieces(rows, 64))
    assert max(sequence_lengths(packed.collect())) == 64
    assert_same_rows(
        packed.select("rank", "piece_no", "tie").distinct(), [("own",) * 3]
    )

    expected = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        expected[piece.sequence_id] += piece.ids
    padding = np.full(64, 7, TOKEN_ID_DTYPE).tobytes()
    assert_same_rows(
        assemble_sequences(packed, 64, pad_id=7).drop("offsets"),
        [
            (sequence_id, (ids + padding)[: len(padding)])
            for sequence_id, ids in expected.items()
        ],
    )


def test_rejects_piece_longer_than_sequence(spark, scratch):
    pieces = spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long")
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(pieces, scratch, 8)


def test_packed_pieces_cover_all_tokens_with_little_padding(spark):
    data_dir = data_folder("sf0.01")
    rows = read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    packed = packed_pieces(spark, data_dir)
    assert_same_rows(
        packed.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        [(*piece, crc32(ids)) for *piece, ids in reference_pieces(rows, 2048)],
    )
    lengths = sequence_lengths(packed.collect())
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
