from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from stemhouse.llm.queries import shard_places
from stemhouse.llm.sharding import Permutation, assign_shards, write_shards
from stemhouse.llm.tables import read_table
from tests.compare import assert_same_rows, to_multiset, data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    permuted = permutation.apply(indices)
    assert sorted(permuted) == list(indices)
    assert list(permutation.invert(permuted)) == list(indices)


def test_permutation_shuffles_without_lookup_table():
    indices = np.arange(10_000)
    first, second = (Permutation(10**15, seed).apply(indices) for seed in (1, 2))
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        Permutation(5).apply(np.array([5]))


def test_shard_assignment_is_independent_of_input_partitioning(
    spark, scratch, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, str(i)) for i in range(9)),
        *[(3, "again")] * 3,
    ]
    documents = make_documents(spark, rows, "shard", "row_no", "tie", "a.b")
    sharded = assign_shards(documents, scratch, shards=4)
    assert_same_rows(sharded["doc_id", "text", "tie"], [(*row, "own") for row in rows])
    assert_same_rows(
        sharded["shard", "slot"], [(i % 4, i // 4) for i in range(len(rows))]
    )
    assert_same_rows(
        assign_shards(documents.repartition(5), scratch, shards=4), sharded
    )
    assert to_multiset(
        assign_shards(documents, scratch, shards=4, seed=1)
    ) != to_multiset(sharded)

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(6)]


def test_shard_assignments_cover_every_document(spark):
    data_dir = data_folder("sf0.01")
    rows = read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    assignments = shard_places(spark, data_dir)
    assert_same_rows(
        assignments["doc_id", "size", "text_crc32", "law", "grown_shard"],
        [
            (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        assignments["shard", "slot"], [(i % 8, i // 8) for i in range(len(rows))]
    )
