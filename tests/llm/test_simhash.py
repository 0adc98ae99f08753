import re
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from stemhouse.llm.golay import decode, bit_flip_masks, fuzzy_keys
from stemhouse.llm.queries import simhash_groups
from stemhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from stemhouse.llm.tables import read_table
from tests.compare import assert_same_rows, data_folder, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.plain_groups import reference_components


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    group_by_fp = {
        fp: group
        for group in reference_components(close_pairs(set(fingerprints), 2))
        for fp in group
    }
    doc_ids = defaultdict(list)
    for (doc_id, _), fp in zip(rows, fingerprints):
        doc_ids[group_by_fp.get(fp, fp)] += [] if doc_id is None else [doc_id]
    return [
        (i, fp, min(doc_ids[group_by_fp.get(fp, fp)], default=None))
        for (i, _), fp in zip(rows, fingerprints)
    ]


def test_golay_code_is_perfect():
    assert set(
        np.bincount(decode(np.arange(1 << 23, dtype=np.uint64)).astype(int))
    ) == {2048}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    for centre in np.random.default_rng(distance).integers(
        2**64, size=4, dtype=np.uint64
    ):
        neighbours = centre ^ bit_flip_masks(64, distance)
        matched = set()
        for keys, fingerprints in fuzzy_keys(neighbours, distance):
            matched.update(
                fingerprints[np.isin(keys, keys[fingerprints == centre])].tolist()
            )
        assert matched == set(neighbours.tolist())


@pytest.mark.parametrize("crowd", [3, 256])
def test_components_match_brute_force_with_oversized_buckets(
    spark, scratch, configure, crowd
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = Random(1)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(3, 6)))
        for centre in (rng.getrandbits(64) for _ in range(4))
        for _ in range(250)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(fp,) for fp in signed], "node long")
    links = link_fingerprints(nodes, scratch, 2, crowd).collect()
    assert reference_components(
        (a % 2**64, b % 2**64) for a, b in links
    ) == reference_components(close_pairs(fingerprints, 2))


def test_edge_case_rows_match_brute_force(spark, scratch):
    long_text = random_text(Random(2), 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, "two words"),
        (None, "one"),
        (None, "b"),
    ]
    rows += [(30, "again"), (30, "again")]
    actual = find_near_duplicate_groups(
        make_documents(spark, rows, "node", "fingerprint"), scratch
    )
    assert_same_rows(
        [(i, fp % 2**64, group_id) for i, fp, group_id in actual.collect()],
        brute_force_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark, scratch):
    rows = [
        (5, "a b c"),
        (2, "A  b\nc"),
        (None, "a b c"),
        (2, "other"),
        (7, "x"),
        (7, "x"),
    ]
    rows += [(None, "nameless"), (None, "nameless"), (9, None), (8, "")]
    deduplicated = drop_near_duplicates(make_documents(spark, rows, "key"), scratch)
    expected = [(2, "A  b\nc"), (2, "other"), (7, "x"), (None, "nameless"), (8, "")]
    assert_same_rows(deduplicated, [(*row, "own") for row in expected])


def test_texts_are_shuffled_once(spark, scratch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(
        drop_near_duplicates(make_documents(spark, [(1, "a")]), scratch)
    )
    assert len(re.findall(r"\) Exchange\nInput.*(text|first)#", plan)) == 1


def test_simhash_groups_match_brute_force(spark):
    data_dir = data_folder("sf0.01")
    expected = brute_force_groups(
        read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    assert_same_rows(
        simhash_groups(spark, data_dir),
        [(i, f"{fp:016x}", group_id) for i, fp, group_id in expected],
    )
