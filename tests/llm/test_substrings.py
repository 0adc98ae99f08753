from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from stemhouse.llm.batches import splitmix64
from stemhouse.llm.queries import repeated_passages
from stemhouse.llm.recompression import window_anchors
from stemhouse.llm.substrings import WINDOWS_PER_BATCH, remove_repeated_passages
from tests.compare import assert_matches_sql, assert_same_rows, data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words


def brute_force_substrings(rows: list[tuple], window: int) -> list[tuple]:
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append((doc_id, len(words), len(removed_indices), cleaned_text))
    return expected


def assert_matches_brute_force(spark, scratch, rows: list[tuple], window: int) -> None:
    cleaned = remove_repeated_passages(
        make_documents(spark, rows), scratch, window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in cleaned
    ]
    assert_same_rows(actual, brute_force_substrings(rows, window))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 1000])
@pytest.mark.parametrize("window", [1, 2, 7, 35])
def test_equal_windows_have_the_same_anchor_at_the_same_offset(alphabet, window):
    rng = Random(alphabet * window)
    words = [rng.randrange(alphabet) for _ in range(200)]
    for _ in range(300):
        start = rng.randrange(len(words))
        words += words[start : start + rng.randint(1, 60)] * rng.choice([1, 1, 3])
        words += [rng.randrange(alphabet)] * rng.choice([0, 1, 2, 40])
    symbols, occurrences = window_anchors(
        splitmix64(np.array(words, np.uint64)), window
    )
    starts_by_window = defaultdict(list)
    for start in range(len(occurrences)):
        starts_by_window[tuple(words[start : start + window])].append(start)
    for starts in starts_by_window.values():
        anchor_ids, *positions = symbols.pick(occurrences[starts])
        assert (
            len(set(zip(anchor_ids, *(position - starts for position in positions))))
            == 1
        )


def test_anchors_are_far_fewer_than_windows():
    _, occurrences = window_anchors(splitmix64(np.arange(20_000, dtype=np.uint64)), 35)
    assert len(set(occurrences)) < 20_000 / 8


@pytest.mark.parametrize("window", [4, 35])
def test_injected_duplicates_and_edge_case_rows_match_brute_force(
    spark, scratch, window
):
    rng = Random(1)
    passages = [
        random_text(rng, size) for size in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        " ".join(
            [
                random_text(rng, rng.randrange(30)),
                rng.choice(passages),
                random_text(rng, 9),
            ]
        )
        for _ in range(60)
    ]
    texts += [
        f"{random_text(rng, 50)} {'a b ' * size}"
        for size in (window // 2, window // 2 + 1)
    ]
    texts += ["z " * window, "y " * (window + 1), *EDGE_CASE_TEXTS]
    duplicate_row = (500, random_text(rng, 80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, random_text(rng, 80)),
    ]
    rows += [
        (None, f"{passages[-1]} {random_text(rng, 40)}"),
        (None, random_text(rng, 70)),
    ]
    assert_matches_brute_force(spark, scratch, rows, window)


def test_detects_repeated_passage_across_batch_boundary(spark, scratch):
    words = split_words(random_text(Random(2), WINDOWS_PER_BATCH + 5000))
    excerpt = words[WINDOWS_PER_BATCH - 20 : WINDOWS_PER_BATCH + 60]
    assert_matches_brute_force(spark, scratch, [(1, " ".join(words + excerpt))], 35)


def test_preserves_whitespace_and_other_columns(spark, scratch):
    rows = [
        (1, " keep\tthis\n a b c  and\n\nthis "),
        (2, "a b c"),
        (3, None),
        (4, "a  b\nd"),
    ]
    documents = make_documents(spark, rows, "key", "findings", "n_words", "a.b")
    cleaned = (
        remove_repeated_passages(documents, scratch, window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [
        " keep\tthis\n and\n\nthis ",
        "",
        None,
        "a  b\nd",
    ]
    assert [list(map(tuple, row.removed)) for row in cleaned] == [
        [(2, 5)],
        [(0, 3)],
        [],
        [],
    ]
    assert [row.n_words for row in cleaned] == [7, 3, 0, 3]
    assert {(row.key, row.findings, row["a.b"]) for row in cleaned} == {
        ("own", "own", "own")
    }


def test_repeated_passages_match_reference_sql(spark):
    assert_matches_sql(repeated_passages, spark, data_folder("sf0.01"))
