"""Tests for URL classification and block rule mining. All hostnames are fictional."""

from collections import Counter
from itertools import combinations
from random import Random

from stemhouse.llm.queries import LISTED_RULES
from stemhouse.llm.url_filter import (
    RULE_SCHEMA,
    classify_urls,
    mine_block_rules,
    url_tokens,
)
from stemhouse.operators.shape import empty_dataframe
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, bad boolean"


def random_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled bad if they have host `casino`, or both host `free` and path `pills`."""
    rng, urls = Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        path = rng.choice(["pills", "books", "maps", "help"])
        is_bad = host == "casino" or (host, path) == ("free", "pills")
        urls.append((f"https://{host}.example.info/{path}/{seed}{i}", is_bad))
    return urls


def test_longest_matching_listed_rule_takes_precedence(spark, scratch):
    expected = [
        (
            "http://A.Example.NET/en/1?x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://example.com/de/#://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/a\nb", "org", "/fr/a\nb", "org/fr/", "allow"),
        ("http://É.planet/", "É.planet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    pages = with_conflicting_columns(pages, "host", "rule", "hit", "fitting")
    classified = classify_urls(
        pages, LISTED_RULES, empty_dataframe(spark, RULE_SCHEMA), scratch
    )
    assert_same_rows(classified["url", "host", "path", "rule", "verdict"], expected)
    assert_same_rows(classified["hit", "fitting"].distinct(), [("own", "own")])


def test_mined_rules_classify_unseen_urls(spark, scratch):
    training = [
        *random_labelled_urls(1, 400),
        (None, True),
        ("http://casino.example.info/", None),
    ]
    rules = mine_block_rules(
        spark.createDataFrame(training * 2, LABELLED_URLS_SCHEMA), scratch
    )
    assert sorted(row["items"] for row in rules.collect()) == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]
    unseen = [
        *random_labelled_urls(2, 200),
        ("https://casino.example.org/fr/", False),
    ] * 2
    classified = classify_urls(
        spark.createDataFrame(unseen, LABELLED_URLS_SCHEMA),
        LISTED_RULES,
        rules,
        scratch,
    )
    assert_same_rows(classified.selectExpr("url", "verdict = 'block'"), unseen)
    assert "EvalPython" not in get_physical_plan(classified)


def test_rules_match_brute_force_on_noisy_labels(spark, scratch):
    rng = Random(3)
    noisy = [
        (url, is_bad != (rng.random() < 0.25))
        for url, is_bad in random_labelled_urls(3, 500)
    ]
    labelled = spark.createDataFrame(noisy, LABELLED_URLS_SCHEMA)
    examples = labelled.select(url_tokens("url"), "bad").collect()
    candidate_rules = {}
    subsets = (
        combinations(sorted(tokens), size)
        for tokens, _ in examples
        for size in range(1, 7)
    )
    for items in set().union(*subsets):
        labels = [is_bad for tokens, is_bad in examples if set(items) <= set(tokens)]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.7:
            candidate_rules[items] = sum(labels)
    minimal_rules = {
        a: n
        for a, n in candidate_rules.items()
        if not any(set(b) < set(a) for b in candidate_rules)
    }
    rules = mine_block_rules(
        labelled, scratch, min_urls=5, min_confidence=0.7
    ).collect()
    assert (
        minimal_rules
        and {tuple(row["items"]): row.support for row in rules} == minimal_rules
    )


def test_mining_scales_to_long_urls_with_many_shared_tokens(spark, scratch):
    shared_path = "/".join(
        first + second for first in "abcdefghij" for second in "klmnopqrst"
    )
    labelled = [(f"http://spam.example/{shared_path}/{i}", True) for i in range(20)]
    labelled += [(f"http://fine.example/{i}", False) for i in range(20)]
    rules = mine_block_rules(
        spark.createDataFrame(labelled, LABELLED_URLS_SCHEMA), scratch
    )
    expected = [["host:spam"], *([f"path:{word}"] for word in shared_path.split("/"))]
    assert sorted(row["items"] for row in rules.collect()) == expected


def test_co_occurring_tokens_get_separate_rules(spark, scratch):
    left, right = ([side + a + b for a in "abcde" for b in "fghijklm"] for side in "lr")
    paths = [(left + right, True), (left, False), (right, False)]
    labelled = [
        (f"http://a.example/{'/'.join(tokens)}/{i}", is_bad)
        for tokens, is_bad in paths
        for i in range(20)
    ]
    rules = mine_block_rules(
        spark.createDataFrame(labelled, LABELLED_URLS_SCHEMA), scratch
    )
    expected = [([f"path:{a}", f"path:{b}"], 20, 1.0) for a in left for b in right]
    assert (
        sorted(map(tuple, rules["items", "support", "confidence"].collect()))
        == expected
    )
    unseen = [("http://b.example/lch/rdk", True), ("http://b.example/lch/ldk", False)]
    classified = classify_urls(
        spark.createDataFrame(unseen, LABELLED_URLS_SCHEMA), [], rules, scratch
    )
    assert_same_rows(classified.selectExpr("url", "verdict = 'block'"), unseen)


def test_rules_match_brute_force_on_urls_with_many_frequent_tokens(spark, scratch):
    rng, urls = Random(4), []
    for i in range(300):
        words = [word for word in [*"abcdefg", "h/i", "j/k"] if rng.random() < 0.7]
        host = rng.choice(["casino", "free", "free", "news", "news"])
        is_bad = (
            host == "casino"
            or {"a", "h/i", "j/k"} <= {*words}
            or {"free", "b"} <= {host, *words}
        )
        url = f"http://{host}.example/{'/'.join(words)}/{i}"
        urls.append((url, is_bad != (rng.random() < 0.05)))
    labelled = spark.createDataFrame(urls, LABELLED_URLS_SCHEMA)
    url_counts, support = Counter(), Counter()
    for tokens, is_bad in labelled.select(url_tokens("url"), "bad").collect():
        subsets = [
            subset
            for i in range(len(tokens))
            for subset in combinations(sorted(tokens), i + 1)
        ]
        url_counts.update(subsets)
        support.update(subsets if is_bad else [])
    minimal_rules = []
    for items in sorted(support, key=len):
        confidence = support[items] / url_counts[items]
        meets_thresholds = support[items] >= 10 and confidence >= 0.9
        if meets_thresholds and not any(
            set(rule_items) < set(items) for rule_items, *_ in minimal_rules
        ):
            minimal_rules.append((list(items), support[items], confidence))
    assert {len(items) for items, *_ in minimal_rules} == {1, 2, 3, 5}
    rules = mine_block_rules(labelled, scratch).collect()
    assert sorted(
        (row["items"], row.support, row.confidence) for row in rules
    ) == sorted(minimal_rules)
    assert all(row.token in row["items"] for row in rules)


def test_rule_length_is_not_capped(spark, scratch):
    words = "abcdefghi"
    paths = [(words, True), *((words.replace(word, ""), False) for word in words)]
    labelled = [
        (f"http://x.example/{'/'.join(tokens)}/{i}", is_bad)
        for tokens, is_bad in paths
        for i in range(10)
    ]
    rules = mine_block_rules(
        spark.createDataFrame(labelled, LABELLED_URLS_SCHEMA), scratch
    )
    assert [row["items"] for row in rules.collect()] == [
        [f"path:{word}" for word in words]
    ]
