"""Test the generic DataFrame operators against brute-force reference results."""

from itertools import accumulate, combinations, product
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, floor, input_file_name, lit

from stemhouse.operators.changes import delete_where, keep_latest_per_key
from stemhouse.operators.components import connected_components
from stemhouse.operators.joins import anti_join, lookup_join, semi_join
from stemhouse.operators.numbering import add_row_numbers
from stemhouse.operators.shape import conform_to_schema, drop_columns_like
from stemhouse.operators.totals import running_totals
from stemhouse.operators.typos import one_edit_links
from stemhouse.storage.scratch import Scratch
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.plain_groups import reference_components, one_edit_apart


def test_conform_to_schema_casts_reorders_adds_and_drops_columns(spark):
    df = make_df(spark, "extra int, `Tamaño.cm` string, ID int", (0, "7", 1))
    conformed_df = conform_to_schema(df, "id bigint, missing date, `Tamaño.cm` double")
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("missing", "date"),
        ("Tamaño.cm", "double"),
    ]
    assert_same_rows(conformed_df, [(1, None, 7.0)])


def test_drops_columns_matching_substring(spark):
    df = make_df(spark, "brand int, brand_id int, `a.brand` int, stems int")
    assert drop_columns_like(df, "brand", "absent").columns == ["stems"]


def test_joins_match_null_keys(spark):
    df = make_df(spark, "`a b` int", (1,), (2,), (None,))
    lookup_df = make_df(
        spark, "id int, label string", (1, "x"), (1, "y"), (None, "none")
    )
    join_keys = {"a b": "id"}
    assert_same_rows(
        lookup_join(df, lookup_df, join_keys),
        [(1, "x"), (1, "y"), (2, None), (None, "none")],
    )
    assert_same_rows(semi_join(df, lookup_df, join_keys), [(1,), (None,)])
    assert_same_rows(anti_join(df, lookup_df, join_keys), [(2,)])


def test_delete_where_keeps_rows_when_predicate_is_null(spark):
    df = make_df(spark, "a int, b int", (1, 1), (1, None), (None, 1), (0, 1))
    remaining_df = delete_where(df, [col("a") == 1, col("b") == 1])
    assert_same_rows(remaining_df, [(1, None), (None, 1), (0, 1)])
    with pytest.raises(ValueError, match="at least one"):
        delete_where(df, [])


def test_keeps_all_rows_of_latest_version_per_key(spark):
    rows = [
        (1, None),
        (1, 1),
        (1, 2),
        (1, 2),
        (None, 1),
        (None, 3),
        (2, None),
        (2, None),
    ]
    latest_df = keep_latest_per_key(make_df(spark, "k int, v int", *rows), ["k"], ["v"])
    assert_same_rows(latest_df, [(1, 2), (1, 2), (None, 3), (2, None), (2, None)])


def test_row_numbering_is_sequential_and_splits_skewed_key_across_partitions(
    spark, scratch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 6000, 1, 12).select(expr("if(id % 2 = 0, 3000, id) AS key"))
    numbered_df = add_row_numbers(df, "n", ["key"], scratch, after=10).rows
    keys = sorted(row.key for row in df.collect())
    assert_same_rows(numbered_df, [(key, n) for n, key in enumerate(keys, start=11)])
    assert (
        numbered_df.filter("key = 3000").select(input_file_name()).distinct().count()
        > 2
    )


def test_running_totals_accumulate_across_time_buckets(spark):
    rng = Random(1)
    rows = [(key, rng.randrange(60), rng.randint(-5, 9)) for key in [None, 1] * 100]
    expected = []
    for key in (None, 1):
        times = sorted({time for k, time, _ in rows if k == key})
        deltas = (sum(v for k, t, v in rows if (k, t) == (key, time)) for time in times)
        expected += ((key, *pair) for pair in zip(times, accumulate(deltas)))
    events_df = make_df(spark, "k int, t int, v int", *rows)
    assert_same_rows(
        running_totals(events_df, ["k"], "t", "v", floor(col("t") / 7)), expected
    )


def test_connected_components_on_chain_star_and_random_edges(spark, scratch):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 260)]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]
    edges_df = make_df(spark, "x bigint, y bigint", *edges, *edges[:9], (7, 7))
    actual = connected_components(edges_df, scratch).collect()
    labels = dict(actual)
    assert len(labels) == len(actual)
    components = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert components == reference_components(edges)


def test_large_star_graph_converges_in_two_iterations(spark, scratch):
    star_df = spark.range(1, 50_000).withColumn("centre", lit(0).cast("long"))
    with patch.object(
        Scratch, "hold", autospec=True, side_effect=Scratch.hold
    ) as mock_hold:
        assert (
            connected_components(star_df, scratch)
            .select("component")
            .distinct()
            .count()
            == 1
        )
    assert mock_hold.call_count <= 6


def test_one_edit_links_match_brute_force_components(spark):
    vocabulary = [
        "".join(chars)
        for length in range(7)
        for chars in product("1:🌹", repeat=length)
    ]
    words = Random(3).sample(vocabulary, 150)
    id_pairs = one_edit_links(
        make_df(spark, "n int, w string", *enumerate(words))
    ).collect()
    edges = [(words[left_id], words[right_id]) for left_id, right_id in id_pairs]
    assert all(one_edit_apart(*edge) for edge in edges)
    assert reference_components(edges) == reference_components(
        p for p in combinations(words, 2) if one_edit_apart(*p)
    )


def test_one_edit_links_handle_very_long_strings(spark):
    word = "".join(Random(4).choices("abc", k=100_000))
    words = [word, word[:50_000] + word[50_001:], f"x{word[1:-1]}x"]
    edges_df = one_edit_links(make_df(spark, "n int, w string", *enumerate(words)))
    assert set(edges_df.collect()) == {(1, 0)}
