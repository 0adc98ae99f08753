import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import avg, col, when

from stemhouse.llm.quality import (
    binomial_cdf,
    calibrate_tolerances,
    apply_quality_rules,
    with_quality_metrics,
)
from stemhouse.llm.queries import quality_verdicts
from stemhouse.llm.tables import read_table
from tests.compare import assert_same_rows, data_folder, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ONE_RULE = {("part", "whole"): 1.0}


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def run_calibration(spark, scratch, samples: list[tuple]) -> dict:
    """Calibrate tolerances on (stratum, excess, quality) samples and return the results by stratum."""
    df = spark.createDataFrame(
        [(i, i, False, 1, *sample) for i, sample in enumerate(samples)],
        "doc_id long, text_hash long, base_failed boolean, whole int, "
        "lang string, part double, quality int",
    )
    return {
        row.stratum: row
        for row in calibrate_tolerances(df, df, scratch, rules=ONE_RULE).collect()
    }


def test_metrics_match_reference_without_python_udfs(spark):
    rng = Random(1)
    passage = random_text(rng, 25)
    texts = [*EDGE_CASE_TEXTS, "a b c a b c", "a a a", "a a a a"]
    texts += ["l 1\n \nl 1\n \nl 1\r\n#|<", "a b\na b"]
    texts += [random_text(rng, size) for size in (49, 50, 30_000)]
    texts += [f"{passage} {random_text(rng, size)} {passage}" for size in (49, 50)]
    metrics = with_quality_metrics(
        make_documents(spark, enumerate(texts), "n_words", "record")
    )
    expected = [
        (doc_id, *reference_metrics(text), "own") for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics.select("doc_id", *BASE_METRIC_COLUMNS, "record"), expected)
    assert "EvalPython" not in get_physical_plan(metrics)


def test_binomial_cdf_matches_exact_arithmetic(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (5000, 21_000)]
    df = spark.createDataFrame(cases, "most long, trials long")
    actual = df.select(binomial_cdf(col("most"), col("trials"), 0.25)).collect()
    for (max_successes, trials), (cdf,) in zip(cases, actual):
        numerator = sum(
            math.comb(trials, k) * 3 ** (trials - k)
            for k in range(max_successes, -1, -1)[:600]
        )
        assert cdf == pytest.approx(float(Fraction(numerator, 4**trials)), rel=1e-8)


def test_required_label_count_grows_with_number_of_strata(spark, scratch):
    # 0.95^n falls below 0.05 at n = 59, and below 0.05 / 2 at n = 72.
    assert not run_calibration(spark, scratch, [("a", 0.0, 1)] * 58)
    assert set(run_calibration(spark, scratch, [("a", 0.0, 1)] * 59)) == {"a"}
    assert set(
        run_calibration(spark, scratch, [("a", 0.0, 1)] * 71 + [(None, 0.0, 1)] * 72)
    ) == {None}


def test_false_rejection_bound_takes_priority_over_filtering(spark, scratch):
    separable = [("clear", 0.6, 1)] * 200 + [("clear", 3.0, 0)] * 50
    overlapping = (
        [("murky", 0.6, 1)] * 180 + [("murky", 3.5, 1)] * 20 + [("murky", 3.0, 0)] * 500
    )
    calibration = run_calibration(
        spark, scratch, separable + overlapping + [("clear", 9.0, None)]
    )
    assert (
        0.6 < calibration["clear"].tolerance < 3 and calibration["clear"].bad_kept == 0
    )
    assert (
        calibration["murky"].tolerance >= 3.5
        and calibration["murky"].good_rejected == 0
    )


def test_quality_rules_classify_all_edge_case_rows(spark, scratch):
    rng = Random(2)
    noisy_text = random_text(rng, 60).replace(" ", "### ")
    rows = [(i, random_text(rng, 60)) for i in range(100)]
    rows += [
        (100, noisy_text),
        (100, noisy_text),
        (None, noisy_text),
        (101, None),
        (-1, noisy_text),
    ]
    documents = make_documents(spark, rows, "stratum", "chosen", "kept", "tolerance")
    documents = documents.withColumn("lang", when(col("doc_id") < 0, "unlabelled"))
    labels = spark.createDataFrame(
        [*((i, 1) for i in range(101)), (100, 0), (None, 1), (5, None)],
        "doc_id long, quality int",
    )
    classified = apply_quality_rules(with_quality_metrics(documents), labels, scratch)
    expected = [(doc_id, doc_id in range(-1, 100), "own", "own") for doc_id, _ in rows]
    assert_same_rows(classified.select("doc_id", "kept", "stratum", "chosen"), expected)


def test_quality_verdicts_keep_good_and_reject_bad_documents(spark):
    data_dir = data_folder("sf0.1")
    classified = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    summary = classified.groupBy("base_failed", "quality").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {
        (failed, quality): rate for failed, quality, rate in summary.collect()
    }
    assert pass_rates[True, 0] == pass_rates[True, 1] == 0
    assert pass_rates[False, 1] > 0.99 and pass_rates[False, 0] < 0.05
