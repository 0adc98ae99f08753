"""Quality filtering in native Spark, with thresholds calibrated to bound the false rejection rate.

Each rule has a nominal threshold, and a document's `excess` is its largest ratio to those
thresholds. A stratum's `tolerance` scales all thresholds together. It is chosen by Learn-then-Test
(Angelopoulos et al., 2021) on labelled documents that were not used to design the rules:

1. For every tolerance, an exact binomial test on the good documents checks whether the true false
   rejection rate is at most `risk`.
2. Within a stratum, tolerances are tested from lenient to strict until one fails, and the
   significance level is split across strata (fixed-sequence testing with Bonferroni correction).
3. Of the tolerances that passed, one with the fewest classification errors on all labels is used.

The risk bound therefore holds for all strata simultaneously at the stated confidence.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stemhouse.llm.columns import WORD_PATTERN, let, or_empty, with_struct_fields, words
from stemhouse.operators.shape import quoted, unique_column_name
from stemhouse.storage.scratch import Scratch

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Nominal threshold for each (numerator, denominator) metric ratio.
RULES = {
    ("n_symbols", "n_words"): 0.1,
    ("n_capitals", "word_chars"): 0.15,
    ("n_dup_lines", "n_lines"): 0.4,
    ("n_repeat_words", "n_words"): 0.3,
}
TOLERANCES = [2 ** (step / 4) for step in range(-4, 25)]
TERMS_PER_BATCH = 4096

Rules = Mapping[tuple[str, str], float]


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add or replace quality metric columns computed from `text`, treating null as empty.

    - `n_words`, `word_chars`, `n_symbols`, `n_capitals`: counts of words and their characters;
    - `n_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text;
    - `base_failed`: the text has fewer than 50 words, or over half of them are repeated;
    - `text_hash`: used to deduplicate texts during calibration.
    """
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(all_words: Column, all_lines: Column) -> Column:
        metrics = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(all_lines) - size(array_distinct(all_lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(all_lines),
            "text_hash": xxhash64(text),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    metrics_df = with_struct_fields(
        documents,
        let(words(text), lambda ws: let(lines, lambda ls: build_metrics(ws, ls))),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Add or replace `excess`, `tolerance` and `kept` on the output of `with_quality_metrics`.

    A document is kept unless `base_failed` is true or its excess is above its stratum's tolerance.
    Null is its own stratum. If a stratum has too few labels to validate any tolerance, `tolerance`
    is null and `rules` reject nothing. All rows are returned, and duplicates get the same result.
    """
    metrics_df = scratch.hold(metrics_df).rows
    calibration = scratch.hold(
        calibrate_tolerances(
            metrics_df, labels, scratch, stratum, risk, confidence, rules
        )
    )
    key_col = unique_column_name(metrics_df, "stratum")
    tolerance_col = unique_column_name(metrics_df, "chosen")
    tolerances = (
        calibration.as_join_side()
        .select("stratum", "tolerance")
        .toDF(key_col, tolerance_col)
    )
    within_tolerance = coalesce(excess(rules) <= col(tolerance_col), lit(True))
    result_columns = {
        "excess": excess(rules),
        "tolerance": col(tolerance_col),
        "kept": ~col("base_failed") & within_tolerance,
    }
    joined = metrics_df.join(
        tolerances, col(quoted(stratum)).eqNullSafe(col(key_col)), "left"
    )
    return joined.withColumns(result_columns).drop(key_col, tolerance_col)


def calibrate_tolerances(
    metrics_df: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the selected `tolerance` and its test statistics for each `stratum` where one passes.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad, null for unlabelled). Each distinct
    text that passes the base rules is one trial, and counts as bad if any of its labels is bad.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence from 0.5 to under 1"
        )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    trials = (
        metrics_df.filter(~col("base_failed"))
        .select("doc_id", quoted(stratum), "text_hash", excess(rules))
        .toDF("doc_id", "stratum", "text_hash", "excess")
        .join(scratch.hold(doc_labels).as_join_side(), "doc_id")
        .groupBy("stratum", "text_hash", "excess")
        .agg(F.min("good").alias("good"))
    )
    is_good = col("good")
    is_rejected = col("excess") > col("tolerance")
    outcomes = scratch.hold(
        trials.withColumn("tolerance", explode(lit(TOLERANCES)))
        .groupBy("stratum", "tolerance")
        .agg(
            count_if(is_good).alias("good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    alpha = (1 - confidence) / max(outcomes.count // len(TOLERANCES), 1)

    # At or above the mean the CDF is at least 0.5 and the test cannot pass, so skip computing it.
    is_below_mean = col("good_rejected") < risk * col("good")
    p_value = when(is_below_mean, binomial_cdf(col("good_rejected"), col("good"), risk))
    stratum_window = Window.partitionBy("stratum")
    error_count = col("good_rejected") + col("bad_kept")
    candidate = struct("tolerance", "good", "good_rejected", "bad_kept", "p_value")
    return (
        outcomes.rows.withColumn("p_value", p_value.otherwise(1.0))
        .withColumn(
            "worst", F.max("p_value").over(stratum_window.orderBy(desc("tolerance")))
        )
        .filter(col("worst") <= alpha)
        .withColumn("fewest", F.min(error_count).over(stratum_window))
        .filter(error_count == col("fewest"))
        .groupBy("stratum")
        .agg(sort_array(collect_list(candidate)).alias("ties"))
        # Break ties with the median tolerance to leave a margin on both sides.
        .select("stratum", col("ties")[shiftright(size("ties"), 1)].alias("chosen"))
        .select("stratum", "chosen.*")
    )


def excess(rules: Rules = RULES) -> Column:
    """Return the maximum of a document's metric ratios, each divided by its nominal threshold."""
    ratios = (
        col(numerator) / greatest(denominator, lit(1)) / threshold
        for (numerator, denominator), threshold in rules.items()
    )
    return greatest(lit(0.0), *ratios)


def binomial_cdf(max_successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= `max_successes`), summing the terms in log space."""

    def add_term(acc: Column, successes: Column) -> Column:
        ratio = (trials - successes + 1) / successes * (probability / (1 - probability))
        log_pmf = acc["term"] + log(ratio)
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        updated = struct(log_pmf.alias("term"), log_cdf.alias("total"))
        return when(successes > 0, updated).otherwise(acc)

    def add_batch(acc: Column, first: Column) -> Column:
        last = least(first + TERMS_PER_BATCH - 1, max_successes)
        return aggregate(sequence(first, last), acc, add_term)

    log_p0 = trials * math.log1p(-probability)
    batch_starts = sequence(lit(0), max_successes, lit(TERMS_PER_BATCH))
    acc = aggregate(
        batch_starts, struct(log_p0.alias("term"), log_p0.alias("total")), add_batch
    )
    return exp(acc["total"])


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = size(all_words) - 2
    trigrams = transform(
        sequence(lit(0), n_trigrams - 1),
        lambda pos: struct(
            concat_ws(
                " ", all_words[pos], all_words[pos + 1], all_words[pos + 2]
            ).alias("words"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), n_trigrams - 1),
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        word_positions = transform(
            duplicate_indices,
            lambda i: array(
                *(
                    sorted_trigrams[j]["at"] + offset
                    for j in (i - 1, i)
                    for offset in range(3)
                )
            ),
        )
        return size(array_distinct(flatten(word_positions)))

    return when(
        n_trigrams > 1, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
