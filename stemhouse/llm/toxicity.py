"""Document toxicity scoring with ordinal regression on term features.

A *term* is a lowercase sequence of letters, or a prefix stem of one, which lets unseen word forms
match too. A term's *rate* is its count divided by the square root of the text length, so an abusive
passage is still detected in a long text while isolated words do not accumulate into a high score.

Spark samples the labelled documents, selects the terms associated with toxicity and extracts their
rates; only the resulting sparse matrix is fitted locally. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    log,
    try_divide,
    when,
    xxhash64,
)

from stemhouse.llm.batches import (
    chunk_slices,
    limit_arrow_batch_size,
    run_starts,
    iter_text_chunks,
    expand_counts,
)
from stemhouse.llm.columns import bounded_sample, with_struct_fields
from stemhouse.llm.ordinal import OrdinalModel, SparseRows
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Materialized, Scratch

register_module_by_value(__name__)

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Added to every text's word count so that a single word cannot dominate a short text's score.
SMOOTHING_WORDS = 100
# Feature selection thresholds: a term's toxic-to-clean frequency ratio and its G statistic.
MIN_LIFT = 4
MIN_G_STATISTIC = 10.83
SCORE_SCHEMA = "severity double, grade int, p_toxic double, toxic boolean"


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    regression: OrdinalModel


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_grade: int = 3,
    sample_size: int = 20_000,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model of grades 0 (clean) to `max_grade` on at most `sample_size` labelled documents.

    `labels` contains `doc_id` and the grade column `toxic`. If the labels are binary, the positive
    documents are first ranked by their toxic term rate and binned evenly into the grades above 0.

    Every sampled term that meets `MIN_LIFT` and `MIN_G_STATISTIC` is used as a feature, with no cap
    on their number. The model keeps the terms with a nonzero weight after L1 regularization.

    Null labels, ids and texts are ignored. Texts are deduplicated, keeping the highest label.
    Unless both clean and toxic texts remain, the model classifies every document as clean.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with Scratch(documents.sparkSession) as scratch:
        examples = _sample_training_examples(documents, labels, sample_size, scratch)
        if not 0 < examples.metrics["toxic"] < examples.count:
            return ToxicityModel(
                [], OrdinalModel(np.zeros(0), np.full(max_grade, np.inf))
            )
        terms = _select_toxic_terms(examples.rows, scratch)
        features, grades = _build_features(examples.rows, terms)

    if grades.max() == 1:
        grades = _derive_grades(features, grades, len(terms), max_grade, l1_penalty)
    fitted = OrdinalModel.fit(
        features, grades.clip(0, max_grade), len(terms), max_grade, l1_penalty
    )
    nonzero = np.flatnonzero(fitted.weights)
    return ToxicityModel(
        [terms[i] for i in nonzero],
        OrdinalModel(fitted.weights[nonzero], fitted.thresholds),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add toxicity scores for each full `text`, replacing any columns with the same names.

    `severity` is the expected grade and `grade` is the median grade. `p_toxic` is the probability
    of a grade above 0, and a document is `toxic` if that exceeds `threshold`. All rows are
    preserved, identical texts get identical scores, and null is scored as an empty text.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf(SCORE_SCHEMA)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(model.terms, pa.string())
        for texts in iter_text_chunks(batches):
            exceedance = model.regression.exceedance(_term_rates(texts, vocabulary))
            columns = {
                "severity": exceedance.sum(axis=1),
                "grade": (exceedance > 0.5).sum(axis=1, dtype=np.int32),
                "p_toxic": exceedance[:, 0],
                "toxic": exceedance[:, 0] > threshold,
            }
            yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(documents, score_texts("text"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int, scratch: Scratch
) -> Materialized:
    grades = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("long")).alias("grade")
    )
    doc_ids = documents.select("doc_id").distinct()
    matched_labels = scratch.hold(grades.dropna().join(doc_ids, "doc_id", "left_semi"))
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(
            broadcast(bounded_sample(matched_labels, sample_size, "doc_id")), "doc_id"
        )
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    materialized = scratch.hold(examples, toxic=count_if(col("grade") > 0))
    if materialized.count <= sample_size:
        return materialized
    # Sample again, since multiple texts can share one labelled id.
    return scratch.hold(
        bounded_sample(materialized, sample_size, "text"),
        toxic=count_if(col("grade") > 0),
    )


def _select_toxic_terms(examples: DataFrame, scratch: Scratch) -> list[str]:
    """Return all terms associated with toxic texts by a G-test, most significant first."""
    toxic, clean = col("toxic"), col("clean")
    counts = scratch.hold(
        examples.mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")),
        share=try_divide(F.sum(toxic), F.sum(toxic + clean)),
    )
    toxic_share = counts.metrics["share"]
    if toxic_share in (None, 0, 1):
        return []
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_share)
        ).otherwise(0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    selected_terms = counts.rows.filter(
        (toxic / toxic_share >= MIN_LIFT * clean / (1 - toxic_share))
        & (g_statistic >= MIN_G_STATISTIC)
    )
    return [
        row.term for row in selected_terms.orderBy(g_statistic.desc(), "term").collect()
    ]


def _build_features(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and grades in an order that is independent of partitioning."""

    @arrow_udf("array<struct<term:long,rate:double>>")
    def compute_rates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(terms, pa.string())
        for rates in (
            _term_rates(texts, vocabulary) for texts in iter_text_chunks(batches)
        ):
            entries = pa.StructArray.from_arrays(
                [rates.column, rates.value], ["term", "rate"]
            )
            yield pa.ListArray.from_arrays(
                rates.row.searchsorted(range(rates.count + 1)), entries
            )

    features = examples.withColumns(
        {"rates": compute_rates("text"), "order": xxhash64("text")}
    )
    table = features.drop("text").toArrow().sort_by("order")
    entries = table["rates"].combine_chunks()
    row, _ = expand_counts(entries.value_lengths().to_numpy())
    column, value = (field.to_numpy() for field in entries.flatten().flatten())
    return SparseRows(len(table), row, column, value), table["grade"].to_numpy()


def _derive_grades(
    features: SparseRows,
    labels: np.ndarray,
    num_features: int,
    max_grade: int,
    l1_penalty: float,
) -> np.ndarray:
    """Convert binary labels to grades using quantiles of the rates, weighted by a binary model."""
    labels = labels.clip(0, 1)
    scores = features.dot(
        OrdinalModel.fit(features, labels, num_features, 1, l1_penalty).weights
    )
    bin_edges = np.quantile(scores[labels > 0], np.arange(1, max_grade) / max_grade)
    return labels * (1 + np.searchsorted(bin_edges, scores))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms in toxic and clean texts per chunk, deduplicating the words within each text."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        row_idx, word_idx, words = _tokenize_words(chunk["text"])
        pair_keys = np.sort(row_idx * len(words) + word_idx)
        row_idx, word_idx = np.divmod(
            pair_keys[run_starts(pair_keys)], max(len(words), 1)
        )
        is_toxic = chunk["grade"].to_numpy()[row_idx] > 0
        parent_idx, terms = _extract_terms(words)
        terms = terms.dictionary_encode()
        totals = {
            name: np.bincount(
                terms.indices,
                np.bincount(word_idx[mask], minlength=len(words))[parent_idx],
            ).astype(float)
            for name, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
        }
        yield pa.record_batch({"term": terms.dictionary, **totals})


def _term_rates(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return a sparse matrix of vocabulary term rates per text, ordered by text."""
    row_idx, word_idx, words = _tokenize_words(texts)
    parent_idx, terms = _extract_terms(words)
    column_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    matches = np.flatnonzero(column_idx >= 0)
    matches = matches[np.argsort(parent_idx[matches], kind="stable")]
    matches_per_word = np.bincount(parent_idx[matches], minlength=len(words))

    occurrence_idx, match_offset = expand_counts(matches_per_word[word_idx])
    match_idx = matches[
        (np.cumsum(matches_per_word) - matches_per_word)[word_idx[occurrence_idx]]
        + match_offset
    ]
    flat_idx, counts = np.unique(
        row_idx[occurrence_idx] * len(vocabulary) + column_idx[match_idx],
        return_counts=True,
    )
    text_idx, term_idx = np.divmod(flat_idx, max(len(vocabulary), 1))
    smoothed_lengths = 1 + np.bincount(row_idx, minlength=len(texts)) / SMOOTHING_WORDS
    return SparseRows(
        len(texts), text_idx, term_idx, counts / np.sqrt(smoothed_lengths[text_idx])
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word occurrence's text index and dictionary index, plus the word dictionary."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    return (
        split.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the parent word index of each term, and the terms. Stems end in a hyphen."""
    split = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM]+")
    tokens = split.flatten()
    parent_idx = split.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    term_parents = [parent_idx[lengths > 0]]
    terms = [tokens.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        term_parents.append(parent_idx[lengths > length])
        terms.append(
            pc.utf8_replace_slice(tokens.filter(lengths > length), length, 2**31, "-")
        )
    return np.concatenate(term_parents), pa.concat_arrays(terms)
