from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from stemhouse.llm.ordinal import OrdinalModel, SparseRows
from stemhouse.llm.tables import read_table
from stemhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.compare import data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults, for the test only.
INSULTS = ["Grozzle!", "wuzgob,", "**yechxy**"]


def make_toxic_text(rng: Random, grade: int) -> str:
    return " ".join(
        [random_text(rng, 100 - 4 * grade), *rng.choices(INSULTS, k=4 * grade)]
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, 0.0, 0.7])
    thresholds = np.array([1.0, 2.5, 5.0])
    dense = rng.poisson(0.8, (8000, 3))
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=8000))
    rows = SparseRows(8000, *np.nonzero(dense), dense[dense > 0])
    model = OrdinalModel.fit(rows, grades, features=3, top_grade=3, penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)
    assert model.exceedance(rows).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.02
    )


@pytest.mark.parametrize("highest_label", [1, 3])
def test_learns_grades_from_ordinal_or_binary_labels(spark, highest_label):
    rng = Random(2)
    rows = [(i, make_toxic_text(rng, i % 4)) for i in range(400)]
    documents = make_documents(
        spark, [*rows, *rows[:9], (None, "x"), (400, None)], "grade"
    )
    labels = [(i, min(i % 4, highest_label)) for i in range(401)] + [
        (None, 1),
        (3, None),
    ]
    model = train_toxicity(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=350
    )

    texts = [
        *(make_toxic_text(rng, grade) for grade in range(4)),
        random_text(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    unseen = make_documents(spark, enumerate(texts), "toxic", "record")
    scored = score_toxicity(unseen, model).orderBy("doc_id").collect()
    assert [row.toxic for row in scored] == [0 < i < 4 for i in range(len(texts))]
    assert [row.grade for row in scored[:4]] == [0, 1, 2, 3]
    assert [row.severity for row in scored[:4]] == pytest.approx([0, 1, 2, 3], abs=0.5)
    assert {row.record for row in scored} == {"own"}


def test_detects_rare_words_in_large_toxic_vocabulary(spark):
    # Made-up insults, for the test only: 1,000 words with six terms each. The last 100 occur less often.
    insults = ["".join(prefix) + "ozzle" for prefix in product("bdfgjkqvxz", repeat=3)]
    abusive = [" ".join([word] * 5) for word in insults]
    toxic = abusive * 5 + abusive[:900]
    harmless = "perfectly harmless sentence about gardening"
    texts = [f"{text} {i}" for i, text in enumerate(toxic + [harmless] * len(toxic))]
    labels = spark.createDataFrame(
        [(i, int(i < len(toxic))) for i in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity(make_documents(spark, enumerate(texts)), labels)

    scored = score_toxicity(
        make_documents(spark, enumerate([*abusive, harmless])), model
    )
    assert [row.text for row in scored.filter("NOT toxic").collect()] == [harmless]
    assert len(model.terms) == 6 * len(insults)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)], [(2, 0), (3, 1)]]
)
def test_degenerate_training_data_flags_no_documents(spark, labels):
    documents = make_documents(
        spark, enumerate(["some words", "other words", "", "12"])
    )
    model = train_toxicity(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert not any(row.toxic for row in score_toxicity(documents, model).collect())


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.1")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    scored = score_toxicity(
        documents, train_toxicity(documents, labels.filter(~is_held_out))
    )
    ground_truth = labels.filter(is_held_out).selectExpr("doc_id", "toxic AS label")
    summary = (
        scored.join(ground_truth, "doc_id")
        .groupBy("label")
        .agg(avg(col("toxic").cast("int")))
    )
    positive_rates = dict(summary.collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.005
