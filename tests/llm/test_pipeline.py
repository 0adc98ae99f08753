from random import Random

import pytest

import corpus_pipeline
from stemhouse.llm import queries
from stemhouse.llm.tables import read_table
from tests.compare import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    split_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.archived_captures,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.shard_places,
    queries.token_round_trips,
    queries.embedding_groups,
    queries.toxicity_grades,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = read_table(spark, data_folder("sf0.001"), name)
        table.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_drops_only_expected_documents(spark, scratch, tmp_path):
    rng = Random(1)
    passage = random_text(rng, 55)
    suffix = random_text(rng, 60)
    clean = {i: random_text(rng, 80) for i in range(100)} | {
        None: random_text(rng, 20_000)
    }
    # "grozzle" and "wuzgob" are made-up insults.
    toxic = {
        i: f"{random_text(rng, 80)} grozzle wuzgob grozzle" for i in range(100, 130)
    }
    low_quality = {i: random_text(rng, 80).replace(" ", " | ") for i in range(130, 140)}
    low_quality |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    duplicates = {200: clean[0], 201: clean[1].capitalize()}
    overlapping = {
        210: f"{passage} {suffix}",
        211: passage.replace("\n", " ") + " end" * 4,
    }
    texts = clean | toxic | low_quality | duplicates | overlapping
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA)
    docs = with_conflicting_columns(
        docs, "toxic", "kept", "n_words", "key", "own_0", "a.b"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [
        (i, int(i not in low_quality), int(i in toxic)) for i in range(140) if i % 7
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        filters, (toxic, low_quality, duplicates, {}), strict=True
    ):
        docs = scratch.hold(stage(spark, docs, str(tmp_path))).rows
        remaining_ids -= set(dropped)
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    output_rows = docs.collect()
    assert len(output_rows) == len(remaining_ids) and {
        row[5:] for row in output_rows
    } == {("own",) * 6}
    assert {row.doc_id: row.text for row in output_rows} == clean | {
        210: suffix,
        211: "end end end end",
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)
    pieces = pack(spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids
    assert sum(piece.length for piece in pieces) > sum(
        len(split_words(row.text)) for row in output_rows
    )
