"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the output of the previous stage, and the corpus table directory.
All but the last preserve their input columns. The quality stage drops null, empty and short texts,
and the near-duplicate stage drops duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from stemhouse.llm.packing import tokenize_and_split, pack_pieces
from stemhouse.llm.quality import apply_quality_rules, with_quality_metrics
from stemhouse.llm.queries import TRAINING_TOKENIZER
from stemhouse.llm.simhash import drop_near_duplicates
from stemhouse.llm.substrings import remove_repeated_passages
from stemhouse.llm.tables import read_documents, read_table
from stemhouse.llm.tokens import tokenizer_file
from stemhouse.llm.toxicity import score_toxicity, train_toxicity
from stemhouse.storage.scratch import Scratch

OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus documents."""
    model = train_toxicity(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    scored = score_toxicity(_alias_passthrough_columns(docs), model)
    return _restore_column_names(scored.filter(~col("toxic")), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules, calibrated per language on this input."""
    labels = read_table(spark, sf_dir, "labels")
    evaluated = apply_quality_rules(
        with_quality_metrics(_alias_passthrough_columns(docs)),
        labels,
        Scratch.for_session(spark),
    )
    return _restore_column_names(evaluated.filter("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per near-duplicate cluster."""
    return drop_near_duplicates(
        docs, Scratch.for_session(spark), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and recompute `n_chars`. Documents left empty are retained."""
    cleaned = remove_repeated_passages(
        _alias_passthrough_columns(docs), Scratch.for_session(spark), window=35
    )
    return _restore_column_names(cleaned, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    chunks = tokenize_and_split(docs, tokenizer_file(TRAINING_TOKENIZER))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), Scratch.for_session(spark)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    scratch = Scratch.for_session(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.hold(stage(spark, docs, sf_dir), name).rows
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in OPERATOR_INPUT_COLUMNS else f"own_{index}"
            for index, name in indexed_columns
        )
    )


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
