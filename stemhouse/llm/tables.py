"""Readers for the corpus tables.

| Table        | Columns                                |
| ------------ | -------------------------------------- |
| `documents`  | doc_id, text, lang, source, n_chars    |
| `labels`     | doc_id, quality (1 is good), toxic     |
| `pages`      | page_id, url, html                     |
| `embeddings` | vec_id, embedding, label               |
"""

from pyspark.sql import DataFrame, SparkSession

from stemhouse.storage.locations import Location

BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents, repartitioning across all cores if the input is too small for Spark to split."""
    documents = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, f"{folder}/documents.parquet").size() < n_cores * BYTES_PER_CORE
    )
    return documents.repartition(n_cores) if is_small else documents
