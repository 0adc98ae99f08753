"""Queries that run each corpus operator on a full table, reducing texts and token ids to digests.

The results are reports for inspection or comparison between runs. To get cleaned texts, token ids
or output files, call the operators directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from stemhouse.llm.bpe import round_trip
from stemhouse.llm.capture_index import build_capture_index
from stemhouse.llm.columns import or_empty, words
from stemhouse.llm.embeddings import find_near_duplicate_vectors
from stemhouse.llm.packing import tokenize_and_split, pack_pieces
from stemhouse.llm.quality import apply_quality_rules, with_quality_metrics
from stemhouse.llm.sharding import assign_shards
from stemhouse.llm.simhash import find_near_duplicate_groups
from stemhouse.llm.substrings import remove_repeated_passages
from stemhouse.llm.tables import read_documents, read_table
from stemhouse.llm.tokens import TOKEN_ID_DTYPE, tokenizer_file
from stemhouse.llm.toxicity import score_toxicity, train_toxicity
from stemhouse.llm.url_filter import (
    ListedRule,
    classify_urls,
    longest_matching_rule,
    mine_block_rules,
)
from stemhouse.llm.url_parts import url_host, url_path
from stemhouse.llm.warc import read_archives, write_archives
from stemhouse.storage.scratch import Scratch

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
LISTED_RULES = (
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes at its language's tolerance."""
    documents = read_documents(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels")
    metrics_df = with_quality_metrics(documents.select("doc_id", "lang", "text")).drop(
        "text"
    )
    evaluated = apply_quality_rules(metrics_df, labels, Scratch.for_session(spark))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "excess", "tolerance"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of each cleaned text."""
    documents = read_documents(spark, sf_dir)
    cleaned_digest = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(documents, Scratch.for_session(spark), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", cleaned_digest)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 2)."""
    documents = read_documents(spark, sf_dir)
    scratch = Scratch.for_session(spark)
    groups = find_near_duplicate_groups(
        documents, scratch, shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_captures(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back and return their merged capture index entries.

    If `folder` is not given, the archives are written to session-scoped scratch storage.
    """
    pages = read_table(spark, sf_dir, "pages")
    scratch = Scratch.for_session(spark)
    archives = write_archives(pages, folder or f"{scratch.uri}/archives", scratch)
    index = build_capture_index(read_archives(archives, payloads=False), scratch)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "index_no", "capture_no", "n_captures")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using the listed rules, falling back to mined rules.

    Rules are mined from labelled pages. A page counts as bad if it is labelled toxic or low
    quality, or if a listed rule blocks it.
    """
    scratch = Scratch.for_session(spark)
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    is_bad = F.max((col("quality") == 0) | (col("toxic") > 0)).alias("bad")
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy(col("doc_id").alias("page_id"))
        .agg(is_bad)
    )
    listed_verdict = longest_matching_rule(
        LISTED_RULES, url_host("url"), url_path("url")
    )["verdict"]
    labelled = pages.distinct().join(labels, "page_id")
    labelled = labelled.withColumn(
        "bad", col("bad") | listed_verdict.eqNullSafe("block")
    )
    mined_rules = mine_block_rules(labelled, scratch)
    return classify_urls(pages, LISTED_RULES, mined_rules, scratch).drop("url")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    documents = read_documents(spark, sf_dir)
    pieces = tokenize_and_split(
        documents, tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    digests = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(digests, Scratch.for_session(spark))


def shard_places(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, so adding one redistributes all rows; `grown_shard` is null.
    """
    text = or_empty("text").cast("binary")
    digests = read_documents(spark, sf_dir).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    scratch = Scratch.for_session(spark)
    sharded = assign_shards(scratch.hold(digests).rows, scratch, shards)
    return sharded.select(
        *digests.columns, strategy, "shard", "slot", grown_shard, "row_no"
    )


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = read_documents(spark, sf_dir)
    return round_trip(documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and its group."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, Scratch.for_session(spark))


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity, grade, and `toxic` and `kept` flags."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    model = train_toxicity(documents, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(documents, model).drop("text").withColumn("kept", ~col("toxic"))
    )
