"""Fuzzy matching of words within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from stemhouse.operators.joins import lookup_join


def one_edit_links(words: DataFrame, min_length: int = 0) -> DataFrame:
    """Return edges connecting the ids of words that are equal or one edit apart.

    `words` has two columns: a numeric id and a word. Words shorter than `min_length` only match
    exactly. Each word is indexed by its exact value and by its patterns, formed by substituting or
    inserting a wildcard at one position. Two words share a pattern if and only if they are within
    one code point insertion, deletion or substitution. Linking each word to the lowest id for each
    pattern is therefore sufficient, and the edge count is linear in the text size rather than
    quadratic in the words per pattern. The matching step shuffles only ids and hashes.
    """
    hashes = _pattern_hashes(words.toDF("id", "word").dropna(), min_length)
    id_bounds = hashes.groupBy("a", "b").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    representatives = id_bounds.filter(col("first") < col("last")).drop("last")
    edges = lookup_join(hashes, representatives, ["a", "b"]).select("id", "first")
    return edges.filter(col("id") != col("first"))


def _pattern_hashes(words: DataFrame, min_length: int) -> DataFrame:
    """Return each `id` with the hash pairs (a, b) of its word and patterns, in linear time.

    A pattern's hash is the XOR of its character hashes, indexed from the left before the wildcard
    and from the right after it. All pattern hashes can thus be derived from two cumulative XORs.
    """
    word = col("word")
    pos = col("place")
    char = col("letter")
    # The whole word is appended after its last character; that row also covers insertion at the end.
    chars = when(length(word) >= min_length, regexp_extract_all(word, lit("(?s)."), 0))
    exploded = words.repartition(
        words.sparkSession.sparkContext.defaultParallelism, "id"
    ).select(
        "id",
        when(length(word) >= min_length, length(word)).alias("length"),
        posexplode(array_append(coalesce(chars, array()), word)).alias(
            "place", "letter"
        ),
    )
    is_char = pos < col("length")
    running_window = (
        Window.partitionBy("id").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_hashes(seed: int) -> tuple[Column, Column]:
        left = xxhash64(lit(seed), pos, char)
        right = xxhash64(lit(seed), pos - col("length") - 1, char)
        left, right = (
            when(is_char, char_hash).otherwise(0) for char_hash in (left, right)
        )
        prefix = bit_xor(left).over(running_window).bitwiseXOR(left)
        suffix = (
            bit_xor(right)
            .over(running_window)
            .bitwiseXOR(bit_xor(right).over(full_window))
        )
        substitution = prefix.bitwiseXOR(suffix)
        subst_or_exact = when(is_char, substitution).otherwise(
            xxhash64(lit(seed), char)
        )
        return subst_or_exact, substitution.bitwiseXOR(right)

    subst_or_exact, insertion = (
        struct(a.alias("a"), b.alias("b"))
        for a, b in zip(build_hashes(1), build_hashes(2))
    )
    patterns = array(subst_or_exact, when(col("length").isNotNull(), insertion))
    hashes = exploded.withColumn("both", patterns).select(
        "id", explode("both").alias("pattern")
    )
    return hashes.filter(col("pattern").isNotNull()).select("id", "pattern.*")
