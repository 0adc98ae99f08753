"""Small test corpora. All texts and URLs are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003here \x1c but\x85 here",
    "ÉTÉ İstanbul ΟΔΟΣ straße e\u0301 🌹🌹 中文字",
    "it's 2021, isn't it?!  <|endoftext|>  <|startoftext|>x<|ENDOFTEXT|>\n\n",
    "nul\x00inside \u00a0  wide\u3000 gaps ",
    "la " * 300,
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    """Generate `num_words` words from random syllables, with 12 words per line."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + " \n"[i % 12 == 11] for i, word in enumerate(words)).strip()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with up to three partitions and the given extra columns."""
    documents = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        3
    )
    return with_conflicting_columns(documents, *conflicting_columns)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in names))
