"""Sums, ratios and flags that follow the warehouse's null-handling conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def flag_to_int(flag: Column) -> Column:
    """Return 1 for true or a non-zero number and 0 for anything else, including null."""
    return when(flag.cast("boolean"), 1).otherwise(0)
