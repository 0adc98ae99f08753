"""Deletes, upserts and version filtering as pure DataFrame transformations."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stemhouse.operators.joins import anti_join, lookup_join
from stemhouse.operators.shape import quoted


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND. Reject an empty sequence, which would match every row."""
    if not conditions:
        raise ValueError("at least one condition is needed")
    return reduce(and_, conditions)


def delete_where(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Drop rows that match all conditions. As in SQL, a row is kept if the predicate is null."""
    return df.filter(~all_of(conditions).eqNullSafe(True))


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `batch`, replacing all target rows with a matching key. Keys need not be unique."""
    return anti_join(target, batch, keys).unionByName(batch)


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep all rows with the highest version for each key. Null versions sort first.

    Uses an aggregation instead of a window so that a skewed key is not processed by a single task.
    """
    row_version = struct(*version)
    latest = df.groupBy(*map(quoted, keys)).agg(F.max(row_version).alias("_newest"))
    return (
        lookup_join(df, latest, keys)
        .filter(row_version >= col("_newest"))
        .drop("_newest")
    )
