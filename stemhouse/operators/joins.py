"""Null-safe equi-joins.

No broadcast hints are used. Spark broadcasts the right side if its measured size allows. Otherwise
it shuffles, and adaptive query execution splits skewed left-side keys across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stemhouse.operators.shape import quoted

# Join keys: column names shared by both sides, or a mapping from left names to right names.
Keys = Sequence[str] | Mapping[str, str]


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Left join the lookup's non-key columns, giving one row per match or nulls if unmatched."""
    return _join(rows, lookup, on, "left")


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key has no match in `other`."""
    return _join(rows, _distinct_keys(other, on), on, "left_anti")


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key has a match in `other`."""
    return _join(rows, _distinct_keys(other, on), on, "left_semi")


def _pairs(on: Keys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    """Deduplicate right-side keys, as Spark cannot split right-side skew in semi or anti joins."""
    return rows.selectExpr(*map(quoted, _pairs(on).values())).distinct()


def _join(left: DataFrame, right: DataFrame, on: Keys, how: str) -> DataFrame:
    key_map = _pairs(on)
    aliases = {
        name: f"_right_key_{position}" for position, name in enumerate(key_map.values())
    }
    conditions = (
        f"{quoted(key)} <=> {aliases[right_key]}" for key, right_key in key_map.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())
