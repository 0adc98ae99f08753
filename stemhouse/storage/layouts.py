"""Partitioning schemes for tables. A partition is the smallest unit that a change rewrites."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, hour, lit, pmod, when, xxhash64

from stemhouse.functions.dates import date_key
from stemhouse.operators.shape import quoted

NULL_PARTITION = -1
KEY_BUCKETS = 64
# Out-of-range years and weeks go to the null partition, so that typos do not create partitions.
FILED_YEARS, FILED_WEEKS = (2000, 2099), (1, 53)


class Grain(Enum):
    """The time granularity of a fact table's partitions."""

    MONTH = "month"
    DAY = "day"
    HOUR = "hour"


@dataclass(frozen=True)
class PartitionLayout:
    """An integer partition column `name`, computed by applying `rule` to the table's `columns`.

    Time-based rules are monotonically non-decreasing, so a range of values maps to a range
    of partitions. Rows for which the rule returns null go to a dedicated null partition.
    """

    name: str
    columns: tuple[str, ...]
    rule: Callable[..., Column]

    def partition_of(self, *values: Column) -> Column:
        """Return the partition value for `values`, or for the current row if none are given."""
        partition_value = self.rule(
            *(values or (col(quoted(name)) for name in self.columns))
        )
        return coalesce(partition_value.cast("bigint"), lit(NULL_PARTITION))


SINGLE_PARTITION = PartitionLayout("by_nothing", (), lambda: lit(0))


def by_time(column: str, grain: Grain) -> PartitionLayout:
    """Partition on a timestamp column."""
    if grain is Grain.HOUR:
        return PartitionLayout(
            "by_hour", (column,), lambda ts: date_key(ts).cast("long") * 100 + hour(ts)
        )
    return by_date(column, grain)


def by_date(column: str, grain: Grain) -> PartitionLayout:
    """Partition on a date column. The finest granularity is daily."""
    key_layout = by_date_key(column, grain)
    return replace(key_layout, rule=lambda day: key_layout.rule(date_key(day)))


def by_date_key(column: str, grain: Grain) -> PartitionLayout:
    """Partition on a `yyyyMMdd` column. The finest granularity is daily."""
    if grain is Grain.MONTH:
        return PartitionLayout("by_month", (column,), lambda key: floor(key / 100))
    return PartitionLayout("by_day", (column,), lambda key: key)


def by_week(year: str, week: str, grain: Grain) -> PartitionLayout:
    """Partition weekly data by year at the monthly grain, otherwise by week."""

    def null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
        return when(value.between(*bounds), value)

    if grain is Grain.MONTH:
        return PartitionLayout(
            "by_year", (year,), lambda y: null_if_out_of_range(y, FILED_YEARS)
        )
    return PartitionLayout(
        "by_week",
        (year, week),
        lambda y, w: null_if_out_of_range(y, FILED_YEARS) * 100
        + null_if_out_of_range(w, FILED_WEEKS),
    )


def by_key(keys: Sequence[str]) -> PartitionLayout:
    """Partition on a hash of the key columns, for tables without a time column."""
    return PartitionLayout(
        "by_key", tuple(keys), lambda *cols: pmod(xxhash64(*cols), KEY_BUCKETS)
    )
