"""Expressions over the `cells` and `date1904` columns of a parsed workbook row."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    date_add,
    datediff,
    floor,
    lit,
    make_dt_interval,
    map_entries,
    map_filter,
    nullif,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, TimestampNTZType

from stemhouse.functions.dates import parse_timestamp, timestamp_ntz_literal
from stemhouse.functions.parsing import parse_number, parse_text

# Epochs of Excel's 1900 and 1904 date systems.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)
SECONDS_PER_DAY = 86_400


def cell_text(header: str) -> Column:
    """Return the cell text for `header`, or null if the cell is empty or the header is missing."""
    return col("cells")[header]["text"]


def parse_cell(header: str, data_type: DataType) -> Column:
    """Parse the cell for `header` as `data_type`, returning null if it is invalid."""
    text = cell_text(header)
    if not isinstance(data_type, (DateType, TimestampNTZType)):
        return parse_text(text, data_type)
    stored_as_number = col("cells")[header]["kind"].isin("number", "date")
    parsed = coalesce(
        _parse_excel_serial(text, data_type), parse_timestamp(text).cast(data_type)
    )
    return when(stored_as_number, parsed).otherwise(parse_text(text, data_type))


def _parse_excel_serial(text: Column, data_type: DataType) -> Column:
    """Convert days since the workbook's epoch to a date or a millisecond-precision timestamp."""
    days = parse_number(text, DoubleType())
    epoch = when(col("date1904"), lit(EPOCH_1904)).otherwise(lit(EPOCH_1900))
    min_days, max_days = (
        datediff(timestamp_ntz_literal(limit), epoch) for limit in (date.min, date.max)
    )
    whole_days = when((days >= min_days) & (days < max_days + 1), floor(days)).cast(
        "int"
    )
    day = date_add(epoch, whole_days)
    if isinstance(data_type, DateType):
        return day
    seconds = ((days - whole_days) * SECONDS_PER_DAY).cast("decimal(8,3)")
    return day.cast("timestamp_ntz") + make_dt_interval(secs=seconds)


def format_extra_cells(known_headers: Sequence[str]) -> Column:
    """Format non-empty unmapped cells as `header=text|...`, sorted by header; null if none."""
    extras = map_filter(
        "cells", lambda name, cell: cell.isNotNull() & ~name.isin(*known_headers)
    )
    entries = sort_array(map_entries(extras))
    pairs = transform(
        entries, lambda entry: concat_ws("=", entry.key, entry.value.text)
    )
    return nullif(array_join(pairs, "|"), lit(""))
