"""Parse manually entered text into typed values. Invalid values become null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    rtrim,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from stemhouse.functions.dates import parse_date, parse_timestamp

# Capture groups: integer digits, fraction digits, exponent.
NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_integer(text: Column) -> Column:
    """Parse a bigint from a whole number in any notation, such as `3`, `3.0` or `1.2E+3`."""
    trimmed = trim(text)
    integer, fraction, exponent = (
        regexp_extract(trimmed, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = length(rtrim(concat(integer, fraction), lit("0")))
    integer_digits = length(integer) + coalesce(exponent.try_cast("double"), lit(0))
    # Count digits instead of comparing after a cast, which would round away a very small fraction.
    is_whole = significant_digits <= greatest(integer_digits, lit(0))
    return when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint")).when(
        is_whole, parse_number(trimmed, DecimalType(38, 0)).try_cast("bigint")
    )


def parse_number(text: Column, data_type: FractionalType) -> Column:
    """Parse a finite double, or a decimal rounded half away from zero."""
    trimmed = trim(text)
    value = trimmed.try_cast(data_type)
    magnitude = F.abs(trimmed.try_cast("double"))
    if isinstance(data_type, DecimalType):
        # Handle extreme exponents by magnitude, since a cast would expand them digit by digit.
        value = when(magnitude < 1e-40, lit(0).cast(data_type)).when(
            magnitude < 1e40, value
        )
    else:
        value = when(magnitude <= sys.float_info.max, value)
    return when(trimmed.rlike(NUMBER_PATTERN), value)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`. Strings are returned unchanged, without trimming."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text).try_cast(data_type)
        case FractionalType():
            return parse_number(text, data_type)
        case BooleanType():
            return when(text == "TRUE", True).when(text == "FALSE", False)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_timestamp(text)
    raise ValueError(f"text cannot be read as {data_type.simpleString()}")
