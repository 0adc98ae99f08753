"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    extract,
    floor,
    hour,
    lit,
    month,
    timestamp_seconds,
    trim,
    trunc,
    when,
    year,
)

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_key(day: Column) -> Column:
    """Return the integer `yyyyMMdd` date key used by fact tables."""
    return year(day) * 10000 + month(day) * 100 + F.day(day)


def floor_hour(ts: Column) -> Column:
    """Truncate to the hour. `date_trunc` would apply the session time zone and its DST gaps."""
    return floor_day(ts) + lit(timedelta(hours=1)) * hour(ts)


def floor_day(ts: Column) -> Column:
    """Truncate to the start of the day, as `timestamp_ntz`."""
    return ts.cast("date").cast("timestamp_ntz")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def start_of_week(run_time: datetime) -> date:
    """Return the Monday on or before `run_time`."""
    return run_time.date() - timedelta(days=run_time.weekday())


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return extract(lit("YEAROFWEEK"), day)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def to_utc_instant(ts: Column) -> Column:
    """Interpret a `timestamp_ntz` as UTC at second precision; watermarks accept only instants."""
    return timestamp_seconds(seconds_between(timestamp_ntz_literal(EPOCH), ts))


def parse_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Trim and parse `yyyy-MM-dd[( |T)HH:mm:ss[.ffffff]]` text, returning null if it is invalid.

    A plain cast is too lenient for ingestion: it accepts `2021` and `2021-2-4 7` as timestamps.
    """
    trimmed = trim(text)
    well_formed = trimmed.rlike(rf"\A{ISO_DATE_PATTERN}([ T]{ISO_TIME_PATTERN})?\z")
    return when(well_formed, trimmed.try_cast("timestamp_ntz"))
