"""Week lookups in the source calendar, and ISO calendar generation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    min_by,
    month,
    struct,
    weekofyear,
    when,
    year,
)

from stemhouse.conventions import DEFAULT_RUN_TIME, ISO_CALENDAR
from stemhouse.functions.dates import week_start
from stemhouse.plans.lookups import having
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.warehouse import Warehouse

YEARS_EITHER_SIDE = 10
WEEK_COLUMNS = (
    "week_start",
    "week_mid",
    "week_end",
    "iso_year",
    "month_id",
    "iso_week",
)


def search_year_range(as_of: datetime) -> tuple[int, int]:
    """Return the inclusive year range used to look up budget weeks."""
    return as_of.year - YEARS_EITHER_SIDE, as_of.year + YEARS_EITHER_SIDE


def filter_iso_calendar(calendar: DataFrame) -> DataFrame:
    """Filter to the ISO calendar, whose weeks start on Monday."""
    return calendar.filter(col("calendar_type") == ISO_CALENDAR)


def week_bounds(calendar: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of the weeks containing `dates`."""
    return (
        filter_iso_calendar(calendar)
        .filter(col("calendar_date").isin(*dates))
        .agg(
            F.min("week_start").alias("first_day"), F.max("week_end").alias("last_day")
        )
    )


def week_window(calendar: DataFrame, dates: Sequence[date]) -> tuple[date, date] | None:
    """Return the whole-week range covering `dates`, or None if the calendar lacks either bound."""
    first_day, last_day = week_bounds(calendar, dates).first()
    return (first_day, last_day) if first_day and last_day else None


def week_midpoints(calendar: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return exactly one row per year and week, with its `week_mid` and `week_month`.

    The month is taken from the mid-week date because a week can span two months.
    """
    return (
        having(filter_iso_calendar(calendar), "iso_week")
        .filter(col("iso_year").between(first_year, last_year))
        .filter(col("calendar_date") == col("week_mid"))
        .groupBy("iso_year", "iso_week")
        .agg(
            F.min("week_mid").alias("week_mid"),
            min_by("month_id", "week_mid").alias("week_month"),
        )
    )


def generate_iso_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Generate a daily ISO 8601 calendar. Each week takes its year and month from its Thursday."""
    first_day = date(first_year, 1, 1)
    days = spark.range((date(last_year, 12, 31) - first_day).days + 1)
    return with_iso_week(
        days.select(
            date_add(lit(first_day), col("id").cast("int")).alias("calendar_date")
        )
    )


def with_iso_week(df: DataFrame) -> DataFrame:
    """Add the ISO calendar columns derived from `calendar_date`."""
    monday = week_start(col("calendar_date"))
    thursday = date_add(monday, 3)
    return df.withColumns(
        {
            "calendar_type": lit(ISO_CALENDAR),
            "week_start": monday,
            "week_mid": thursday,
            "week_end": date_add(monday, 6),
            "iso_year": year(thursday),
            "month_id": month(thursday),
            "iso_week": weekofyear("calendar_date"),
        }
    )


def iso_calendar_corrections(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild `dim_calendar` and return the dates missing or incorrect in the source calendar."""
    sources = Sources(spark, data_dir)
    table = Warehouse(spark, root).table("dim_calendar", SCHEMAS["week_calendar"])
    table.reload(generate_iso_calendar(spark, *search_year_range(as_of)))

    week = struct(*WEEK_COLUMNS)
    source_weeks = filter_iso_calendar(sources["week_calendar"]).select(
        "calendar_date", week.alias("supplied")
    )
    mismatch_type = when(col("supplied").isNull(), "missing").otherwise("different")
    return (
        table.read()
        .join(source_weeks, "calendar_date", "left")
        .filter(~week.eqNullSafe(col("supplied")))
        .select("calendar_date", mismatch_type.alias("problem"), *WEEK_COLUMNS)
    )
