"""Audits of budget lines that cannot be matched to production: unknown farms and invalid weeks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date, pmod, weekofyear, when

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.measures import total
from stemhouse.functions.spelling import plain_form
from stemhouse.operators.joins import anti_join, lookup_join
from stemhouse.operators.shape import union_by_name, with_constants
from stemhouse.plans.calendar import search_year_range, week_midpoints
from stemhouse.plans.lookups import having
from stemhouse.sources.tables import Sources

BUDGET_TABLES = ("budget_staging", "budget_results")


def _budget_lines(sources: Sources) -> DataFrame:
    columns = ("iso_year", "iso_week", "farm", "stems")
    return union_by_name(
        with_constants(sources[name].select(*columns), table_name=name)
        for name in BUDGET_TABLES
    )


def _impact_aggregates() -> list[Column]:
    return [count("*").alias("line_count"), total("stems").alias("stems")]


def unknown_budget_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List budget farm names missing from the farms table, with a suggested correction.

    A name is suggested only if it is the sole match after trimming and normalizing case and
    Unicode form.
    """
    sources = Sources(spark, data_dir)
    farm_names = having(sources["farms"], "farm_name").select("farm_name").distinct()
    suggestions = (
        farm_names.withColumn("plain", plain_form(col("farm_name")))
        .groupBy("plain")
        .agg(when(count("*") == 1, F.min("farm_name")).alias("suggested_farm"))
    )
    return (
        having(_budget_lines(sources), "farm")
        .groupBy("table_name", "farm")
        .agg(*_impact_aggregates())
        .transform(anti_join, farm_names, {"farm": "farm_name"})
        .withColumn("plain", plain_form(col("farm")))
        .transform(lookup_join, suggestions, ["plain"])
        .drop("plain")
    )


def impossible_budget_weeks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the budget year/week pairs that cannot be resolved to a date at `as_of`.

    `problem` is the first reason that applies: `incomplete` (null year or week), `no_such_week`
    (invalid ISO week), `year_not_searched` (outside the search range for that run time), or
    `not_in_calendar` (missing from the supplied calendar).
    """
    sources = Sources(spark, data_dir)
    year_range = search_year_range(as_of)
    year, week = col("iso_year"), col("iso_week")
    # 28 December always falls in its year's last ISO week, and calendars repeat every 400 years.
    last_week = weekofyear(make_date(2000 + pmod(year, 400), lit(12), lit(28)))
    problem = (
        when(year.isNull() | week.isNull(), "incomplete")
        .when(~week.between(1, last_week), "no_such_week")
        .when(~year.between(*year_range), "year_not_searched")
        .otherwise("not_in_calendar")
    )
    return (
        _budget_lines(sources)
        .groupBy("table_name", "iso_year", "iso_week")
        .agg(problem.alias("problem"), *_impact_aggregates())
        .join(
            week_midpoints(sources["week_calendar"], *year_range),
            ["iso_year", "iso_week"],
            "left",
        )
        .filter(col("week_mid").isNull())
        .select("table_name", "iso_year", "iso_week", "problem", "line_count", "stems")
    )
