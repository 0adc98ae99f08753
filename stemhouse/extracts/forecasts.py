"""Extracts of the intermediate steps from daily forecasts to the estimate and projection facts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.dates import week_start
from stemhouse.functions.measures import total
from stemhouse.operators.joins import lookup_join, semi_join
from stemhouse.operators.shape import conform_to_schema
from stemhouse.plans import forecasts
from stemhouse.plans.calendar import filter_iso_calendar, with_iso_week
from stemhouse.plans.lookups import farm_company_geography, having
from stemhouse.sources.tables import Sources

FORECASTS_OF_PERIOD_SQL = """
    SELECT * FROM daily_estimates
    WHERE production_date BETWEEN DATE '2020-01-01' AND DATE '2021-04-04'
"""


def forecasts_of_period(
    spark: SparkSession,
    data_dir: str,
    period: forecasts.Window = (date(2020, 1, 1), date(2021, 4, 4)),
) -> DataFrame:
    """Return the daily forecasts within the inclusive date range `period`."""
    return forecasts.forecasts_in_window(Sources(spark, data_dir), period)


FORECASTS_IN_HORIZON_SQL = """
    WITH ends AS (
        FROM week_calendar
        WHERE calendar_type = 'ISO' AND calendar_date IN (DATE '2021-02-04', DATE '2021-04-01')
    )
    SELECT * FROM daily_estimates
    WHERE production_date >= (SELECT min(week_start) FROM ends)
      AND production_date <= (SELECT max(week_end) FROM ends)
"""


def forecasts_in_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the forecasts read by a projection refresh: the week of `as_of` and the next eight."""
    sources = Sources(spark, data_dir)
    return forecasts.forecasts_in_window(
        sources, forecasts.projection_window(sources, as_of, None)
    )


FORECASTS_WITH_PLACE_SQL = """
    SELECT e.*, company_id,
           (SELECT max(geo_id) FROM geography g
            WHERE g.farm_id IS NOT DISTINCT FROM e.farm_id) AS geo_id
    FROM daily_estimates e
    LEFT JOIN (
        FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    ) USING (farm_id)
"""


def forecasts_with_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily forecast with the company and geography that the facts book it to."""
    sources = Sources(spark, data_dir)
    return lookup_join(
        sources["daily_estimates"], farm_company_geography(sources), ["farm_id"]
    )


DOMESTIC_SHARES_SQL = """
    SELECT production_date, farm_id::VARCHAR AS farm_id, variety_id::VARCHAR AS variety_id,
           grade_id::VARCHAR AS grade_id, domestic_pct::DOUBLE AS domestic_pct
    FROM daily_estimates
"""


def domestic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic market shares as doubles with string IDs, for spreadsheets and charts."""
    return conform_to_schema(
        Sources(spark, data_dir)["daily_estimates"],
        "production_date date, farm_id string, variety_id string, grade_id string, "
        "domestic_pct double",
    )


FORECAST_SPAN_SQL = """
    SELECT min(week_start) AS first_day, max(week_end) AS last_day
    FROM week_calendar
    WHERE calendar_type = 'ISO' AND calendar_date IN (SELECT production_date FROM daily_estimates)
"""


def forecast_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, in whole calendar weeks, needed to backfill all forecasts."""
    sources = Sources(spark, data_dir)
    calendar_df = filter_iso_calendar(sources["week_calendar"])
    days_df = semi_join(
        calendar_df, sources["daily_estimates"], {"calendar_date": "production_date"}
    )
    return days_df.agg(
        F.min("week_start").alias("first_day"), F.max("week_end").alias("last_day")
    )


FORECAST_CALENDAR_SQL = """
    SELECT DISTINCT production_date AS calendar_date, 'ISO' AS calendar_type,
           date_trunc('week', production_date)::DATE AS week_start, week_start + 3 AS week_mid,
           week_start + 6 AS week_end, isoyear(production_date)::INTEGER AS iso_year,
           month(week_mid)::INTEGER AS month_id, week(production_date)::INTEGER AS iso_week
    FROM daily_estimates
    WHERE production_date IS NOT NULL
"""


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an ISO calendar row for every distinct forecast date."""
    dated_df = having(Sources(spark, data_dir)["daily_estimates"], "production_date")
    return with_iso_week(
        dated_df.select(col("production_date").alias("calendar_date")).distinct()
    )


PROJECTION_SCHEDULE_SQL = """
    SELECT date_trunc('week', production_date)::DATE AS week_start,
           coalesce(sum(projection), 0)::BIGINT AS stems, week_start - 56 AS first_loaded_on
    FROM daily_estimates
    WHERE production_date IS NOT NULL
    GROUP BY week_start
"""


def projection_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected stems per week and the date each week enters the refresh horizon."""
    return (
        having(Sources(spark, data_dir)["daily_estimates"], "production_date")
        .groupBy(week_start(col("production_date")).alias("week_start"))
        .agg(total("projection").alias("stems"))
        .withColumn(
            "first_loaded_on", date_sub("week_start", forecasts.PROJECTION_HORIZON.days)
        )
    )
