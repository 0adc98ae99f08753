"""Load daily forecasts into the estimate and projection facts, refreshing whole weeks."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stemhouse.functions.dates import date_key
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.shape import conform_to_schema, with_constants
from stemhouse.plans.calendar import week_window
from stemhouse.plans.lookups import farm_company_geography, having
from stemhouse.sources.tables import Sources
from stemhouse.storage.table import Table
from stemhouse.warehouse import FACT_ESTIMATE_SCHEMA, FACT_PROJECTION_SCHEMA, Warehouse

# An estimate refresh that runs in the last minute of a week also loads the following week.
ESTIMATE_HORIZON = timedelta(minutes=1)
PROJECTION_HORIZON = timedelta(weeks=8)

Window = tuple[date, date]


def estimate_window(sources: Sources, as_of: datetime) -> Window | None:
    """Return the date range for an estimate refresh: the current week."""
    return week_window(
        sources["week_calendar"], [as_of.date(), (as_of + ESTIMATE_HORIZON).date()]
    )


def projection_window(
    sources: Sources, as_of: datetime, start: date | None
) -> Window | None:
    """Return the date range for a projection refresh: the week of `start` to eight weeks ahead."""
    dates = [start or as_of.date(), (as_of + PROJECTION_HORIZON).date()]
    return week_window(sources["week_calendar"], dates)


def forecasts_in_window(sources: Sources, window: Window | None) -> DataFrame:
    """Return the daily forecasts within `window`, or an empty DataFrame if it is None."""
    in_window = col("production_date").between(*window) if window else lit(False)
    return sources["daily_estimates"].filter(in_window)


def build_estimate_rows(
    forecasts: DataFrame, sources: Sources, as_of: datetime
) -> DataFrame:
    """Enrich daily forecasts and conform them to the estimate fact schema."""
    df = with_constants(
        _enrich_forecasts(forecasts, sources, as_of), status=1, grade_pct=0.0
    )
    return conform_to_schema(df, FACT_ESTIMATE_SCHEMA)


def build_projection_rows(
    forecasts: DataFrame, sources: Sources, as_of: datetime
) -> DataFrame:
    """Enrich daily forecasts and conform them to the projection fact schema."""
    df = _enrich_forecasts(forecasts, sources, as_of).withColumnRenamed(
        "projection", "stems"
    )
    return conform_to_schema(df, FACT_PROJECTION_SCHEMA)


def refresh_estimates(
    sources: Sources,
    warehouse: Warehouse,
    as_of: datetime,
    keep_later_weeks: bool = False,
) -> int:
    """Overwrite the estimate fact from the current week onwards.

    Existing estimates for later weeks are deleted as stale unless `keep_later_weeks` is set.
    Set it when backfilling a past week.
    """
    window = estimate_window(sources, as_of)
    batch = build_estimate_rows(forecasts_in_window(sources, window), sources, as_of)
    return _replace_window(warehouse.fact_estimate, batch, window, keep_later_weeks)


def refresh_projections(
    sources: Sources, warehouse: Warehouse, as_of: datetime, start: date | None = None
) -> int:
    """Overwrite the projection fact from the week of `start` (default: the current week) onwards.

    The overwritten range starts where the extract starts, so backfills never create duplicates.
    """
    window = projection_window(sources, as_of, start)
    batch = build_projection_rows(forecasts_in_window(sources, window), sources, as_of)
    return _replace_window(
        warehouse.fact_projection, batch, window, keep_later_weeks=False
    )


def _enrich_forecasts(
    forecasts: DataFrame, sources: Sources, as_of: datetime
) -> DataFrame:
    return (
        lookup_join(forecasts, farm_company_geography(sources), ["farm_id"])
        .withColumn("date_key", date_key(col("production_date")))
        .transform(with_constants, run_ts=as_of)
    )


def _replace_window(
    fact: Table, batch: DataFrame, window: Window | None, keep_later_weeks: bool
) -> int:
    if window is None:
        return 0
    first_key, last_key = (date_key(lit(day)) for day in window)
    return fact.replace_range(batch, first_key, last_key if keep_later_weeks else None)


def estimate_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    built_at: datetime = datetime(2021, 1, 4, 6),
    as_of: datetime = datetime(2021, 1, 31, 23, 59, 30),
) -> DataFrame:
    """Load all dated forecasts into the estimate fact, refresh it at `as_of`, and return it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    dated_forecasts = having(sources["daily_estimates"], "production_date")
    warehouse.fact_estimate.reload(
        build_estimate_rows(dated_forecasts, sources, built_at)
    )
    refresh_estimates(sources, warehouse, as_of)
    return warehouse.fact_estimate.read()


def projection_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[tuple[datetime, date]] = (
        (datetime(2021, 1, 28, 14, 5), date(2020, 1, 1)),
        (datetime(2021, 2, 4, 14, 5), date(2021, 2, 4)),
    ),
) -> DataFrame:
    """Refresh the projection fact once per (run time, start date), and return the stored table."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    for as_of, start in runs:
        refresh_projections(sources, warehouse, as_of, start)
    return warehouse.fact_projection.read()
