"""Compute the budget extract from source tables when the planning system cannot supply it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, month, weekofyear, when, year

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.dates import start_of_week, week_start
from stemhouse.functions.measures import safe_ratio
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.lookups import filter_production, with_farm_name
from stemhouse.sources.tables import Sources

# The first and last ISO year that the budget covers.
BUDGET_YEARS = (2018, 2026)


def budget_procedure(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_RUN_TIME,
    years: tuple[int, int] = BUDGET_YEARS,
) -> DataFrame:
    """Return the budget extract for all budgeted years. See `compute_budget_extract`."""
    return compute_budget_extract(Sources(spark, data_dir), as_of, years)


def compute_budget_extract(
    sources: Sources, as_of: datetime, years: tuple[int, int]
) -> DataFrame:
    """Compare projections with gross production per week, farm and product.

    Weeks before the `as_of` week are closed: `stems` is actual production, and `gap` and
    `attainment` compare it with the projection. From that week onwards, `stems` is the projection
    and actuals are excluded. Unmatched farms and products are kept with a null name.
    """
    first_day = datetime.fromisocalendar(years[0], 1, 1).date()
    last_day = datetime.fromisocalendar(years[1] + 1, 1, 1).date() - timedelta(days=1)
    current_week_start = start_of_week(as_of)

    def select_by_week(
        df: DataFrame, date_col: str, stems_col: str, alias: str
    ) -> DataFrame:
        return df.filter(col(date_col).between(first_day, last_day)).select(
            week_start(col(date_col)).alias("week"),
            "farm_id",
            "variety_id",
            col(stems_col).alias(alias),
        )

    closed_week_stems = when(col("work_date") < current_week_start, col("stems"))
    production = filter_production(sources["movements"]).withColumn(
        "stems", closed_week_stems
    )
    by_variety = union_and_sum(
        ["week", "farm_id", "variety_id"],
        select_by_week(
            sources["daily_estimates"],
            "production_date",
            "projection",
            "projected_stems",
        ),
        select_by_week(production, "work_date", "stems", "produced_stems"),
    )
    products = sources["varieties"].join(sources["products"], "product_id")
    by_product = (
        lookup_join(
            by_variety, products.select("variety_id", "product"), ["variety_id"]
        )
        .transform(with_farm_name, sources)
        .groupBy("week", "farm", "product")
        .agg(
            *(F.sum(name).alias(name) for name in ("projected_stems", "produced_stems"))
        )
    )

    thursday = date_add("week", 3)
    is_closed = col("week") < current_week_start
    projected = col("projected_stems")
    actual = col("produced_stems")
    return by_product.select(
        year(thursday).alias("iso_year"),
        weekofyear(thursday).alias("iso_week"),
        month(thursday).alias("month_id"),
        "farm",
        "product",
        thursday.alias("projected_date"),
        is_closed.alias("is_closed"),
        projected,
        actual,
        when(is_closed, actual).otherwise(projected).alias("stems"),
        when(is_closed, actual - projected).alias("gap"),
        when(is_closed, safe_ratio(actual, projected)).alias("attainment"),
    )
