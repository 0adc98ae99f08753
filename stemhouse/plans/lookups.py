"""Production filters and dimension lookups shared by loads and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stemhouse.conventions import PRODUCTION_TYPES
from stemhouse.functions.dates import week_start
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.shape import union_by_name
from stemhouse.sources.tables import Sources


def filter_production(movements: DataFrame, *required: str) -> DataFrame:
    """Return the production movements with no nulls in the `required` columns."""
    production = movements.filter(col("movement_type_id").isin(*PRODUCTION_TYPES))
    return having(production, *required)


def having(rows: DataFrame, *required: str) -> DataFrame:
    """Drop rows with nulls in `required` columns. Unlike `dropna`, supports predicate pushdown."""
    for name in required:
        rows = rows.filter(col(name).isNotNull())
    return rows


def farm_companies(sources: Sources) -> DataFrame:
    """Return each farm's `company_id`, or null if it is not in the company code list."""
    company_ids = (
        sources.code_list("company", key="listed_id").select("listed_id").distinct()
    )
    return (
        sources["farms"]
        .join(company_ids, col("company_id") == col("listed_id"), "left")
        .select("farm_id", col("listed_id").alias("company_id"))
    )


def latest_geography(sources: Sources, key: str) -> DataFrame:
    """Return the latest (highest) `geo_id` per `key`, either `block_id` or `farm_id`."""
    return sources["geography"].groupBy(key).agg(F.max("geo_id").alias("geo_id"))


def farm_company_geography(sources: Sources) -> DataFrame:
    """Combine each farm's company and latest geography so that facts need only one join."""
    return (
        union_by_name([farm_companies(sources), latest_geography(sources, "farm_id")])
        .groupBy("farm_id")
        .agg(F.max("company_id").alias("company_id"), F.max("geo_id").alias("geo_id"))
    )


def with_company(rows: DataFrame, sources: Sources) -> DataFrame:
    """Add the `company_id` of each row's farm."""
    return lookup_join(rows, farm_companies(sources), ["farm_id"])


def with_farm_name(rows: DataFrame, sources: Sources) -> DataFrame:
    """Add the farm name as `farm`, the identifier used by budgets and workbooks."""
    farm_names = sources["farms"].select("farm_id", col("farm_name").alias("farm"))
    return lookup_join(rows, farm_names, ["farm_id"])


def weekly_farm_stems(sources: Sources) -> DataFrame:
    """Sum produced `stems` per `week_start` and non-null `farm`. Same-named farms are not merged."""
    return (
        filter_production(sources["movements"], "work_date")
        .groupBy("farm_id", week_start(col("work_date")).alias("week_start"))
        .agg(F.sum("stems").alias("stems"))
        .transform(with_farm_name, sources)
        .transform(having, "farm")
        .drop("farm_id")
    )


def with_variety_name(rows: DataFrame, sources: Sources) -> DataFrame:
    """Add the name of each row's variety."""
    return lookup_join(
        rows, sources["varieties"].select("variety_id", "variety"), ["variety_id"]
    )
