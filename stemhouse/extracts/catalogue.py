"""Extracts of the lookup tables and product catalogue used by the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stemhouse.functions.measures import flag_to_int
from stemhouse.operators.joins import anti_join, semi_join
from stemhouse.operators.shape import union_by_name
from stemhouse.plans.lookups import farm_companies, latest_geography, filter_production
from stemhouse.plans.products import flatten_catalogue, with_product
from stemhouse.sources.tables import SCHEMAS, Sources

FARMS_WITH_COMPANY_SQL = """
    SELECT farm_id, (
        SELECT min(entry_id) FROM code_lists WHERE list_name = 'company' AND entry_id = company_id
    ) AS company_id
    FROM farms
"""


def farms_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm's company ID, or null if the company is not in the code list."""
    return farm_companies(Sources(spark, data_dir))


CURRENT_BLOCK_GEOGRAPHY_SQL = (
    "SELECT block_id, max(geo_id) AS geo_id FROM geography GROUP BY ALL"
)


def current_block_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's latest geography ID, to which its production is attributed."""
    return latest_geography(Sources(spark, data_dir), "block_id")


HARVESTED_VARIETIES_SQL = """
    SELECT * FROM varieties
    WHERE variety_id IN (
        SELECT variety_id FROM movements WHERE movement_type_id IN ('EP', 'RI', 'AP')
    )
"""


def harvested_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue varieties with at least one production movement."""
    sources = Sources(spark, data_dir)
    return semi_join(
        sources["varieties"], filter_production(sources["movements"]), ["variety_id"]
    )


IDLE_VARIETIES_SQL = f"SELECT * FROM varieties EXCEPT {HARVESTED_VARIETIES_SQL}"


def idle_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue varieties with no production movements."""
    sources = Sources(spark, data_dir)
    return anti_join(
        sources["varieties"], filter_production(sources["movements"]), ["variety_id"]
    )


VARIETY_LABELS_SQL = """
    SELECT variety_id, variety AS variety_name, product AS product_name,
           product_es AS spanish_name, product_es AS botanical_name
    FROM varieties
    LEFT JOIN products USING (product_id)
"""


def variety_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variety's names. Products have no botanical name, so the Spanish name is used."""
    sources = Sources(spark, data_dir)
    return with_product(sources["varieties"], sources).select(
        "variety_id",
        col("variety").alias("variety_name"),
        col("product").alias("product_name"),
        col("product_es").alias("spanish_name"),
        col("product_es").alias("botanical_name"),
    )


VARIETY_REGISTER_SQL = """
    SELECT variety_id, variety, breeder_tax_id, owner_name, owner_date FROM varieties ORDER BY 1
"""


def variety_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variety's breeder and owner, ordered by variety ID."""
    columns = ("variety_id", "variety", "breeder_tax_id", "owner_name", "owner_date")
    return Sources(spark, data_dir)["varieties"].select(*columns).orderBy("variety_id")


VARIETY_COUNTS_BY_PRODUCT_SQL = """
    SELECT product_id, count(*) AS varieties, count(*) FILTER (active) AS active,
           count(*) FILTER (tinted) AS tinted
    FROM varieties
    GROUP BY product_id
"""


def variety_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, active and tinted varieties per product."""
    flag_counts = (
        F.sum(flag_to_int(col(flag))).alias(flag) for flag in ("active", "tinted")
    )
    by_product = Sources(spark, data_dir)["varieties"].groupBy("product_id")
    return by_product.agg(count("*").alias("varieties"), *flag_counts)


def flat_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the current catalogue; the stored one is never updated."""
    sources = Sources(spark, data_dir)
    return flatten_catalogue(sources["varieties"], sources)


VARIETY_COLOR_CLASSES_SQL = """
    SELECT DISTINCT variety_id,
           CASE WHEN product = 'ROSES SPRAY' THEN 'SPRAY'
                WHEN entry_text = 'RED' THEN 'ROJOS'
                ELSE 'COLORES' END AS color_class
    FROM varieties
    LEFT JOIN products USING (product_id)
    LEFT JOIN code_lists ON list_name = 'color' AND entry_id = color_id
"""


def variety_color_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variety's colour class. A colour listed as both red and non-red yields two."""
    return (
        flat_catalogue(spark, data_dir).select("variety_id", "color_class").distinct()
    )


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in SCHEMAS
)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table to detect empty or duplicated extracts before a load."""
    sources = Sources(spark, data_dir)
    return union_by_name(
        sources[table].select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        for table in SCHEMAS
    )
