"""Audits of orphaned foreign keys and duplicate keys."""

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from stemhouse.functions.measures import total
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.shape import union_by_name
from stemhouse.plans.lookups import filter_production
from stemhouse.plans.products import with_product
from stemhouse.sources.tables import Sources


class ForeignKey(NamedTuple):
    """A child column that references the parent column of the same name, or a code list's ids."""

    child_table: str
    child_column: str
    parent_table: str
    code_list: str | None = None


FOREIGN_KEYS = (
    ForeignKey("movements", "farm_id", "farms"),
    ForeignKey("movements", "block_id", "geography"),
    ForeignKey("movements", "variety_id", "varieties"),
    ForeignKey("daily_estimates", "farm_id", "farms"),
    ForeignKey("daily_estimates", "farm_id", "geography"),
    ForeignKey("daily_estimates", "variety_id", "varieties"),
    ForeignKey("varieties", "product_id", "products"),
    ForeignKey("varieties", "color_id", "code_lists", "color"),
    ForeignKey("products", "master_id", "product_masters"),
    ForeignKey("farms", "company_id", "code_lists", "company"),
)

# The code lists joined into the product dimension, mapped to their join keys.
PRODUCT_LISTS = {
    "color": "color_id",
    "color_group": "color_group_id",
    "product_code": "product_id",
    "product_group": "master_id",
    "product_type": "product_type_id",
}


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values with no parent row, including nulls, with affected row counts.

    Each child table is scanned once for all its keys, and all keys share one anti join.
    """
    sources = Sources(spark, data_dir)
    indexed_keys = list(enumerate(FOREIGN_KEYS))

    def select_child_keys(table: str) -> DataFrame:
        key_structs = (
            struct(lit(key_no).alias("key_no"), col(key.child_column).alias("id"))
            for key_no, key in indexed_keys
            if key.child_table == table
        )
        return sources[table].select(inline(array(*key_structs)))

    def select_parent_keys(key_no: int, key: ForeignKey) -> DataFrame:
        parent = (
            sources.code_list(key.code_list)
            if key.code_list
            else sources[key.parent_table]
        )
        return parent.select(
            lit(key_no).alias("key_no"), col(key.child_column).alias("id")
        )

    child_keys = union_by_name(
        map(select_child_keys, dict.fromkeys(key.child_table for key in FOREIGN_KEYS))
    )
    parent_keys = union_by_name(
        select_parent_keys(key_no, key) for key_no, key in indexed_keys
    ).distinct()
    labels = (
        lit([getattr(key, label) for key in FOREIGN_KEYS])[col("key_no")].alias(label)
        for label in ("child_table", "child_column", "parent_table")
    )
    return (
        child_keys.groupBy("key_no", "id")
        .agg(count("*").alias("row_count"), F.max("id").alias("missing_id"))
        .join(
            parent_keys.withColumnRenamed("id", "missing_id"),
            ["key_no", "missing_id"],
            "left_anti",
        )
        .select(*labels, "missing_id", "row_count")
    )


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find varieties that fan out on duplicate code list entries, with the overcounted stems."""
    sources = Sources(spark, data_dir)
    varieties = with_product(sources["varieties"], sources)
    for name, join_key in PRODUCT_LISTS.items():
        entry_counts = (
            sources.code_list(name, join_key)
            .groupBy(join_key)
            .agg(count("*").alias(name))
        )
        varieties = varieties.join(entry_counts, join_key, "left")

    lists_with_duplicates = concat_ws(
        ",", *(when(col(name) > 1, name) for name in sorted(PRODUCT_LISTS))
    )
    fanout = varieties.fillna(1, list(PRODUCT_LISTS)).select(
        "variety_id",
        reduce(mul, map(col, PRODUCT_LISTS)).alias("dimension_rows"),
        lists_with_duplicates.alias("repeated_lists"),
    )
    production_by_variety = filter_production(sources["movements"]).groupBy(
        "variety_id"
    )
    return (
        fanout.filter(col("dimension_rows") > 1)
        .transform(
            lookup_join,
            production_by_variety.agg(total("stems").alias("stems")),
            ["variety_id"],
        )
        .fillna({"stems": 0})
        .withColumn("overcounted_stems", col("stems") * (col("dimension_rows") - 1))
    )


def estimate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, farm, variety, grade) estimate keys, which the loads double-count.

    `versions` counts a key's distinct sets of measures, so 1 means exact duplicates.
    """
    measures = struct(
        "estimate", "estimate_1", "estimate_2", "projection", "domestic_pct"
    )
    return (
        Sources(spark, data_dir)["daily_estimates"]
        .groupBy("production_date", "farm_id", "variety_id", "grade_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(measures).alias("versions"),
            F.min("estimate").alias("min_estimate"),
            F.max("estimate").alias("max_estimate"),
            F.sum("estimate").alias("loaded_estimate"),
        )
        .filter(col("row_count") > 1)
    )
