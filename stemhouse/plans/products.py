"""The product dimension: the variety catalogue denormalized with its lookup tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from stemhouse.functions.measures import flag_to_int
from stemhouse.operators.joins import anti_join
from stemhouse.operators.shape import conform_to_schema
from stemhouse.sources.tables import Sources
from stemhouse.warehouse import DIM_PRODUCT_SCHEMA, Warehouse

# The product and colour that are reported separately, and the three resulting colour classes.
SPRAY_PRODUCT = "ROSES SPRAY"
RED_COLOR = "RED"
SPRAY_CLASS = "SPRAY"
RED_CLASS = "ROJOS"
OTHER_CLASS = "COLORES"


@dataclass(frozen=True)
class ReclassificationRule:
    """A rule that matches rows whose `searched` column contains `text`.

    It sets the `renamed` column to `text` and overrides the product type.
    """

    searched: str
    text: str
    renamed: str
    product_type_id: int
    product_type: str

    @property
    def assignments(self) -> dict[str, str | int]:
        return {
            self.renamed: self.text,
            "product_type_id": self.product_type_id,
            "product_type": self.product_type,
        }


# Substrings that identify cuttings, propagation material and potted plants, in order of precedence.
RECLASSIFICATION_RULES = (
    ReclassificationRule("product", "PLANTA MADRE", "master", 6, "ESQUEJES"),
    ReclassificationRule("product", "ENRAIZAMIENTO", "master", 6, "ESQUEJES"),
    ReclassificationRule("master", "PROPAG", "product_group", 0, "PROPAGACION"),
    ReclassificationRule("master", "POTTED", "product_group", 0, "POTTED"),
)


def color_class(product: Column, is_red: Column) -> Column:
    """Classify a product as spray rose (any colour), red or other, in that order of precedence."""
    spray_case = when(product == SPRAY_PRODUCT, SPRAY_CLASS)
    return spray_case.when(is_red, RED_CLASS).otherwise(OTHER_CLASS)


def with_product(varieties: DataFrame, sources: Sources) -> DataFrame:
    """Add each variety's product and master. An unmatched `product_id` becomes null."""
    products = sources["products"].join(sources["product_masters"], "master_id", "left")
    return _left_join_lookup(varieties, products, "product_id")


def with_type_and_group(varieties: DataFrame, sources: Sources) -> DataFrame:
    """Add product, master, product type and product group. Duplicate lookup codes fan out rows."""
    with_type = _left_join_lookup(
        with_product(varieties, sources),
        sources.code_list("product_type"),
        "product_type_id",
    )
    return with_type.join(
        sources.code_list("product_group", key="master_id"), "master_id", "left"
    )


def flatten_catalogue(varieties: DataFrame, sources: Sources) -> DataFrame:
    """Build the product dimension rows for `varieties`. Unmatched lookups produce nulls."""
    denormalized = (
        with_type_and_group(varieties, sources)
        .join(sources.code_list("product_code", key="product_id"), "product_id", "left")
        .join(sources.code_list("color"), "color_id", "left")
        .join(sources.code_list("color_group"), "color_group_id", "left")
    )
    derived_cols = {
        "product_botanical": col("product_es"),
        "active": flag_to_int(col("active")),
        "tinted": flag_to_int(col("tinted")),
        "color_class": color_class(col("product"), col("color") == RED_COLOR),
    }
    return conform_to_schema(denormalized.withColumns(derived_cols), DIM_PRODUCT_SCHEMA)


def _left_join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join `lookup` and keep its copy of the join key, so unmatched keys become null."""
    left_df = df.withColumnRenamed(join_key, "_wanted")
    return left_df.join(lookup, col("_wanted") == col(join_key), "left").drop("_wanted")


def reclassify(
    df: DataFrame, rules: tuple[ReclassificationRule, ...] = RECLASSIFICATION_RULES
) -> DataFrame:
    """Apply the first matching rule to each row and record its number in `rule_no`."""
    numbered_rules = list(enumerate(rules, start=1))
    matches = (
        when(col(rule.searched).contains(rule.text), i) for i, rule in numbered_rules
    )
    updated_cols: dict[str, Column] = {}
    for rule_no, rule in numbered_rules:
        for name, value in rule.assignments.items():
            fallback = updated_cols.get(name, col(name))
            updated_cols[name] = when(col("rule_no") == rule_no, value).otherwise(
                fallback
            )
    return df.withColumn("rule_no", coalesce(*matches)).withColumns(updated_cols)


def load_products(
    sources: Sources,
    warehouse: Warehouse,
    load_no: int | None = None,
    apply_rules: bool = False,
) -> int:
    """Append new varieties to the dimension in id order. Existing rows are never updated."""
    dimension = warehouse.dim_product
    new_varieties = anti_join(sources["varieties"], dimension.read(), ["variety_id"])
    new_rows = flatten_catalogue(new_varieties, sources)
    if apply_rules:
        new_rows = reclassify(new_rows)
    return dimension.append(new_rows.orderBy("variety_id"), load_no)


def stored_varieties(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return each stored variety with its load number and whether it is still in the source."""
    source_ids = sources["varieties"].select("variety_id", lit(True).alias("listed"))
    return (
        warehouse.dim_product.read()
        .groupBy("variety_id", "load_no", "active", "product")
        .agg(count("*").alias("stored_rows"))
        .join(source_ids, "variety_id", "left")
        .withColumn("in_source", col("listed").isNotNull())
        .select(
            "variety_id", "load_no", "active", "in_source", "product", "stored_rows"
        )
    )


def product_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the product dimension from the variety catalogue and return the stored rows."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    load_products(sources, warehouse)
    return warehouse.dim_product.read().drop("load_no")


def reclassify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variety's master, type and group after the optional reclassification rules."""
    sources = Sources(spark, data_dir)
    return reclassify(with_type_and_group(sources["varieties"], sources)).select(
        "variety_id",
        "product",
        "master",
        "product_type_id",
        "product_type",
        "product_group",
        "rule_no",
    )
