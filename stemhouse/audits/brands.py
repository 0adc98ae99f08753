"""Audits of brand spelling variants that create duplicates in the auto-populated dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
)

from stemhouse.functions.spelling import plain_form
from stemhouse.operators.components import connected_components, with_component
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.members import with_member_id
from stemhouse.operators.typos import one_edit_links
from stemhouse.plans.lookups import having
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch

# Below this length, names one edit apart are as likely to be different brands as typos.
MIN_TYPO_LENGTH = 6


def _count_brand_spellings(sources: Sources, scratch: Scratch) -> DataFrame:
    """Count movements per exact spelling and add a normalized key. Scans movements only once."""
    spellings = (
        having(sources["movements"], "brand")
        .groupBy("brand")
        .agg(count("*").alias("row_count"))
        .withColumn("brand_key", plain_form(col("brand")))
        .withColumn("spelling_id", monotonically_increasing_id())
    )
    return scratch.hold(spellings).rows


def _with_most_common_spelling(spellings: DataFrame, group_key: str) -> DataFrame:
    """Add each group's most common spelling as `favourite` and variant count as `spellings`."""
    most_common = min_by("brand", struct(-col("row_count"), "brand"))
    group_stats = spellings.groupBy(group_key).agg(
        most_common.alias("favourite"), count("*").alias("spellings")
    )
    return lookup_join(spellings, group_stats, [group_key])


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that differ only in case, surrounding spaces or Unicode normalization form."""
    sources = Sources(spark, data_dir)
    return (
        _count_brand_spellings(sources, Scratch.for_session(spark))
        .filter(col("brand_key") != "")
        .transform(_with_most_common_spelling, "brand_key")
        .filter(col("spellings") > 1)
        .transform(with_member_id, sources.code_list("brand"), "brand")
        .withColumnRenamed("favourite", "preferred")
        .select("brand", "brand_key", "row_count", "preferred", "brand_id")
    )


def brand_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a merge target for each brand, using connected components of names one edit apart."""
    scratch = Scratch.for_session(spark)
    spellings = _count_brand_spellings(Sources(spark, data_dir), scratch)
    edges = one_edit_links(
        spellings.select("spelling_id", "brand_key"), MIN_TYPO_LENGTH
    )
    return (
        with_component(spellings, "spelling_id", connected_components(edges, scratch))
        .transform(_with_most_common_spelling, "component")
        .withColumnsRenamed({"favourite": "merged_brand", "spellings": "group_size"})
        .select("brand", "row_count", "merged_brand", "group_size")
    )
