"""Audits of how blocks reassigned between farms affect production-versus-estimate comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, max_by

from stemhouse.functions.measures import total
from stemhouse.operators.components import connected_components, with_component
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.lookups import having, latest_geography, filter_production
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production whose block's latest geography record has a different or null farm."""
    sources = Sources(spark, data_dir)
    geography_by_block = sources["geography"].groupBy("block_id")
    latest_block_geo = geography_by_block.agg(
        F.max("geo_id").alias("block_geo_id"),
        max_by("farm_id", "geo_id").alias("booked_farm_id"),
    )
    latest_farm_geo = latest_geography(sources, "farm_id").withColumnRenamed(
        "geo_id", "farm_geo_id"
    )
    aggregates = {
        "row_count": count("*"),
        "stems": total("stems"),
        "first_date": F.min("work_date"),
        "last_date": F.max("work_date"),
    }
    return (
        filter_production(sources["movements"], "block_id", "farm_id")
        .groupBy("block_id", "farm_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .transform(lookup_join, latest_block_geo, ["block_id"])
        .filter(
            col("block_geo_id").isNotNull() & ~equal_null("booked_farm_id", "farm_id")
        )
        .transform(lookup_join, latest_farm_geo, ["farm_id"])
        .select(
            "block_id",
            "farm_id",
            "block_geo_id",
            "booked_farm_id",
            "farm_geo_id",
            *aggregates
        )
    )


def farm_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group farms connected by block transfers, so that their history stays comparable.

    Each farm that has owned a block gets one edge to the block's minimum `farm_id`, rather than
    an edge to every other owner.
    """
    sources = Sources(spark, data_dir)
    farm_geography = having(sources["geography"], "farm_id")
    farm_blocks = having(farm_geography, "block_id")
    anchors = farm_blocks.groupBy("block_id").agg(F.min("farm_id").alias("anchor"))
    edges = lookup_join(farm_blocks, anchors, ["block_id"]).select("farm_id", "anchor")

    farm_totals = union_and_sum(
        ["farm_id"],
        farm_geography.select("farm_id", lit(1).alias("listings")),
        anchors.select(col("anchor").alias("farm_id"), lit(1).alias("blocks")),
        filter_production(sources["movements"], "farm_id").select("farm_id", "stems"),
    ).filter(col("listings") > 0)
    scratch = Scratch.for_session(spark)
    farms_with_component = with_component(
        farm_totals, "farm_id", connected_components(edges, scratch)
    )
    farms = scratch.hold(farms_with_component).rows
    group_totals = farms.groupBy("component").agg(
        F.min("farm_id").alias("group_id"),
        count("*").alias("group_farms"),
        F.sum("blocks").alias("group_blocks"),
        F.sum("stems").alias("group_stems"),
    )
    members = farms.select("farm_id", "component")
    return lookup_join(members, group_totals, ["component"]).drop("component")
