"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from stemhouse.audits import arrivals, geography, keys, profile
from stemhouse.extracts.production import hourly_stems
from stemhouse.operators.changes import keep_latest_per_key
from stemhouse.operators.joins import anti_join
from stemhouse.operators.members import with_member_id
from stemhouse.plans.budget_extract import budget_procedure
from stemhouse.plans.forecasts import build_estimate_rows
from stemhouse.plans.production import build_hourly_fact_rows, refresh_production
from stemhouse.reports import budgets, forecasts, production
from stemhouse.sources.tables import Sources
from tests.builders import at, make_movement, write_table
from tests.compare import data_folder, get_physical_plan

SINGLE_PLAN_QUERIES = [
    hourly_stems,
    budget_procedure,
    production.weekly_production_by_color_class,
    production.production_rollup,
    production.postharvest_peak_hours,
    production.farm_variety_lists,
    production.weekly_distinct_counts,
    forecasts.estimate_accuracy,
    forecasts.projection_vs_production,
    forecasts.grade_mix,
    budgets.budget_vs_production,
    arrivals.lookback_missed_stems,
    keys.lookup_fanout_audit,
    geography.geography_conflicts,
]


def find_table_scans(table: str, plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES)
def test_scans_movements_once_in_jvm_with_filter_pushdown_and_column_pruning(
    spark, query
):
    plan = get_physical_plan(query(spark, data_folder("sf0.001")))
    (scan,) = find_table_scans("movements", plan)
    assert "In(movement_type_id, [AP,EP,RI])" in scan and "movement_id" not in scan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [keys.orphan_key_audit, profile.source_column_profile]
)
def test_multi_column_audit_scans_each_table_once(spark, query):
    plan = get_physical_plan(query(spark, data_folder("sf0.001")))
    assert (
        len(find_table_scans("movements", plan))
        == len(find_table_scans("daily_estimates", plan))
        == 1
    )


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES)
def test_no_broadcast_when_auto_broadcast_is_disabled(spark, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_physical_plan(query(spark, data_folder("sf0.001")))


def test_production_totals_are_scanned_once_and_joined_twice(spark, warehouse, scratch):
    tables = Sources(spark, data_folder("sf0.001"))
    plan = get_physical_plan(
        build_hourly_fact_rows(tables["movements"], tables, warehouse, scratch)
    )
    assert len(find_table_scans("movements", plan)) == 1
    post_join_nodes = [
        node
        for node in plan.split("\n\n")
        if re.search(r"Input.*stems.*_right_key_0", node)
    ]
    assert len(post_join_nodes) == 2


def test_large_batch_is_not_broadcast_even_if_highly_compressible(spark, scratch):
    target_df = spark.range(10**9)
    for row_count, expect_broadcast in ((1_000, True), (1_000_000, False)):
        batch_df = scratch.hold(
            spark.range(row_count).selectExpr("id % 10 AS id")
        ).as_join_side()
        assert (
            "Broadcast" in get_physical_plan(anti_join(target_df, batch_df, ["id"]))
        ) == expect_broadcast


def test_ranking_applies_limit_before_shuffle_and_reuses_exchange(spark):
    top_df = production.top_varieties_per_company(spark, data_folder("sf0.001"))
    top_df.collect()
    assert re.search(r"row_number\(\), 10, Partial", get_physical_plan(top_df))
    assert (
        get_physical_plan(top_df)
        .partition("== Initial Plan ==")[0]
        .count("ReusedExchange")
        >= 1
    )


SKEWED_JOINS = {
    "company and geography": lambda df, tables: build_estimate_rows(
        df, tables, at("2021-02-04")
    ),
    "member ids": lambda df, tables: with_member_id(
        df, tables.code_list("brand"), "brand"
    ),
    "survivors of a keyed load": lambda df, tables: anti_join(
        df, tables["farms"], ["farm_id"]
    ),
    "newest file": lambda df, _: keep_latest_per_key(df, ["farm_id"], ["estimate"]),
}


@pytest.mark.parametrize("join", SKEWED_JOINS)
def test_aqe_splits_skewed_partition_when_lookup_is_not_broadcast(
    spark, configure, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.shuffle.partitions", 32)
    skewed_key = expr("if(id % 3 = 0, NULL, id)")
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("farm_id"),
        skewed_key.cast("string").alias("brand"),
        xxhash64("id").alias("estimate"),
        lit(date(2021, 2, 4)).alias("production_date"),
    )
    joined_df = SKEWED_JOINS[join](skewed_df, Sources(spark, data_folder("sf0.001")))
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


def test_refresh_prunes_old_source_partitions(spark, sources, warehouse, tmp_path):
    table_path = tmp_path / "movements.parquet"
    recent_rows = [make_movement("2021-02-04T14:00")]
    write_table(
        table_path / "system_date=2021-02-04/a.parquet", "movements", recent_rows
    )
    (table_path / "system_date=2021-02-03").mkdir()
    # Deliberately invalid Parquet: the refresh fails if this partition is read.
    (table_path / "system_date=2021-02-03/a.parquet").write_text("not to be read")
    tables = Sources(
        spark, sources().folder, movements=Sources(spark, tmp_path)["movements"]
    )
    assert refresh_production(tables, warehouse, at("2021-02-04T14:05")) == 1
