"""Tests for queries with no exact SQL equivalent: sketches, fuzzy matching and ML models."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import floor
from unicodedata import normalize

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from stemhouse.audits.arrivals import arrival_delay_quantiles
from stemhouse.audits.brands import brand_merge_groups
from stemhouse.audits.profile import (
    LARGE_TABLES,
    profile_columns,
    source_column_profile,
)
from stemhouse.models import harvest
from stemhouse.models.seasons import variety_season_clusters
from stemhouse.reports.production import weekly_distinct_counts
from stemhouse.sources.tables import Sources
from tests.builders import make_movement
from tests.compare import assert_same_rows, data_folder
from tests.plain_feeds import table
from tests.plain_groups import reference_components, one_edit_apart


def produced(data_dir: str) -> list[dict]:
    dated_rows = (row for row in table(data_dir, "movements") if row["work_date"])
    return [row for row in dated_rows if row["movement_type_id"] in ("EP", "RI", "AP")]


def approx_distinct_count(rows: list[dict], column: str):
    exact_count = len({row[column] for row in rows} - {None})
    return pytest.approx(exact_count, rel=0.02)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays_by_month = defaultdict(list)
    for row in table(data_dir, "movements"):
        if system_ts := row["system_ts"]:
            delay = floor((row["arrived_ts"] - system_ts).total_seconds())
            delays_by_month[system_ts.date().replace(day=1)].append(delay)
    actual = arrival_delay_quantiles(spark, data_dir).collect()
    assert {row[:4] for row in actual} == {
        (m, len(d), min(d), max(d)) for m, d in delays_by_month.items()
    }
    for month, row_count, _, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank
                for rank, delay in enumerate(sorted(delays_by_month[month]), 1)
                if delay == value
            ]
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_week = defaultdict(list)
    for row in produced(data_dir):
        rows_by_week[
            row["work_date"] - timedelta(days=row["work_date"].weekday())
        ].append(row)
    expected = {}
    for week, rows in rows_by_week.items():
        trailing_rows = [
            row
            for lag in range(8)
            for row in rows_by_week.get(week - timedelta(weeks=lag), [])
        ]
        weekly_counts = (
            approx_distinct_count(rows, column)
            for column in ("variety_id", "block_id", "brand")
        )
        expected[week] = (
            len(rows),
            *weekly_counts,
            approx_distinct_count(trailing_rows, "variety_id"),
        )
    actual = weekly_distinct_counts(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_every_source_column_is_profiled(spark, data_dir):
    expected = {}
    for table_name in LARGE_TABLES:
        rows = table(data_dir, table_name)
        for column in rows[0]:
            null_count = sum(row[column] is None for row in rows)
            expected[table_name, column] = (
                len(rows),
                null_count,
                approx_distinct_count(rows, column),
            )
    actual = source_column_profile(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_profile_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(1_000_000).selectExpr(
        "id % 400000 AS many", "string(NULL) AS none"
    )
    actual = dict(profile_columns(df).select("column_name", "distinct_count").collect())
    assert actual == {"many": pytest.approx(400_000, rel=0.02), "none": 0}


def test_brand_groups_match_pairwise_comparison(spark, data_dir):
    counts = Counter(row["brand"] for row in table(data_dir, "movements"))
    del counts[None]
    normalized = {brand: normalize("NFC", brand.strip(" ").upper()) for brand in counts}

    def is_fuzzy_match(a: str, b: str) -> bool:
        return a == b or (min(len(a), len(b)) >= 6 and one_edit_apart(a, b))

    edges = [
        pair
        for pair in combinations(counts, 2)
        if is_fuzzy_match(*map(normalized.get, pair))
    ]
    expected = [
        (
            brand,
            counts[brand],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for group in reference_components(edges + [(brand,) for brand in counts])
        for brand in group
    ]
    assert_same_rows(brand_merge_groups(spark, data_dir), expected)


def test_harvest_model_outperforms_all_baselines_on_holdout_weeks(spark, warehouse):
    data_dir = data_folder("sf0.01")
    predictions_df = harvest.learned_weekly_harvest(spark, data_dir, warehouse.root)
    cases_df = harvest.build_weekly_cases(Sources(spark, data_dir)).drop("actual_stems")
    prediction_columns = ("predicted_stems", *harvest.FORECAST_COLUMNS)
    error_exprs = (
        F.sum(F.abs(col(name) - col("actual_stems"))) for name in prediction_columns
    )
    model_error, *baseline_errors = (
        predictions_df.join(cases_df, list(harvest.CASE_KEYS)).agg(*error_exprs).first()
    )
    assert model_error < 0.9 * min(baseline_errors)
    scores = spark.read.parquet(warehouse.path("harvest_model_scores")).first()
    assert scores.model_error == pytest.approx(model_error)
    assert scores.estimate_error == baseline_errors[0]


def test_harvest_model_is_robust_to_forecast_outlier(spark, scratch):
    cases_df = harvest.build_weekly_cases(Sources(spark, data_folder("sf0.01")))
    cases_df = scratch.hold(cases_df.filter("week_start <= '2021-01-25'")).rows
    outlier_df = cases_df.orderBy(*harvest.CASE_KEYS).limit(1)
    outlier_df = outlier_df.withColumns(
        {name: col(name) * 100_000 for name in harvest.FORECAST_COLUMNS}
    )
    clean_model, outlier_model = (
        harvest.train(df, scratch)
        for df in (cases_df, cases_df.unionByName(outlier_df))
    )
    assert outlier_model.weights == pytest.approx(clean_model.weights, abs=0.05)


@pytest.mark.parametrize(("later_share", "is_corrected"), [(1, True), (0, False)])
def test_correction_is_selected_only_if_bias_persists_in_holdout(
    spark, later_share, is_corrected
):
    holdout_start = date(2020, 6, 1)
    cases_df = spark.createDataFrame(
        [
            (farm, 1, holdout_start + timedelta(weeks=week), 1000, 0, 0, 0)
            + (1000 + bias * (1 if week < 0 else later_share),)
            for farm, bias in enumerate((-300, 0, 300))
            for week in range(-20, 4)
        ],
        [*harvest.CASE_KEYS, *harvest.FORECAST_COLUMNS, "actual_stems"],
    )
    assert (
        bool(harvest.select_correction_config(cases_df, holdout_start).levels)
        == is_corrected
    )


def test_holdout_actuals_do_not_leak_into_harvest_model(spark, odd_dir, sources):
    training_rows = [
        row for row in produced(odd_dir) if row["work_date"] < date(2020, 12, 7)
    ]
    truncated_sources = sources(
        movements=training_rows[::-1], daily_estimates=table(odd_dir, "daily_estimates")
    )
    full_df, truncated_df = (
        harvest.learned_weekly_harvest(spark, d)
        for d in (odd_dir, truncated_sources.folder)
    )
    assert_same_rows(full_df.drop("actual_stems"), truncated_df.drop("actual_stems"))

    def get_case_key(row: dict, date_column: str) -> tuple:
        return (
            row["farm_id"],
            row["variety_id"],
            row[date_column] - timedelta(days=row[date_column].weekday()),
        )

    estimated_stems = Counter()
    actual_stems = Counter()
    for row in table(odd_dir, "daily_estimates"):
        if (
            date(2020, 12, 7)
            <= (row["production_date"] or date.min)
            <= date(2021, 1, 31)
        ):
            estimated_stems[get_case_key(row, "production_date")] += (
                row["estimate"] or 0
            )
    for row in produced(odd_dir):
        actual_stems[get_case_key(row, "work_date")] += row["stems"] or 0
    expected = [
        (*key, stems, actual_stems[key])
        for key, stems in estimated_stems.items()
        if None not in key
    ]
    in_range_df = full_df.filter("predicted_stems BETWEEN 0 AND 1e9")
    assert_same_rows(in_range_df.drop("predicted_stems"), expected)


def test_varieties_are_assigned_to_nearest_season_centroid(spark, warehouse, configure):
    data_dir = data_folder("sf0.01")
    monthly_stems = defaultdict(lambda: np.zeros(12))
    for row in produced(data_dir):
        if row["variety_id"] is not None and (row["stems"] or 0) > 0:
            monthly_stems[row["variety_id"]][row["work_date"].month - 1] += row["stems"]
    actual = sorted(variety_season_clusters(spark, data_dir, warehouse.root).collect())
    expected = sorted(
        (variety, stems.sum(), stems.argmax() + 1)
        for variety, stems in monthly_stems.items()
    )
    assert [row[:3] for row in actual] == expected

    profiles = np.array([monthly_stems[row.variety_id] / row.stems for row in actual])
    labels = np.array([row.cluster_id for row in actual])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert [row.distance for row in actual] == pytest.approx(
        distances[range(len(actual)), labels]
    )
    stored_clusters = sorted(
        spark.read.parquet(warehouse.path("season_clusters")).collect()
    )
    assert np.allclose([row.mean_profile for row in stored_clusters], centroids)

    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rerun_rows = sorted(variety_season_clusters(spark, data_dir).collect())
    assert [row.cluster_id for row in rerun_rows] == labels.tolist()


def test_identical_profiles_share_a_cluster_on_small_input(spark, sources):
    rows = [
        make_movement(f"2020-0{1 + n % 2}-15", n, variety_id=n) for n in range(1, 6)
    ]
    clusters_df = variety_season_clusters(spark, sources(movements=rows).folder)
    members_df = clusters_df.groupBy("cluster_id").agg(
        sort_array(collect_list("variety_id"))
    )
    assert sorted(row[1] for row in members_df.collect()) == [[1, 3, 5], [2, 4]]
