"""Test each audit on a small input against hand-computed results."""

from collections.abc import Callable
from datetime import date, timedelta

import pytest

from stemhouse.audits import (
    arrivals,
    brands,
    budgets,
    completeness,
    geography,
    keys,
    profile,
)
from tests.builders import make_movement
from tests.compare import assert_same_rows

DAY = date(2021, 2, 1)
NOON = "2021-02-01T12:00"


@pytest.fixture
def finds(spark, sources) -> Callable:
    """Return a helper that audits the given tables and asserts the exact result rows."""

    def assert_findings(audit: Callable, *expected: tuple, **tables) -> None:
        assert_same_rows(audit(spark, sources(**tables).folder), list(expected))

    return assert_findings


def test_lookback_cutoffs_are_inclusive(finds):
    hourly_limit = timedelta(minutes=65)
    daily_limit = timedelta(hours=12, minutes=5)
    epsilon = timedelta(0, 0, 1)
    delays = {
        1: hourly_limit,
        2: hourly_limit + epsilon,
        4: daily_limit,
        8: daily_limit + epsilon,
    }
    rows = [make_movement(NOON, stems, delay) for stems, delay in delays.items()]
    rows.append(make_movement(NOON, None, work_date=None))
    finds(arrivals.lookback_missed_stems, (DAY, 5, 1, 1, 6, 8, 1), movements=rows)


def test_delay_quantiles_are_not_interpolated(finds):
    rows = [
        make_movement(NOON, late=timedelta(seconds=s))
        for s in (-0.5, 10, 20.9, 30, 1000)
    ]
    finds(
        arrivals.arrival_delay_quantiles,
        (DAY, 5, -1, 1000, 20, 1000, 1000),
        movements=rows,
    )


def test_orphan_audit_includes_null_keys_and_ignores_duplicate_parents(finds):
    finds(
        keys.orphan_key_audit,
        ("movements", "farm_id", "farms", 9, 2),
        ("movements", "variety_id", "varieties", None, 3),
        ("farms", "company_id", "code_lists", 7, 1),
        movements=[make_movement(NOON, farm_id=farm, block_id=5) for farm in (1, 9, 9)],
        farms=[(1, "A", 7)],
        geography=[(1, 5, 1), (2, 5, 1)],
        code_lists=[("color", 7, "RED")],
    )


def test_duplicate_lookup_entries_multiply_join_fanout(finds):
    finds(
        keys.lookup_fanout_audit,
        (1, 6, "color,product_code", 10, 50),
        varieties=[(1, "Twice", 4, 8), (2, "Once", None, 9)],
        products=[(4, "ROSES")],
        code_lists=[
            *[("color", 8, "RED")] * 2,
            *[("product_code", 4, "R")] * 3,
            ("color", 9, ""),
        ],
        movements=[make_movement(NOON, 10, variety_id=1)],
    )


def test_estimate_conflicts_distinguish_duplicates_from_versions(finds):
    estimates = [(1, 5), (1, 5), (None, 5), (None, None), (3, 5)]
    finds(
        keys.estimate_key_conflicts,
        (DAY, 1, None, None, 2, 1, 5, 5, 10),
        (DAY, None, None, None, 2, 2, 5, 5, 5),
        daily_estimates=[
            {"production_date": DAY, "farm_id": f, "estimate": e} for f, e in estimates
        ],
    )


def test_preferred_spelling_is_chosen_by_frequency_then_sort_order(finds):
    finds(
        brands.brand_spelling_variants,
        ("Sol", "SOL", 1, "sol ", 4),
        ("sol ", "SOL", 2, "sol ", None),
        ("MAR", "MAR", 1, "MAR", None),
        ("mar", "MAR", 1, "MAR", None),
        movements=[
            make_movement(NOON, brand=b)
            for b in ("Sol", "sol ", "sol ", "MAR", "mar", "", " ")
        ],
        code_lists=[("brand", 9, "Sol"), ("brand", 4, "Sol")],
    )


def test_brand_merge_is_transitive_and_skips_short_names(finds):
    names = ["flores", "flores", "florex", "florexa", "rosas", "rosal", "flore"]
    finds(
        brands.brand_merge_groups,
        ("flores", 2, "flores", 3),
        ("florex", 1, "flores", 3),
        ("florexa", 1, "flores", 3),
        *((name, 1, name, 1) for name in names[4:]),
        movements=[make_movement(NOON, brand=name) for name in names],
    )


def test_reassigned_block_conflicts_with_previous_farm(finds):
    finds(
        geography.geography_conflicts,
        (5, 1, 2, 2, 3, 1, 4, DAY, DAY),
        geography=[(1, 5, 1), (2, 5, 2), (3, None, 1)],
        movements=[
            make_movement(NOON, 4, farm_id=f, block_id=b)
            for f, b in ((1, 5), (2, 5), (1, 6))
        ],
    )


def test_farms_linked_by_block_transfers_share_lineage(finds):
    finds(
        geography.farm_lineage_groups,
        *((farm, 1, 3, 2, 6) for farm in (1, 2, 3)),
        (4, 4, 1, 0, 0),
        geography=[
            (1, 5, 3),
            (2, 5, 2),
            (3, 6, 2),
            (4, 6, 1),
            (5, None, 4),
            (6, None, 1),
        ],
        movements=[make_movement(NOON, 3, farm_id=farm) for farm in (1, 3, 9)],
    )


def test_profile_counts_nulls_separately_from_distinct_values(spark, sources):
    tables = sources(farms=[(1, "", None), (2, "", None), (3, None, None)])
    assert_same_rows(
        profile.source_column_profile(spark, tables.folder, ["farms"]).drop(
            "table_name"
        ),
        [("farm_id", 3, 0, 3), ("farm_name", 3, 1, 1), ("company_id", 3, 3, 0)],
    )


def test_farm_is_suggested_only_for_unambiguous_match(finds):
    finds(
        budgets.unknown_budget_farms,
        ("budget_results", "la loma ", 2, 4, "La Loma"),
        ("budget_results", "sol", 1, 2, None),
        farms=[(1, "La Loma"), (2, "La Loma"), (3, "Sol"), (4, "SOL")],
        budget_results=[
            {"farm": f, "stems": 2} for f in ["la loma "] * 2 + ["sol", "Sol", None]
        ],
    )


def test_reports_reason_for_each_unresolved_budget_week(finds):
    reasons = {
        (2021, None): "incomplete",
        (2021, 53): "no_such_week",
        (2021, 0): "no_such_week",
        (1999, 10): "year_not_searched",
        (2010, 10): "year_not_searched",
        (2032, 10): "year_not_searched",
        (2**31 - 1, 10): "year_not_searched",
        (2011, 10): "not_in_calendar",
        (2020, 53): "not_in_calendar",
    }
    midweek_dates = [date(2021, 3, 11), date(2032, 3, 4)]
    finds(
        budgets.impossible_budget_weeks,
        *(("budget_staging", *week, reason, 1, 0) for week, reason in reasons.items()),
        budget_staging=[*reasons, (2021, 10)],
        week_calendar=[
            (day, "ISO", None, day, None, day.year, 3, 10) for day in midweek_dates
        ],
    )


def test_duplicate_movements_report_overcounted_stems(finds):
    rows = [
        make_movement(NOON, 5, movement_id=movement_id)
        for movement_id in (1, 1, 1, 2, 2, 3)
    ]
    finds(completeness.repeated_movement_stems, (DAY, 1, 2, 3, 15), movements=rows)


def test_reports_estimate_gaps_of_any_length(finds):
    days = [date(2021, 1, day) for day in (1, 2, 2, 4, 12)] + [date(2021, 2, 10)]
    finds(
        completeness.estimate_gaps,
        (1, 2, date(2021, 1, 3), date(2021, 1, 3), 1, False),
        (1, 2, date(2021, 1, 5), date(2021, 1, 11), 7, False),
        (1, 2, date(2021, 1, 13), date(2021, 2, 9), 28, True),
        daily_estimates=[
            {"production_date": day, "farm_id": 1, "variety_id": 2} for day in days
        ],
    )
