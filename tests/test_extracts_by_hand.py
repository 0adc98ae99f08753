"""Test extracts with transformation logic against hand-computed results on a small dataset."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stemhouse.extracts import budget, catalogue, forecasts, production
from tests.builders import at, make_movement, write_sources
from tests.compare import assert_same_rows

PLACEHOLDER = date(1990, 1, 1)
THURSDAY = date(2021, 2, 4)
NEW_YEAR = date(2021, 1, 1)
LAST_DAY = date(2021, 4, 4)
TOO_FAR = date(2021, 4, 5)


def make_midweek_row(day: date) -> tuple:
    week_dates = (day - timedelta(days=3), day, day + timedelta(days=3))
    return day, "ISO", *week_dates, day.year, day.month, day.isocalendar().week


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    staging_rows = [
        (5, 1, PLACEHOLDER),
        (54, 2, PLACEHOLDER),
        (5, 4, NEW_YEAR),
        (5, 8, None),
    ]
    return write_sources(
        tmp_path_factory.mktemp("by_hand"),
        week_calendar=[make_midweek_row(THURSDAY), make_midweek_row(date(2021, 4, 1))],
        budget_staging=[
            {"iso_year": 2021, "iso_week": week, "stems": stems, "projected_date": day}
            for week, stems, day in staging_rows
        ],
        budget_results=[
            {"projected_date": text} for text in (" 2021-02-04", "4/2/21", "", "")
        ],
        farms=[(1, "A", 7), (2, "B", 8)],
        geography=[(1, 5, 1), (3, 5, 2), (2, None, 1)],
        code_lists=[
            ("company", 7, ""),
            ("color", 1, "RED"),
            ("brand", 9, "x"),
            ("brand", 4, "x"),
        ],
        products=[(1, "ROSES SPRAY", "Rosa")],
        varieties=[(1, "a", 1, 1, None, True), (2, "b", None, 1), (3, "c", None, None)],
        daily_estimates=[
            {"production_date": NEW_YEAR, "farm_id": 1, "domestic_pct": Decimal("0.1")},
            {"production_date": LAST_DAY, "farm_id": 2, "projection": 2},
            {"production_date": TOO_FAR, "farm_id": None, "projection": 4},
        ],
        movements=[
            make_movement("2021-02-02T23:59:59", 1, variety_id=1, brand="x"),
            make_movement("2021-02-03T00:00", 2, brand="X"),
            make_movement("2021-02-03T00:59", 4, late=timedelta(days=2), brand="X"),
            make_movement("2021-02-04T00:05", 8, work_date=None),
            make_movement("2021-02-03T13:00", 16, variety_id=2, movement_type_id="EP "),
        ],
    )


# Maps each extract to the columns that identify its rows, followed by their expected values.
EXPECTED = {
    budget.unresolved_lines: ("stems", (1,), (2,)),
    budget.lines_beside_their_week: (
        "stems week_month",
        (1, 2),
        (2, None),
        (4, 2),
        (8, 2),
    ),
    budget.resolution_preview: (
        "stems projected_date month_id",
        (1, THURSDAY, 2),
        (2, None, None),
    ),
    budget.staged_keys: ("iso_week farm", (5, None), (54, None)),
    budget.extract_date_readings: (
        "line_count read_as is_quarantined",
        *[(1, at("2021-02-04"), False), (1, None, True), (2, None, False)],
    ),
    budget.monthly_budget: ("month stems", ("2021-01", 4)),
    catalogue.farms_with_company: ("farm_id company_id", (1, 7), (2, None)),
    catalogue.current_block_geography: ("block_id geo_id", (5, 3), (None, 2)),
    catalogue.harvested_varieties: ("variety_id", (1,)),
    catalogue.idle_varieties: ("variety_id", (2,), (3,)),
    catalogue.variety_labels: (
        "variety_id botanical_name",
        (1, "Rosa"),
        (2, None),
        (3, None),
    ),
    catalogue.variety_counts_by_product: ("*", (1, 1, 1, 0), (None, 2, 0, 0)),
    catalogue.variety_color_classes: ("*", (1, "SPRAY"), (2, "ROJOS"), (3, "COLORES")),
    forecasts.forecasts_of_period: ("production_date", (NEW_YEAR,), (LAST_DAY,)),
    forecasts.forecasts_in_horizon: ("production_date", (LAST_DAY,)),
    forecasts.forecasts_with_place: (
        "company_id geo_id",
        (7, 2),
        (None, 3),
        (None, None),
    ),
    forecasts.domestic_shares: (
        "farm_id domestic_pct",
        ("1", 0.1),
        ("2", None),
        (None, None),
    ),
    forecasts.forecast_calendar: (
        "iso_year iso_week",
        (2020, 53),
        (2021, 13),
        (2021, 14),
    ),
    forecasts.projection_schedule: (
        "stems first_loaded_on",
        *[(0, date(2020, 11, 2)), (2, date(2021, 2, 1)), (4, date(2021, 2, 8))],
    ),
    production.production_movements: ("stems", (1,), (2,), (4,), (8,)),
    production.lookback_movements: ("stems", (2,), (8,)),
    production.late_shift_movements: ("stems", (1,), (16,)),
    production.hourly_stems: ("stems", (1,), (6,), (8,)),
    production.stems_by_date_key: ("*", (20210202, 1), (20210203, 6), (None, 8)),
    production.stems_by_hour_of_day: ("hour stems", (23, 1), (0, 14)),
    production.hour_completion_times: (
        "row_count complete_ts",
        *[
            (1, at("2021-02-02T23:59:59")),
            (2, at("2021-02-05T00:59")),
            (1, at("2021-02-04T00:05")),
        ],
    ),
    production.site_freshness: ("silent_seconds", (14 * 3600,)),
    production.brands_in_use: ("brand", ("x",), ("X",), (None,)),
    production.unlisted_brands: ("brand brand_id", ("X", 10), (None, 11)),
    production.movements_with_listed_ids: ("brand_id", (4,), (None,), (None,), (None,)),
}


@pytest.mark.parametrize("extract", EXPECTED, ids=lambda extract: extract.__name__)
def test_extract_returns_expected_rows(spark, folder, extract):
    columns, *expected_rows = EXPECTED[extract]
    assert_same_rows(extract(spark, folder).select(columns.split()), expected_rows)
