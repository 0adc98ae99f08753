"""Test each report on a small dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from stemhouse.extracts.catalogue import variety_register
from stemhouse.plans.budget_extract import budget_procedure
from stemhouse.reports import budgets, forecasts, production, soil
from tests.builders import (
    at,
    make_budget_workbook,
    make_movement,
    workbook,
    write_sources,
)
from tests.compare import assert_same_rows

# Week start dates (Mondays). The run date is Thursday, 4 February.
LAST_WEEK = date(2021, 1, 25)
THIS_WEEK = date(2021, 2, 1)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def make_forecast(day: str, *estimates: int, **overrides) -> dict:
    measures = dict(zip(("estimate", "estimate_1", "estimate_2"), estimates))
    default_keys = {"farm_id": 1, "variety_id": 2, "grade_id": 1}
    return {
        "production_date": date.fromisoformat(day),
        **default_keys,
        **measures,
        **overrides,
    }


def line(
    farm: str, week: int, stems: int | None, amount: int | None = None, **overrides
) -> dict:
    measures = {"stems": stems, "amount": amount and Decimal(amount)}
    return {"iso_year": 2021, "iso_week": week, "farm": farm, **measures, **overrides}


def deliveries(*files: tuple[str, str, bytes]) -> list[tuple]:
    return [
        (index, path, at(day), content)
        for index, (path, day, content) in enumerate(files)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the sample source tables and return their directory.

    Farm A belongs to company 7 and grows a spray rose (variety 2) and a red rose (variety 10).
    Farm B's company is missing from the code list.
    """
    common_fields = {"postharvest_id": 1, "grade_id": 1}
    return write_sources(
        tmp_path_factory.mktemp("by_hand"),
        farms=[(1, "A", 7), (2, "B", 8)],
        code_lists=[("company", 7, "Flora"), ("color", 1, "RED"), ("color", 1, "RED")],
        products=[(1, "ROSES SPRAY", None, 3), (2, "ROSES", None, 3)],
        varieties=[(10, "Freedom", 2, 1), (2, "Lovely", 1, 1)],
        movements=[
            make_movement(
                "2021-01-25T08:00", 10, variety_id=2, brand="x", **common_fields
            ),
            make_movement(
                "2021-01-31T09:00", 4, variety_id=10, brand="X", **common_fields
            ),
            make_movement(
                "2021-01-31T23:59:59", 6, variety_id=10, postharvest_id=1, grade_id=2
            ),
            make_movement("2021-02-01T00:00", 5, variety_id=2, **common_fields),
            make_movement(
                "2021-02-01T07:00", 5, variety_id=99, farm_id=2, **common_fields
            ),
            make_movement(
                "2021-02-01T07:30", None, variety_id=99, farm_id=2, **common_fields
            ),
            make_movement(
                "2021-02-01T08:00",
                1000,
                variety_id=2,
                movement_type_id="ep",
                **common_fields
            ),
        ],
        daily_estimates=[
            make_forecast("2021-01-25", 12, 8, 10, projection=8),
            make_forecast(
                "2021-02-01", 7, 3, 1, projection=10, domestic_pct=Decimal("0.25")
            ),
            make_forecast(
                "2021-02-04", 99, 99, 99, projection=6, domestic_pct=Decimal(25)
            ),
            make_forecast("2021-04-04", projection=3, domestic_pct=Decimal(1)),
            make_forecast("2021-04-05", projection=100),
        ],
        budget_results=[line("A", 4, 16, 1), line("A", 6, 4, 1), line("A", 7, 5, 1)],
        budget_staging=[
            *[
                line("A", 4, 8, None, origin="Usuario"),
                line("A", 4, 8, 1, origin="Usuario"),
            ],
            *[
                line("A", 6, 4, 2, origin="Usuario"),
                line("a", 6, None, origin="Usuario"),
            ],
            line("A", 7, 5, 1, origin="Sistema"),
        ],
    )


EXPECTED = {
    production.weekly_production_by_color_class: [
        (LAST_WEEK, 7, 10, 10, 0, 20),
        (THIS_WEEK, 7, 5, 0, 0, 5),
        (THIS_WEEK, None, 0, 0, 5, 5),
    ],
    production.production_rollup: [
        (3, 7, 3, JANUARY, 3, 20, 2),
        (3, 7, 3, FEBRUARY, 1, 5, 1),
        (3, None, None, FEBRUARY, 2, 5, 1),
        (2, 7, 3, None, 4, 25, 2),
        (2, None, None, None, 2, 5, 1),
        (1, 7, None, None, 4, 25, 2),
        (1, None, None, None, 2, 5, 1),
        (0, None, None, None, 6, 30, 3),
    ],
    production.top_varieties_per_company: [
        (7, JANUARY, 1, 2, "Lovely", 10, 0.5),
        (7, JANUARY, 2, 10, "Freedom", 10, 0.5),
        (7, FEBRUARY, 1, 2, "Lovely", 5, 1.0),
        (None, FEBRUARY, 1, 99, None, 5, 1.0),
    ],
    production.postharvest_peak_hours: [
        (1, date(2021, 1, 25), 10, 1, 8, 10, 10),
        (1, date(2021, 1, 31), 10, 2, 23, 6, 20),
        (1, date(2021, 2, 1), 10, 2, 0, 5, 20),
    ],
    production.farm_variety_lists: [(1, 2, "2,10")],
    production.weekly_distinct_counts: [
        (LAST_WEEK, 3, 2, 0, 2, 2),
        (THIS_WEEK, 3, 2, 0, 0, 3),
    ],
    forecasts.estimate_accuracy: [
        (1, LAST_WEEK, 2, 20, 12, 12, 10, "estimate_2", 0.6),
        (1, THIS_WEEK, 1, 5, 2, 2, 4, "estimate", 0.4),
        (2, THIS_WEEK, 1, 5, 5, 5, 5, "estimate", 1.0),
    ],
    forecasts.projection_vs_production: [
        (2, LAST_WEEK, "Lovely", 8, 10, 2, 2, 1.25),
        (10, LAST_WEEK, "Freedom", 0, 10, 10, 10, None),
    ],
    forecasts.grade_mix: [
        (2, 1, 15, 19, 1.0, 1.0),
        (10, 1, 4, 0, 0.4, None),
        (10, 2, 6, 0, 0.6, None),
        (99, 1, 5, 0, 1.0, None),
    ],
    forecasts.supply_outlook: [
        (THIS_WEEK, 7, 1, 0, 16, Decimal("2.5"), Decimal("13.5"), 1),
        (date(2021, 3, 29), 7, 1, 8, 3, Decimal(3), Decimal(0), 0),
    ],
    budgets.budget_vs_production: [
        ("A", 2021, 4, 16, 20, 16, 20, 1.25),
        ("A", 2021, 5, 0, 5, 16, 25, 1.5625),
        ("A", 2021, 6, 4, 0, 20, 25, 1.25),
        ("A", 2021, 7, 5, 0, 25, 25, 1.0),
        ("B", 2021, 5, 0, 5, 0, 5, None),
    ],
    budgets.user_vs_system_budget: [
        (2021, 4, "A", 16, 1, 16, 1, "equal"),
        (2021, 6, "A", 4, 2, 4, 1, "different"),
        (2021, 6, "a", 0, 0, None, None, "user_only"),
        (2021, 7, "A", None, None, 5, 1, "system_only"),
    ],
    budget_procedure: [
        (2021, 4, 1, "A", "ROSES SPRAY", date(2021, 1, 28), True, 8, 10, 10, 2, 1.25),
        (2021, 4, 1, "A", "ROSES", date(2021, 1, 28), True, 0, 10, 10, 10, None),
        (
            2021,
            5,
            2,
            "A",
            "ROSES SPRAY",
            date(2021, 2, 4),
            False,
            16,
            0,
            16,
            None,
            None,
        ),
        (2021, 5, 2, "B", None, date(2021, 2, 4), False, 0, 0, 0, None, None),
        (2021, 13, 4, "A", "ROSES SPRAY", date(2021, 4, 1), False, 3, 0, 3, None, None),
        (
            2021,
            14,
            4,
            "A",
            "ROSES SPRAY",
            date(2021, 4, 8),
            False,
            100,
            0,
            100,
            None,
            None,
        ),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, folder, report):
    assert_same_rows(report(spark, folder), EXPECTED[report])


def test_variety_register_is_sorted_by_id(spark, folder):
    assert [row.variety_id for row in variety_register(spark, folder).collect()] == [
        2,
        10,
    ]


def test_iso_week_spanning_year_boundary_is_split_and_flagged(spark, sources):
    days = ["2020-12-31", "2021-01-01", "2021-01-03", "2021-01-04"]
    tables = sources(daily_estimates=[make_forecast(day, projection=2) for day in days])
    assert_same_rows(
        forecasts.stems_by_year_and_iso_week(spark, tables.folder),
        [
            (2020, 2020, 53, 20201231, 20201231, 1, 2, False),
            (2021, 2020, 53, 20210101, 20210103, 2, 4, True),
            (2021, 2021, 1, 20210104, 20210104, 1, 2, False),
        ],
    )


def test_net_weekly_plan_uses_latest_file_per_feed(spark, sources):
    def make_plan_workbook(year_header: str, *rows: tuple) -> bytes:
        headers = [year_header, "IDWEEK", "FINCA", "TALLOS", "APROBADO"]
        return workbook({"Base": [headers, *((2021, 5, *row) for row in rows)]})

    corrections = make_plan_workbook(
        "IYEAR", ("A", -5, True), ("A", 3, False), ("A", 4)
    )
    files = deliveries(
        (
            "planning/ppt_new.xlsx",
            "2021-01-02",
            make_budget_workbook(*[(2021, 5, "A", 50)] * 2),
        ),
        (
            "planning/ppt_old.xlsx",
            "2021-01-01",
            make_budget_workbook((2021, 5, "A", 999)),
        ),
        ("planning/cor_.xlsx", "2021-01-01", corrections),
        (
            "planning/nof_.xlsx",
            "2021-01-03",
            make_plan_workbook("IDYEAR", ("A", 10), ("B", 2)),
        ),
        ("planning/nof_empty.xlsx", "2021-01-04", b""),
    )
    assert_same_rows(
        budgets.net_weekly_plan(spark, sources(drop_files=files).folder),
        [
            (2021, 5, "A", None, 100, -5, 7, 10, 85, True),
            (2021, 5, "B", None, 0, 0, 0, 2, -2, False),
        ],
    )


def test_budget_revisions_ignore_duplicate_deliveries(spark, sources):
    two_row_workbook = make_budget_workbook((2021, 5, "A", 10), (2021, 5, "A", 1))
    original = ("planning/ppt_a.xlsx", "2021-01-01", two_row_workbook)
    revised = (
        "planning/ppt_a.xlsx",
        "2021-01-02",
        make_budget_workbook((2021, 5, "A", 4)),
    )
    tables = sources(drop_files=deliveries(original, original, revised))
    assert_same_rows(
        budgets.budget_revisions(spark, tables.folder).drop(
            "iso_year", "iso_week", "source"
        ),
        [("A", 1, 1, 2, 11, None, False), ("A", 2, 2, 1, 4, -7, True)],
    )


def test_soil_tension_is_joined_to_current_and_next_week_stems(spark, sources):
    readings = [
        (LAST_WEEK, "A", 10),
        (date(2021, 1, 31), "A", 30),
        (THIS_WEEK, "A", "dry"),
    ]
    content = workbook({"Base": [("Fecha", "Finca", "Lectura kPa"), *readings]})
    tables = sources(
        farms=[(1, "A", 7)],
        movements=[
            make_movement("2021-01-31T10:00", 2),
            make_movement("2021-02-01T10:00", 3),
        ],
        drop_files=deliveries(("reports/TENSIOMETRIA.xlsx", "2021-02-01", content)),
    )
    report_df = soil.soil_tension_vs_production(spark, tables.folder)
    assert_same_rows(report_df, [("A", LAST_WEEK, 2, 20.0, 30.0, 2, 3)])
