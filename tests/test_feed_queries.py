"""Test every file feed query against a row-by-row reference implementation in plain Python."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from stemhouse.feeds import bulk, conversion, inference, ledger, reading, standard
from stemhouse.reports.budgets import budget_revisions
from stemhouse.reports.soil import soil_tension_vs_production
from stemhouse.streaming.workbooks import stream_workbook_ingest
from tests import plain_feeds as plain
from tests.builders import at
from tests.compare import assert_same_rows, data_folder

TODAY = date(2021, 2, 4)
PLACEHOLDER = date(1990, 1, 1)


@pytest.fixture(params=["generated", "odd"])
def data_dir(request) -> str:
    """Return the data directory, using sf0.01 because the smallest scale has too few files."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "odd"
        else data_folder("sf0.01")
    )


def expected_staging_rows(
    data_dir: str, files: list, run_date: date | None
) -> list[tuple]:
    latest_by_key = plain.latest_rows_by_key(files, "ppt_")
    retained_rows = [
        (*row.values(), None)
        for row in plain.table(data_dir, "budget_staging")
        if row["origin"] != "Usuario"
        or (row["iso_year"], row["iso_week"], row["farm"]) not in latest_by_key
    ]
    return retained_rows + [
        (*plain.values(cells, "ppt_"), PLACEHOLDER, "Usuario")
        + (run_date or file.modified_ts.date(), file.file_path)
        for rows in latest_by_key.values()
        for file, cells in rows
    ]


def test_discovers_files_for_folder_feeds(spark, data_dir):
    expected = [
        (feed, file.file_path, len(file.file_bytes), file.modified_ts)
        for file in plain.read_latest_deliveries(data_dir)
        for feed in file.feeds
        if not feed.startswith("metodo")
    ]
    assert_same_rows(reading.discover_feed_files(spark, data_dir), expected)


def test_invalid_workbooks_are_rejected_with_reason(spark, data_dir):
    expected = [
        (feed, file.file_path, len(file.file_bytes), file.modified_ts, file.fault(feed))
        for file in plain.read_latest_deliveries(data_dir)
        for feed in file.feeds
        if file.fault(feed)
    ]
    rejects_df = reading.reject_bad_workbooks(spark, data_dir)
    assert_same_rows(rejects_df.filter("message <> ''").drop("message"), expected)


def test_multiple_sheets_are_read_into_one_table(spark, data_dir):
    column_types = plain.HEADERS["ppt_"]
    expected = [
        (file.file_path, sheet, row_number, *plain.values(cells, "ppt_"))
        + (
            sum(
                plain.cast_cell(cells[h], column_types[h]) is None
                for h in cells
                if h in column_types
            ),
        )
        for file in plain.good(plain.read_latest_deliveries(data_dir), "ppt_")
        for sheet, header_row in (("Base", 1), ("Anexo", 3))
        for row_number, cells in file.rows(sheet, header_row).items()
    ]
    assert_same_rows(reading.read_workbook_sheets(spark, data_dir), expected)


def test_planning_feeds_are_unioned_into_common_schema(spark, data_dir):
    def to_common_schema(feed: str, row: tuple) -> tuple:
        if feed == "ppt_":
            return (*row, None, None)
        feed_specific_values = (row[5], None) if feed == "cor_" else (None, row[5])
        return (*row[:2], None, *row[2:5], None, None, *feed_specific_values)

    expected = [
        (
            feed,
            file.file_path,
            row_number,
            *to_common_schema(feed, plain.values(cells, feed)),
        )
        for feed in plain.KEYS
        for file in plain.good(plain.read_latest_deliveries(data_dir), feed)
        for row_number, cells in file.rows().items()
    ]
    assert_same_rows(reading.stack_planning_feeds(spark, data_dir), expected)


def test_budget_workbooks_replace_existing_user_rows_by_key(spark, data_dir):
    expected = expected_staging_rows(
        data_dir, plain.read_latest_deliveries(data_dir), TODAY
    )
    assert_same_rows(standard.load_budget_workbooks(spark, data_dir), expected)


def test_streaming_ingest_keeps_latest_delivery_per_key(spark, data_dir):
    expected = expected_staging_rows(
        data_dir, plain.deliveries(data_dir), run_date=None
    )
    assert_same_rows(stream_workbook_ingest(spark, data_dir), expected)


def expected_week_midpoints(data_dir: str, year: int) -> dict[tuple, tuple]:
    midpoints = {}
    year_range = range(year - 10, year + 11)
    for day in sorted(
        plain.table(data_dir, "week_calendar"), key=lambda d: d["calendar_date"]
    ):
        is_midweek = (
            day["calendar_type"] == "ISO" and day["calendar_date"] == day["week_mid"]
        )
        if is_midweek and day["iso_year"] in year_range and day["iso_week"] is not None:
            midpoints.setdefault(
                (day["iso_year"], day["iso_week"]), (day["week_mid"], day["month_id"])
            )
    return midpoints


def test_planning_feeds_load_incrementally_and_resolve_dates(spark, data_dir):
    columns_by_feed = {
        "ppt_": "iso_year iso_week month_id farm product stems amount remark".split(),
        "cor_": "iso_year iso_week farm product stems approved".split(),
        "nof_": "iso_year iso_week farm product stems cause".split(),
    }
    processed_versions, rows_by_key = set(), defaultdict(list)
    for row in plain.table(data_dir, "budget_staging"):
        rows_by_key[
            "ppt_", *map(row.get, ("origin", "iso_year", "iso_week", "farm"))
        ].append(row)
    for run_ts in map(at, ("2020-06-01", "2021-02-04", "2021-02-05")):
        files = [
            file
            for file in plain.read_latest_deliveries(data_dir, run_ts)
            if file.version not in processed_versions
        ]
        processed_versions |= {file.version for file in files}
        for feed, columns in columns_by_feed.items():
            metadata = {"origin": "Usuario", "run_date": run_ts.date()}
            metadata["projected_date"] = PLACEHOLDER if feed == "ppt_" else None
            for key, rows in plain.latest_rows_by_key(files, feed).items():
                rows_by_key[feed, "Usuario", *key] = [
                    dict(
                        zip(columns, plain.values(cells, feed)),
                        source=file.file_path,
                        **metadata,
                    )
                    for file, cells in rows
                ]
        midpoints = expected_week_midpoints(data_dir, run_ts.year)
        for row in (row for key_rows in rows_by_key.values() for row in key_rows):
            if row["projected_date"] == PLACEHOLDER:
                midpoint = midpoints.get(
                    (row["iso_year"], row["iso_week"]), (None, None)
                )
                row["projected_date"], row["month_id"] = midpoint

    columns = (
        columns_by_feed["ppt_"]
        + "approved cause projected_date origin run_date source".split()
    )
    refreshed_df = standard.planning_feeds_refresh(spark, data_dir)
    assert refreshed_df.columns == ["feed", *columns]
    assert_same_rows(
        refreshed_df,
        [
            (key[0], *map(row.get, columns))
            for key in rows_by_key
            for row in rows_by_key[key]
        ],
    )


def test_monthly_plan_aggregates_resolved_staging_rows(spark, data_dir):
    midpoints = expected_week_midpoints(data_dir, TODAY.year)
    monthly_measures = defaultdict(list)
    for row in expected_staging_rows(
        data_dir, plain.read_latest_deliveries(data_dir), TODAY
    ):
        year, week, month, farm, _, stems, amount, _, day, origin, *_ = row
        if day == PLACEHOLDER:
            day, month = midpoints.get((year, week), (None, None))
        monthly_measures[origin, farm, year, month].append(
            (1, day is None, stems or 0, amount or 0)
        )
    expected = [
        (*key, *map(sum, zip(*measures))) for key, measures in monthly_measures.items()
    ]
    assert_same_rows(
        standard.budget_workbooks_to_monthly_plan(spark, data_dir), expected
    )


def test_corrections_load_incrementally(spark, data_dir):
    processed_versions, rows_by_key = set(), {}
    for run_ts in (at("2020-09-01"), at("2021-02-04")):
        files = [
            file
            for file in plain.read_latest_deliveries(data_dir, run_ts)
            if file.version not in processed_versions
        ]
        processed_versions |= {file.version for file in files}
        for key, rows in plain.latest_rows_by_key(files, "cor_").items():
            rows_by_key[key] = [
                (*plain.values(cells, "cor_"), "Usuario", run_ts.date(), file.file_path)
                for file, cells in rows
            ]
    assert_same_rows(
        standard.load_cor_workbooks(spark, data_dir), sum(rows_by_key.values(), [])
    )


def test_losses_feed_preserves_extra_columns(spark, data_dir):
    def serialize_extra_columns(cells: dict) -> str | None:
        extra_headers = sorted(set(cells) - set(plain.HEADERS["nof_"]))
        return (
            "|".join(f"{header}={cells[header].text}" for header in extra_headers)
            or None
        )

    expected = [
        (
            *plain.values(cells, "nof_"),
            serialize_extra_columns(cells),
            "Usuario",
            TODAY,
            file.file_path,
        )
        for rows in plain.latest_rows_by_key(
            plain.read_latest_deliveries(data_dir), "nof_"
        ).values()
        for file, cells in rows
    ]
    assert_same_rows(standard.load_nof_workbooks(spark, data_dir), expected)


def test_report_tables_are_reloaded_with_row_ids(spark, data_dir):
    expected = [
        (feed, row_id, *plain.values(cells, feed), "Usuario", TODAY)
        for feed in ("metodo_1", "metodo_2")
        for file in plain.good(plain.read_latest_deliveries(data_dir), feed)
        for row_id, cells in enumerate(file.rows().values(), start=1)
    ]
    assert_same_rows(standard.load_report_workbooks(spark, data_dir), expected)


def test_soil_readings_get_sequential_row_ids_across_files(spark, data_dir):
    rows = [
        (*plain.values(cells, "TENSIOMETRIA"), "Usuario", TODAY, file.file_path)
        for file in sorted(
            plain.read_latest_deliveries(data_dir), key=lambda file: file.file_path
        )
        if plain.good([file], "TENSIOMETRIA")
        for cells in file.rows().values()
    ]
    expected = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    assert_same_rows(standard.load_tensiometer_workbooks(spark, data_dir), expected)


def test_load_metrics_are_reported_for_every_spec(spark, data_dir):
    expected = []
    for feed in plain.HEADERS:
        files = [
            file
            for file in plain.read_latest_deliveries(data_dir)
            if feed in file.feeds
        ]
        valid_files = plain.good(files, feed)
        read_count = stored_count = sum(len(file.rows()) for file in valid_files)
        if feed in plain.KEYS:
            stored_count = sum(map(len, plain.latest_rows_by_key(files, feed).values()))
        outcome = "loaded" if stored_count else "empty"
        expected.append(
            (
                feed,
                len(valid_files),
                len(files) - len(valid_files),
                read_count,
                stored_count,
                outcome,
            )
        )
    assert_same_rows(standard.run_load_specs(spark, data_dir), expected)


def test_each_file_version_is_ingested_exactly_once(spark, data_dir, warehouse):
    entries = {}
    for poll_ts in map(at, ["2020-06-01", "2020-11-01", "2021-02-04", "2021-02-05"]):
        for file in (
            file
            for file in plain.read_latest_deliveries(data_dir, poll_ts)
            if file.feeds
        ):
            is_invalid = any(map(file.fault, file.feeds))
            result = ("rejected", 0) if is_invalid else ("loaded", len(file.rows()))
            entries.setdefault(file.version, (*file.version, poll_ts.date(), *result))
    ledger_df = ledger.ingest_files_once(spark, data_dir, warehouse.root)
    assert_same_rows(ledger_df, list(entries.values()))

    landing_counts_df = (
        ledger.landing_table(warehouse).read().groupBy(*reading.VERSION_COLUMNS).count()
    )
    assert_same_rows(
        landing_counts_df,
        [(*key, entry[-1]) for key, entry in entries.items() if entry[-1]],
    )


def test_schemas_are_inferred_from_all_files(spark, data_dir, warehouse):
    expected = []
    for feed in plain.HEADERS:
        files = plain.good(plain.read_latest_deliveries(data_dir), feed)
        rows = [cells for file in files for cells in file.rows().values()]
        for header, file_count in Counter(
            h for file in files for h in file.headers()
        ).items():
            cells = [row[header] for row in rows if header in row]
            kind_counts = Counter(cell.kind for cell in cells)
            is_integral = all(
                plain.cast_cell(cell, "bigint") is not None for cell in cells
            )
            numeric_type = "bigint" if is_integral else "double"
            type_by_kind = {
                "number": numeric_type,
                "date": "date",
                "boolean": "boolean",
            }
            counts = (
                kind_counts[kind] for kind in ("date", "number", "boolean", "text")
            )
            expected.append(
                (
                    feed,
                    header,
                    file_count,
                    *counts,
                    type_by_kind.get("+".join(kind_counts), "string"),
                )
            )
    assert_same_rows(
        inference.infer_feed_schemas(spark, data_dir, warehouse.root), expected
    )

    created_df = spark.read.parquet(warehouse.path("inferred/expected_losses")).drop(
        "by_nothing"
    )
    assert created_df.count() == 0
    expected_types = [column[-1] for column in sorted(expected) if column[0] == "nof_"]
    assert [dtype for _, dtype in created_df.dtypes] == expected_types


def test_csv_conversion_preserves_every_cell(spark, data_dir, warehouse, tmp_path):
    files = [
        f
        for f in plain.read_latest_deliveries(data_dir)
        if any(not f.fault(feed) for feed in f.feeds)
    ]
    expected = [
        (file.file_path, row_number, header, cell.text)
        for file in files
        for row_number, cells in file.rows().items()
        for header, cell in cells.items()
    ]
    assert_same_rows(
        conversion.workbooks_to_csv(spark, data_dir, warehouse.root), expected
    )

    records = [
        record
        for path in tmp_path.rglob("part-*.txt")
        for record in csv.DictReader(
            io.StringIO(path.read_bytes().decode(), ""), delimiter=";"
        )
    ]
    assert len(records) == sum(len(file.rows()) for file in files)
    cells = [
        (r["source"], int(r["row_no"]), *cell)
        for r in records
        for cell in [*r.items()][2:]
    ]
    assert Counter(cell for cell in cells if cell[-1]) == Counter(expected)


def test_delimited_round_trip_preserves_rows(spark, data_dir):
    expected = [tuple(row.values()) for row in plain.table(data_dir, "budget_staging")]
    assert_same_rows(conversion.delimited_round_trip(spark, data_dir), expected)


def test_bulk_records_are_loaded_or_quarantined(spark, data_dir, warehouse):
    column_types = [
        "int",
        "int",
        "string",
        "int",
        "string",
        "bigint",
        "decimal",
        "string",
    ]
    expected_loaded, expected_quarantined = [], []
    for file in plain.read_latest_deliveries(data_dir):
        if re.fullmatch(r"bulk/ts_budget_[^/]*\.txt", file.file_path):
            records = csv.reader(
                io.StringIO(file.file_bytes.decode(), ""), delimiter=";"
            )
            for fields in [record for record in records if record][1:]:
                row = [
                    plain.cast_cell(plain.Cell(f), dtype) if f else None
                    for f, dtype in zip(fields, column_types)
                ]
                if len(fields) == 8 and row.count(None) == fields.count(""):
                    expected_loaded.append((*row, file.file_path))
                else:
                    expected_quarantined.append((file.file_path,))
    assert_same_rows(
        bulk.bulk_load_delimited(spark, data_dir, warehouse.root), expected_loaded
    )
    quarantine_df = bulk.quarantine_table(warehouse, "bulk_budget").read()
    assert_same_rows(
        quarantine_df.filter("record <> ''").select("source"), expected_quarantined
    )


def test_budget_revisions_track_version_history_per_key(spark, data_dir):
    files_by_version = {
        file.version: file for file in plain.good(plain.deliveries(data_dir), "ppt_")
    }
    history_by_key = defaultdict(list)
    for file in sorted(files_by_version.values()):
        for key, rows in plain.rows_by_key(file, "ppt_").items():
            stems = sum(
                plain.cast_cell(cells.get("Tallos"), "bigint") or 0 for cells in rows
            )
            history_by_key[key].append(
                (file.delivery_id, file.file_path, len(rows), stems)
            )
    expected = [
        (
            *key,
            n + 1,
            *revision,
            revision[-1] - history[n - 1][-1] if n else None,
            n + 1 == len(history),
        )
        for key, history in history_by_key.items()
        for n, revision in enumerate(history)
    ]
    assert_same_rows(budget_revisions(spark, data_dir), expected)


def test_soil_tension_is_joined_to_current_and_next_week_production(spark, data_dir):
    def get_week_start(day: date) -> date:
        return day - timedelta(days=day.weekday())

    farm_names = {
        farm["farm_id"]: farm["farm_name"] for farm in plain.table(data_dir, "farms")
    }
    stems, readings = Counter(), defaultdict(list)
    for row in plain.table(data_dir, "movements"):
        if row["movement_type_id"] in ("EP", "RI", "AP") and row["work_date"]:
            stems[farm_names.get(row["farm_id"]), get_week_start(row["work_date"])] += (
                row["stems"] or 0
            )
    for file in plain.good(plain.read_latest_deliveries(data_dir), "TENSIOMETRIA"):
        for cells in file.rows().values():
            day, farm, _, tension = plain.values(cells, "TENSIOMETRIA")
            if None not in (day, farm, tension):
                readings[farm, get_week_start(day)].append(tension)
    expected = [
        (farm, week, len(kpa), fmean(kpa), max(kpa), stems[farm, week])
        + (stems[farm, week + timedelta(weeks=1)],)
        for (farm, week), kpa in readings.items()
    ]
    assert_same_rows(soil_tension_vs_production(spark, data_dir), expected)
