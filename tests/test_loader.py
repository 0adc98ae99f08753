"""Tests for load spec validation and feed loading across reruns, interruptions and failures."""

import json
from dataclasses import replace
from datetime import date

import pytest

from stemhouse.feeds import loader
from stemhouse.feeds.ledger import Ledger, land_new_files, landing_table
from stemhouse.feeds.loader import feed_table, load_feed, load_feeds
from stemhouse.feeds.reading import feed_files, rejects_table
from stemhouse.feeds.specs import SpecError, parse_specs, standard_feed
from stemhouse.feeds.standard import run_load_specs
from stemhouse.sources.folders import DropFolder
from tests.builders import (
    at,
    make_budget_workbook,
    list_data_files,
    write_drop_file,
    stopped_at,
    workbook,
)
from tests.compare import assert_same_rows

NOW = at("2021-02-04T08:00")
MINIMAL_SPEC = {"name": "counts", "files": {"folder": "in"}, "target": "counts"}
STEMS_COLUMNS = [{"header": "Tallos", "name": "stems", "type": "int"}]


@pytest.fixture
def folder(spark, tmp_path) -> DropFolder:
    return DropFolder(spark, tmp_path)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"mode": "upsert"}, "mode must be"),
        ({"mode": "replace_by_key"}, "keys go with"),
        (
            {"mode": "replace_by_key", "keys": ["week"], "fields": STEMS_COLUMNS},
            "week is not a column",
        ),
        ({"mode": "reload", "take_once": True}, "would make a reload lose"),
        ({"target": "../elsewhere"}, "not a plain table name"),
        ({"files": {"folder": "in/.."}}, "not a plain path"),
        ({"fields": STEMS_COLUMNS * 2}, "stems is already taken"),
        ({"fields": [{"header": "a", "name": "a", "type": "money"}]}, "unknown type"),
        ({"sheets": ["Base", "Base"]}, "named twice"),
        ({"sheet": "Base"}, "unexpected keyword argument 'sheet'"),
    ],
)
def test_invalid_spec_raises_descriptive_error(settings, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_specs([MINIMAL_SPEC | settings])


def test_all_specs_are_validated_before_any_write(spark, odd_dir, tmp_path):
    (tmp_path / "specs.json").write_text(
        json.dumps([MINIMAL_SPEC, MINIMAL_SPEC | {"name": "other"}])
    )
    with pytest.raises(SpecError, match="two feeds"):
        run_load_specs(spark, odd_dir, tmp_path / "warehouse", tmp_path / "specs.json")
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("take_once", "reread"), [(False, (2, 1, 4)), (True, (0, 0, 0))]
)
def test_keyed_load_is_idempotent_for_target_and_rejects(
    folder, warehouse, tmp_path, take_once, reread
):
    spec = replace(standard_feed("ppt_"), take_once=take_once)
    older_workbook = make_budget_workbook((2021, 5, "A", 1), (2021, 6, "A", 2))
    write_drop_file(tmp_path, "planning/ppt_z.xlsx", older_workbook, "2021-01-01")
    write_drop_file(
        tmp_path,
        "planning/ppt_a.xlsx",
        make_budget_workbook(*[(2021, 5, "A", 7)] * 2),
        "2021-01-02",
    )
    write_drop_file(
        tmp_path, "planning/ppt_bad.xlsx", workbook({"Base": [["idYear"], [2021]]})
    )
    assert [load_feed(spec, folder, warehouse, NOW) for _ in range(2)] == [
        (2, 1, 4),
        reread,
    ]
    stored_df = warehouse.budget_staging.read().select(
        "stems", "origin", "projected_date", "run_date"
    )
    assert_same_rows(
        stored_df, [(n, "Usuario", date(1990, 1, 1), NOW.date()) for n in (2, 7, 7)]
    )
    (reject,) = rejects_table(warehouse, spec.target).read().collect()
    assert reject.message == "row 1 of sheet Base lacks idSemana, Finca"


def test_reload_without_rows_leaves_table_unchanged(folder, warehouse, tmp_path):
    spec = standard_feed("metodo_1")
    write_drop_file(
        tmp_path, "reports/metodo_1.xlsx", workbook({"Base": [["Finca"], ["A"]]})
    )
    load_feed(spec, folder, warehouse, NOW)
    files_before = list_data_files(warehouse.path(spec.target))
    write_drop_file(tmp_path, "reports/metodo_1.xlsx", b"", "2021-01-02")
    load_feed(spec, folder, warehouse, NOW)
    assert list_data_files(warehouse.path(spec.target)) == files_before != set()


@pytest.mark.parametrize(
    ("saves", "outcome", "rows"), [(1, "loaded", 3), (9, "failed", 2)]
)
def test_file_modified_during_reload_causes_no_data_loss(
    folder, warehouse, tmp_path, scratch, monkeypatch, saves, outcome, rows
):
    spec = standard_feed("TENSIOMETRIA")
    row_counts = iter(range(2, 2 + saves))

    def write_workbook(name: str, row_count: int) -> None:
        content = workbook({"Base": [["Finca"], *[[name]] * row_count]})
        write_drop_file(tmp_path, f"reports/TENSIOMETRIA {name}.xlsx", content)

    def list_files_then_modify(*args):
        files_df = scratch.hold(feed_files(*args)).rows
        if row_count := next(row_counts, None):
            write_workbook("b", row_count)
        return files_df

    write_workbook("a", 1)
    write_workbook("b", 1)
    load_feed(spec, folder, warehouse, NOW)
    monkeypatch.setattr(loader, "feed_files", list_files_then_modify)
    assert load_feeds([spec], folder, warehouse, NOW)[0].outcome == outcome
    assert feed_table(spec, warehouse).count() == rows


def test_keyed_load_without_week_key_rewrites_only_affected_partitions(
    folder, warehouse, tmp_path
):
    keyed_config = {
        "mode": "replace_by_key",
        "keys": ["stems"],
        "fields": STEMS_COLUMNS,
    }
    (spec,) = parse_specs([MINIMAL_SPEC | keyed_config])
    write_drop_file(
        tmp_path, "in/a.xlsx", make_budget_workbook(*((0, 0, "", n) for n in range(20)))
    )
    load_feed(spec, folder, warehouse, NOW)
    files_before = list_data_files(warehouse.path(spec.target))
    write_drop_file(
        tmp_path, "in/a.xlsx", make_budget_workbook((0, 0, "", 7)), "2021-01-02"
    )
    load_feed(spec, folder, warehouse, NOW)
    assert (
        len(files_before) > 10
        and len(files_before - list_data_files(warehouse.path(spec.target))) == 1
    )
    assert feed_table(spec, warehouse).count() == 20


def test_append_interrupted_before_ledger_write_creates_no_duplicates(
    folder, warehouse, tmp_path
):
    (spec,) = parse_specs([MINIMAL_SPEC | {"fields": STEMS_COLUMNS, "row_ids": True}])
    write_drop_file(
        tmp_path, "in/a.xlsx", make_budget_workbook((0, 0, "", 10), (0, 0, "", 20))
    )
    load_feed(spec, folder, warehouse, NOW)
    write_drop_file(
        tmp_path, "in/a.xlsx", make_budget_workbook((0, 0, "", 30)), "2021-01-02"
    )
    with stopped_at(Ledger, "record"):
        load_feed(spec, folder, warehouse, NOW)
    assert [load_feed(spec, folder, warehouse, NOW).good_files for _ in range(2)] == [
        1,
        0,
    ]
    stored_df = feed_table(spec, warehouse).read().select("row_id", "stems")
    assert_same_rows(stored_df, [(1, 10), (2, 20), (3, 30)])


def test_uncommitted_rows_are_removed_on_next_load(folder, warehouse, tmp_path):
    (spec,) = parse_specs([MINIMAL_SPEC | {"fields": STEMS_COLUMNS}])
    write_drop_file(tmp_path, "in/a.xlsx", make_budget_workbook((0, 0, "", 10)))
    with stopped_at(Ledger, "record"):
        load_feed(spec, folder, warehouse, NOW)
    write_drop_file(tmp_path, "in/a.xlsx", make_budget_workbook(), "2021-01-02")
    load_feed(spec, folder, warehouse, NOW)
    assert feed_table(spec, warehouse).read().isEmpty()


def test_feed_without_fields_reuses_schema_inferred_on_first_load(
    folder, warehouse, tmp_path
):
    (spec,) = parse_specs(
        [MINIMAL_SPEC | {"mode": "replace_by_key", "keys": ["Año.n"]}]
    )
    headers = ["Año.n", "ok", "OK", "source"]
    write_drop_file(
        tmp_path, "in/a.xlsx", workbook({"Base": [headers, [1, True, 0.5, "x"], [2]]})
    )
    load_feed(spec, folder, warehouse, NOW)
    write_drop_file(
        tmp_path,
        "in/a.xlsx",
        workbook({"Base": [headers, [2, "maybe", 3]]}),
        "2021-01-02",
    )
    load_feed(spec, folder, warehouse, NOW)
    stored_df = feed_table(spec, warehouse).read().drop("origin", "run_date", "source")
    expected_types = {
        "Año.n": "bigint",
        "OK": "double",
        "ok_2": "boolean",
        "source_2": "string",
    }
    assert dict(stored_df.dtypes) == expected_types
    assert_same_rows(stored_df, [(1, 0.5, True, "x"), (2, 3.0, None, None)])


def test_failing_feed_does_not_block_other_feeds(folder, warehouse, tmp_path):
    valid_spec = MINIMAL_SPEC | {"mode": "reload", "fields": STEMS_COLUMNS}
    failing_spec = valid_spec | {"name": "blocked", "target": "blocked"}
    no_files_spec = MINIMAL_SPEC | {
        "name": "idle",
        "target": "idle",
        "files": {"folder": "absent"},
    }
    write_drop_file(tmp_path, "in/a.xlsx", make_budget_workbook((0, 0, "", 10)))
    write_drop_file(tmp_path, "warehouse/blocked/notes.txt", b"not a table")
    reports = load_feeds(
        parse_specs([failing_spec, valid_spec, no_files_spec]), folder, warehouse, NOW
    )
    assert [report.outcome for report in reports] == ["failed", "loaded", "empty"]


def test_landing_recovers_from_interruption_and_skips_processed_versions(
    folder, warehouse, tmp_path
):
    specs = [standard_feed("ppt_")]
    content = make_budget_workbook((2021, 5, "A", 1))
    write_drop_file(tmp_path, "planning/ppt_a.xlsx", content)
    with stopped_at(Ledger, "record"):
        land_new_files(folder, specs, warehouse, NOW)
    assert land_new_files(folder, specs, warehouse, NOW) == 1

    # Zero-fill the file, keeping its size and modification time, so a reread would reject it.
    write_drop_file(tmp_path, "planning/ppt_a.xlsx", bytes(len(content)))
    assert land_new_files(folder, specs, warehouse, NOW) == 0
    assert landing_table(warehouse).read().count() == 1
