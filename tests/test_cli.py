"""End-to-end CLI tests, from argument parsing to output tables."""

from datetime import date
from pathlib import Path

import pytest

from stemhouse.cli import main
from stemhouse.streaming.landing import landed_table
from tests.builders import (
    make_budget_workbook,
    list_data_files,
    write_drop_file,
    make_movement,
    write_table,
)
from tests.compare import assert_same_rows

NOW = "2021-02-04 14:05"


def run(*arguments: str | Path) -> int:
    return main([str(argument) for argument in arguments])


@pytest.mark.parametrize(
    "order", ["load refresh", "refresh load refresh load", "planning planning"]
)
def test_workbook_load_and_history_refresh_are_order_independent(
    sources, warehouse, tmp_path, order
):
    week = {"iso_year": 2021, "iso_week": 5}
    midweek = dict.fromkeys(["calendar_date", "week_mid"], date(2021, 2, 4))
    budget_row = week | {
        "origin": "Usuario",
        "stems": 1,
        "projected_date": date(1990, 1, 1),
    }
    tables = sources(
        budget_staging=[budget_row | {"farm": "A"}, budget_row | {"farm": "OLD"}],
        week_calendar=[week | midweek | {"calendar_type": "ISO", "month_id": 2}],
    )
    write_drop_file(
        tmp_path, "drop/planning/ppt_a.xlsx", make_budget_workbook((2021, 5, "A", 7))
    )
    options = {
        "load": ("--drop", tmp_path / "drop"),
        "refresh": ("--sources", tables.folder, "--redo", "--jobs", "budget_staging"),
        "planning": ("--sources", tables.folder, "--drop", tmp_path / "drop"),
    }
    for command in order.split():
        assert (
            run(
                command,
                *options[command],
                "--warehouse",
                warehouse.root,
                "--as-of",
                NOW
            )
            == 0
        )
    staging_df = warehouse.budget_staging.read()[
        "farm", "stems", "projected_date", "month_id"
    ]
    assert_same_rows(
        staging_df, [("A", 7, date(2021, 2, 4), 2), ("OLD", 1, date(2021, 2, 4), 2)]
    )


def test_rerun_reports_no_op(odd_dir, warehouse, tmp_path, capsys):
    write_drop_file(
        tmp_path,
        "drop/planning/ppt_a.xlsx",
        make_budget_workbook((2021, 5, "New farm", 7)),
    )
    common_args = ("--warehouse", warehouse.root, "--as-of", NOW)
    for _ in range(2):
        assert run("load", "--drop", tmp_path / "drop", *common_args) == 0
        assert (
            run(
                "refresh",
                "--sources",
                odd_dir,
                "--jobs",
                "budget_staging",
                *common_args
            )
            == 0
        )
    stdout = capsys.readouterr().out
    assert "ppt_: loaded; 1 good" in stdout and "ppt_: loaded; 0 good" in stdout
    assert "budget_staging: already done" in stdout


def test_refresh_reads_from_synced_copy(sources, warehouse, capsys):
    tables = sources(
        movements=[
            make_movement("2021-02-01T10:00"),
            make_movement("2021-02-04T14:00", 5),
        ]
    )
    common_args = ("--warehouse", warehouse.root, "--as-of", NOW)
    run("sync", "--sources", tables.folder, *common_args)
    assert (
        capsys.readouterr().out
        == "2021-02-01: 1 rows added\n2021-02-04: 1 rows added\n"
    )
    for file in list_data_files(warehouse.path("movement_copy/system_date=2021-02-01")):
        # Deliberately invalid Parquet: the refresh fails unless this partition is pruned.
        file.write_text("not to be read")
    from_copy_args = ("--sources", sources().folder, "--from-copy")
    run("refresh", *from_copy_args, "--jobs", "fact_production", *common_args)
    assert_same_rows(warehouse.fact_production.read().select("stems"), [(5,)])


def test_backfill_stream_and_query(spark, sources, warehouse, tmp_path):
    rows = [make_movement("2021-02-01T10:00", 5)]
    inputs = ("--sources", sources(movements=rows).folder)
    write_table(tmp_path / "inbox/1.parquet", "movements", rows)
    run("backfill", *inputs, "--warehouse", warehouse.root)
    run(
        "stream",
        "landing",
        *inputs,
        "--warehouse",
        warehouse.root,
        "--inbox",
        tmp_path / "inbox"
    )
    run(
        "query",
        "extracts.production.stems_by_date_key",
        *inputs,
        "--output",
        tmp_path / "out"
    )
    assert (
        warehouse.fact_production.read().count()
        == landed_table(warehouse).read().count()
        == 1
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [(20210201, 5)])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query reports.nothing --sources in", "no query is named"),
        (
            "refresh --sources in --warehouse out --as-of 2021-02-04T14:05Z",
            "without a zone",
        ),
        (
            "sync --sources in --warehouse out --from-database sales=BI",
            "no source table",
        ),
        ("load --drop in --warehouse out --specs absent.json", "absent.json"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    arguments, complaint, capsys
):
    with pytest.raises(SystemExit):
        run(*arguments.split())
    assert complaint in capsys.readouterr().err
