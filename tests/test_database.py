"""Test JDBC reads and writes against an embedded, in-process database."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, trim

from stemhouse.cli import main
from stemhouse.feeds.loader import load_feeds
from stemhouse.feeds.specs import parse_specs
from stemhouse.plans.movement_copy import MovementCopy
from stemhouse.sources.database import Database, database_or_stand_in
from stemhouse.sources.folders import DropFolder
from tests.builders import at, write_drop_file, make_df, make_movement, workbook
from tests.compare import assert_same_rows, get_physical_plan

LINES = "year int, `farm name` string, stems int"
STORED = [
    (2020, "a", 1),
    (2021, "a", 2),
    (2021, " Ñ🌹 ", 3),
    (2021, None, 4),
    (None, "a", 5),
]


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with database_or_stand_in(spark) as embedded_db:
        embedded_db.append("lines", make_df(spark, LINES, *STORED))
        yield embedded_db


def test_partitioned_scan_returns_all_rows(database):
    partitioned_df = database.scan("lines", split_on="year")
    assert_same_rows(partitioned_df, STORED)
    assert database.scan("lines", split_on="stems").rdd.getNumPartitions() > 1


def test_scan_pushes_down_predicates_and_returns_distinct_groups(database):
    predicates = [col("stems") >= 2, "stems < 9"]
    years_df = database.scan(
        "lines", where=predicates, group_by=["year"], split_on="stems"
    )
    assert_same_rows(years_df, [(2021,), (None,)])
    assert "*GreaterThanOrEqual(stems,2), *LessThan(stems,9)" in get_physical_plan(
        years_df
    )


def test_loads_match_columns_by_name_and_drop_staging_tables(spark, database):
    batch = make_df(spark, "stems bigint, year int", (9, 2021))
    assert database.replace_by_key("lines", batch, ["year", "farm name"]) == 1
    assert database.delete_where("lines", ['"year" < 2021']) == 1
    assert database.reload("lines", batch.limit(0)) == 0
    assert_same_rows(database.scan("lines"), [*STORED[1:3], (2021, None, 9), STORED[4]])
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_same_rows(tables_df, [("LINES",)])


def test_key_matching_is_null_safe_and_whitespace_sensitive(spark, database):
    padded_key = "a" + " " * 40_000 + "b"
    database.append(
        "lines", make_df(spark, LINES, (2020, padded_key, 6), (None, None, 7))
    )
    batch = [
        (2020, "a", 11),
        (2021, "a ", 12),
        (None, "a", 13),
        (None, None, 14),
        (None, None, 14),
    ]
    database.replace_by_key(
        "lines", make_df(spark, LINES, *batch), ["year", "farm name"]
    )
    assert sorted(row.stems for row in database.scan("lines").collect()) == [
        *(2, 3, 4, 6),
        *(stems for _, _, stems in batch),
    ]
    with pytest.raises(ValueError, match="must be shorter"):
        database.replace_by_key(
            "lines", make_df(spark, LINES, (1, "x" * 4000, 1)), ["farm name"]
        )


def test_cli_reads_sources_from_database(database, sources, warehouse, monkeypatch):
    monkeypatch.setenv("OPS_URL", database.url)
    rows = [make_movement(f"2021-01-2{i}T10:00", 5, movement_id=i) for i in (5, 6)]
    typed_db = replace(
        database, options={"createTableColumnTypes": "movement_type_id VARCHAR(9)"}
    )
    typed_db.bulk_insert("movements", sources(movements=rows)["movements"])
    options = ["--sources", sources().folder, "--warehouse", warehouse.root]
    for command in ("sync", "budget"):
        main(
            [
                command,
                *options,
                "--as-of",
                "2021-02-04",
                "--from-database",
                "movements=OPS",
            ]
        )
    copied_df = MovementCopy(warehouse).read().select("system_ts")
    assert_same_rows(copied_df, [(row["system_ts"],) for row in rows])
    assert_same_rows(warehouse.fact_budget.read()["iso_week", "stems"], [(4, 10)])


def test_identity_column_is_generated_by_database(spark, database):
    database.execute(
        'CREATE TABLE t ("id" INT GENERATED ALWAYS AS IDENTITY, "stems" INT)'
    )
    database.append("t", make_df(spark, "stems int", (7,), (7,)))
    assert_same_rows(
        database.scan("(SELECT * FROM t) query", split_on="id"), [(1, 7), (2, 7)]
    )


def test_replace_where_rolls_back_on_failure(spark, database):
    database.execute('ALTER TABLE lines ADD CONSTRAINT positive CHECK ("stems" > 0)')
    with pytest.raises(Py4JJavaError, match="POSITIVE"):
        batch = make_df(spark, LINES, (2021, "b", 1), (2021, "b", -1))
        database.replace_where("lines", batch, [database.equals("year", 2021)])
    assert_same_rows(database.scan("lines"), STORED)


def test_repeated_task_commit_does_not_duplicate_rows(spark, database):
    original_insert = Database.bulk_insert
    duplicated_tables = []

    def duplicate_first_insert(self, table, rows, mode="append"):
        original_insert(self, table, rows, mode)
        if mode == "overwrite" and not duplicated_tables:
            duplicated_tables.append(table)
            original_insert(self, table, rows)

    with patch.object(Database, "bulk_insert", duplicate_first_insert):
        database.reload("lines", make_df(spark, LINES, STORED[0]))
    assert duplicated_tables
    assert_same_rows(database.scan("lines"), STORED[:1])


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"mode": "append"}, [(1, "A", 1), (2, "B", 2), (3, "A", 3)]),
        ({"mode": "reload"}, [(1, "A", 3)]),
        ({"mode": "replace_by_key", "keys": ["Finca"]}, [(2, "B", 2), (3, "A", 3)]),
    ],
)
def test_workbook_load_creates_and_populates_target_table(
    spark, database, warehouse, tmp_path, settings, expected
):
    feed = {
        "name": "f",
        "files": {"folder": "in"},
        "target": "tmp.sent",
        "row_ids": True,
    }
    for day, rows in ((1, [["A", 1], ["B", 2]]), (2, [["A", 3]])):
        content = workbook({"Base": [["Finca", "Tamaño cm"], *rows]})
        write_drop_file(tmp_path, "in/a.xlsx", content, f"2021-01-0{day}")
        folder = DropFolder(spark, tmp_path)
        load_feeds(
            parse_specs([feed | settings]),
            folder,
            warehouse,
            at("2021-02-04"),
            database,
        )
    assert_same_rows(
        database.scan("tmp.sent", ["row_id", "Finca", "Tamaño cm"]), expected
    )


def test_publish_supports_full_and_incremental_loads(
    spark, database, warehouse, monkeypatch
):
    monkeypatch.setenv("BI_URL", database.url)
    hours = [at("2021-02-03T23:00"), at("2021-02-04T12:00"), at("2021-02-04T13:00")]
    command = [
        "publish",
        "fact_production",
        "--warehouse",
        warehouse.root,
        "--database",
        "BI",
    ]
    for stems, options in ((1, []), (2, ["--since", "2021-02-04 13:30"])):
        df = make_df(
            spark, "system_hour timestamp_ntz, stems int", *((h, stems) for h in hours)
        )
        warehouse.fact_production.reload(df)
        main(command + options)
    published_df = database.query(
        'SELECT CHAR("system_hour") AS h, "stems" FROM fact_production'
    )
    assert_same_rows(
        published_df.select(trim("h"), "stems"),
        [(f"{h}.0", n) for h, n in zip(hours, (1, 1, 2))],
    )


def test_credentials_are_read_from_environment_and_hidden_in_repr(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("SALES_URL", "jdbc:example://db.invalid/sales")
    monkeypatch.setenv("SALES_PASSWORD", "not-a-real-password")
    database = Database.from_environment(spark, "SALES")
    assert database.options == {"password": "not-a-real-password"}
    assert repr(database) == "Database(connections=8)"
