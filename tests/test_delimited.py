"""Test that delimited text reads and writes are lossless."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemhouse.feeds.bulk import load_bulk_files, quarantine_table
from stemhouse.feeds.ledger import Ledger
from stemhouse.sources.delimited import read_delimited, write_delimited
from stemhouse.sources.folders import DropFolder, FileSet
from stemhouse.sources.records import read_records
from tests.builders import at, write_drop_file, make_df, stopped_at
from tests.compare import assert_same_rows

TEXT = st.none() | st.text(' \t\r\n;"\\#\x00\ufeffa0ñ🌹', max_size=5) | st.just("NULL")
EDGE_CASE_TEXTS = [
    None,
    "",
    '""',
    '"',
    " ",
    "\r",
    "\n",
    "\r\n",
    "\\",
    '\\"',
    "\x00",
    "\ufeff",
    ";",
    "#",
]


@given(st.lists(st.tuples(TEXT, TEXT), min_size=100))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, rows):
    rows = rows + [
        (first, second) for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS
    ]
    folder = str(tmp_path_factory.mktemp("text"))
    schema = "a string, b string"
    write_delimited(make_df(spark, schema, *rows), folder)
    assert_same_rows(read_delimited(spark, folder, schema), rows)


def test_write_overwrites_previous_export_and_read_infers_schema(spark, tmp_path):
    schema = (
        "n int, share double, day date, moment timestamp_ntz, ok boolean, name string"
    )
    rows = [
        (1, 0.5, date(2021, 2, 4), at("2021-02-04T14:05:00.000001"), True, "a"),
        (None,) * 6,
    ]
    write_delimited(make_df(spark, schema, *rows * 3), str(tmp_path))
    write_delimited(make_df(spark, schema, *rows), str(tmp_path))
    inferred_df = read_delimited(spark, str(tmp_path))
    assert inferred_df.dtypes == make_df(spark, schema).dtypes
    assert_same_rows(inferred_df, rows)


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_delimited(make_df(spark, "a int, b int", (1, 2)), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_single_column_export_rejects_nulls(spark, tmp_path):
    with pytest.raises(ValueError, match="single-column"):
        write_delimited(make_df(spark, "a string", ("x",), (None,)), str(tmp_path))


@pytest.fixture
def load(spark, tmp_path, warehouse):
    """Return a helper that loads `bulk/*.txt` and reads back the full target table."""
    folder = DropFolder(spark, tmp_path)
    files = FileSet("bulk", extension=".txt")
    arguments = (
        folder,
        files,
        "n int, name string",
        warehouse,
        "names",
        at("2021-02-04"),
    )
    return lambda: load_bulk_files(*arguments).read()


def test_bulk_load_records_quarantine_reason(load, tmp_path, warehouse):
    # All records except the first are deliberately malformed.
    wide_record = ";" * 21_000
    write_drop_file(
        tmp_path,
        "bulk/a.txt",
        f'n;name\r\n1;x\r\ntwo;y\r\n3\r\n{wide_record}\n4;"open\n'.encode(),
    )
    assert_same_rows(load(), [(1, "x", "bulk/a.txt", 1)])
    assert_same_rows(
        quarantine_table(warehouse, "names").read().select("record", "problem"),
        [
            ("two;y", "n is no int"),
            ("3", "not exactly 2 fields"),
            (wide_record, "not exactly 2 fields"),
            ('4;"open\n', "a quote is never closed"),
        ],
    )


def test_bulk_load_accepts_special_file_names_and_skips_subfolders(load, tmp_path):
    for i, name in enumerate(["10:30 [ñ]+%20.txt", "_b.txt", "year=2020/c.txt"]):
        write_drop_file(tmp_path, f"bulk/{name}", b"n;name\n%d;x" % i)
    assert_same_rows(
        load()["n", "source"], [(0, "bulk/10:30 [ñ]+%20.txt"), (1, "bulk/_b.txt")]
    )


def test_bulk_load_preserves_text_and_skips_blank_lines_before_header(
    load, tmp_path, warehouse
):
    lines = [
        '1;"x\r"',
        '2;"\r"\r',
        '3;5" stem\r',
        "",
        '4;""',
        "5; a\rb ",
        '"6";"a"";\r\n\r\nb"',
    ]
    write_drop_file(
        tmp_path, "bulk/a.txt", "\n".join(["\ufeff\r", "", "n;name", *lines]).encode()
    )
    write_drop_file(tmp_path, "bulk/empty.txt", b"")
    expected_names = ["x\r", "\r", '5" stem', None, " a\rb ", 'a";\r\n\r\nb']
    assert_same_rows(load()["n", "name"], list(enumerate(expected_names, start=1)))
    assert quarantine_table(warehouse, "names").read().isEmpty()


def test_bulk_load_is_idempotent_across_reruns_and_interruptions(load, tmp_path):
    write_drop_file(tmp_path, "bulk/a.txt", b"n;name\n1;x\n")
    load()
    write_drop_file(tmp_path, "bulk/b.txt", b"n;name\n4;z\n")
    with stopped_at(Ledger, "record_loaded"):
        load()
    for _ in range(2):
        assert_same_rows(load(), [(1, "x", "bulk/a.txt", 1), (4, "z", "bulk/b.txt", 2)])


@pytest.mark.parametrize("block_bytes", [3, 64])
def test_parallel_read_handles_splits_inside_quoted_fields(
    spark, tmp_path, block_bytes
):
    rows = [
        (first or None, f"{second}\n;{first}")
        for first in EDGE_CASE_TEXTS
        for second in EDGE_CASE_TEXTS
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [(), (), (), ("a", "long\nheader"), *rows]
    )
    write_drop_file(tmp_path, "a.txt", buffer.getvalue().encode())
    folder = DropFolder(spark, tmp_path)
    files = folder.files({"all": FileSet("", extension=".txt")})
    records = read_records(folder, files, "a string, b string", block_bytes)
    assert_same_rows(records["a", "b", "problem"], [(*row, None) for row in rows])
    assert records.selectExpr("spark_partition_id()").distinct().count() > 1
