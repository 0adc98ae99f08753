"""Tests for workbook parsing: cell encodings, large files and files modified during a read."""

import tracemalloc
from datetime import date

import pytest

from stemhouse.feeds.specs import Field
from stemhouse.sources import xlsx
from stemhouse.sources.deliveries import restore_folder
from stemhouse.sources.folders import DropFolder, FilesChangedError, FileSet
from stemhouse.sources.tables import SCHEMAS
from stemhouse.sources.workbooks import SheetSpec, read_workbooks
from tests.builders import (
    SPREADSHEET_NS,
    RawCellXml,
    at,
    write_drop_file,
    make_df,
    workbook,
    make_zip,
)
from tests.compare import assert_same_rows


def parse_cells(rows_xml: str, **parts: str) -> dict:
    return dict(xlsx.Workbook(workbook({"Base": rows_xml}, **parts)).rows("Base"))


def read_folder(spark, root, scratch, files_df=None):
    folder = DropFolder(spark, root)
    files_df = files_df or folder.files({"all": FileSet("")})
    return read_workbooks(files_df, {"all": [SheetSpec("Base")]}, scratch, folder)


def read_unrestored_paths(folder: DropFolder):
    report_df = folder.spark.read.parquet(f"{folder.location.uri}/_unrestored/step=0")
    return report_df.select("file_path")


def test_shared_inline_and_formula_strings_parse_identically():
    text_runs = (
        '<r><rPr><b/></rPr><t xml:space="preserve"> A &amp; </t></r><r><t>ñ</t></r>'
    )
    phonetic_run = '<rPh sb="0" eb="1"><t>hint</t></rPh>'
    cells = parse_cells(
        f'<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is>{text_runs}</is></c>'
        '<c r="AA2" t="str"><f>T(A2)</f><v> A &amp; ñ</v></c></row>',
        sharedStrings=f"<si><t>other</t></si><si>{text_runs}{phonetic_run}</si>",
    )
    assert cells == {2: dict.fromkeys([1, 2, 27], (" A & ñ", "text"))}


def test_errors_blanks_and_invalid_shared_string_indexes_parse_as_empty():
    row_xml = (
        '<row r="1"><c r="A1" t="e"><v>#N/A</v></c><c r="B1" s="1"/><c r="C1"><f>1+1</f></c>'
        '<c r="D1" t="inlineStr"><is><t/></is></c><c r="E1" t="s"><v>9</v></c></row>'
    )
    assert parse_cells(row_xml) == {}


def test_missing_row_and_cell_references_are_inferred_from_previous_position():
    cells = parse_cells(
        '<row><c><v>1</v></c></row><row r="4"/><row><c r="C5"/><c t="b"><v>0</v></c></row>'
    )
    assert cells == {1: {1: ("1", "number")}, 5: {4: ("FALSE", "boolean")}}


def test_custom_formats_distinguish_dates_from_numbers():
    codes = ["dd/mm/yyyy", "0.0 &quot;days&quot;;[Red]0", "h:mm", "[$-240A]mmmm"]
    formats = "".join(
        f'<numFmt numFmtId="17{n}" formatCode="{c}"/>' for n, c in enumerate(codes)
    )
    styles = "".join(f'<xf numFmtId="17{n}"/>' for n in range(4))
    row_xml = "<row>" + "".join(f'<c s="{n}"><v>1</v></c>' for n in range(4)) + "</row>"
    cells = parse_cells(
        row_xml, styles=f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>"
    )
    assert [cell_type for _, cell_type in cells[1].values()] == [
        "date",
        "number",
        "number",
        "date",
    ]


# Synthetic test files, deliberately corrupted.
CORRUPT_WORKBOOKS = {
    "empty": b"",
    "cut off": workbook({"Base": [["a"]]})[:-40],
    "no workbook": make_zip({"word/document.xml": "<document/>"}),
    "other root": make_zip(
        {"xl/workbook.xml": f'<document xmlns="{SPREADSHEET_NS}"/>'}
    ),
    "torn sheet": workbook(
        {"Base": '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c'}
    ),
}


@pytest.mark.parametrize("fault", CORRUPT_WORKBOOKS)
def test_corrupt_workbook_raises_on_open(fault):
    with pytest.raises(xlsx.UnreadableWorkbookError):
        xlsx.Workbook(CORRUPT_WORKBOOKS[fault])


@pytest.mark.parametrize(
    "opening", ["", '<!-- <row r="0"> -->', "<row><c><v>0</v></c></row>"]
)
def test_sheet_parsing_is_independent_of_chunk_size(monkeypatch, opening):
    row_pair_template = (
        '<row spans="1:1" r="{0}"><c><v>{0}</v></c></row><row><c><v>0</v></c></row>'
    )
    rows_xml = "".join(map(row_pair_template.format, range(2, 90, 3)))
    reader = xlsx.Workbook(workbook({"Base": opening + rows_xml}))
    expected = list(reader.rows("Base"))
    assert expected[-2:] == [(89, {1: ("89", "number")}), (90, {1: ("0", "number")})]
    for chunk_size in (1, 7, 100):
        monkeypatch.setattr(xlsx, "PIECE_BYTES", chunk_size)
        assert list(reader.rows("Base")) == expected


def test_large_sheet_is_not_fully_loaded_into_memory():
    content = workbook(
        {"Base": "<!-- note -->" + "<row><c><v>1</v></c></row>" * 60_000}
    )
    tracemalloc.start()
    row_count = sum(1 for _ in xlsx.Workbook(content).rows("Base"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 60_000 and peak_bytes < len(content) / 2


def test_reads_all_rows_from_large_file(spark, tmp_path, scratch):
    write_drop_file(
        tmp_path,
        "large.xlsx",
        workbook({"Base": [["n"], *([n] for n in range(2, 60_001))]}),
    )
    result = read_folder(spark, tmp_path, scratch)
    assert result.counts == (1, 0, 59_999)
    numbers_df = result.rows.select("row_no", Field("n", "n", "int").value())
    assert_same_rows(numbers_df, [(n, n) for n in range(2, 60_001)])


def test_parses_dates_and_timestamps_in_1900_and_1904_date_systems(
    spark, tmp_path, scratch
):
    iso_cell = RawCellXml('t="d"><v>2024-01-01T18:00:00</v>')
    rows = [["d"], [45292.75], [iso_cell], ["45292"], [1e30]]
    write_drop_file(tmp_path, "a.xlsx", workbook({"Base": rows}))
    write_drop_file(
        tmp_path, "b.xlsx", workbook({"Base": [["d"], [43830.75]]}, date1904=True)
    )
    parsed_df = read_folder(spark, tmp_path, scratch).rows.select(
        Field("d", "day", "date").value(), Field("d", "time", "timestamp_ntz").value()
    )
    assert_same_rows(
        parsed_df, [(date(2024, 1, 1), at("2024-01-01T18:00"))] * 3 + [(None, None)] * 2
    )


@pytest.mark.parametrize("size", [100, 1 << 20])
def test_read_fails_when_file_changes_after_listing(spark, tmp_path, scratch, size):
    write_drop_file(tmp_path, "uploading.xlsx", bytes(size))
    listing_df = scratch.hold(
        DropFolder(spark, tmp_path).files({"all": FileSet("")})
    ).rows
    write_drop_file(tmp_path, "uploading.xlsx", workbook({"Base": [["n"], [1]]}))
    with pytest.raises(
        FilesChangedError, match="uploading.xlsx changed while it was being read"
    ):
        read_folder(spark, tmp_path, scratch, listing_df)


def test_file_name_matching_is_literal_and_non_recursive(spark, tmp_path):
    matching_paths = ["in/p.t_a.xlsx", "in/z p.t_ñ.xlsx", "in/_p.t_.xlsx"]
    ignored_paths = [
        "in/ppt_a.xlsx",
        "in/P.T_a.xlsx",
        "in/p.t_a.csv",
        "in/~$p.t_a.xlsx",
        "in/p.t_.xlsx/a",
    ]
    for path in matching_paths + ignored_paths:
        write_drop_file(tmp_path / "drop ñ", path, b"12", "2020-05-06T07:08:09")
    feeds = {"found": FileSet("in", "p.t_"), "none": FileSet("absent")}
    files_df = DropFolder(spark, tmp_path / "drop ñ").files(feeds).drop("delivery_id")
    assert_same_rows(
        files_df,
        [("found", path, 2, at("2020-05-06T07:08:09")) for path in matching_paths],
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    traversal_path = "a/" + "../" * 20 + str(tmp_path / "escaped.xlsx").lstrip("/")
    paths = [
        traversal_path,
        str(tmp_path / "absolute.xlsx"),
        "a/./b.xlsx",
        "a/..b.xlsx",
    ]
    rows = ((n, path, at("2020-01-01"), b"") for n, path in enumerate(paths))
    file_sets = [FileSet("a"), *(FileSet("", name=path) for path in paths)]
    folder = restore_folder(make_df(spark, SCHEMAS["drop_files"], *rows), *file_sets)
    assert_same_rows(
        folder.files({"a": FileSet("a")}).select("file_path"), [("a/..b.xlsx",)]
    )
    assert not list(tmp_path.iterdir())
    assert_same_rows(read_unrestored_paths(folder), [(path,) for path in paths[:3]])


def test_restore_skips_invalid_paths_and_reports_only_requested_ones(spark):
    too_long_path = f"a/{'ñ' * 130}.xlsx"
    paths = [
        "a/fine.xlsx",
        too_long_path,
        f"a/{'ñ' * 130}.txt",
        "a/old",
        "a/old/y.txt",
        "a/fine.xlsx/b",
    ]
    rows = ((n, path, at("2020-01-01"), b"") for n, path in enumerate(paths))
    folder = restore_folder(make_df(spark, SCHEMAS["drop_files"], *rows), FileSet("a"))
    assert_same_rows(
        folder.files({"a": FileSet("a")}).select("file_path"), [("a/fine.xlsx",)]
    )
    assert_same_rows(read_unrestored_paths(folder), [(too_long_path,)])
