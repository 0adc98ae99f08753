"""Builders for small test inputs: source tables, workbooks and drop folders."""

import io
import os
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stemhouse.sources.tables import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
BUDGET_HEADERS = [
    "idYear",
    "idSemana",
    "Finca",
    "idMes",
    "Producto",
    "Tallos",
    "Valor",
    "Nota",
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, *rows: Mapping | tuple) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(path: Path, table: str, rows: Sequence[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_sources(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_movement(
    system_ts: str, stems: int | None = 1, late: timedelta = timedelta(), **overrides
) -> dict:
    """Build a production movement whose `work_date` defaults to the date of `system_ts`."""
    entry_ts = at(system_ts)
    return {
        "movement_id": 1,
        "movement_type_id": "EP",
        "work_date": entry_ts.date(),
        "system_ts": entry_ts,
        "farm_id": 1,
        "stems": stems,
        "arrived_ts": entry_ts + late,
        **overrides,
    }


class RawCellXml(str):
    """A cell's XML attributes and content, such as `t="e"><v>#N/A</v>`, written verbatim."""


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], date1904: bool = False, **parts: str
) -> bytes:
    """Build an `.xlsx` file. Each sheet is a list of rows of Python values, or raw row XML."""
    epoch = date(1904, 1, 1) if date1904 else date(1899, 12, 30)

    def render_cell(value: object) -> str:
        match value:
            case RawCellXml():
                return value
            case str():
                return f't="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is>'
            case bool():
                return f't="b"><v>{value:d}</v>'
            case date():
                return f's="1"><v>{(value - epoch).days}</v>'
        return f"><v>{value}</v>"

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            f'<c r="{chr(ord("A") + column)}{row_number}" {render_cell(value)}</c>'
            for column, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationship(rel_id: str, rel_type: str, target: str) -> str:
        return f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'

    parts = {
        "styles": '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
        **parts,
    }
    files = {
        f"xl/{kind}.xml": f'<part xmlns="{SPREADSHEET_NS}">{xml}</part>'
        for kind, xml in parts.items()
    }
    relationships = [render_relationship(kind, kind, f"{kind}.xml") for kind in parts]
    sheet_entries = []
    for index, (name, rows) in enumerate(sheets.items()):
        data = (
            rows
            if isinstance(rows, str)
            else "".join(map(render_row, range(1, len(rows) + 1), rows))
        )
        files[f"xl/sheets/{index}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
        )
        relationships.append(
            render_relationship(f"s{index}", "worksheet", f"/xl/sheets/{index}.xml")
        )
        sheet_entries.append(f'<sheet name="{name}" r:id="s{index}"/>')
    files["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{date1904:d}"/>'
        f'<sheets>{"".join(sheet_entries)}</sheets></workbook>'
    )
    rels_template = f'<Relationships xmlns="{PACKAGE_RELS_NS}">{{}}</Relationships>'
    files["xl/_rels/workbook.xml.rels"] = rels_template.format("".join(relationships))
    files["_rels/.rels"] = rels_template.format(
        render_relationship("book", "officeDocument", "xl/workbook.xml")
    )
    return make_zip(files)


def make_zip(files: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_budget_workbook(*lines: Sequence) -> bytes:
    """Build a budget workbook from (year, week, farm, stems) lines."""
    return workbook({"Base": [["idYear", "idSemana", "Finca", "Tallos"], *lines]})


def write_drop_file(
    root: Path, path: str, content: bytes, modified: str = "2021-01-01"
) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    mtime = at(modified).replace(tzinfo=UTC).timestamp()
    os.utime(file, (mtime, mtime))


def list_data_files(folder: Path | str) -> set[Path]:
    """Recursively list a directory's Parquet files. Rewriting a file always changes its name."""
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates a killed process. Exception handlers in the library must not catch it."""


@contextmanager
def stopped_at(target: object, method: str) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash`, and assert that the block crashes on calling it."""
    with (
        patch.object(target, method, side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        yield
