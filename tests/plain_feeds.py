"""Row-by-row Python reference implementation of the workbook feeds, independent of the library."""

import io
import math
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

LENGTH_HEADERS = {
    "Fecha": "date",
    "Finca": "string",
    "Producto": "string",
    "Tamaño cm": "double",
}
READING_HEADERS = {
    "Fecha": "date",
    "Finca": "string",
    "Bloque": "string",
    "Lectura kPa": "double",
}
WEEKLY_HEADERS = {
    "IDWEEK": "int",
    "FINCA": "string",
    "PRODUCTO": "string",
    "TALLOS": "bigint",
}
HEADERS = {
    "ppt_": {"idYear": "int", "idSemana": "int", "idMes": "int", "Finca": "string"}
    | {"Producto": "string", "Tallos": "bigint", "Valor": "decimal", "Nota": "string"},
    "cor_": {"IYEAR": "int", **WEEKLY_HEADERS, "APROBADO": "boolean"},
    "nof_": {"IDYEAR": "int", **WEEKLY_HEADERS, "CAUSA-DAÑO": "string"},
    "TENSIOMETRIA": READING_HEADERS,
    "metodo_1": LENGTH_HEADERS,
    "metodo_2": LENGTH_HEADERS,
}
KEYS = {
    "ppt_": ("idYear", "idSemana", "Finca"),
    "cor_": ("IYEAR", "IDWEEK", "FINCA"),
    "nof_": ("IDYEAR", "IDWEEK", "FINCA"),
}


class Cell(NamedTuple):
    text: str
    kind: str = "text"
    day_zero: date | None = None


def cast_cell(cell: Cell | None, data_type: str) -> object:
    if cell is None:
        return None
    if data_type == "string":
        return cell.text
    if data_type == "boolean":
        return {"TRUE": True, "FALSE": False}.get(cell.text)
    if data_type == "date":
        try:
            if cell.kind in ("number", "date"):
                return cell.day_zero + timedelta(days=math.floor(float(cell.text)))
            return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", cell.text)[0])
        except (OverflowError, TypeError, ValueError):
            return None
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell.text
    ):
        return None
    number = Decimal(cell.text)
    if data_type == "double":
        return float(number) if math.isfinite(number) else None
    if data_type == "decimal":
        in_range = abs(number) < Decimal("9999999999999999.995")
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
    limit = 2**31 if data_type == "int" else 2**63
    return int(number) if -limit <= number < limit and number == int(number) else None


@dataclass(frozen=True, order=True)
class Delivery:
    """A delivered file. Instances sort from oldest to newest."""

    modified_ts: datetime
    delivery_id: int
    file_path: str
    file_bytes: bytes

    @property
    def version(self) -> tuple:
        return self.file_path, self.modified_ts, len(self.file_bytes)

    @property
    def feeds(self) -> list[str]:
        patterns = {feed: rf"planning/(?!~\$)[^/]*{feed}[^/]*\.xlsx" for feed in KEYS}
        patterns |= {
            feed: rf"reports/{feed}\.xlsx" for feed in ("metodo_1", "metodo_2")
        }
        patterns["TENSIOMETRIA"] = r"reports/(?!~\$)[^/]*TENSIOMETRIA[^/]*\.xlsx"
        return [
            feed
            for feed, pattern in patterns.items()
            if re.fullmatch(pattern, self.file_path)
        ]

    @cached_property
    def sheets(self) -> dict[str, dict[int, dict[str, Cell]]] | None:
        try:
            return _read_sheets(zipfile.ZipFile(io.BytesIO(self.file_bytes)))
        except (ExpatError, KeyError, zipfile.BadZipFile):
            return None

    def fault(self, feed: str) -> str | None:
        if self.sheets is None:
            return "unreadable"
        if "Base" not in self.sheets:
            return "no_sheet"
        return None if set(KEYS.get(feed, ())) <= set(self.headers()) else "no_key"

    def headers(self, sheet: str = "Base", header_row: int = 1) -> dict[str, str]:
        cells = self.sheets.get(sheet, {}).get(header_row, {})
        return {cell.text: column for column, cell in reversed(cells.items())}

    def rows(
        self, sheet: str = "Base", header_row: int = 1
    ) -> dict[int, dict[str, Cell]]:
        """Return the non-empty cells of each data row, keyed by header."""
        headers = self.headers(sheet, header_row)
        return {
            row_number: {
                name: cells[column]
                for name, column in headers.items()
                if column in cells
            }
            for row_number, cells in self.sheets.get(sheet, {}).items()
            if row_number > header_row
        }


def _read_sheets(archive: zipfile.ZipFile) -> dict:
    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for match in matches for node in match.childNodes)

    strings_part = "xl/sharedStrings.xml"
    items = (
        find_elements(strings_part, "si") if strings_part in archive.namelist() else []
    )
    shared_strings = [get_text(item, "t") for item in items]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    is_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = date(1904, 1, 1) if is_1904 else date(1899, 12, 30)

    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for element in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            value = get_text(element, "v") + get_text(element, "t")
            cell_type = element.getAttribute("t")
            if cell_type == "s":
                cell = Cell(shared_strings[int(value)])
            elif cell_type == "b":
                cell = Cell("TRUE" if value == "1" else "FALSE", "boolean")
            elif cell_type:
                cell = Cell("" if cell_type == "e" else value)
            else:
                kind = "date" if element.getAttribute("s") == "1" else "number"
                cell = Cell(value, kind, epoch)
            column, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", element.getAttribute("r")
            ).groups()
            if cell.text:
                rows.setdefault(int(row_number), {})[column] = cell
    return sheets


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def deliveries(data_dir: str) -> list[Delivery]:
    return sorted(Delivery(**row) for row in table(data_dir, "drop_files"))


def read_latest_deliveries(
    data_dir: str, before: datetime = datetime.max
) -> list[Delivery]:
    latest = {
        file.file_path: file
        for file in deliveries(data_dir)
        if file.modified_ts < before
    }
    return sorted(latest.values())


def good(files: list[Delivery], feed: str) -> list[Delivery]:
    return [file for file in files if feed in file.feeds and not file.fault(feed)]


def values(cells: dict[str, Cell], feed: str) -> tuple:
    return tuple(
        cast_cell(cells.get(header), data_type)
        for header, data_type in HEADERS[feed].items()
    )


def rows_by_key(file: Delivery, feed: str) -> dict[tuple, list[dict[str, Cell]]]:
    groups = {}
    for cells in file.rows().values():
        key = tuple(
            cast_cell(cells.get(header), HEADERS[feed][header]) for header in KEYS[feed]
        )
        groups.setdefault(key, []).append(cells)
    return groups


def latest_rows_by_key(
    files: list[Delivery], feed: str
) -> dict[tuple, list[tuple[Delivery, dict]]]:
    """Return each key's rows from the latest valid file that contains the key."""
    return {
        key: [(file, cells) for cells in rows]
        for file in good(files, feed)
        for key, rows in rows_by_key(file, feed).items()
    }
