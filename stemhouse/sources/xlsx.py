"""Parse the cells of a single `.xlsx` file inside a task. Type conversion is left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.parsers import expat

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

# A non-empty cell: its raw text and its type (text, number, date or boolean).
Cell = tuple[str, str]

# IDs of the built-in number formats that display a date.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
DATE_FIELDS = re.compile(r"d|y|mmm", re.IGNORECASE)

PIECE_BYTES = 1 << 14


class UnreadableWorkbookError(ValueError):
    """Raised when the content is not a zip archive containing a workbook in well-formed XML."""


class Workbook:
    """An open workbook. All sheets are validated up front, so reading cannot fail midway."""

    def __init__(self, content: bytes):
        try:
            self._archive = zipfile.ZipFile(io.BytesIO(content))
            self._load()
        except MemoryError:
            raise
        except Exception as error:
            raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error

    def rows(self, sheet: str) -> Iterator[tuple[int, dict]]:
        """Yield (row number, cells by column number) for the non-blank rows."""
        row_no = 0
        for row in self._row_elements(self.sheets[sheet]):
            namespace = row.tag.removesuffix("row")
            row_no = _parse_int_or_zero(row.get("r")) or row_no + 1
            cells, column = {}, 0
            for cell in row.findall(f"{namespace}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                text, kind = self._content(cell, namespace)
                if text:
                    cells[column] = (text, kind)
            if cells:
                yield row_no, cells

    def headers(self, sheet: str, header_row: int) -> dict[str, int]:
        """Map each header to its column number, keeping the leftmost of any duplicates."""
        row_no, cells = next(
            (row for row in self.rows(sheet) if row[0] >= header_row), (0, {})
        )
        columns: dict[str, int] = {}
        for column in sorted(cells) if row_no == header_row else ():
            columns.setdefault(cells[column][0], column)
        return columns

    def _load(self) -> None:
        workbook_path = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = self._parse(workbook_path)
        relationships = self._links(workbook_path)
        if not workbook.tag.endswith("workbook"):
            raise ValueError("the archive holds another kind of document")
        settings = workbook.find("{*}workbookPr")
        self.date1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

        parts = dict(relationships.values())
        shared_strings = (
            self._parse(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self._strings = [_join_text_runs(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )

        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            # Macro modules are also listed as sheets, but have no relationship ID.
            if rel_id := next(
                (value for key, value in sheet.items() if key.endswith("}id")), ""
            ):
                self.sheets[sheet.get("name")] = path = relationships[rel_id][1]
                with self._archive.open(path) as xml:
                    expat.ParserCreate(namespace_separator="}").ParseFile(xml)

    def _row_elements(self, path: str) -> Iterator[Element]:
        """Decompress and parse a sheet in chunks, releasing completed rows to limit memory use."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        rows = []
        with self._archive.open(path) as xml:
            while chunk := xml.read(PIECE_BYTES):
                parser.feed(chunk)
                rows = next(document.iterfind("*/{*}sheetData"), rows)
                yield from rows[:-1]
                del rows[:-1]
        parser.close()
        yield from document.iterfind("*/{*}sheetData/*")

    def _parse(self, path: str) -> Element:
        return fromstring(self._archive.read(path))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as ID -> (type, archive path), skipping missing targets."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        archive_paths = self._archive.namelist()
        relationships = {}
        for rel in self._parse(rels_path) if rels_path in archive_paths else ():
            path = posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))[
                1:
            ]
            if path in archive_paths:
                relationships[rel.get("Id")] = (
                    rel.get("Type").rpartition("/")[2],
                    path,
                )
        return relationships

    def _content(self, cell: Element, namespace: str) -> Cell:
        value = cell.findtext(f"{namespace}v", "")
        match cell.get("t", "n"):
            case "n":
                return value, (
                    "date" if cell.get("s", "0") in self._date_styles else "number"
                )
            case "s" if value.isdecimal() and int(value) < len(self._strings):
                return self._strings[int(value)], "text"
            case "inlineStr":
                return (
                    "".join(map(_join_text_runs, cell.findall(f"{namespace}is"))),
                    "text",
                )
            case "str":
                return value, "text"
            case "d":
                return value, "date"
            case "b" if value:
                return "TRUE" if value in ("1", "true") else "FALSE", "boolean"
        return "", "error"


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    parts = (
        part
        for child in item
        for part in (child if child.tag.endswith("}r") else [child])
    )
    return "".join(part.text or "" for part in parts if part.tag.endswith("}t"))


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        fields = FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[_parse_int_or_zero(custom_format.get("numFmtId"))] = bool(
            DATE_FIELDS.search(fields)
        )
    format_ids = (
        _parse_int_or_zero(style.get("numFmtId"))
        for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_int_or_zero(text: str | None) -> int:
    return int(text) if text and text.isdecimal() and len(text) < 10 else 0
