"""Load specs that define each feed's source workbooks, target table and write mode."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from importlib import resources
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.types import DataType

from stemhouse.functions.cells import parse_cell
from stemhouse.sources.folders import FileSet
from stemhouse.sources.workbooks import SheetSpec

MODES = ("append", "reload", "replace_by_key")
FIELD_TYPE_PATTERN = re.compile(
    r"string|int|bigint|double|boolean|date|timestamp_ntz|decimal\(\d+, ?\d+\)"
)
TABLE_NAME_PATTERN = re.compile(r"[^\W\d_]\w*(\.\w+)?")

# Columns that the loader adds or uses internally; not allowed as field names.
RESERVED_NAMES = frozenset(
    "row_id extra_cells origin run_date source load_no "
    "feed sheet row_no modified_ts delivery_id".split()
)


class SpecError(ValueError):
    """Raised when a load spec is invalid."""


@dataclass(frozen=True)
class Field:
    """Mapping from a sheet header to a typed column."""

    header: str
    name: str
    type: str = "string"

    def value(self) -> Column:
        return parse_cell(self.header, DataType.fromDDL(self.type)).alias(self.name)


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for one feed. The README describes each setting."""

    name: str
    files: FileSet
    target: str
    sheets: tuple[SheetSpec, ...] = (SheetSpec("Base"),)
    fields: tuple[Field, ...] = ()
    mode: str = "append"
    keys: tuple[str, ...] = ()
    row_ids: bool = False
    placeholder_date: bool = False
    extra_cells: bool = False
    take_once: bool = False

    @property
    def checked_sheets(self) -> tuple[SheetSpec, ...]:
        """The sheets to read, with the feed's key headers made mandatory on required sheets."""
        keys = tuple(field.header for field in self.fields if field.name in self.keys)
        if not self.fields:
            keys = tuple(key for key in self.keys if key not in RESERVED_NAMES)
        return tuple(
            (
                replace(sheet, key_headers=(*sheet.key_headers, *keys))
                if sheet.required
                else sheet
            )
            for sheet in self.sheets
        )

    def problems(self) -> Iterator[str]:
        """Yield a message for each validation error in this spec."""
        names = [field.name for field in self.fields]
        reserved = RESERVED_NAMES | (
            {"projected_date"} if self.placeholder_date else set()
        )
        if self.mode not in MODES:
            yield f"mode must be one of {', '.join(MODES)}"
        if bool(self.keys) != (self.mode == "replace_by_key"):
            yield "keys go with mode replace_by_key, and only with it"
        if self.take_once and self.mode == "reload":
            yield "take_once would make a reload lose the rows of files taken earlier"
        if not TABLE_NAME_PATTERN.fullmatch(self.target):
            yield f"target {self.target!r} is not a plain table name"
        if self.files.folder and {"", ".", ".."} & set(self.files.folder.split("/")):
            yield f"folder {self.files.folder!r} is not a plain path below the drop root"
        if not self.sheets:
            yield "no sheet is named"
        for name in _find_duplicates(sheet.name for sheet in self.sheets):
            yield f"sheet {name} is named twice"
        for name in _find_duplicates([*map(str.lower, names), *reserved]):
            yield f"column name {name} is already taken"
        for field in self.fields:
            if not FIELD_TYPE_PATTERN.fullmatch(field.type):
                yield f"{field.name} has the unknown type {field.type}"
        for key in self.keys if self.fields else ():
            if key not in (*names, "origin", "source"):
                yield f"key {key} is not a column"


def parse_specs(entries: Iterable[Mapping]) -> list[FeedSpec]:
    """Parse specs from JSON entries, reporting all validation errors in one `SpecError`."""
    specs, errors = [], []
    for position, entry in enumerate(entries, start=1):
        try:
            spec = _parse(entry)
            errors += (f"feed {spec.name}: {message}" for message in spec.problems())
            specs.append(spec)
        except (AttributeError, TypeError) as error:
            errors.append(f"spec {position}: {error}")
    errors += (
        f"feed {name} is defined twice"
        for name in _find_duplicates(s.name for s in specs)
    )
    errors += (
        f"table {name} has two feeds"
        for name in _find_duplicates(s.target for s in specs)
    )
    if errors:
        raise SpecError("; ".join(errors))
    return specs


def read_specs(path: str | None = None) -> list[FeedSpec]:
    """Read specs from a JSON file, defaulting to the six standard feeds."""
    file = Path(path) if path else resources.files(__package__) / "feeds.json"
    try:
        entries = json.loads(file.read_text(encoding="utf-8"))
    except json.JSONDecodeError as error:
        raise SpecError(f"{file} is not JSON: {error}") from error
    if not entries or not isinstance(entries, list):
        raise SpecError(f"{file} must hold a list of at least one spec")
    return parse_specs(entries)


def standard_feed(name: str) -> FeedSpec:
    """Look up one of the six standard feeds by name."""
    return {spec.name: spec for spec in read_specs()}[name]


def _parse(entry: Mapping) -> FeedSpec:
    parsers = {
        "files": lambda files: FileSet(**files),
        "sheets": lambda sheets: tuple(map(_parse_sheet, sheets)),
        "fields": lambda fields: tuple(Field(**field) for field in fields),
        "keys": tuple,
    }
    config = {
        key: parsers[key](value) if key in parsers else value
        for key, value in entry.items()
    }
    return FeedSpec(**config)


def _parse_sheet(sheet: str | Mapping) -> SheetSpec:
    if isinstance(sheet, str):
        return SheetSpec(sheet)
    return SheetSpec(**{**sheet, "key_headers": tuple(sheet.get("key_headers", ()))})


def _find_duplicates(names: Iterable[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]
