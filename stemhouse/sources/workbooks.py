"""Read multiple Excel workbooks into a single DataFrame.

Python tasks parse each file once into rows of untyped cells, and Spark does all further processing.
Each file is streamed by a single task; the format limits a sheet to about a million rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stemhouse.functions.measures import total
from stemhouse.operators.shape import empty_dataframe
from stemhouse.session import register_module_by_value
from stemhouse.sources.folders import (
    FILE_COLUMNS,
    DropFolder,
    FilesChangedError,
    open_listed,
    open_root,
)
from stemhouse.sources.xlsx import UnreadableWorkbookError, Workbook
from stemhouse.storage.scratch import Scratch

register_module_by_value(__name__)

# Data rows have a `row_no`. Each file also emits one status record with a null `row_no`, which
# holds its validation result and headers.
RECORD_SCHEMA = (
    "sheet string, row_no int, cells map<string, struct<text: string, kind: string>>, "
    "date1904 boolean, reason string, message string"
)
CHANGED = "changed"
BYTES_PER_TASK = 32 << 20
RECORDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SheetSpec:
    """A sheet to read. A file is rejected if a required sheet or a key header is missing."""

    name: str
    header_row: int = 1
    required: bool = True
    key_headers: tuple[str, ...] = ()


class ReadCounts(NamedTuple):
    """File and row counts for a read. A file is counted once per feed."""

    good_files: int
    bad_files: int
    rows_read: int

    @property
    def files(self) -> int:
        return self.good_files + self.bad_files


@dataclass(frozen=True)
class ParsedWorkbooks:
    """Parsed workbook records, each with the feed, path, size, timestamp and ID of its file."""

    records: DataFrame
    counts: ReadCounts

    @property
    def rows(self) -> DataFrame:
        """The data rows of the valid files; `cells` maps each header to its cell, null if empty."""
        return self.records.where(col("row_no").isNotNull()).drop("reason", "message")

    @property
    def files(self) -> DataFrame:
        """One row per feed and file, with a `reason` and a `message` if it was rejected."""
        return self.records.where(isnull("row_no")).select(
            *FILE_COLUMNS, "reason", "message"
        )

    @property
    def rejects(self) -> DataFrame:
        """The files that failed validation."""
        return self.files.where(col("reason").isNotNull())


def read_workbooks(
    files_df: DataFrame,
    sheets_by_feed: Mapping[str, Sequence[SheetSpec]],
    scratch: Scratch,
    folder: DropFolder | None = None,
    with_rows: bool = True,
) -> ParsedWorkbooks:
    """Parse each feed's sheets from the files in `files_df`. Invalid files do not fail the read.

    Files are read from `folder` if given, otherwise from the `file_bytes` column. Duplicate
    deliveries are read once. Set `with_rows=False` to only validate the files. Raises
    `FilesChangedError` if a file was deleted or modified after listing, as the rows would be
    incomplete.
    """
    size_agg = total("size_bytes")
    if folder:
        # Materialize the listing so that retried tasks see the same files if the folder changes.
        listing = scratch.hold(files_df.select(*FILE_COLUMNS), size=size_agg)
        files_df = listing.rows
        file_count = listing.count
        total_bytes = listing.metrics["size"]
    else:
        files_df = files_df.select(*FILE_COLUMNS, "file_bytes")
        file_count, total_bytes = files_df.agg(count("*"), size_agg).first()

    schema = StructType(
        [*files_df.select(*FILE_COLUMNS).schema, *StructType.fromDDL(RECORD_SCHEMA)]
    )
    if not file_count:
        return ParsedWorkbooks(
            empty_dataframe(scratch.spark, schema), ReadCounts(0, 0, 0)
        )
    arrow_schema = to_arrow_schema(schema)
    uri = folder and folder.location.escaped_uri()

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            file | record
            for file, content in _read_file_contents(batches, uri)
            for record in _parse_workbook(
                content, sheets_by_feed[file["feed"]], with_rows
            )
        )
        for chunk in batched(records, RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    num_partitions = max(
        scratch.spark.sparkContext.defaultParallelism,
        ceil(total_bytes / BYTES_PER_TASK),
    )
    delivery_keys = ["file_path", "delivery_id"]
    deduplicated_df = files_df.repartition(
        num_partitions, *delivery_keys
    ).dropDuplicates([*delivery_keys, "feed"])
    parsed = scratch.hold(
        deduplicated_df.mapInArrow(parse_partition, schema),
        rows=count("row_no"),
        bad=count("reason"),
        changed=F.min(when(col("reason") == CHANGED, col("file_path"))),
    )
    if changed_path := parsed.metrics["changed"]:
        raise FilesChangedError(changed_path)
    row_count = parsed.metrics["rows"]
    reject_count = parsed.metrics["bad"]
    return ParsedWorkbooks(
        parsed.rows,
        ReadCounts(parsed.count - row_count - reject_count, reject_count, row_count),
    )


def _read_file_contents(
    batches: Iterator[pa.RecordBatch], uri: str | None
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each file with its bytes, or with None if it has changed since it was listed."""
    filesystem, root = open_root(uri) if uri else (None, None)
    for file in (file for batch in batches for file in batch.to_pylist()):
        if filesystem is None:
            yield file, file.pop("file_bytes")
            continue
        try:
            with open_listed(filesystem, root, file) as stream:
                content = stream.read()
        except FilesChangedError:
            content = None
        yield file, content


def _parse_workbook(
    content: bytes | None, sheets: Sequence[SheetSpec], with_rows: bool
) -> Iterator[dict]:
    """Yield a file's status record, followed by its data rows."""
    if content is None:
        yield {"reason": CHANGED}
        return
    try:
        workbook = Workbook(content)
        headers = {
            s: workbook.headers(s.name, s.header_row)
            for s in sheets
            if s.name in workbook.sheets
        }
        validation_error = _find_validation_error(sheets, headers)
    except UnreadableWorkbookError as error:
        validation_error = {"reason": "unreadable", "message": str(error)}

    yield validation_error or {
        "cells": {name: None for names in headers.values() for name in names}
    }
    if validation_error or not with_rows:
        return
    for sheet, columns in headers.items():
        for row_no, cells in workbook.rows(sheet.name):
            if row_no > sheet.header_row:
                yield {
                    "sheet": sheet.name,
                    "row_no": row_no,
                    "cells": [
                        (header, cells.get(column))
                        for header, column in columns.items()
                    ],
                    "date1904": workbook.date1904,
                }


def _find_validation_error(
    sheets: Sequence[SheetSpec], headers: Mapping[SheetSpec, Mapping[str, int]]
) -> dict | None:
    if missing := [
        sheet.name for sheet in sheets if sheet.required and sheet not in headers
    ]:
        return {"reason": "no_sheet", "message": f"no sheet named {', '.join(missing)}"}
    for sheet, actual_headers in headers.items():
        if missing := [
            header for header in sheet.key_headers if header not in actual_headers
        ]:
            location = f"row {sheet.header_row} of sheet {sheet.name}"
            return {
                "reason": "no_key",
                "message": f"{location} lacks {', '.join(missing)}",
            }
    return None
