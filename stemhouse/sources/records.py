"""Fault-tolerant reader for manually edited delimited files that preserves malformed records.

Spark's CSV reader cannot split a file with multiline fields, alters carriage returns and fails on
very wide lines. Python tasks therefore only detect record boundaries, and Spark parses the fields.

Files are read in blocks. Whether a block starts inside quotes depends on all preceding input, so a
first pass maps each block's possible start states to end states, and these transitions are chained.
"""

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from enum import IntEnum
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    when,
)
from pyspark.sql.types import StructType

from stemhouse.functions.parsing import parse_text
from stemhouse.operators.shape import as_schema, quoted
from stemhouse.session import register_module_by_value
from stemhouse.sources.folders import DropFolder, open_listed, open_root

register_module_by_value(__name__)

BLOCK_BYTES = 64 << 20
RECORDS_PER_BATCH = 10_000
# A quote is special only at the start of a field. Text after the closing quote is literal.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^;]*+'
COMPLETE_RECORD_PATTERN = re.compile(rf"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+".encode())


class ParserState(IntEnum):
    """The state of the parser at the start of a line."""

    BEFORE_HEADER = 0
    BETWEEN_RECORDS = 1
    IN_QUOTES = 2


def read_records(
    folder: DropFolder,
    files_df: DataFrame,
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the files in `files_df` (LF or CRLF line endings), skipping headers and empty lines.

    Fields are mapped to the schema by position, and empty fields become null. Each row includes its
    `file_path`, its raw text as `record`, and a `problem` that is null for valid records. The read
    fails if a file has changed since it was listed.
    """
    schema = as_schema(schema)
    fields = regexp_extract_all(
        concat("record", lit(";")), lit(f"({FIELD_PATTERN});"), 1
    )
    raw_columns = [f"field_{position}" for position in range(len(schema))]
    records_df = (
        _read_raw_records(folder, files_df, block_bytes)
        .withColumn("fields", fields)
        .withColumns(
            {name: _unquote(get("fields", i)) for i, name in enumerate(raw_columns)}
        )
        .withColumns(
            {
                f.name: parse_text(col(c), f.dataType)
                for c, f in zip(raw_columns, schema)
            }
        )
    )
    type_errors = (
        when(
            col(raw_column).isNotNull() & isnull(quoted(field.name)),
            f"{field.name} is no {field.dataType.simpleString()}",
        )
        for raw_column, field in zip(raw_columns, schema)
    )
    parse_error = coalesce(
        when(~col("is_closed"), "a quote is never closed"),
        when(size("fields") != len(schema), f"not exactly {len(schema)} fields"),
        *type_errors,
    ).alias("problem")
    return records_df.select(
        *map(quoted, schema.names), "file_path", "record", parse_error
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)"({QUOTED_TEXT_PATTERN})"(.*)', n) for n in (1, 2)
    )
    text = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), text).otherwise(field)
    )


def _read_raw_records(
    folder: DropFolder, files_df: DataFrame, block_bytes: int
) -> DataFrame:
    uri = folder.location.escaped_uri()
    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(block_bytes)
    )
    blocks_df = files_df.select(
        "file_path", "size_bytes", explode(offsets).alias("start")
    )
    total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        folder.spark.sparkContext.defaultParallelism, total_bytes // BLOCK_BYTES
    )

    # Emit each block's state transitions, keyed by the start offset of the next block.
    transitions_df = (
        blocks_df.filter(col("start") + block_bytes < col("size_bytes"))
        .repartition(num_partitions)
        .mapInArrow(
            partial(_scan_block_states, uri, block_bytes),
            "file_path string, size_bytes bigint, start bigint, leads_to array<bigint>",
        )
    )
    prior_transitions = collect_list("leads_to").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    initial_state = lit(ParserState.BEFORE_HEADER.value).cast("bigint")
    later_blocks_df = transitions_df.withColumn(
        "leads_to", prior_transitions
    ).withColumn(
        "place",
        aggregate(
            "leads_to", initial_state, lambda state, transition: transition[state]
        ),
    )
    first_blocks_df = blocks_df.filter(col("start") == 0).withColumn(
        "place", initial_state
    )
    return (
        first_blocks_df.unionByName(later_blocks_df.drop("leads_to"))
        .repartition(num_partitions)
        .mapInArrow(
            partial(_read_blocks, uri, block_bytes),
            "file_path string, record string, is_closed boolean",
        )
    )


def _iter_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, Iterator[tuple[int, bytes]]]]:
    """Yield each block with (byte offset, line) pairs for the lines that start in or after it."""

    def iter_lines(
        reader: io.BufferedReader, offset: int
    ) -> Iterator[tuple[int, bytes]]:
        if offset:
            reader.seek(offset - 1)
            offset += len(reader.readline()) - 1
        for line in reader:
            yield offset, line if offset else line.removeprefix(BOM_UTF8)
            offset += len(line)

    filesystem, root = open_root(uri)
    for block in (block for batch in batches for block in batch.to_pylist()):
        with open_listed(filesystem, root, block) as stream:
            yield block, iter_lines(io.BufferedReader(stream, 1 << 20), block["start"])


def _scan_block_states(
    uri: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, lines in _iter_blocks(uri, batches):
        end_offset, states = block["start"] + block_bytes, list(ParserState)
        for offset, line in lines:
            if offset >= end_offset:
                break
            states = [_next_state(line, state) for state in states]
        yield pa.RecordBatch.from_pylist(
            [block | {"start": end_offset, "leads_to": states}]
        )


def _read_blocks(
    uri: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (block["file_path"], raw_record.decode(errors="replace"), is_closed)
        for block, lines in _iter_blocks(uri, batches)
        for raw_record, is_closed in _iter_records(
            lines, block["place"], block["start"] + block_bytes
        )
    )
    for chunk in batched(records, RECORDS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["file_path", "record", "is_closed"]
        )


def _iter_records(
    lines: Iterator[tuple[int, bytes]], state: ParserState, end_offset: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield each record that starts before `end_offset`, and whether its quotes are closed."""
    record_lines: list[bytes] = []
    for offset, line in lines:
        if offset >= end_offset and not record_lines:
            return
        if (
            record_lines
            or state == ParserState.BETWEEN_RECORDS
            and _strip_line_ending(line)
        ):
            record_lines.append(line)
        state = _next_state(line, state)
        if record_lines and state != ParserState.IN_QUOTES:
            yield _strip_line_ending(b"".join(record_lines)), True
            record_lines = []
    if record_lines:
        yield b"".join(record_lines), False


def _next_state(line: bytes, state: ParserState) -> ParserState:
    in_quotes = state == ParserState.IN_QUOTES
    if b'"' in line:
        in_quotes = not COMPLETE_RECORD_PATTERN.fullmatch(b'"' * in_quotes + line)
    elif state == ParserState.BEFORE_HEADER and not _strip_line_ending(line):
        return state
    return ParserState.IN_QUOTES if in_quotes else ParserState.BETWEEN_RECORDS


def _strip_line_ending(line: bytes) -> bytes:
    return line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line
