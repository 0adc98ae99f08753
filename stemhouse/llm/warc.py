"""Read and write web pages as WARC archives with deduplicated payloads.

Tasks stream to and from storage shared by all executors. Each task attempt writes uniquely named
files, and only those in the returned manifest belong to the result. A lost executor can therefore
leave an orphaned file, but never a duplicate or partially written record in the result.
"""

import hashlib
import string
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched, chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unix_micros, when
from pyspark.sql.pandas.types import from_arrow_schema

from stemhouse.llm.batches import chunk_slices
from stemhouse.llm.columns import or_empty
from stemhouse.llm.warc_records import (
    pack_record,
    parse_message,
    unpack_records,
    build_message,
)
from stemhouse.session import register_module_by_value
from stemhouse.sources.folders import open_root
from stemhouse.storage.locations import Location
from stemhouse.storage.scratch import Scratch

register_module_by_value(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
PLACEHOLDER_URL = "about:blank"
# The standard WARC profile for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORDS_PER_BATCH = 256
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    scratch: Scratch,
    captured: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`, and return a row per `archive`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the rest as revisits of it. Rows that tie for that id are
    all responses, and null ids sort lowest.

    `captured` names a timestamp column; if it is omitted or the value is null, the date defaults to
    the Unix epoch. Null HTML becomes an empty payload, a missing URL becomes `about:blank`, and
    invalid URL characters are percent-encoded. Other columns are ignored. Empty input produces no
    archives.
    """
    micros = unix_micros(col(captured).cast("timestamp")) if captured else lit(None)
    capture = struct(
        "page_id", "url", coalesce(micros, lit(0).cast("long")).alias("micros")
    )
    payload = or_empty("html").cast("binary")
    digest = sha2(payload, 256)
    captures = pages.select(
        capture.alias("capture"), payload.alias("payload"), digest.alias("digest")
    )
    duplicates = scratch.hold(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = ~col("capture.page_id").eqNullSafe(col("original.page_id"))
    records = captures.join(duplicates.as_join_side(), "digest", "left").select(
        "capture", "payload", when(is_revisit, col("original")).alias("original")
    )
    output_uri = Location(pages.sparkSession, folder).escaped_uri()
    write_partition = partial(
        _write_partition, folder=output_uri, archive_bytes=archive_bytes
    )
    return scratch.hold(
        records.mapInArrow(write_partition, "archive string, records long, bytes long")
    ).rows


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of each `archive` into the `RECORD_SCHEMA` columns.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for revisits.
    For responses they are computed from the payload, and a digest that does not match the header
    raises an error. If `payloads` is true, responses also include their `payload`.
    """
    schema = (
        RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        for records in batched(
            chain.from_iterable(map(_read_archive, paths)), RECORDS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    repartitioned = archives.select("archive").repartition(max(archives.count(), 1))
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
    )
    records = (_capture_record(**row) for chunk in chunks for row in chunk.to_pylist())
    fs, base_path = open_root(folder)
    for first_record in records:
        filename = f"{uuid4().hex}.warc.gz"
        fs.create_dir(base_path)
        with fs.open_output_stream(
            f"{base_path}/{filename}", None, buffer_size=1 << 20
        ) as archive:
            bytes_written = archive.write(_info_record(filename))
            for count, record in enumerate(chain([first_record], records), start=1):
                bytes_written += archive.write(record)
                if bytes_written >= archive_bytes:
                    break
        manifest_entry = {
            "archive": f"{folder}/{filename}",
            "records": count,
            "bytes": bytes_written,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _info_record(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        headers, b"software: stemhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _capture_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    identity_fields = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        **dict(zip(identity_fields, _capture_identity(digest, **capture))),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers.update(zip(refers_to_fields, _capture_identity(digest, **original)))
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return pack_record(
        headers,
        build_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _capture_identity(
    digest: str, page_id: int | None, url: str | None, micros: int
) -> tuple:
    """Return a capture's record id, URI, date and page id.

    The values are deterministic, so a revisit can derive them for the response it refers to.
    """
    uri = quote(url or PLACEHOLDER_URL, string.punctuation)
    date = _format_warc_date(EPOCH + timedelta(0, 0, micros))
    return (
        f"<{uuid5(NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>",
        uri,
        date,
        page_id,
    )


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _read_archive(path: str) -> Iterator[dict]:
    fs, file_path = open_root(path)
    with fs.open_input_stream(file_path, None, buffer_size=1 << 20) as archive:
        for offset, length, headers, block in unpack_records(archive):
            if headers["warc-type"] in ("response", "revisit"):
                location = {"archive": path, "offset": offset, "length": length}
                yield _parse_record_metadata(headers) | _extract_payload(
                    headers, block
                ) | location


def _parse_record_metadata(headers: dict[str, str]) -> dict:
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": headers["warc-target-uri"],
        "captured": datetime.fromisoformat(headers["warc-date"]),
        "record_type": headers["warc-type"],
        "refers_to": int(refers_to) if refers_to else None,
    }


def _extract_payload(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = parse_message(block)
    algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(":")
    expected_digest = b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    if headers["warc-type"] == "revisit":
        size = http_headers.get("content-length")
        return {
            "payload_bytes": int(size) if size else None,
            "payload_digest": expected_digest,
        }
    actual_digest = hashlib.sha1(payload).hexdigest()
    if expected_digest not in (None, actual_digest):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return {
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
        "payload": payload,
    }
