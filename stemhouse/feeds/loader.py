"""Load workbook feeds into their target tables according to their specs."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from logging import getLogger

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stemhouse.conventions import PLACEHOLDER_DATE, USER_ORIGIN
from stemhouse.feeds.inference import build_schema, get_or_infer_fields
from stemhouse.feeds.ledger import Ledger
from stemhouse.feeds.reading import (
    feed_files,
    read_feeds,
    record_rejects,
    parse_feed_rows,
)
from stemhouse.feeds.specs import FeedSpec
from stemhouse.functions.cells import format_extra_cells
from stemhouse.operators.changes import keep_latest_per_key
from stemhouse.operators.numbering import highest, add_row_numbers
from stemhouse.session import run_concurrently
from stemhouse.sources.database import Database, DatabaseTable
from stemhouse.sources.folders import DropFolder, FilesChangedError
from stemhouse.sources.workbooks import ReadCounts, ParsedWorkbooks
from stemhouse.storage.insert_only import LOAD_NO, InsertOnlyTable
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)

Target = Table | InsertOnlyTable | DatabaseTable

# Sort keys for selecting the latest file and for assigning row IDs, respectively.
FILE_AGE = ("modified_ts", "delivery_id", "source")
ROW_ORDER = ("source", "sheet", "row_no")
READ_ATTEMPTS = 3


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single feed load. `outcome` is `loaded`, `empty` or `failed`."""

    feed: str
    good_files: int = 0
    bad_files: int = 0
    rows_read: int = 0
    rows_stored: int = 0
    outcome: str = "failed"


def target_schema(spec: FeedSpec) -> StructType:
    """Build the target schema from the feed's fields and the metadata columns added on load."""
    leading_fields = (
        StructType().add("row_id", "long") if spec.row_ids else StructType()
    )
    schema = StructType([*leading_fields, *build_schema(spec.fields)])
    if spec.extra_cells:
        schema.add("extra_cells", "string")
    if spec.placeholder_date:
        schema.add("projected_date", "date")
    return (
        schema.add("origin", "string").add("run_date", "date").add("source", "string")
    )


def feed_table(
    spec: FeedSpec, warehouse: Warehouse, database: Database | None = None
) -> Target:
    """Return the feed's target table, in `database` if given and otherwise in the warehouse.

    Keyed warehouse tables are partitioned by week if the key includes it, or else by a hash of the
    key, so a load rewrites only the partitions containing its keys.
    """
    schema = target_schema(replace(spec, fields=get_or_infer_fields(spec, warehouse)))
    if database:
        db_schema = schema.add(LOAD_NO, "integer") if spec.mode == "append" else schema
        return DatabaseTable(database, spec.target, db_schema)
    if spec.mode == "append":
        return warehouse.insert_only(spec.target, schema)
    if {"iso_year", "iso_week"} <= set(spec.keys):
        return warehouse.weekly_table(spec.target, schema)
    if spec.keys:
        return warehouse.keyed_table(spec.target, schema, spec.keys)
    return warehouse.table(spec.target, schema)


def build_load_rows(
    workbooks: ParsedWorkbooks, spec: FeedSpec, run_date: Column
) -> DataFrame:
    """Return the feed's typed rows with all load metadata columns except row IDs."""
    metadata_cols = [lit(USER_ORIGIN).alias("origin"), run_date.alias("run_date")]
    if spec.placeholder_date:
        metadata_cols.append(lit(PLACEHOLDER_DATE).alias("projected_date"))
    if spec.extra_cells:
        metadata_cols.append(
            format_extra_cells([field.header for field in spec.fields]).alias(
                "extra_cells"
            )
        )
    return parse_feed_rows(workbooks, spec, *metadata_cols)


def load_feed(
    spec: FeedSpec,
    folder: DropFolder,
    warehouse: Warehouse,
    as_of: datetime,
    database: Database | None = None,
) -> ReadCounts:
    """Load a feed's valid files and record its rejects. Reruns leave table row counts unchanged.

    The `reload` and `replace_by_key` modes are inherently safe to rerun; `append` uses a ledger.
    If `database` is given, rows are written there; the ledger and rejects stay in the warehouse.
    """
    ledger = Ledger(warehouse, spec.target)
    uses_ledger = spec.take_once or spec.mode == "append"
    with Scratch(warehouse.spark) as scratch:
        workbooks = _read_with_retry(
            spec, folder, ledger if uses_ledger else None, scratch
        )
        record_rejects(workbooks, warehouse, spec.target)
        spec = replace(spec, fields=get_or_infer_fields(spec, warehouse, workbooks))
        if spec.fields and workbooks.counts.files:
            rows = build_load_rows(workbooks, spec, lit(as_of.date()))
            table = feed_table(spec, warehouse, database)
            _write(rows, spec, table, ledger.next_load_no(), scratch)
        if uses_ledger and workbooks.counts.files:
            ledger.record(workbooks, as_of)
        return workbooks.counts


def _read_with_retry(
    spec: FeedSpec, folder: DropFolder, ledger: Ledger | None, scratch: Scratch
) -> ParsedWorkbooks:
    """List and read the feed, retrying if a file changes mid-read. Raise after `READ_ATTEMPTS`."""

    def read() -> ParsedWorkbooks:
        files_df = feed_files(folder, [spec])
        return read_feeds(
            folder, [spec], scratch, ledger.unseen(files_df) if ledger else files_df
        )

    for _ in range(READ_ATTEMPTS - 1):
        try:
            return read()
        except FilesChangedError as error:
            log.warning("%s; reading feed %s again", error, spec.name)
    return read()


def _write(
    rows: DataFrame, spec: FeedSpec, table: Target, load_no: int, scratch: Scratch
) -> None:
    def add_row_ids(df: DataFrame) -> DataFrame:
        if not spec.row_ids:
            return df
        return add_row_numbers(
            df, "row_id", ROW_ORDER, scratch, _last_row_id(spec, table, load_no)
        ).rows

    match spec.mode:
        case "reload":
            table.reload(add_row_ids(rows))
        case "replace_by_key":
            table.replace_by_key(
                add_row_ids(keep_latest_per_key(rows, spec.keys, FILE_AGE)), spec.keys
            )
        case "append":
            table.put(add_row_ids(rows), load_no)


def _last_row_id(spec: FeedSpec, table: Target, load_no: int) -> Column | int:
    """Return the offset for new row IDs. Appends ignore earlier attempts at the same load."""
    if spec.mode == "reload":
        return 0
    before_load_no = load_no if spec.mode == "append" else None
    if isinstance(table, DatabaseTable):
        return table.highest("row_id", before_load_no)
    existing_df = table.read()
    return highest(
        (
            existing_df.filter(col(LOAD_NO) < before_load_no)
            if before_load_no
            else existing_df
        ),
        "row_id",
    )


def load_feeds(
    specs: Sequence[FeedSpec],
    folder: DropFolder,
    warehouse: Warehouse,
    as_of: datetime,
    database: Database | None = None,
) -> list[LoadReport]:
    """Load feeds concurrently. A failed feed is logged and does not stop the others."""

    def load(spec: FeedSpec) -> LoadReport:
        try:
            counts = load_feed(spec, folder, warehouse, as_of, database)
            has_columns = bool(get_or_infer_fields(spec, warehouse))
            rows_stored = (
                feed_table(spec, warehouse, database).count() if has_columns else 0
            )
        except Exception:
            log.exception("feed %s failed", spec.name)
            return LoadReport(spec.name)
        return LoadReport(
            spec.name, *counts, rows_stored, "loaded" if rows_stored else "empty"
        )

    return run_concurrently(warehouse.spark, load, specs)


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[LoadReport]
) -> DataFrame:
    """Convert load reports to a DataFrame with one row per feed."""
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(report) for report in reports])
    )
