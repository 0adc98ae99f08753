"""Read feeds as typed tables and record rejected files."""

from collections.abc import Sequence
from dataclasses import replace
from logging import getLogger

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from stemhouse.feeds.specs import FeedSpec, Field, read_specs, standard_feed
from stemhouse.functions.cells import cell_text
from stemhouse.operators.shape import union_by_name
from stemhouse.sources.deliveries import restore_folder
from stemhouse.sources.folders import DropFolder, FileSet, assign_feeds
from stemhouse.sources.tables import Sources
from stemhouse.sources.workbooks import SheetSpec, ParsedWorkbooks, read_workbooks
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)

PLANNING_FEEDS = ("ppt_", "cor_", "nof_")
REJECTS_SCHEMA = (
    "feed string, file_path string, size_bytes bigint, modified_ts timestamp_ntz, "
    "reason string, message string"
)
# Columns that identify a file version.
VERSION_COLUMNS = ("file_path", "modified_ts", "size_bytes")


def restore_current_folder(sources: Sources, specs: Sequence[FeedSpec]) -> DropFolder:
    """Restore the current state of the feeds' drop folders from the delivery archive."""
    return restore_folder(sources["drop_files"], *(spec.files for spec in specs))


def feed_files(folder: DropFolder, specs: Sequence[FeedSpec]) -> DataFrame:
    """Return one row per feed and matching file in the folder."""
    return folder.files({spec.name: spec.files for spec in specs})


def read_feeds(
    folder: DropFolder,
    specs: Sequence[FeedSpec],
    scratch: Scratch,
    files: DataFrame | None = None,
    with_rows: bool = True,
) -> ParsedWorkbooks:
    """Parse all feed files in the folder, or only `files` if given, in a single pass."""
    files = feed_files(folder, specs) if files is None else files
    sheets = {spec.name: spec.checked_sheets for spec in specs}
    return read_workbooks(files, sheets, scratch, folder, with_rows)


def read_deliveries(
    deliveries: DataFrame, spec: FeedSpec, scratch: Scratch
) -> ParsedWorkbooks:
    """Parse every delivery of a feed directly from the archive, including superseded ones."""
    sized_df = deliveries.withColumn("size_bytes", length("file_bytes").cast("bigint"))
    files = assign_feeds(sized_df, {spec.name: spec.files})
    return read_workbooks(files, {spec.name: spec.checked_sheets}, scratch)


def parse_feed_rows(
    workbooks: ParsedWorkbooks, spec: FeedSpec, *extra_cols: Column
) -> DataFrame:
    """Return a feed's data rows as lineage columns followed by its typed columns."""
    return workbooks.rows.filter(col("feed") == spec.name).select(
        "feed",
        col("file_path").alias("source"),
        "sheet",
        "row_no",
        "modified_ts",
        "delivery_id",
        *(field.value() for field in spec.fields),
        *extra_cols,
    )


def rejects_table(warehouse: Warehouse, job: str) -> Table:
    """Return a job's rejected files table. Each job has its own, so jobs can run concurrently."""
    return warehouse.table(f"rejects/{job}", REJECTS_SCHEMA)


def record_rejects(workbooks: ParsedWorkbooks, warehouse: Warehouse, job: str) -> None:
    """Record rejected files with their reasons, skipping file versions already recorded."""
    if bad_file_count := workbooks.counts.bad_files:
        table = rejects_table(warehouse, job)
        new_rejects = workbooks.rejects.join(
            table.read(), ["feed", *VERSION_COLUMNS], "left_anti"
        )
        table.append(new_rejects.drop("delivery_id").distinct())
        log.warning(
            "%s skipped %d bad files; see %s", job, bad_file_count, table.location.uri
        )


def read_valid_files(
    sources: Sources, specs: Sequence[FeedSpec], warehouse: Warehouse, job: str
) -> ParsedWorkbooks:
    """Parse the feeds' current files for a report and record rejects under the job name."""
    workbooks = read_feeds(
        restore_current_folder(sources, specs),
        specs,
        Scratch.for_session(sources.spark),
    )
    record_rejects(workbooks, warehouse, job)
    return workbooks


def discover_feed_files(
    spark: SparkSession, data_dir: str, feeds: dict[str, FileSet] | None = None
) -> DataFrame:
    """List the files that belong to each folder feed, without opening them."""
    feeds = feeds or {
        spec.name: spec.files for spec in read_specs() if not spec.files.name
    }
    folder = restore_folder(Sources(spark, data_dir)["drop_files"], *feeds.values())
    return folder.files(feeds).drop("delivery_id")


def reject_bad_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the workbooks of all feeds and return the stored rejects table."""
    sources = Sources(spark, data_dir)
    specs = read_specs()
    table = rejects_table(Warehouse(spark, root), "validation")
    with Scratch(spark) as scratch:
        workbooks = read_feeds(
            restore_current_folder(sources, specs), specs, scratch, with_rows=False
        )
        if not table.reload(workbooks.rejects):
            table.delete_where([lit(True)])
    return table.read()


def read_workbook_sheets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sheets: Sequence[SheetSpec] = (
        SheetSpec("Base"),
        SheetSpec("Anexo", header_row=3, required=False),
    ),
    fields: Sequence[Field] | None = None,
) -> DataFrame:
    """Read the given sheets of all budget workbooks into one typed table with row-level lineage.

    `bad_cells` counts a row's non-empty cells that cannot be parsed as their column's type.
    """
    sources = Sources(spark, data_dir)
    budget_spec = standard_feed("ppt_")
    spec = replace(
        budget_spec, sheets=tuple(sheets), fields=tuple(fields or budget_spec.fields)
    )
    workbooks = read_valid_files(sources, [spec], Warehouse(spark, root), "sheets")
    invalid_flags = (
        cell_text(f.header).isNotNull() & f.value().isNull() for f in spec.fields
    )
    bad_cells = sum(is_invalid.cast("int") for is_invalid in invalid_flags).alias(
        "bad_cells"
    )
    return parse_feed_rows(workbooks, spec, bad_cells).drop(
        "feed", "modified_ts", "delivery_id"
    )


def stack_planning_feeds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Union the three planning feeds by mapped column name, regardless of header spelling."""
    sources = Sources(spark, data_dir)
    specs = [standard_feed(name) for name in PLANNING_FEEDS]
    workbooks = read_valid_files(sources, specs, Warehouse(spark, root), "planning")
    combined_df = union_by_name(parse_feed_rows(workbooks, spec) for spec in specs)
    return combined_df.drop("sheet", "modified_ts", "delivery_id")
