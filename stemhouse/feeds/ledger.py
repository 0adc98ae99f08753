"""Ingest each file version exactly once, without moving files out of the drop folders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stemhouse.feeds.reading import (
    VERSION_COLUMNS,
    feed_files,
    read_feeds,
    record_rejects,
)
from stemhouse.feeds.specs import FeedSpec, read_specs
from stemhouse.operators.shape import with_constants
from stemhouse.sources.deliveries import restore_folder_snapshots
from stemhouse.sources.folders import DropFolder
from stemhouse.sources.tables import Sources
from stemhouse.sources.workbooks import ParsedWorkbooks
from stemhouse.storage.insert_only import InsertOnlyTable
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

VERSION_SCHEMA = "file_path string, modified_ts timestamp_ntz, size_bytes bigint"
LEDGER_SCHEMA = f"{VERSION_SCHEMA}, poll_date date, outcome string, row_count bigint"
LANDING_SCHEMA = (
    f"{VERSION_SCHEMA}, sheet string, row_no int, "
    "cells map<string, struct<text: string, kind: string>>, date1904 boolean"
)


class Ledger:
    """Track the file versions a job has processed. The ledger is written last to commit a poll.

    A poll writes to other tables under the ledger's `next_load_no`. If it fails before committing,
    the next poll reuses that load number and overwrites the uncommitted rows.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self.table = warehouse.insert_only(f"ledgers/{job}", LEDGER_SCHEMA)

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return the file versions that no earlier poll has processed."""
        return files_df.join(self.table.read(), list(VERSION_COLUMNS), "left_anti")

    def next_load_no(self) -> int:
        return self.table.next_load_no()

    def record(self, workbooks: ParsedWorkbooks, as_of: datetime) -> None:
        """Record every file read, marking it as loaded only if none of its feeds rejected it."""
        is_loaded = count("reason") == 0
        rows_per_feed = count("row_no") / count_if(col("row_no").isNull())
        entries_df = workbooks.records.groupBy(*VERSION_COLUMNS).agg(
            lit(as_of.date()).alias("poll_date"),
            when(is_loaded, "loaded").otherwise("rejected").alias("outcome"),
            when(is_loaded, rows_per_feed).otherwise(0).alias("row_count"),
        )
        self.table.append(entries_df)

    def record_loaded(
        self, files_df: DataFrame, loaded_df: DataFrame, as_of: datetime
    ) -> None:
        """Record each file in `files_df` as loaded, with its row count from `loaded_df`."""
        counts_df = loaded_df.groupBy("file_path").agg(count("*").alias("row_count"))
        entries_df = files_df.join(counts_df, "file_path", "left").fillna(
            {"row_count": 0}
        )
        self.table.append(
            with_constants(entries_df, poll_date=as_of.date(), outcome="loaded")
        )


def deduplicate_file_rows(workbooks: ParsedWorkbooks, unanimous: bool) -> DataFrame:
    """Return the data rows, deduplicating files whose names match multiple feeds.

    With `unanimous`, exclude files rejected by any of their feeds. Exclusions are rare, so an
    anti-join against them, unlike a join with all files, can be broadcast at almost any scale.
    """
    file_window = Window.partitionBy("file_path")
    valid_feed = when(col("reason").isNull(), col("feed"))
    is_excluded = valid_feed > F.min(valid_feed).over(file_window)
    if unanimous:
        is_excluded |= valid_feed.isNotNull() & (count("reason").over(file_window) > 0)
    excluded_df = workbooks.files.withColumn("is_surplus", is_excluded).filter(
        "is_surplus"
    )
    return workbooks.rows.join(excluded_df, ["feed", "file_path"], "left_anti")


def landing_table(warehouse: Warehouse) -> InsertOnlyTable:
    """Return the landing table, which stores the untyped rows of every valid file version."""
    return warehouse.insert_only("landing", LANDING_SCHEMA)


def land_new_files(
    folder: DropFolder, specs: Sequence[FeedSpec], warehouse: Warehouse, as_of: datetime
) -> int:
    """Poll once: ingest new file versions, record them in the ledger and return the file count."""
    ledger = Ledger(warehouse, "landing")
    with Scratch(warehouse.spark) as scratch:
        workbooks = read_feeds(
            folder, specs, scratch, ledger.unseen(feed_files(folder, specs))
        )
        if file_count := workbooks.counts.files:
            record_rejects(workbooks, warehouse, "landing")
            deduplicated_df = deduplicate_file_rows(workbooks, unanimous=True)
            landing_table(warehouse).put(deduplicated_df, ledger.next_load_no())
            ledger.record(workbooks, as_of)
        return file_count


def ingest_files_once(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    poll_times: Sequence[datetime] = (
        datetime(2020, 6, 1),
        datetime(2020, 11, 1),
        datetime(2021, 2, 4),
        datetime(2021, 2, 5),
    ),
) -> DataFrame:
    """Poll a snapshot of the drop folders at each of `poll_times` and return the final ledger."""
    sources = Sources(spark, data_dir)
    specs = read_specs()
    warehouse = Warehouse(spark, root)
    snapshots = restore_folder_snapshots(
        sources["drop_files"], poll_times, *(spec.files for spec in specs)
    )
    for as_of, folder in zip(poll_times, snapshots):
        land_new_files(folder, specs, warehouse, as_of)
    return Ledger(warehouse, "landing").table.read().drop("load_no")
