"""Append delimited bulk files to a table and quarantine malformed records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.feeds.ledger import Ledger
from stemhouse.sources.deliveries import restore_folder
from stemhouse.sources.folders import DropFolder, FileSet
from stemhouse.sources.records import read_records
from stemhouse.sources.tables import Sources
from stemhouse.storage.insert_only import InsertOnlyTable
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

BULK_BUDGET_FILES = FileSet("bulk", extension=".txt", glob="ts_budget_*")
# Schema of a budget bulk file. The field order must match the file.
BULK_BUDGET_FIELDS = (
    "iso_year int, iso_week int, farm string, month_id int, product string, stems bigint, "
    "amount decimal(18,2), remark string"
)


def quarantine_table(warehouse: Warehouse, target: str) -> InsertOnlyTable:
    """Return the quarantine table for `target`. Both tables use the same `load_no` per load."""
    return warehouse.insert_only(
        f"quarantine/{target}", "source string, record string, problem string"
    )


def load_bulk_files(
    folder: DropFolder,
    file_set: FileSet,
    schema: str,
    warehouse: Warehouse,
    target: str,
    as_of: datetime,
) -> InsertOnlyTable:
    """Append valid records from new files to `target` as a single load and return the table.

    The load is idempotent because a ledger tracks the file versions already processed.
    """
    table = warehouse.insert_only(target, f"{schema}, source string")
    ledger = Ledger(warehouse, target)
    with Scratch(folder.spark) as scratch:
        new_files = scratch.hold(ledger.unseen(folder.files({target: file_set})))
        if not new_files.count:
            return table
        is_malformed = col("problem").isNotNull()
        audit_cols = {
            "source": col("file_path"),
            "record": when(is_malformed, col("record")),
        }
        parsed_df = scratch.hold(
            read_records(folder, new_files.rows, schema).withColumns(audit_cols)
        ).rows
        valid_df = parsed_df.filter(~is_malformed)
        load_no = ledger.next_load_no()
        quarantine_table(warehouse, target).put(parsed_df.filter(is_malformed), load_no)
        table.put(valid_df, load_no)
        ledger.record_loaded(new_files.rows, valid_df, as_of)
    return table


def bulk_load_delimited(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append the budget bulk files to `bulk_budget` and return the table's contents."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    folder = restore_folder(sources["drop_files"], BULK_BUDGET_FILES)
    table = load_bulk_files(
        folder, BULK_BUDGET_FILES, BULK_BUDGET_FIELDS, warehouse, "bulk_budget", as_of
    )
    return table.read().drop("load_no")
