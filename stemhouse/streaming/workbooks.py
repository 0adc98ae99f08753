"""Streaming ingestion of budget workbooks.

The job streams delivery records instead of watching a directory, because Spark's file source would
ignore a corrected workbook whose file name it has already processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stemhouse.feeds.loader import build_load_rows, target_schema
from stemhouse.feeds.reading import read_deliveries, record_rejects
from stemhouse.feeds.specs import FeedSpec, standard_feed
from stemhouse.operators.changes import keep_latest_per_key, replace_by_key
from stemhouse.operators.joins import anti_join, semi_join
from stemhouse.operators.shape import conform_to_schema
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table
from stemhouse.streaming.runner import StreamContext, replay
from stemhouse.warehouse import Warehouse

DELIVERY_ORDER_COLUMNS = ("modified_ts", "delivery_id")


def live_table(spec: FeedSpec, warehouse: Warehouse) -> Table:
    """Return a weekly feed's table, with lineage columns identifying each row's source delivery."""
    schema = (
        target_schema(spec)
        .add("modified_ts", "timestamp_ntz")
        .add("delivery_id", "long")
    )
    return warehouse.weekly_table(f"{spec.target}_live", schema)


def upsert_deliveries(
    deliveries: DataFrame, spec: FeedSpec, warehouse: Warehouse
) -> None:
    """Upsert the latest delivery's rows per key, handling duplicate and out-of-order deliveries."""
    table = live_table(spec, warehouse)

    def merge_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        candidates = replace_by_key(
            semi_join(existing, batch, spec.keys), batch, ["delivery_id"]
        )
        latest = keep_latest_per_key(candidates, spec.keys, DELIVERY_ORDER_COLUMNS)
        return anti_join(existing, batch, spec.keys).unionByName(latest)

    with Scratch(warehouse.spark) as scratch:
        workbooks = read_deliveries(deliveries, spec, scratch)
        record_rejects(workbooks, warehouse, f"{spec.target}_live")
        updates = build_load_rows(
            workbooks, spec, run_date=col("modified_ts").cast("date")
        )
        table.merge(conform_to_schema(updates, table.schema), merge_latest)


def start_workbook_ingest(
    deliveries: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain `budget_staging_live` from a delivery stream, seeding it from `budget_staging`."""
    spec = standard_feed("ppt_")
    warehouse = context.warehouse
    live_table(spec, warehouse).create(context.sources["budget_staging"])
    writer = context.writer(deliveries, f"{spec.target}_live")
    return [
        writer.foreachBatch(
            lambda batch, _: upsert_deliveries(batch, spec, warehouse)
        ).start()
    ]


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries into the budget staging table and return its rows."""
    warehouse = replay(start_workbook_ingest, Sources(spark, data_dir), "drop_files")
    return (
        live_table(standard_feed("ppt_"), warehouse)
        .read()
        .drop(*DELIVERY_ORDER_COLUMNS)
    )
