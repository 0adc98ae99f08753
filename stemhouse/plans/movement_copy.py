"""A date-partitioned copy of the movements, so that a refresh reads only the dates it needs."""

from collections.abc import Sequence
from datetime import date, datetime
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stemhouse.functions.dates import timestamp_ntz_literal
from stemhouse.operators.joins import semi_join
from stemhouse.operators.shape import conform_to_schema, empty_dataframe
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.insert_only import LOAD_NO
from stemhouse.storage.locations import Location
from stemhouse.storage.partitions import write_partitions
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)

COPY_SCHEMA = f"{SCHEMAS['movements']}, system_date date, run_no int"
SYNC_STATS_SCHEMA = "system_date date, row_count bigint, last_arrival timestamp_ntz"


class MovementCopy:
    """Append-only Parquet dataset under `movement_copy/system_date=<day>/run_no=<n>`.

    Supports one writer at a time. A partition becomes visible once its run commits it to
    `movement_copy_runs`. After an interrupted run, the next one reuses the run number and
    overwrites the uncommitted partitions.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.location = Location(self.spark, warehouse.path("movement_copy"))
        self.runs = warehouse.insert_only("movement_copy_runs", SYNC_STATS_SCHEMA)

    def read(self, since: date | None = None) -> DataFrame:
        """Read committed rows, pruning `system_date` partitions before `since` if it is given.

        Files in pruned partitions are not listed.
        """
        partitions = [
            name for name in self.location.names() if name.startswith("system_date=")
        ]
        if since:
            partitions = [
                p
                for p in partitions
                if str(since) <= p.partition("=")[2] <= str(date.max)
            ]
        if not partitions:
            return empty_dataframe(self.spark, COPY_SCHEMA)
        reader = self.spark.read.schema(COPY_SCHEMA).option(
            "basePath", self.location.uri
        )
        df = reader.parquet(*(f"{self.location.uri}/{p}" for p in partitions))
        return semi_join(
            df, self.runs.read(), {"system_date": "system_date", "run_no": LOAD_NO}
        )

    def sync(self, movements: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Incrementally copy the movements that arrived since the last run, up to `as_of` if given.

        Returns each `system_date` that received new rows, with its `row_count`.
        """
        run_no = self.runs.next_load_no()
        arrived_ts = col("arrived_ts")
        movements = conform_to_schema(movements, SCHEMAS["movements"])
        new_rows = self._uncopied(
            movements.filter(arrived_ts <= timestamp_ntz_literal(as_of))
            if as_of
            else movements
        )
        partition_cols = {
            "system_date": col("system_ts").cast("date"),
            "run_no": lit(run_no),
        }
        with Scratch(self.spark) as scratch:
            batch = scratch.hold(
                new_rows.withColumns(partition_cols).hint("rebalance", "system_date")
            ).rows
            write_partitions(batch, self.location.uri, "overwrite", *partition_cols)
            sync_stats = batch.groupBy("system_date").agg(
                count("*").alias("row_count"), F.max(arrived_ts).alias("last_arrival")
            )
            self.runs.put(sync_stats, run_no)
        return (
            self.runs.read()
            .filter(col(LOAD_NO) == run_no)
            .select("system_date", "row_count")
        )

    def _uncopied(self, movements: DataFrame) -> DataFrame:
        """Return rows past the `arrived_ts` high-water mark, plus uncopied rows exactly at it."""
        last_arrival = self.runs.read().agg(F.max("last_arrival")).first()[0]
        if last_arrival is None:
            return movements
        arrived_ts = col("arrived_ts")
        watermark = timestamp_ntz_literal(last_arrival)
        latest_stats = self.runs.read().filter(col("last_arrival") == watermark)
        copied = self.read(
            latest_stats.agg(F.min(struct("system_date"))).first()[0].system_date
        )
        at_watermark = movements.filter(arrived_ts == watermark)
        missed = at_watermark.exceptAll(
            copied.filter(arrived_ts == watermark).select(movements.columns)
        )
        return movements.filter(arrived_ts > watermark).union(missed)


def sync_movements(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime | None] = (
        datetime(2021, 2, 4, 0, 5),
        datetime(2021, 2, 4, 14, 5),
        None,
        None,
    ),
) -> DataFrame:
    """Sync the movement copy at each run time and return the stored rows."""
    movements = Sources(spark, data_dir)["movements"]
    movement_copy = MovementCopy(Warehouse(spark, root))
    for as_of in run_times:
        movement_copy.sync(movements, as_of)
    log.info(
        "the days that each run added to are in %s", movement_copy.runs.location.uri
    )
    return movement_copy.read()
