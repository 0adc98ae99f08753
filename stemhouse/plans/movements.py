"""Raw movement storage: batch appends with sequential row ids, and conditional deletes."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial
from itertools import pairwise
from logging import getLogger

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from stemhouse.functions.dates import timestamp_ntz_literal
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.layouts import by_date
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)


def arrival_batches(
    movements: DataFrame, boundaries: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split movements by `arrived_ts`; each boundary is the inclusive start of a new batch."""
    arrived_ts = col("arrived_ts")
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch = (
            movements.filter(arrived_ts >= timestamp_ntz_literal(start))
            if start
            else movements
        )
        yield batch.filter(arrived_ts < timestamp_ntz_literal(end)) if end else batch


def append_with_row_ids(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    boundaries: Sequence[datetime] = (datetime(2021, 1, 1),),
) -> DataFrame:
    """Append movements in batches, assigning row ids that are consecutive across loads."""
    sources = Sources(spark, data_dir)
    schema = f"row_id bigint, {SCHEMAS['movements']}"
    table = Warehouse(spark, root).insert_only("numbered_movements", schema)
    for batch in arrival_batches(sources["movements"], boundaries):
        table.append_numbered(batch, "row_id", order=["movement_id"])
    return table.read().drop("load_no")


def delete_movement_slice(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    deletes: Sequence[Sequence[Column]] | None = None,
) -> DataFrame:
    """Load the movements, apply the deletes, and return the remaining rows.

    Each delete is a list of conditions combined with AND. The defaults delete movements with a
    work date from 2021 onwards entered at 13:00 or later, then all with a work date before 2020.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    layout = partial(by_date, "work_date")
    table = warehouse.periodic_table("movements", SCHEMAS["movements"], layout)
    table.reload(sources["movements"])
    if deletes is None:
        deletes = [
            [col("work_date") >= date(2021, 1, 1), hour("system_ts") >= 13],
            [col("work_date") < date(2020, 1, 1)],
        ]
    for conditions in deletes:
        deleted_count = table.delete_where(conditions)
        log.info("deleted %d movements where %s", deleted_count, conditions)
    return table.read()
