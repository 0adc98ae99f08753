"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from collections.abc import Callable
from datetime import date, timedelta
from itertools import batched, count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from stemhouse.definitions import sql_definition
from stemhouse.extracts.production import hourly_stems
from stemhouse.feeds.specs import standard_feed
from stemhouse.plans.production import (
    DIMENSION_COLUMNS,
    HOURLY_GROUP,
    production_fact_backfill,
)
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.table import Table
from stemhouse.streaming import attainment, hourly, landing, production, workbooks
from stemhouse.streaming.runner import StreamContext, read_inbox, run_stream
from tests.builders import at, make_budget_workbook, make_df, make_movement, write_table
from tests.compare import assert_same_rows, run_sql
from tests.plain_feeds import table as source_table


@pytest.fixture
def deliver(spark, sources, warehouse, tmp_path) -> Callable:
    """Return a helper that writes rows to the inbox as one batch and runs a streaming job.

    The job resumes from its checkpoint and processes all available input.
    """
    estimate = {"production_date": date(2021, 2, 1), "farm_id": 1, "estimate": 10}
    context = StreamContext(sources(daily_estimates=[estimate]), warehouse)
    file_counter = count()

    def write_and_run(
        job: Callable, *rows: dict | tuple, table: str = "movements"
    ) -> None:
        if rows:
            write_table(tmp_path / f"inbox/{next(file_counter)}.parquet", table, rows)
        run_stream(job, read_inbox(spark, table, str(tmp_path / "inbox")), context)

    return write_and_run


def fail_and_replay_batch(
    deliver: Callable, write_method: str, job: Callable, *rows, **options
) -> None:
    """Fail a micro-batch right after its write, then restart the job to replay it."""
    original_write = getattr(Table, write_method)

    def write_then_fail(*args) -> None:
        original_write(*args)
        raise OSError("made to fail")

    with patch.object(Table, write_method, write_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, *rows, **options)
    deliver(job, **options)


def test_hourly_rollup_accepts_rows_within_allowed_lateness_despite_clock_skew(
    spark, deliver, warehouse
):
    job = hourly.start_hourly_rollup
    allowed_lateness = hourly.ALLOWED_LATENESS
    future_dated_row = make_movement("2021-03-01T10:00", 100, late=timedelta(days=-28))
    other_farm_row = make_movement("2021-02-01T10:00", 2, farm_id=2)
    deliver(job, make_movement("2021-02-01T10:00"), other_farm_row, future_dated_row)
    deliver(job, make_movement("2021-02-02T11:59:59", 4))
    boundary_row = make_movement("2021-02-01T10:59:59", 8, late=allowed_lateness)
    too_late_row = make_movement(
        "2021-02-01T10:59:59", 16, late=allowed_lateness + timedelta(microseconds=1)
    )
    fail_and_replay_batch(deliver, "merge", job, boundary_row, too_late_row)

    totals_df = (
        hourly.hourly_table(warehouse).read().select("farm_id", "row_count", "stems")
    )
    assert_same_rows(totals_df, [(1, 2, 9), (2, 1, 2), (1, 1, 4), (1, 1, 100)])
    assert_same_rows(
        spark.read.parquet(warehouse.path("late_movements")).select("stems"), [(16,)]
    )


def test_on_time_row_is_counted_when_file_arrives_out_of_order(deliver, warehouse):
    for day in (1, 20, 21, 1):
        deliver(
            hourly.start_hourly_rollup, make_movement(f"2021-02-{day:02}T10:00", day)
        )
    totals_df = hourly.hourly_table(warehouse).read().select("row_count", "stems")
    assert_same_rows(totals_df, [(2, 2), (1, 20), (1, 21)])


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, 7), (1 << 30, 1)])
def test_backlog_totals_are_independent_of_batch_size(
    spark, odd_dir, warehouse, tmp_path, batch_bytes, batches
):
    rows = source_table(odd_dir, "movements")
    for file_index in range(7):
        write_table(
            tmp_path / f"inbox/{file_index}.parquet", "movements", rows[file_index::7]
        )
    stream_df = read_inbox(spark, "movements", str(tmp_path / "inbox"), batch_bytes)
    run_stream(
        hourly.start_hourly_rollup,
        stream_df,
        StreamContext(Sources(spark, odd_dir), warehouse),
    )
    totals_df = hourly.hourly_table(warehouse).read()
    assert totals_df.select("batch_id").distinct().count() == batches
    expected = run_sql(sql_definition(hourly.stream_hourly_rollup), odd_dir)
    assert_same_rows(totals_df.drop("batch_id"), expected)


def test_batch_replay_is_idempotent_for_totals_and_ids(deliver, warehouse):
    job = production.start_production_fact
    null_stems_row = make_movement("2021-02-01T11:00", None, brand="B")
    deliver(job, make_movement("2021-02-01T10:00", brand="B"), null_stems_row)
    late_row = make_movement("2021-02-01T10:30", 2, late=timedelta(days=365), brand="B")
    fail_and_replay_batch(
        deliver, "merge", job, late_row, make_movement("2021-02-01T10:30", 4, brand="A")
    )
    fact_df = (
        production.live_fact_table(warehouse)
        .read()
        .select("brand", "brand_id", "stems")
    )
    assert_same_rows(fact_df, [("B", 1, 3), ("B", 1, None), ("A", 2, 4)])


def test_streaming_fact_matches_batch_fact_except_for_generated_ids(spark, data_dir):
    fact_df = production.stream_production_fact(spark, data_dir)
    expected_totals = run_sql(sql_definition(hourly_stems), data_dir)
    assert_same_rows(fact_df.select(*HOURLY_GROUP, "stems"), expected_totals)
    compared_columns = ["system_hour", "variety_id", "stems", "company_id", "geo_id"]
    batch_fact = run_sql(sql_definition(production_fact_backfill), data_dir)
    assert_same_rows(
        fact_df.select(compared_columns), batch_fact.select(compared_columns)
    )

    for column in DIMENSION_COLUMNS:
        entries = (
            Sources(spark, data_dir).code_list(column).orderBy(f"{column}_id").collect()
        )
        existing_ids = {value: entry_id for entry_id, value in reversed(entries)}
        pairs = fact_df.select(column, f"{column}_id").distinct().collect()
        assert len(pairs) == len(dict(pairs))
        assert all(
            member_id == existing_ids[value]
            for value, member_id in pairs
            if value in existing_ids
        )
        new_ids = [member_id for value, member_id in pairs if value not in existing_ids]
        assert len(set(new_ids)) == len(new_ids) and min(new_ids) > entries[-1][0]


def test_landing_deduplicates_across_batches(deliver, warehouse):
    first, second = (
        make_movement("2021-02-01T10:00", movement_id=row_id) for row_id in (1, 2)
    )
    null_fields_row = {"movement_id": 3, "arrived_ts": at("2022-06-01")}
    deliver(landing.start_landing, first, first, null_fields_row)
    fail_and_replay_batch(
        deliver, "append", landing.start_landing, first, second, null_fields_row
    )
    landed_df = landing.landed_table(warehouse).read()
    assert_same_rows(landed_df.select("movement_id"), [(1,), (2,), (3,)])


def test_attainment_sums_simultaneous_arrivals_and_preserves_reached_ts(
    deliver, warehouse
):
    job = attainment.start_attainment
    table = attainment.attainment_table(warehouse)
    deliver(
        job,
        make_movement("2021-02-01T10:00", 12),
        make_movement("2021-02-01T10:00", 3, farm_id=2),
    )
    same_ts_row = make_movement("2021-02-01T10:00", -5)
    fail_and_replay_batch(
        deliver, "merge", job, same_ts_row, make_movement("2021-02-01T11:00", 3)
    )
    deliver(job, make_movement("2021-02-01T12:00", -6))
    attainment_df = table.read().select(
        "farm_id", "produced_stems", "reached_ts", "attainment"
    )
    assert_same_rows(
        attainment_df, [(1, 4, at("2021-02-01T11:00"), 0.4), (2, 3, None, None)]
    )


def test_attainment_is_unchanged_when_simultaneous_arrivals_span_batches(
    spark, odd_dir, warehouse
):
    rows = sorted(source_table(odd_dir, "movements"), key=lambda row: row["arrived_ts"])
    context = StreamContext(Sources(spark, odd_dir), warehouse)
    for batch_id, batch in enumerate(batched(rows, 157)):
        attainment.apply_arrivals(
            make_df(spark, SCHEMAS["movements"], *batch), batch_id, context
        )
    expected = run_sql(sql_definition(attainment.stream_estimate_attainment), odd_dir)
    actual_df = attainment.attainment_table(warehouse).read()
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_out_of_order_delivery_does_not_overwrite_newer_rows(spark, deliver, warehouse):
    newer = (
        1,
        "planning/ppt_a.xlsx",
        at("2021-01-02"),
        make_budget_workbook((2021, 5, "A", 20)),
    )
    two_week_workbook = make_budget_workbook((2021, 5, "A", 10), (2021, 6, "A", 11))
    older = (2, "planning/ppt_a.xlsx", at("2021-01-01"), two_week_workbook)
    deliver(workbooks.start_workbook_ingest, newer, table="drop_files")
    fail_and_replay_batch(
        deliver, "merge", workbooks.start_workbook_ingest, older, table="drop_files"
    )
    spec = standard_feed("ppt_")
    workbooks.upsert_deliveries(
        make_df(spark, SCHEMAS["drop_files"], newer, newer), spec, warehouse
    )
    actual_df = workbooks.live_table(spec, warehouse).read()
    assert_same_rows(actual_df.select("iso_week", "stems"), [(5, 20), (6, 11)])
