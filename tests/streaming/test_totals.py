"""Tests for streaming aggregates and sessions with out-of-order data, redelivery and restarts."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from starloom.catalog import JOBS
from starloom.model.operational import ORDER, ORDER_LINE, POS_LINE
from starloom.sources.parquet import ParquetSource
from starloom.streaming.totals import StoreDayTotals
from tests.support.compare import assert_meets_specification, collect_sorted_rows
from tests.support.faults import dies_before_commit, recorded_writes
from tests.support.tables import make_change_row, append_file, on_day


@pytest.fixture
def feed(tmp_path):
    return tmp_path / "feed"


@pytest.fixture
def run(spark, feed, warehouse):
    """Return a function that resumes the named job and processes all available feed data."""
    return lambda name: JOBS[name](spark, str(feed), warehouse_dir=warehouse.folder)


@pytest.mark.parametrize(
    ("name", "tables", "dying_table"),
    [
        ("stream_store_daily_sales", [POS_LINE], "store_day_totals"),
        ("stream_store_daily_sales", [POS_LINE], "counted_till_lines"),
        ("stream_web_sales", [ORDER, ORDER_LINE], "counted_order_lines"),
        ("stream_hourly_orders", [ORDER], "counted_orders"),
        ("stream_order_sessions", [ORDER], "order_sessions"),
    ],
)
def test_job_handles_out_of_order_redelivery_and_crash(
    feed, run, odd_rows, odd_dir, name, tables, dying_table
):
    def deliver(row_slice):
        for table in tables:
            append_file(feed, table, odd_rows[table][row_slice])

    deliver(slice(0, None, 3))
    run(name)
    deliver(slice(1, None, 2))
    with dies_before_commit(dying_table):
        run(name)
    deliver(slice(0, None, 2))
    assert_meets_specification(run(name), name, odd_dir)


def test_daily_total_is_deleted_when_its_only_line_changes_date(spark, feed, warehouse):
    def make_pos_line(batch_id):
        day = date(2024, 3, batch_id)
        return make_change_row(
            POS_LINE,
            1,
            batch_id,
            store_sales_store_id=4,
            store_sales_transaction_date=day,
        )

    job = StoreDayTotals(warehouse)
    append_file(feed, POS_LINE, [make_pos_line(2)])
    query = job.start(
        job.input(ParquetSource(spark, feed).read_stream(POS_LINE)), "0 seconds"
    )
    try:
        for batch_id, expected_day in [(2, 2), (3, 3), (1, 3)]:
            append_file(feed, POS_LINE, [make_pos_line(batch_id)])
            query.processAllAvailable()
            assert collect_sorted_rows(job.read()) == [
                (4, date(2024, 3, expected_day), 1, 0, 0, 0)
            ]
    finally:
        query.stop()


def test_waiting_order_is_deleted_when_its_line_moves_to_another_order(feed, run):
    append_file(feed, ORDER, [])
    append_file(feed, ORDER_LINE, [make_change_row(ORDER_LINE, 1, order_id=8)])
    assert collect_sorted_rows(run("stream_web_sales"), "order_id", "status") == [
        (8, "waiting")
    ]
    append_file(feed, ORDER_LINE, [make_change_row(ORDER_LINE, 1, batch=2, order_id=9)])
    append_file(feed, ORDER, [make_change_row(ORDER, 9)])
    totals_df = run("stream_web_sales")
    assert collect_sorted_rows(totals_df, "order_id", "status", "line_count") == [
        (9, "placed", 1)
    ]


def test_streams_from_table_partitioned_by_batch_id(feed, run, odd_source, odd_dir):
    odd_source.read(POS_LINE).write.parquet(
        f"{feed}/store_sales.parquet", partitionBy="batch_id"
    )
    assert_meets_specification(
        run("stream_store_daily_sales"), "stream_store_daily_sales", odd_dir
    )


def test_missing_table_raises_instead_of_returning_empty_stream(run):
    with pytest.raises(AnalysisException, match="ecom_order.parquet"):
        run("stream_hourly_orders")


def test_late_order_merges_two_sessions(feed, run):
    def make_orders(*times):
        return [
            make_change_row(
                ORDER,
                100 * hour + minute,
                customer_id=1,
                order_execution_time=event_time,
            )
            for hour, minute in times
            for event_time in [on_day(1, hour, minute)]
        ]

    append_file(
        feed, ORDER, make_orders((6, 0), (6, 1), (9, 50), (10, 0), (11, 0), (11, 30))
    )
    assert run("stream_order_sessions").count() == 3
    append_file(feed, ORDER, make_orders((10, 30)))
    assert collect_sorted_rows(run("stream_order_sessions")) == [
        (1, on_day(1, 6, 0), on_day(1, 6, 1), 2, 600),
        (1, on_day(1, 9, 50), on_day(1, 11, 30), 5, 950),
    ]


def test_micro_batch_pushes_down_time_filter_to_skip_old_sessions_and_events(
    spark, feed, run
):
    for day in (1, 9):
        append_file(
            feed,
            ORDER,
            [
                make_change_row(
                    ORDER, day, customer_id=1, order_execution_time=on_day(day)
                )
            ],
        )
        with recorded_writes(spark) as writes:
            run("stream_order_sessions")
    scans = [
        scan for write in writes for scan in write.scans if "/tables/order_" in scan
    ]
    assert scans and all(
        "_at,2024-03-09T1" in scan.split("PushedFilters")[1] for scan in scans
    )
