"""Test that streaming results match batch results regardless of row order, batching or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import CurePeriods, Settings
from rollbook.plans.cure.stages import threshold_crossings
from rollbook.streaming.crossings import stream_threshold_crossings
from rollbook.streaming.monitor import stream_inflow_monitor
from rollbook.streaming.overdue_trend import stream_overdue_trend
from tests.books import add_file, day, fact, make_snapshot_row
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


def split_into_three_batches(rows):
    """Split shuffled rows into three batches, with opening-date rows first to define the cohort."""
    other_rows = [row for row in rows if row["as_of"] != day("04-30")]
    opening_rows = [row for row in rows if row["as_of"] == day("04-30")]
    return opening_rows + other_rows[::3], other_rows[1::3], other_rows[2::3]


def test_late_rows_update_and_retract_events(spark, book, output):
    def run_and_collect_events():
        return collect_sorted_rows(
            stream_threshold_crossings(spark, folder, output=output), "deal_id", "as_of"
        )

    folder = book(loan_snapshot=[make_snapshot_row(n, "04-10", 2) for n in (1, 2, 3)])
    assert run_and_collect_events() == [(n, day("04-10")) for n in (1, 2, 3)]
    add_file(folder, "loan_snapshot", [make_snapshot_row(1, "04-09", 1)])
    add_file(folder, "overdue_fact", [fact(2, "04-10", 0)])
    assert run_and_collect_events() == [(1, day("04-09")), (3, day("04-10"))]


def test_streaming_crossings_match_batch_for_long_periods(spark, odd_book):
    four_month_settings = Settings(
        periods=CurePeriods(day("02-01"), day("04-10"), day("06-02"))
    )
    streamed_df = stream_threshold_crossings(spark, odd_book, four_month_settings)
    assert_same_rows(
        streamed_df, threshold_crossings(spark, odd_book, four_month_settings)
    )


def test_late_row_with_earlier_date_replaces_event_without_changing_cohort(
    spark, book, output
):
    def run_and_collect_metrics():
        branch_metrics_df = stream_inflow_monitor(spark, folder, output=output)
        return collect_sorted_rows(branch_metrics_df, "denominator", "numerator")

    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-30"),
            make_snapshot_row(1, "05-09", 2, owes=700),
        ]
    )
    assert run_and_collect_metrics() == [(1000, 700)]
    add_file(
        folder,
        "loan_snapshot",
        [make_snapshot_row(1, "05-08", 1, owes=800), make_snapshot_row(2, "04-30")],
    )
    assert run_and_collect_metrics() == [(1000, 800)]


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_threshold_crossings, "events"), (stream_inflow_monitor, "overdue_loans")],
)
def test_late_row_rewrites_only_affected_loan(spark, book, output, job, table):
    dpd_by_date = {"04-30": 0, "05-09": 2}
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, *row) for n in range(20) for row in dpd_by_date.items()
        ]
    )
    job(spark, folder, output=output)
    existing_files = set(Path(output, table).rglob("part-*"))
    add_file(folder, "loan_snapshot", [make_snapshot_row(7, "05-08", 1, owes=800)])
    assert_matches_sql(job(spark, folder, output=output), job.__name__, folder)
    new_files = set(Path(output, table).rglob("part-*")) - existing_files
    assert {
        deal_id
        for file in new_files
        for deal_id in pq.read_table(file)["deal_id"].to_pylist()
    } == {7}


def test_late_row_with_null_balance_resets_numerator_to_null(spark, book, output):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "04-30"), make_snapshot_row(1, "05-09", 2)]
    )
    stream_inflow_monitor(spark, folder, output=output)
    add_file(folder, "loan_snapshot", [make_snapshot_row(1, "05-08", 1, overdue=None)])
    metrics_df = stream_inflow_monitor(spark, folder, output=output)
    assert collect_sorted_rows(
        metrics_df, "overdue_loans", "numerator", "inflow_rate_pct"
    ) == [(1, None, None)]


def test_rejects_state_created_with_different_settings(spark, empty_book, output):
    stream_threshold_crossings(spark, empty_book, output=output)
    with pytest.raises(ValueError, match="other settings"):
        stream_threshold_crossings(
            spark, empty_book, Settings(thresholds=(5,)), output=output
        )


def wait_for_path(path):
    deadline = time.monotonic() + 120
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} never appeared"
        time.sleep(0.1)


def test_running_stream_ingests_file_with_old_modification_time(spark, book, output):
    folder, staging_folder = (book(overdue_fact=[fact(n, "05-01", n)]) for n in (0, 1))
    (late_file,) = Path(staging_folder).glob("overdue_fact.parquet/*")
    os.utime(late_file, (time.time(), time.time() - 90 * 86400))
    with ThreadPoolExecutor() as pool:
        trend_future = pool.submit(
            stream_overdue_trend, spark, folder, output=output, every="1 second"
        )
        try:
            wait_for_path(Path(output, "checkpoint/commits/0"))
            os.link(late_file, Path(folder, "overdue_fact.parquet/late.parquet"))
            wait_for_path(Path(output, "checkpoint/commits/1"))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        collect_sorted_rows(trend_future.result(), "loan_days", "overdue_share")
        == [(2, 0.5)] * 7
    )
