"""Test that task count scales with input size while rows per task stay bounded."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook import LoanBook
from rollbook.jobs import JOBS
from rollbook.operators import history
from rollbook.operators.panel import build_monthly_panels
from rollbook.settings import DEFAULTS
from rollbook.sources import sizing
from tests.books import day, days, make_snapshot_row
from tests.comparing import assert_matches_sql

ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(history, "DAYS_PER_TASK", ROWS_PER_TASK)


def make_skewed_daily_rows() -> list[dict]:
    """Build rows for one day that exceeds ROWS_PER_TASK and twenty that only exceed it combined."""
    low_volume_rows = [
        make_snapshot_row(n, as_of)
        for as_of in days("05-02", "05-21")
        for n in range(40)
    ]
    return [make_snapshot_row(n, "05-01") for n in range(2000)] + low_volume_rows


def max_rows_written_per_task(table_path: str) -> int:
    row_counts = Counter()
    for file in Path(table_path).glob("**/part-*"):
        row_counts[file.name.split(".")[0]] += pq.read_metadata(file).num_rows
    return max(row_counts.values())


def max_rows_per_partition(df) -> int:
    return max(
        Counter(
            df.select("*", F.spark_partition_id()).toArrow()[-1].to_pylist()
        ).values()
    )


def test_only_keys_that_fill_a_task_are_flagged_as_skewed(spark, book, small_tasks):
    folder = book(
        loan_snapshot=make_skewed_daily_rows() * 2
        + [make_snapshot_row(7, "05-01")] * 500
    )
    snapshot_df = LoanBook.from_folder(spark, folder).loan_snapshot
    daily_counts, is_skewed_key = sizing.count_rows_per_day(snapshot_df)
    assert daily_counts == {day("05-01"): 4500} | dict.fromkeys(
        days("05-02", "05-21"), 80
    )
    assert [row.deal_id for row in snapshot_df.where(is_skewed_key).collect()] == [
        7
    ] * 502


@pytest.mark.parametrize(
    ("own", "meanwhile"), [(None, "8388608"), ("1g", "8388608"), ("1m", "1m")]
)
def test_short_scans_caps_and_restores_max_partition_bytes(spark, own, meanwhile):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    if own:
        session.conf.set(config_key, own)
    with pytest.raises(InterruptedError), sizing.short_scans(session):
        assert session.conf.get(config_key) == meanwhile
        raise InterruptedError
    assert session.conf.get(config_key, None) == own


def test_monthly_panel_partition_size_is_bounded(spark, book, small_tasks):
    dpd_by_date = {"03-31": 0, "04-30": 1, "05-31": 32}
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, *row)
            for n in range(1000)
            for row in dpd_by_date.items()
        ]
    )
    panels_df = build_monthly_panels(
        LoanBook.from_folder(spark, folder), DEFAULTS, [day("05-01")]
    )
    assert max_rows_per_partition(panels_df) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(
        JOBS["cure_report_backfill"](spark, folder), "cure_report_backfill", folder
    )


def test_daily_state_partition_size_is_bounded(spark, book, small_tasks):
    dpd_by_date = {"04-29": 0, "04-30": 1, "05-01": 2}
    rows = [
        make_snapshot_row(n, *row) for n in range(1000) for row in dpd_by_date.items()
    ]
    folder = book(loan_snapshot=rows, counterparty=rows[::3])
    state_df = JOBS["daily_loan_state"](spark, folder)
    assert max_rows_per_partition(state_df) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(state_df, "daily_loan_state", folder)


def test_daily_state_partition_size_is_bounded_without_auto_broadcast(
    spark, book, configure, small_tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dpd_by_date = {"04-29": 0, "04-30": 1, "05-01": 2}
    rows = [
        make_snapshot_row(n, *row) for n in range(1000) for row in dpd_by_date.items()
    ]
    folder = book(
        loan_snapshot=rows,
        counterparty=[
            row | {"customer_type_id": str(row["deal_id"] % 7)} for row in rows[::3]
        ],
        loan_request_dim=[
            {"deal_id": n, "loan_type_name": f"Type {n % 5}"} for n in range(900)
        ],
    )
    state_df = JOBS["daily_loan_state"](spark, folder)
    assert max_rows_per_partition(state_df) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(state_df, "daily_loan_state", folder)
