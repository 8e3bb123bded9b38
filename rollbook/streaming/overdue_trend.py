"""Compute each branch's overdue share over a sliding window from the fact feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns, sum_columns
from rollbook.operators.timeline import collect_distinct_dates
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.sizing import short_scans
from rollbook.sources.tables import append_unseen, read_table
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.feeds import read_feed, run_stream


def _aggregate_by_branch_day(readings: DataFrame) -> DataFrame:
    return readings.groupBy("branch_id", "as_of").agg(
        *alias_columns(
            loan_days="count(*)", overdue_days="count_if(dpd >= 1)", max_dpd="max(dpd)"
        )
    )


def _aggregate_sliding_windows(branch_days: DataFrame, window_days: int) -> DataFrame:
    window_ends_sql = (
        f"explode(sequence(as_of, date_add(as_of, {window_days - 1}))) AS window_end"
    )
    return (
        branch_days.selectExpr("*", window_ends_sql)
        .groupBy("branch_id", "window_end")
        .agg(
            *sum_columns("loan_days", "overdue_days"),
            *alias_columns(max_dpd="max(max_dpd)"),
        )
        .selectExpr("*", "overdue_days / loan_days AS overdue_share")
    )


def stream_overdue_trend(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    window_days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the share of overdue loan-days per branch over a window that slides by one day.

    Each batch recomputes only the affected dates in ``<output>/branch_days``. Windows are
    aggregated from that small table, so each loan-day is processed once, not once per window.
    """
    output = output or new_scratch_path(spark, "trend")
    readings_path = f"{output}/readings"
    feed = read_feed(spark, source, "overdue_fact", files_per_batch)
    readings = feed.where("dpd IS NOT NULL").select(*LOAN_DAY_KEY, "dpd")
    totals_table = VersionedTable(
        spark, f"{output}/branch_days", _aggregate_by_branch_day(readings).schema
    )

    def update_daily_totals(batch: DataFrame) -> None:
        batch_dates = collect_distinct_dates(batch)
        append_unseen(batch, readings_path, LOAN_DAY_KEY, batch_dates, by_day=True)
        is_batch_date = F.col("as_of").isin(batch_dates)
        updated_totals = _aggregate_by_branch_day(
            read_table(spark, readings_path, batch.schema).where(is_batch_date)
        )
        totals_table.write(
            totals_table.read().where(~is_batch_date).unionByName(updated_totals)
        )

    with short_scans(spark):
        run_stream(readings, update_daily_totals, output, every=every)
    return _aggregate_sliding_windows(totals_table.read(), window_days)
