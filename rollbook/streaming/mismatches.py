"""Detect mismatches between the two DPD feeds as data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import union_by_name
from rollbook.operators.timeline import collect_distinct_dates
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.tables import append, append_unseen, read_table
from rollbook.streaming.feeds import run_stream, open_streaming_book


def _find_mismatches(readings: DataFrame) -> DataFrame:
    """Return one row per loan-day where the feeds' DPDs differ, with the latest load time."""
    aggregations = alias_columns(
        snapshot_dpd="max(snapshot_dpd)",
        fact_dpd="max(fact_dpd)",
        detected_at="max(loaded_at)",
    )
    return (
        readings.groupBy(*LOAN_DAY_KEY)
        .agg(*aggregations)
        .where("snapshot_dpd != fact_dpd")
    )


def stream_dpd_mismatches(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each loan-day on which the two feeds disagree to ``<output>/mismatches`` exactly once.

    Either feed can be arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, readings are appended to a date-partitioned log and compared from there. Duplicate
    readings in the log do not affect the result.
    """
    output = output or new_scratch_path(spark, "mismatches")
    readings_path = f"{output}/readings"
    mismatches_path = f"{output}/mismatches"
    book = open_streaming_book(spark, source, files_per_batch)
    facts_with_dpd = book.overdue_fact.where("dpd IS NOT NULL")
    readings = union_by_name(
        book.loan_snapshot.selectExpr(
            *LOAN_DAY_KEY, "loaded_at", "coalesce(dpd, 0) AS snapshot_dpd"
        ),
        facts_with_dpd.selectExpr(*LOAN_DAY_KEY, "loaded_at", "dpd AS fact_dpd"),
    )

    def append_mismatches(batch: DataFrame) -> None:
        batch_dates = collect_distinct_dates(batch)
        append(batch, readings_path, by_day=True)
        stored_readings = read_table(spark, readings_path, batch.schema).where(
            F.col("as_of").isin(batch_dates)
        )
        append_unseen(
            _find_mismatches(stored_readings),
            mismatches_path,
            LOAN_DAY_KEY,
            batch_dates,
        )

    run_stream(readings, append_mismatches, output, every=every)
    return read_table(spark, mismatches_path, _find_mismatches(readings).schema)
