"""Build the cure report for one pair of periods, or backfill it month by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import bucket_label
from rollbook.functions.columns import LOAN_KEY
from rollbook.functions.labels import (
    format_status_month,
    product_group,
    transition_status,
)
from rollbook.operators.entries import PERIODS, worst_entries
from rollbook.operators.panel import (
    LOAN_MONTH_KEY,
    build_cure_panel,
    with_latest_attributes,
    build_monthly_panels,
)
from rollbook.operators.timeline import find_complete_months
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.versioned import VersionedTable


def entry_columns(thresholds: Sequence[int]) -> list[Column | str]:
    """Return each period's worst-entry columns, with bucket labels and two-decimal balances."""
    columns = []
    for prefix in (f"p{period}" for period in PERIODS):
        columns += [
            f"{prefix}_threshold",
            bucket_label(f"{prefix}_threshold", thresholds).alias(f"{prefix}_bucket"),
            f"{prefix}_entry_date",
            f"{prefix}_entry_dpd",
            F.expr(
                f"cast(coalesce({prefix}_balance, 0) AS decimal(26,2)) AS {prefix}_balance"
            ),
        ]
    return columns


def _build_report_rows(
    panel_df: DataFrame, book: LoanBook, settings: Settings, key_columns: Sequence[str]
) -> DataFrame:
    loans_df = worst_entries(panel_df, settings.thresholds, [*key_columns, "holders"])
    status = transition_status(settings.roll_step)
    if settings.labels_follow_month:
        month = (
            F.col("report_month")
            if "report_month" in key_columns
            else F.lit(settings.periods.p2_start)
        )
        status = format_status_month(status, month)
    return with_latest_attributes(loans_df, book).select(
        *key_columns,
        product_group().alias("product_group"),
        *entry_columns(settings.thresholds),
        status.alias("status"),
    )


def build_cure_rows(book: LoanBook, settings: Settings) -> DataFrame:
    """Return the unsorted rows of :func:`cure_report`."""
    panel_df = build_cure_panel(book, settings, balances=True, customers=True)
    return _build_report_rows(panel_df, book, settings, LOAN_KEY)


def cure_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each loan's worst bucket entry per period and whether it rolled to the next bucket.

    Returns one row per loan that crossed a threshold in either period, sorted by loan key.
    """
    # A sort reads its input twice, first to sample it. A small shuffle avoids recomputing the panel.
    return (
        build_cure_rows(open_book(spark, source), settings)
        .hint("rebalance")
        .orderBy(*LOAN_KEY)
    )


def cure_report_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the monthly cure reports into a history table and return that table.

    By default, a month is included if the snapshot contains its last day and its baseline date.
    Pass ``months`` to recompute and overwrite only those partitions. The table is stored at
    ``<output>/cure_history`` and partitioned by ``report_month``.
    """
    book = open_book(spark, source)
    if months is None:
        months = find_complete_months(book.loan_snapshot, span=2)
    months = [day.replace(day=1) for day in months]
    history_table = VersionedTable(
        spark, f"{output or new_scratch_path(spark, 'backfill')}/cure_history"
    )
    panels_df = build_monthly_panels(book, settings, months, customers=True)
    reports_df = _build_report_rows(panels_df, book, settings, LOAN_MONTH_KEY)
    history_table.replace_partitions(reports_df, "report_month", months)
    return history_table.read()
