"""Publish monthly reports from warehouse catalog tables, with localized headings and labels."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.concurrency import side_by_side
from rollbook.functions.columns import alias_columns
from rollbook.functions.headings import cure_headings, inflow_headings
from rollbook.functions.money import sum_money_or_zero
from rollbook.operators.history import union_by_name
from rollbook.operators.timeline import find_complete_months
from rollbook.plans.upkeep.publishing import (
    publish_reports,
    read_published,
    restore_column_names,
)
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.tables import create_empty_df

_SUMMARY_SCHEMA = (
    "report_month date, report string, label string, heading string, row_count bigint, "
    "amount decimal(38,6)"
)


def _summarize_published_reports(
    spark: SparkSession, output: str, month: date, settings: Settings
) -> DataFrame:
    """Return row counts and total amounts for a month's published cure and inflow reports."""
    cure_names = cure_headings(settings)
    inflow_names = inflow_headings(settings)
    cure_summary_df = (
        restore_column_names(read_published(spark, output, "cure", month), cure_names)
        .groupBy(
            *alias_columns(
                report="'cure'", label="status", heading=F.lit(cure_names["p2_balance"])
            )
        )
        .agg(
            *alias_columns(row_count="count(*)", amount=sum_money_or_zero("p2_balance"))
        )
    )
    inflow_summary_df = restore_column_names(
        read_published(spark, output, "inflow", month), inflow_names
    ).select(
        *alias_columns(
            report="'inflow'",
            label="max(if(sort_order = 2, customer_name, NULL))",
            heading=F.lit(inflow_names["opening_balance"]),
            row_count="count_if(sort_order = 1)",
            amount=sum_money_or_zero("if(sort_order = 1, opening_balance, NULL)"),
        )
    )
    return union_by_name(cure_summary_df, inflow_summary_df).withColumn(
        "report_month", F.lit(month)
    )


def catalog_month_end(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish both reports for each month, with Russian headings and month-specific labels.

    ``source`` is expected to map tables to their catalog names; ``loaded_at`` is not required. By
    default, a month is published if the snapshot contains its last day and its baseline day.
    Returns the row count and total amount for each cure status and each inflow report, computed
    from the published files.
    """
    book, output = open_book(spark, source, verify=True), output or new_scratch_path(
        spark, "reports"
    )
    if months is None:
        months = find_complete_months(book.loan_snapshot, span=2)

    def publish_month(month: date) -> DataFrame:
        month_settings = replace(settings.for_month(month), labels_follow_month=True)
        publish_reports(spark, book, month_settings, output=output, headings=True)
        return _summarize_published_reports(spark, output, month, month_settings)

    summaries = side_by_side(
        spark, publish_month, {day.replace(day=1) for day in months}
    )
    return union_by_name(
        create_empty_df(spark, StructType.fromDDL(_SUMMARY_SCHEMA)), *summaries
    )
