"""Cure report stages as standalone jobs, for tracing a figure back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import bucket_label
from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.labels import product_group, transition
from rollbook.operators.entries import crossings, first_entries, worst_entries
from rollbook.operators.history import expand_runs, merge_runs
from rollbook.operators.panel import (
    build_cure_panel,
    fill_latest_attributes,
    with_latest_attributes,
    panel_readings,
    reconcile_panel,
)
from rollbook.operators.readings import bucket_dpd
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def baseline_state(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each eligible loan's DPD and its source on the day before the first period.

    A loan with no baseline row starts from 0, so it enters every bucket up to its first DPD.
    """
    baseline_date = settings.periods.baseline
    readings_df = panel_readings(
        open_book(spark, source), settings, baseline_date, baseline_date
    )
    return reconcile_panel(
        merge_runs(readings_df).withColumn("period", F.lit(0))
    ).selectExpr(
        *LOAN_DAY_KEY, "dpd", "nvl2(fact_dpd, 'fact', 'snapshot') AS dpd_source"
    )


def scope_overdue_feed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact loan-days used by the cure report: those of loans eligible at any point."""
    in_scope_df = build_cure_panel(open_book(spark, source), settings).where(
        "in_fact AND period > 0"
    )
    return expand_runs(in_scope_df).selectExpr(*LOAN_DAY_KEY, "fact_dpd AS dpd")


def reconcile_dpd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile both sources into one DPD and ``origin`` per loan-day, including the baseline."""
    panel_df = build_cure_panel(open_book(spark, source), settings)
    return expand_runs(panel_df).select(*LOAN_DAY_KEY, "dpd", "origin")


def fill_balance_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the panel's loan-days that lack a balance, with the imputed value and its source."""
    panel_df = build_cure_panel(open_book(spark, source), settings, balances=True)
    gaps_df = panel_df.where("NOT balance_source <=> 'own'")
    return expand_runs(gaps_df).select(
        *LOAN_DAY_KEY, "origin", "balance", "balance_source"
    )


def daily_loan_state(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily panel with DPD, previous DPD, gap-filled balance and latest attributes."""
    book = open_book(spark, source)
    panel_df = build_cure_panel(book, settings, balances=True, customers=True)
    return expand_runs(fill_latest_attributes(panel_df, book)).selectExpr(
        *LOAN_DAY_KEY,
        "dpd",
        "if(day_of_run = 0, prev_dpd, dpd) AS prev_dpd",
        "balance",
        "loan_type_name",
        "customer_type",
    )


def threshold_crossings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row for each time a loan's DPD rises across a threshold."""
    panel_df = build_cure_panel(open_book(spark, source), settings)
    return crossings(panel_df, settings.thresholds).select(
        *LOAN_DAY_KEY, "threshold", "prev_dpd", "dpd"
    )


def first_bucket_entries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loan's first entry per period into every bucket, not just the worst one."""
    panel_df = build_cure_panel(open_book(spark, source), settings, balances=True)
    return first_entries(crossings(panel_df, settings.thresholds)).select(
        *LOAN_KEY,
        *alias_columns(period="concat('p', period)"),
        "threshold",
        *alias_columns(bucket=bucket_label("threshold", settings.thresholds)),
        "entry_date",
        "entry_dpd",
        "balance",
    )


def worst_entry_by_period(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cure report's entries and transitions, without balances or lookups."""
    loans_df = worst_entries(
        build_cure_panel(open_book(spark, source), settings), settings.thresholds
    )
    return loans_df.withColumn("transition", transition(settings.roll_step))


def product_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest attributes and product group of every loan in the panel, overdue or not."""
    book = bucket_dpd(open_book(spark, source), [1])
    loans_df = (
        build_cure_panel(book, settings, customers=True)
        .select(*LOAN_KEY, "holders")
        .distinct()
    )
    return with_latest_attributes(loans_df, book).withColumn(
        "product_group", product_group()
    )
