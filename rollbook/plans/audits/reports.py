"""Audits that explain which loans each report includes or excludes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.functions.money import sum_money_or_zero
from rollbook.operators.cohort import track_cohort, opening_positions
from rollbook.operators.entries import crossings
from rollbook.operators.panel import build_cure_panel
from rollbook.operators.readings import bucket_dpd
from rollbook.operators.scope import (
    is_covered_deal_type,
    is_covered_office,
    with_commercial_label,
)
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def scope_exclusion_waterfall(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize opening-date loans by branch and first matching cohort exclusion reason."""
    book = open_book(spark, source)
    scope = settings.scope
    is_opening_date = in_date_range(
        settings.window.opening_date, settings.window.opening_date
    )
    opening_df = with_commercial_label(
        book.loan_snapshot.where(is_opening_date), book.commercial_type, scope
    )
    reason = (
        F.when(~is_covered_deal_type(scope), "deal_type")
        .when(~is_covered_office(scope), "office")
        .when(F.expr("label_excluded"), "collateral_sale")
        .when(F.expr("routed_dpd != 0"), "not_current")
        .when(F.expr("opening_balance IS NULL"), "null_balance")
        .when(F.expr("opening_balance <= 0"), "no_balance")
        .otherwise("cohort")
    )
    return (
        opening_positions(
            opening_df, book.overdue_fact.where(is_opening_date), book, settings
        )
        .groupBy("branch_id", *alias_columns(reason=reason))
        .agg(
            *alias_columns(
                loans="count(*)", balance=sum_money_or_zero("opening_balance")
            )
        )
    )


def report_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each loan's first overdue date between the two reports and classify the result."""
    book = open_book(spark, source)
    cohort_df = track_cohort(book, settings).selectExpr(
        *LOAN_KEY, "first_overdue_date AS inflow_date", "true AS in_cohort"
    )
    first_crossings_df = (
        crossings(build_cure_panel(bucket_dpd(book, [1]), settings), [1])
        .where("period = 2")
        .groupBy(*LOAN_KEY)
        .agg(*alias_columns(crossing_date="min(as_of)"))
    )
    verdict = f"""CASE WHEN inflow_date = crossing_date THEN 'same_date'
                       WHEN inflow_date != crossing_date THEN 'other_date'
                       WHEN inflow_date > DATE'{settings.periods.end}' THEN 'after_cutoff'
                       WHEN inflow_date IS NOT NULL THEN 'inflow_only'
                       WHEN in_cohort THEN 'cure_only'
                       ELSE 'not_in_cohort' END"""
    return (
        cohort_df.join(first_crossings_df, LOAN_KEY, "full")
        .where("inflow_date IS NOT NULL OR crossing_date IS NOT NULL")
        .select(
            *LOAN_KEY, "inflow_date", "crossing_date", *alias_columns(verdict=verdict)
        )
    )
