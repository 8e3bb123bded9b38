"""Breakdowns of monthly inflow by segment, customer, currency, outcome and product mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import TOTAL_TYPE, safe_ratio, sum_money
from rollbook.operators.cohort import (
    EVENT_AMOUNT,
    track_cohort,
    performing_loans,
    rate_columns,
    observation_rows,
    with_requests,
)
from rollbook.operators.history import LAST_DAY, merge_runs, cumulative_window
from rollbook.operators.valuation import revalue_carried
from rollbook.plans.inflow.report import BECAME_OVERDUE, with_loan_types
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book

DIMENSIONS = (
    "branch_id",
    "office_id",
    "deal_type_id",
    "loan_type_name",
    "commercial_type_label",
)


def inflow_rate_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the inflow rate by each of ``DIMENSIONS``; null segments become empty strings."""
    book = open_book(spark, source)
    stack_args = ", ".join(
        f"'{name}', coalesce(string({name}), '')" for name in DIMENSIONS
    )
    return (
        with_loan_types(track_cohort(book, settings), book)
        .selectExpr(
            "*", f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, segment)"
        )
        .groupBy("dimension", "segment")
        .agg(*rate_columns())
    )


def inflow_top_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    places: int = 10,
) -> DataFrame:
    """Return each branch's top ``places`` customers by inflow, with their share of its total.

    The branch subtotal is ranked ahead of its customers, so one top-k pass yields both, and each
    task shuffles only its local top-k rows.
    """
    book = open_book(spark, source)
    overdue = track_cohort(book, settings).where(
        f"{BECAME_OVERDUE} AND event_balance IS NOT NULL"
    )
    customer_totals = (
        with_requests(overdue, book.loan_request)
        .groupingSets(
            [["branch_id", "customer_id"], ["branch_id"]], "branch_id", "customer_id"
        )
        .agg(
            *alias_columns(
                subtotal="grouping(customer_id) = 1",
                loans="count(*)",
                event_balance=sum_money(EVENT_AMOUNT),
            )
        )
        .where("subtotal OR customer_id IS NOT NULL")
    )
    rank_window = Window.partitionBy("branch_id").orderBy(
        F.desc("subtotal"), F.desc("event_balance"), "customer_id"
    )
    return (
        customer_totals.withColumn("position", F.row_number().over(rank_window))
        .where(f"position <= {places + 1}")
        .withColumn("branch_balance", F.first("event_balance").over(rank_window))
        .where("position > 1")
        .select(
            "branch_id",
            *alias_columns(place="position - 1"),
            "customer_id",
            "loans",
            "event_balance",
            *alias_columns(branch_share=safe_ratio("event_balance", "branch_balance")),
        )
    )


def inflow_fx_effect(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the change in the numerator, per currency, when revalued at event-date FX rates."""
    book = open_book(spark, source)
    overdue = track_cohort(book, settings).where(
        f"{BECAME_OVERDUE} AND event_balance IS NOT NULL"
    )
    return (
        revalue_carried(
            overdue, book.fx_rate, "first_overdue_date", "floating", prefix="event_"
        )
        .where("floating IS NOT NULL AND event_currency_id IS NOT NULL")
        .groupBy(*alias_columns(currency_id="event_currency_id"))
        .agg(
            *alias_columns(
                loans="count(*)",
                frozen_balance=sum_money("event_balance"),
                floating_balance=sum_money("floating"),
                fx_effect=f"cast(sum(floating) - sum(event_balance) AS {TOTAL_TYPE})",
            )
        )
    )


def inflow_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each newly overdue loan as repaid, relapsed or unpaid within the window."""
    book = open_book(spark, source)
    observations = observation_rows(book, settings).selectExpr(
        *LOAN_DAY_KEY, "greatest(dpd, 0) AS dpd"
    )
    outcome_expr = """CASE WHEN repaid_date IS NULL THEN 'unpaid'
                      WHEN last_overdue_date > repaid_date THEN 'relapsed'
                      ELSE 'repaid' END"""
    return (
        merge_runs(observations)
        .withColumn(
            "first_overdue_date",
            F.expr("min(if(dpd >= 1, as_of, NULL))").over(cumulative_window()),
        )
        .where(BECAME_OVERDUE)
        .groupBy(*LOAN_KEY, "first_overdue_date")
        .agg(
            *alias_columns(
                overdue_days="sum(if(dpd >= 1, days, 0))",
                max_dpd="max(dpd)",
                repaid_date="min(if(dpd = 0, as_of, NULL))",
                last_overdue_date=f"max(if(dpd >= 1, {LAST_DAY}, NULL))",
            )
        )
        .join(performing_loans(book, settings), LOAN_KEY, "left_semi")
        .withColumn("outcome", F.expr(outcome_expr))
        .drop("last_overdue_date")
    )


def inflow_mix_decomposition(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the month-over-month change in inflow rate into product mix and rate effects.

    Weight and rate columns are prefixed by month, such as ``april_weight`` and ``may_rate``. Across
    all loan types, ``mix_effect`` and ``rate_effect`` sum to the change in the overall rate.
    """
    book = open_book(spark, source)
    windows = [settings.months_back(1).window, settings.window]
    prev_month, curr_month = (window.month_name for window in windows)
    cohort_total = "sum(denominator) OVER (PARTITION BY opening_date)"
    pivot_exprs = {
        f"{window.month_name}_{measure}": (
            f"sum(if(opening_date = DATE'{window.opening_date}', {measure}, 0D))"
        )
        for measure in ("weight", "rate")
        for window in windows
    }
    return (
        with_loan_types(track_cohort(book, settings, windows), book)
        .groupBy(
            "opening_date",
            *alias_columns(loan_type_name="coalesce(loan_type_name, '')"),
        )
        .agg(*rate_columns())
        .withColumns(
            {
                "weight": safe_ratio("denominator", cohort_total),
                "rate": safe_ratio("coalesce(numerator, 0)", "denominator"),
            }
        )
        .groupBy("loan_type_name")
        .agg(*alias_columns(**pivot_exprs))
        .selectExpr(
            "*",
            f"({curr_month}_weight - {prev_month}_weight) * {prev_month}_rate + 0D AS mix_effect",
            f"{curr_month}_weight * ({curr_month}_rate - {prev_month}_rate) + 0D AS rate_effect",
        )
    )
