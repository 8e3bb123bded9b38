"""Nowcast the month-end inflow rate from partial-month data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import alias_columns
from rollbook.functions.money import safe_ratio, sum_money, sum_money_or_zero
from rollbook.operators.cohort import (
    EVENT_AMOUNT,
    OPENING_AMOUNT,
    track_cohort,
    with_requests,
)
from rollbook.operators.timeline import find_complete_months
from rollbook.settings import DEFAULTS, InflowWindow, Settings
from rollbook.sources.book import Source, open_book
from rollbook.sources.tables import materialize


def _branch_counts(
    cohort: DataFrame, window: InflowWindow, days_seen: int
) -> DataFrame:
    """Aggregate early and late delinquencies in past months and month-to-date inflow per branch."""
    is_past_month, is_this_month = (
        f"opening_date {op} DATE'{window.opening_date}'" for op in "<="
    )
    is_early_event = (
        f"(datediff(first_overdue_date, opening_date) <= {days_seen}) IS true"
    )
    at_risk_amount = (
        f"if({is_this_month} AND NOT {is_early_event}, double({OPENING_AMOUNT}), 0D)"
    )
    return cohort.groupBy("branch_id").agg(
        *alias_columns(
            past_loans=f"count_if({is_past_month})",
            past_early=f"count_if({is_past_month} AND {is_early_event})",
            past_events=f"count_if({is_past_month} AND first_overdue_date IS NOT NULL)",
            cohort_loans=f"count_if({is_this_month})",
            overdue_loans=f"count_if({is_this_month} AND {is_early_event})",
            denominator=sum_money(f"if({is_this_month}, {OPENING_AMOUNT}, NULL)"),
            observed=sum_money_or_zero(
                f"if({is_this_month} AND {is_early_event}, {EVENT_AMOUNT}, NULL)"
            ),
            actual=sum_money_or_zero(f"if({is_this_month}, {EVENT_AMOUNT}, NULL)"),
            at_risk=f"sum({at_risk_amount})",
            at_risk_squares=f"sum(pow({at_risk_amount}, 2))",
        )
    )


def _late_arrears_probability(
    branch_stats: DataFrame, credibility_events: float
) -> Column:
    """Estimate per branch the probability that a still-current loan is overdue later in the month."""
    past_rate, early_rate, late_rate = branch_stats.select(
        safe_ratio("sum(past_events)", "sum(past_loans)"),
        safe_ratio("sum(overdue_loans)", "sum(cohort_loans)"),
        safe_ratio("sum(past_events - past_early)", "sum(past_loans - past_early)"),
    ).first()
    observed = F.expr("past_events + overdue_loans")
    expected = F.col("past_loans") * past_rate + F.col("cohort_loans") * early_rate
    relative_risk = F.try_divide(
        observed + credibility_events, expected + credibility_events
    )
    return 1 - F.pow(1 - F.lit(late_rate).cast("double"), relative_risk)


def inflow_rate_nowcast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    days_seen: int = 10,
    credibility_events: float = 50.0,
) -> DataFrame:
    """Predict each branch's inflow rate for the month from its first ``days_seen`` days.

    The prediction is the month-to-date inflow plus the still-current principal times its
    probability of becoming overdue later. That probability is the bank-wide historical rate,
    adjusted for the branch's relative risk over the past and current months. A branch needs
    ``credibility_events`` expected events for its own experience to get 50% credibility weight.
    Probabilities are estimated from loan counts, since one very large loan would dominate a
    balance-weighted estimate; such a loan increases ``standard_error_pct``.

    At least one complete prior month is needed for a prediction. ``actual_rate_pct`` is populated
    for backtesting once the month is complete; no other column depends on the later days.
    """
    book = open_book(spark, source)
    window = settings.window
    complete_windows = [
        InflowWindow.of_month(month)
        for month in find_complete_months(book.loan_snapshot)
    ]
    past_windows = [
        month for month in complete_windows if month.end <= window.opening_date
    ]
    cohort = with_requests(
        track_cohort(book, settings, [*past_windows, window]), book.loan_request
    )
    branch_stats = materialize(_branch_counts(cohort, window, days_seen), "branches")
    observation_end = min(window.opening_date + timedelta(days=days_seen), window.end)
    is_month_end = observation_end == window.end
    probability = (
        F.lit(0.0)
        if is_month_end
        else _late_arrears_probability(branch_stats, credibility_events)
    )
    return (
        branch_stats.withColumn("chance", probability)
        .where("cohort_loans > 0")
        .select(
            "branch_id",
            *alias_columns(seen_through=f"DATE'{observation_end}'"),
            "cohort_loans",
            "overdue_loans",
            "denominator",
            *alias_columns(
                predicted_loans="overdue_loans + chance * (cohort_loans - overdue_loans)",
                observed_rate_pct=safe_ratio("100 * observed", "denominator"),
                predicted_rate_pct=safe_ratio(
                    "100 * (observed + chance * at_risk)", "denominator"
                ),
                standard_error_pct=safe_ratio(
                    "100 * sqrt(chance * (1 - chance) * at_risk_squares)", "denominator"
                ),
                actual_rate_pct=safe_ratio(
                    "100 * actual" if window in complete_windows else "NULL",
                    "denominator",
                ),
            ),
        )
    )
