"""Tests of inflow report steps, breakdowns and trends against manually calculated results."""

from decimal import Decimal

import pytest

from rollbook.plans.inflow import breakdowns, report, trends
from rollbook.plans.portfolio.ageing import daily_bucket_balances
from tests.books import (
    FACT_BRANCH,
    day,
    days,
    fact,
    make_snapshot_history,
    make_fx_rate_row,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows

FACT_BRANCH_FIELDS = {"branch_id": FACT_BRANCH}


@pytest.fixture
def three_loans(book):
    """Loans totalling 1,000: 100 overdue on the window's first day, 300 on its last, 600 a day later."""
    return book(
        loan_snapshot=[
            *make_snapshot_history(1, "04-30", [0, 1, 0], owes=100),
            make_snapshot_row(2, "04-30", owes=300, **FACT_BRANCH_FIELDS),
            make_snapshot_row(3, "04-30", owes=600, deal_type_id=356),
            make_snapshot_row(3, "06-01", 1),
        ],
        overdue_fact=[fact(2, "05-31", 1, **FACT_BRANCH_FIELDS), fact(3, "05-15", 9)],
    )


def test_dpd_source_is_selected_by_branch(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-30", 3, **(FACT_BRANCH_FIELDS if n > 1 else {}))
            for n in (1, 2, 3)
        ],
        overdue_fact=[fact(1, "04-30", 0), fact(2, "04-30", 8, **FACT_BRANCH_FIELDS)],
    )
    routed = collect_sorted_rows(
        report.routed_dpd(spark, folder), "deal_id", "dpd_source", "routed_dpd"
    )
    assert routed == [(1, "snapshot", 3), (2, "fact", 8), (3, "fact", 0)]


def test_window_bounds_are_inclusive(spark, three_loans):
    delinquencies = collect_sorted_rows(
        report.first_delinquency(spark, three_loans), "deal_id", "first_overdue_date"
    )
    assert delinquencies == [(1, day("05-01")), (2, day("05-31"))]


def test_segments_sum_to_same_totals_in_every_dimension(spark, three_loans):
    assert collect_sorted_rows(
        breakdowns.inflow_rate_by_segment(spark, three_loans)
    ) == [
        ("branch_id", "1001", 700, 100, Decimal("14.29")),
        ("branch_id", "1158", 300, 300, 100),
        ("commercial_type_label", "1-", 1000, 400, 40),
        ("deal_type_id", "355", 400, 400, 100),
        ("deal_type_id", "356", 600, None, None),
        ("loan_type_name", "", 1000, 400, 40),
        ("office_id", "2", 1000, 400, 40),
    ]


def test_daily_curve_is_flat_between_events(spark, three_loans):
    assert collect_sorted_rows(trends.inflow_daily_curve(spark, three_loans)) == [
        (day("05-01"), 1, 100, 100, 10),
        *((as_of, 0, 0, 100, 10) for as_of in days("05-02", "05-30")),
        (day("05-31"), 1, 300, 400, 40),
    ]


def test_fx_effect_uses_rate_change_from_opening_to_event_date(spark, book):
    folder = book(
        loan_snapshot=make_snapshot_history(
            1, "04-30", [0, 1, 2], owes=10, currency_id=840
        ),
        fx_rate=[
            make_fx_rate_row("04-30", 840, "10"),
            make_fx_rate_row("05-01", 840, "12"),
            make_fx_rate_row("05-02", 840, "99"),
        ],
    )
    assert collect_sorted_rows(breakdowns.inflow_fx_effect(spark, folder)) == [
        (840, 1, 100, 120, 20)
    ]


def test_outcomes_are_classified_as_repaid_relapsed_or_unpaid(spark, book):
    dpd_histories = {1: [0, 1, 2, None], 2: [0, 1, 0, 1], 3: [0, 0, 1, 2]}
    rows = [
        row
        for n, dpds in dpd_histories.items()
        for row in make_snapshot_history(n, "04-30", dpds)
    ]
    outcomes = breakdowns.inflow_outcomes(
        spark, book(loan_snapshot=[*rows, make_snapshot_row(3, "06-01")])
    )
    assert collect_sorted_rows(outcomes.drop("branch_id")) == [
        (1, day("05-01"), 2, 2, day("05-03"), "repaid"),
        (2, day("05-01"), 2, 1, day("05-02"), "relapsed"),
        (3, day("05-02"), 2, 2, None, "unpaid"),
    ]


def test_rolling_rate_uses_30_day_window_per_opening_date(spark, book):
    rows = [
        *make_snapshot_history(1, "04-01", [0, 0], owes=100),
        make_snapshot_row(1, "05-02", 1, owes=80),
        *make_snapshot_history(2, "04-01", [0, 1], owes=300) * 2,
        make_snapshot_row(3, "04-03"),
    ]
    rolling_rates = trends.inflow_rolling_rate(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(rolling_rates) == [
        (day("04-01"), 2, 1, 400, 300, 75),
        (day("04-02"), 1, 1, 100, 80, 80),
    ]


def test_rate_as_known_rejects_null_loaded_at(spark, book):
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-30", [0, 1], loaded_at=None)
    )
    with pytest.raises(Exception, match="no loaded_at"):
        trends.inflow_rate_as_known(spark, folder).collect()


def test_bucket_bounds_are_inclusive(spark, book):
    rows = [
        make_snapshot_row(n, "05-01", dpd, owes=2**n)
        for n, dpd in enumerate((-1, 1, 30, 31, 180, 0))
    ]
    folder = book(loan_snapshot=[*rows, rows[1]], overdue_fact=[fact(5, "05-01", 181)])
    assert collect_sorted_rows(
        daily_bucket_balances(spark, folder), "bucket", "loans", "balance"
    ) == [
        ("1-30", 2, 6),
        ("151-180", 1, 16),
        ("180+", 1, 32),
        ("31-60", 1, 8),
        ("current", 1, 1),
    ]
