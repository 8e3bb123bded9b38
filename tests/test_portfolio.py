"""Tests of portfolio metrics against manually calculated results and accounting identities."""

from decimal import Decimal

import pytest

from rollbook.plans.portfolio.ageing import portfolio_at_risk
from rollbook.plans.portfolio.borrower_groups import related_borrower_groups
from rollbook.plans.portfolio.customers import (
    customer_cross_default,
    exposure_concentration,
)
from rollbook.plans.portfolio.migration import (
    month_end_migration,
    overdue_balance_bridge,
)
from rollbook.plans.portfolio.versions import loan_attribute_history
from tests.books import day, fact, make_snapshot_history, make_snapshot_row
from tests.comparing import collect_sorted_rows


def test_fact_only_days_forward_fill_balance_and_eligibility(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-02", 5, owes=70),
            make_snapshot_row(1, "04-05", office_id=1),
        ],
        overdue_fact=[fact(1, "04-01", 9), fact(1, "04-03", 31), fact(1, "04-04", None)]
        + [fact(1, "04-06", 9)],
    )
    assert collect_sorted_rows(
        portfolio_at_risk(spark, folder), "as_of", "balance", "par_1", "par_31"
    ) == [
        (day("04-02"), 70, 1, 0),
        (day("04-03"), 70, 1, 1),
        (day("04-04"), 70, 1, 0),
    ]


def test_loan_leaving_scope_migrates_to_absent(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "03-31", 180),
            make_snapshot_row(1, "04-30", 210, office_id=1),
            make_snapshot_row(2, "04-30", 0, owes=5),
        ],
        overdue_fact=[
            fact(1, "04-30", 210),
            fact(2, "04-30", 181),
            fact(3, "04-30", 1),
        ],
    )
    transitions = month_end_migration(spark, folder).drop("month_end", "branch_id")
    assert collect_sorted_rows(transitions) == [
        ("151-180", "absent", 1, 1000, 0),
        ("absent", "180+", 1, 0, 5),
    ]


def test_balance_bridge_reconciles_and_opening_matches_prior_closing(spark, odd_book):
    closing_by_branch = {}
    for row in overdue_balance_bridge(spark, odd_book).orderBy("month_end").collect():
        net_change = row.entered + row.added - row.cured - row.exited + row.changed
        assert row.closing_overdue == row.opening_overdue + net_change
        assert row.opening_overdue == closing_by_branch.get(
            row.branch_id, row.opening_overdue
        )
        closing_by_branch[row.branch_id] = row.closing_overdue
    assert len(closing_by_branch) == 3


def test_cross_default_applies_across_branches_only_on_default_dates(spark, book):
    folder = book(
        loan_snapshot=[
            *make_snapshot_history(1, "04-29", [0, 0, 0, 0], customer_id=7),
            *make_snapshot_history(
                2, "04-29", [90, 91, 92, 0], customer_id=7, branch_id=5
            ),
            *make_snapshot_history(3, "04-29", [0], customer_id=None),
            *make_snapshot_history(4, "04-29", [200], customer_id=None),
        ]
    )
    cross_defaults = collect_sorted_rows(
        customer_cross_default(spark, folder), "deal_id", "as_of", "worst_dpd"
    )
    assert cross_defaults == [(1, day("04-30"), 91), (1, day("05-01"), 92)]


def test_top_customer_tie_is_broken_by_lowest_id(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-01", customer_id=40 - n) for n in range(20)
        ]
    )
    metrics = exposure_concentration(spark, folder).drop("as_of", "branch_id")
    assert collect_sorted_rows(metrics) == [(20, 20000, 21, 0.5, pytest.approx(0.05))]


def test_customer_ranking_preserves_cent_precision_for_large_balances(spark, book):
    rows = [
        make_snapshot_row(n, "04-01", customer_id=n, principal=10**19 + n)
        for n in (1, 2)
    ]
    metrics = exposure_concentration(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(metrics, "top_customer_id", "balance") == [
        (2, Decimal("200000000000000000.03"))
    ]


def test_borrowers_are_grouped_transitively_by_loans_and_non_blank_accounts(
    spark, book
):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-01", 0, customer_id=30),
            make_snapshot_row(1, "04-02", 0, customer_id=10, principal_account=None),
            make_snapshot_row(2, "04-01", 0, customer_id=10, rollover_account="shared"),
            make_snapshot_row(
                3, "05-01", 77, customer_id=20, revised_rollover_account="shared"
            ),
            make_snapshot_row(4, "04-01", -1, customer_id=40, principal_account=""),
            make_snapshot_row(
                4, "04-01", None, customer_id=50, principal_account="", branch_id=5
            ),
        ]
    )
    assert collect_sorted_rows(related_borrower_groups(spark, folder)) == [
        *((customer_id, 10, 3, 77) for customer_id in (10, 20, 30)),
        (40, 40, 1, -1),
        (50, 50, 1, 0),
    ]


def test_attribute_history_spans_gaps_and_adds_version_per_change(spark, book):
    offices = {"03-30": None, "04-20": None, "04-21": 5, "04-22": None}
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, d, office_id=office) for d, office in offices.items()
        ]
    )
    versions = loan_attribute_history(spark, folder)
    assert collect_sorted_rows(
        versions, "valid_from", "valid_to", "office_id", "observed_days"
    ) == [
        (day("03-30"), day("04-21"), None, 2),
        (day("04-21"), day("04-22"), 5, 1),
        (day("04-22"), None, None, 1),
    ]
