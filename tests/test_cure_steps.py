"""Test the cure report stages and derived rates against hand-calculated results."""

from decimal import Decimal

import pytest

from rollbook.models.markov import migration_backtest
from rollbook.plans.cure import rates, stages
from rollbook.plans.cure.alerts import collection_worklist
from rollbook.plans.valuation.balances import legacy_balance
from tests.books import (
    FACT_BRANCH,
    day,
    fact,
    make_snapshot_history,
    make_legacy_row,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows


def make_loan_snapshots(deal_id, dpd_by_date, **overrides):
    return [
        make_snapshot_row(deal_id, as_of, dpd, **overrides)
        for as_of, dpd in dpd_by_date.items()
    ]


@pytest.fixture
def four_outcomes(book):
    """One loan rolls, one is cured, one skips a bucket and one enters only in May."""
    return book(
        loan_snapshot=[
            *make_loan_snapshots(1, {"04-20": 1, "05-20": 31}, owes=100),
            *make_loan_snapshots(2, {"04-30": 30, "05-01": 0}, owes=300),
            *make_loan_snapshots(3, {"04-20": 1, "05-26": 61}, owes=600),
            *make_loan_snapshots(4, {"03-31": 0, "05-01": 1, "05-31": 0}, owes=50),
        ]
    )


def test_revised_rollover_sign_selects_legacy_formula(spark, book):
    amounts = {
        "rollover_eq": 500,
        "overdue_eq": 20,
        "rest_eq": 9000,
        "hopeless_eq": 1000,
    }
    signs = enumerate((-1, 0, None))
    rows = [
        make_legacy_row(n, "04-01", **amounts, revised_rollover_eq=sign)
        for n, sign in signs
    ]
    rows.append(
        make_legacy_row(
            3, "04-01", rest_eq=9000, revised_rollover_eq=-1, overdue_eq=None
        )
    )
    balances = collect_sorted_rows(
        legacy_balance(spark, book(legacy_snapshot=rows)), "deal_id", "balance"
    )
    assert balances == [(0, Decimal("5.21")), (1, 80), (2, 80), (3, None)]


def test_baseline_requires_eligible_snapshot_row(spark, book):
    eligible_rows = [
        make_snapshot_row(n, "03-31", dpd) for n, dpd in {1: 5, 2: 5, 3: None}.items()
    ]
    folder = book(
        loan_snapshot=[
            *eligible_rows,
            make_snapshot_row(4, "03-31", office_id=1),
            make_snapshot_row(5, "03-30"),
        ],
        overdue_fact=[fact(1, "03-31", 0), fact(2, "03-31", None), fact(5, "03-31", 9)],
    )
    assert collect_sorted_rows(
        stages.baseline_state(spark, folder), "deal_id", "dpd", "dpd_source"
    ) == [
        (1, 0, "fact"),
        (2, 5, "snapshot"),
        (3, 0, "snapshot"),
    ]


def test_includes_all_in_period_facts_for_loan_with_one_eligible_day(spark, book):
    dates = ("03-31", "04-01", "05-26", "05-27")
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "05-10"), make_snapshot_row(2, "03-31")],
        overdue_fact=[fact(n, as_of, 3) for n in (1, 2) for as_of in dates],
    )
    scoped_rows = collect_sorted_rows(
        stages.scope_overdue_feed(spark, folder), "deal_id", "as_of"
    )
    assert scoped_rows == [(1, day("04-01")), (1, day("05-26"))]


def test_balance_gaps_prefer_forward_fill_over_backward_fill(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-21", owes=10),
            make_snapshot_row(1, "04-30", owes=20),
        ],
        overdue_fact=[fact(1, "04-20", 0), fact(1, "04-29", 0)],
    )
    gaps = collect_sorted_rows(
        stages.fill_balance_gaps(spark, folder), "as_of", "balance", "balance_source"
    )
    assert gaps == [(day("04-20"), 10, "later"), (day("04-29"), 10, "earlier")]


def test_crossing_requires_reaching_threshold_from_below(spark, book):
    dpd_by_date = {
        "03-31": 30,
        "04-01": 31,
        "04-02": 31,
        "04-03": 0,
        "05-26": 31,
        "05-27": 61,
    }
    crossings_df = stages.threshold_crossings(
        spark, book(loan_snapshot=make_loan_snapshots(1, dpd_by_date))
    )
    assert collect_sorted_rows(crossings_df, "as_of", "threshold", "prev_dpd") == [
        (day("04-01"), 31, 30),
        (day("05-26"), 1, 0),
        (day("05-26"), 31, 0),
    ]


def test_keeps_first_entry_per_bucket_and_period(spark, book):
    dpd_by_date = {"04-20": 2, "04-21": 0, "04-29": 31, "04-30": 0, "05-01": 1}
    rows = [
        make_snapshot_row(1, *observation, owes=n)
        for n, observation in enumerate(dpd_by_date.items(), 1)
    ]
    entries_df = stages.first_bucket_entries(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(entries_df.drop("deal_id", "branch_id")) == [
        ("p1", 1, "1-30", day("04-20"), 2, 1),
        ("p1", 31, "31-60", day("04-29"), 31, 3),
        ("p2", 1, "1-30", day("05-01"), 1, 5),
    ]


def test_transition_uses_worst_entry_per_period(spark, four_outcomes):
    loans_df = stages.worst_entry_by_period(spark, four_outcomes)
    assert collect_sorted_rows(
        loans_df, "deal_id", "p1_threshold", "p2_threshold", "transition"
    ) == [
        (1, 1, 31, "rolled"),
        (2, 1, None, "cured"),
        (3, 1, 61, "other"),
        (4, None, 1, "new_entry"),
    ]


def test_loan_skipping_bucket_is_neither_rolled_nor_cured(spark, four_outcomes):
    expected_metrics = (3, 1, 1, 1000, 100, 300, 0.1, 0.3)
    assert collect_sorted_rows(rates.roll_cure_rates(spark, four_outcomes)) == [
        (product, bucket, *expected_metrics)
        for product in ("ALL", "Другие кредиты")
        for bucket in ("1-30", "ALL")
    ]


def test_trend_includes_only_months_with_baseline_and_month_end(spark, four_outcomes):
    assert collect_sorted_rows(rates.roll_rate_trend(spark, four_outcomes)) == [
        (day("05-01"), "1-30", 3, 1, 1, 1000, 100, 300, 0.1, 0.3)
    ]


def test_transition_shares_sum_to_one_per_source_bucket(spark, four_outcomes):
    assert collect_sorted_rows(rates.entry_transition_matrix(spark, four_outcomes)) == [
        ("1-30", "31-60", 1, 100, 100, 1 / 3),
        ("1-30", "61-90", 1, 600, 600, 1 / 3),
        ("1-30", "none", 1, 300, 0, 1 / 3),
        ("none", "1-30", 1, 0, 50, 1),
    ]


def test_matured_roll_rates_use_31_day_observation_window(spark, book):
    rows = [
        *make_loan_snapshots(1, {"04-30": 1, "05-02": 0, "05-31": 31}, owes=100),
        *make_loan_snapshots(2, {"04-30": 1, "06-01": 31}, owes=300),
        *make_loan_snapshots(3, {"04-30": 1, "05-31": None}, owes=600),
    ]
    matured_df = rates.matured_roll_rates(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(matured_df) == [(1, 3, 1, 1, 1, 1000, 100, 0.1)]


def test_worklist_ranks_loans_that_roll_within_ten_days(spark, book):
    rows = [
        *make_snapshot_history(1, "05-17", range(12, 22), owes=100),
        make_snapshot_row(2, "05-26", 20, owes=900),
        make_snapshot_row(3, "05-25", 59, owes=200),
        make_snapshot_row(4, "05-10", 25),
        make_snapshot_row(5, "04-30", 25, branch_id=FACT_BRANCH),
    ]
    worklist_df = collection_worklist(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(
        worklist_df, "deal_id", "place", "next_bucket", "roll_date", "stale"
    ) == [
        (1, 2, "31-60", day("06-05"), False),
        (3, 1, "61-90", day("05-27"), False),
        (5, 1, "31-60", day("05-06"), True),
    ]


def test_backtest_compares_month_with_prior_months(spark, book):
    dpd_histories = [(0, 0, 5), (0, 0, 5), (0, 5, 5), (0, 5, 5)]
    month_ends = ("03-31", "04-30", "05-31")
    rows = [
        row
        for n, history in enumerate(dpd_histories)
        for row in make_loan_snapshots(n, dict(zip(month_ends, history)))
    ]
    transitions_df = migration_backtest(spark, book(loan_snapshot=rows)).where(
        "expected > 0"
    )
    assert collect_sorted_rows(transitions_df.drop("month_end")) == [
        ("current", "1-30", 2, 2, 1, pytest.approx(2**0.5)),
        ("current", "current", 2, 0, 1, pytest.approx(-(2**0.5))),
    ]
