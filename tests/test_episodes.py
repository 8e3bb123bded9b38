"""Test delinquency episodes, vintages and loan exits against hand-calculated results."""

import pytest

from rollbook.plans.episodes.origins import (
    loan_exits,
    new_loan_vintages,
    restructuring_resets,
)
from rollbook.plans.episodes.spells import (
    default_spells,
    delinquency_episodes,
    relapse_rates,
    time_to_cure_curve,
)
from tests.books import FACT_BRANCH, day, fact, make_snapshot_history, make_snapshot_row
from tests.comparing import collect_sorted_rows


def test_episode_ends_only_when_loan_is_observed_current(spark, book):
    folder = book(
        loan_snapshot=[
            *make_snapshot_history(1, "03-30", [5, 5, 5]),
            *make_snapshot_history(1, "04-10", [9, 9, 9]),
        ],
        overdue_fact=[fact(1, "04-05", None), fact(1, "04-11", 0)],
    )
    episodes_df = delinquency_episodes(spark, folder).drop("deal_id", "branch_id")
    assert collect_sorted_rows(episodes_df) == [
        (day("03-30"), day("04-10"), 4, 9, day("04-11"), False),
        (day("04-12"), day("04-12"), 1, 9, None, True),
    ]


def test_open_episodes_count_as_at_risk_until_censored(spark, book):
    dpd_histories = [[0, 1, 0], [0, 1, 2], [0, 1, 2, 3, 0], [0, 1, 2, 3, 4], [7, 0]]
    folder = book(
        loan_snapshot=[
            row
            for n, history in enumerate(dpd_histories)
            for row in make_snapshot_history(n, "04-01", history)
        ]
    )
    curve_df = time_to_cure_curve(spark, folder).drop("start_month")
    assert collect_sorted_rows(curve_df) == [(1, 4, 1, 0.75), (3, 2, 1, 0.375)]


def test_relapse_window_ends_on_day_30_inclusive(spark, book):
    cured_rows = [
        row
        for deal_id in (1, 2, 3)
        for row in make_snapshot_history(deal_id, "03-31", [40, 0])
    ]
    later_rows = [
        make_snapshot_row(1, "05-01", 1),
        make_snapshot_row(2, "05-02", 1),
        *make_snapshot_history(4, "04-02", [40, 0]),
    ]
    rates_df = relapse_rates(spark, book(loan_snapshot=cured_rows + later_rows))
    assert collect_sorted_rows(rates_df) == [
        (day("04-01"), 31, 3, 1, pytest.approx(1 / 3))
    ]


def test_vintages_include_only_loans_starting_current_after_first_week(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "03-08"),
            make_snapshot_row(2, "03-09"),
            make_snapshot_row(3, "03-09", 2),
        ],
        overdue_fact=[
            fact(9, "03-01", None),
            fact(2, "04-09", 1),
            fact(9, "04-23", None),
        ],
    )
    assert collect_sorted_rows(new_loan_vintages(spark, folder)) == [
        (day("03-09"), 30, 1, 0, 0),
        (day("03-09"), 45, 1, 1, 1),
    ]


def test_reset_requires_cure_and_restructured_principal_increase(spark, book):
    overdue_rows = [
        row
        for deal_id in (1, 2, 3)
        for row in make_snapshot_history(deal_id, "04-01", [40, 40])
    ]
    later_rows = [
        make_snapshot_row(1, "04-05", None, revised_principal=-250),
        make_snapshot_row(2, "04-05", 0),
        make_snapshot_row(3, "04-05", 10, rollover=250),
    ]
    resets_df = restructuring_resets(
        spark, book(loan_snapshot=overdue_rows + later_rows)
    )
    assert collect_sorted_rows(resets_df, "deal_id", "prev_date", "amount_rise") == [
        (1, day("04-02"), 2.5)
    ]


def test_loan_exit_requires_later_branch_data(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-30", 0),
            make_snapshot_row(2, "04-30", 90),
            make_snapshot_row(3, "04-30", 91),
            make_snapshot_row(4, "04-30", 91, branch_id=FACT_BRANCH),
            make_snapshot_row(5, "05-01", 91),
            make_snapshot_row(6, "05-08"),
        ]
    )
    exits = dict(collect_sorted_rows(loan_exits(spark, folder), "deal_id", "exit_kind"))
    assert exits == {1: "settled", 2: "left_overdue", 3: "written_off"}


def test_fact_table_determines_exit_kind_for_month_end_loans(spark, book):
    branch_kwargs = {"branch_id": FACT_BRANCH}
    stale_rows = [
        make_snapshot_row(n, "04-30", dpd, **branch_kwargs)
        for n, dpd in {1: 40, 2: 40, 3: 0}.items()
    ]
    later_facts = [
        (1, "05-31", 0),
        (2, "05-31", 71),
        (3, "05-10", 95),
        (3, "05-31", None),
    ]
    orphan_fact = (9, "05-01", 5)
    folder = book(
        loan_snapshot=[*stale_rows, make_snapshot_row(4, "05-31", **branch_kwargs)],
        overdue_fact=[
            fact(*row, **branch_kwargs) for row in (*later_facts, orphan_fact)
        ],
    )
    assert collect_sorted_rows(
        loan_exits(spark, folder), "deal_id", "last_seen", "exit_kind"
    ) == [
        (1, day("05-31"), "settled"),
        (3, day("05-10"), "written_off"),
    ]


def test_default_spell_ends_after_probation_period(spark, book):
    relapse_dpd_history = [5, 91, 0, 0, 0, 2, 0, 0, 0, 0, 1, 0, 95]
    rows_with_gap = [
        *make_snapshot_history(2, "04-01", [200, 0]),
        make_snapshot_row(2, "05-09"),
    ]
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-01", relapse_dpd_history)
        + rows_with_gap
    )
    assert collect_sorted_rows(
        default_spells(spark, folder, probation_days=3).drop("branch_id")
    ) == [
        (1, day("04-02"), 91, 1, day("04-10")),
        (1, day("04-13"), 95, 0, None),
        (2, day("04-01"), 200, 0, day("05-09")),
    ]
