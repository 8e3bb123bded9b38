"""Test the cure report against hand-calculated results."""

from decimal import Decimal
from pathlib import Path

import pytest

from rollbook import DEFAULTS, CurePeriods, Scope, Settings
from rollbook.functions.labels import STATUS_LABELS
from rollbook.plans.cure.alerts import branch_entry_spikes
from rollbook.plans.cure.rates import cure_status_by_cutoff
from rollbook.plans.cure.rechecks import cure_report_restatement, false_cure_audit
from rollbook.plans.cure.report import cure_report, cure_report_backfill
from rollbook.plans.cure.stages import daily_loan_state, product_groups, reconcile_dpd
from tests.books import (
    BRANCH,
    make_correction_row,
    day,
    days,
    fact,
    make_snapshot_history,
    make_fx_rate_row,
    make_snapshot_row,
    write_book,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

ROLLED, CURED, NEW_ENTRY, OTHER = STATUS_LABELS.values()
CALENDAR = days("03-31", "05-31")


def make_daily_snapshots(deal_id, dpd_fn, skipping=()):
    return [
        make_snapshot_row(deal_id, d, dpd_fn(d))
        for d in CALENDAR
        if d not in map(day, skipping)
    ]


def overdue_since(start, until="12-31"):
    return lambda d: (d - day(start)).days + 1 if day(start) <= d <= day(until) else 0


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("cure"),
        loan_snapshot=[
            *make_daily_snapshots(
                12, lambda d: 0 if d < day("04-10") else 1 if d < day("05-03") else 65
            ),
            *make_daily_snapshots(11, lambda d: 40, skipping=["04-10"]),
            *make_daily_snapshots(10, lambda d: 0),
            *make_daily_snapshots(9, lambda d: None),
            *make_daily_snapshots(8, lambda d: 200 + CALENDAR.index(d)),
            *make_daily_snapshots(7, lambda d: 170 + CALENDAR.index(d)),
            *make_daily_snapshots(6, lambda d: 95, skipping=["03-31"]),
            *make_daily_snapshots(
                5, lambda d: int(d in map(day, ("04-03", "04-20", "05-04")))
            ),
            *make_daily_snapshots(4, overdue_since("05-05")),
            *make_daily_snapshots(3, overdue_since("04-28")),
            *make_daily_snapshots(2, overdue_since("04-10", until="04-14")),
            *make_daily_snapshots(1, overdue_since("04-10")),
        ],
        overdue_fact=[
            fact(10, "04-10", 1),
            fact(11, "04-10", None),
            fact(13, "04-10", 50),
        ],
    )


def test_reports_entries_and_statuses_sorted_by_loan(spark, histories):
    columns = (
        "deal_id",
        "p1_bucket",
        "p1_entry_date",
        "p2_bucket",
        "p2_entry_date",
        "status",
    )
    report = [
        tuple(row[name] for name in columns)
        for row in cure_report(spark, histories).collect()
    ]
    assert report == [
        (1, "1-30", day("04-10"), "31-60", day("05-10"), ROLLED),
        (2, "1-30", day("04-10"), None, None, CURED),
        (3, "1-30", day("04-28"), None, None, CURED),
        (4, None, None, "1-30", day("05-05"), NEW_ENTRY),
        (5, "1-30", day("04-03"), "1-30", day("05-04"), OTHER),
        (6, "91-120", day("04-01"), None, None, CURED),
        (7, "180+", day("04-11"), None, None, CURED),
        (10, "1-30", day("04-10"), None, None, CURED),
        (11, "31-60", day("04-11"), None, None, CURED),
        (12, "1-30", day("04-10"), "61-90", day("05-03"), OTHER),
    ]


def test_flags_unpaid_late_entry_as_false_cure(spark, histories):
    verdicts = dict(
        collect_sorted_rows(false_cure_audit(spark, histories), "deal_id", "verdict")
    )
    assert verdicts == {2: "repaid", 10: "repaid"} | dict.fromkeys(
        [3, 6, 7, 11], "never_repaid"
    )


def test_later_cutoff_reclassifies_false_cure_as_rolled(spark, histories):
    counts = {
        row[0]: row[1:]
        for row in collect_sorted_rows(cure_status_by_cutoff(spark, histories))
    }
    assert counts[day("05-01")] == (0, 9, 0, 0)
    assert counts[day("05-27")] == (1, 6, 1, 2)
    assert counts[day("05-28")] == (2, 5, 1, 2)


def test_periods_thresholds_and_scope_are_configurable(spark, book):
    settings = Settings(
        scope=Scope(deal_types=(400,), excluded_offices=()),
        periods=CurePeriods(day("07-11"), day("07-14"), day("07-16")),
        thresholds=(2, 4, 6),
        roll_step=2,
    )
    folder = book(
        loan_snapshot=[
            *make_snapshot_history(
                1, "07-10", [0, 1, 2, 3, 4, 5, 5, 6], deal_type_id=400, office_id=1
            ),
            *make_snapshot_history(2, "07-09", [3, 3, 3, 3, 3, 3, 7], deal_type_id=400),
            *make_snapshot_history(3, "07-10", [0, 9]),
            make_snapshot_row(4, "07-16", deal_type_id=400),
        ],
        overdue_fact=[fact(4, d, 5) for d in days("07-09", "07-12")],
    )
    report_df = cure_report(spark, folder, settings)
    assert collect_sorted_rows(
        report_df, "deal_id", "p1_bucket", "p1_entry_date", "p2_bucket", "status"
    ) == [
        (1, "2-3", day("07-12"), "4-5", ROLLED),
        (2, None, None, "5+", NEW_ENTRY),
        (4, "4-5", day("07-11"), None, CURED),
    ]


def test_fact_table_adds_days_but_not_loans_or_baselines(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-02", 9, office_id=1),
            make_snapshot_row(1, "05-26", None),
            make_snapshot_row(2, "03-31", 4),
        ],
        overdue_fact=[
            fact(1, "03-31", 7),
            fact(1, "04-02", None),
            fact(1, "05-26", None),
            fact(2, "03-31", -1),
            fact(2, "04-01", 5),
        ],
    )
    assert collect_sorted_rows(
        reconcile_dpd(spark, folder), "deal_id", "as_of", "dpd", "origin"
    ) == [
        (1, day("04-02"), None, "fact"),
        (1, day("05-26"), 0, "both"),
        (2, day("03-31"), -1, "baseline"),
    ]


def test_missing_balances_are_forward_filled_then_backward_filled(spark, book):
    balances = [None, None, 10, None, 30, None]
    rows = [
        (
            make_snapshot_row(1, as_of, owes=amount)
            if amount
            else make_snapshot_row(1, as_of, overdue=None)
        )
        for as_of, amount in zip(days("05-01", "05-06"), balances)
    ]
    state = collect_sorted_rows(
        daily_loan_state(spark, book(loan_snapshot=rows)), "as_of", "balance"
    )
    assert [balance for _, balance in state] == [10, 10, 10, 10, 30, 30]


def test_loan_with_partially_null_key_retains_days_and_attributes(spark, book):
    key_overrides = [{}, {"deal_id": None}, {"branch_id": None}]
    base_rows = [
        make_snapshot_row(1, "05-01", customer_id=8),
        make_snapshot_row(1, "05-02", customer_id=404),
    ]
    folder = book(
        loan_snapshot=[row | key for key in key_overrides for row in base_rows],
        counterparty=[{"customer_id": 8, "branch_id": BRANCH, "customer_type_id": "8"}],
        loan_request_dim=[{"deal_id": 1, "loan_type_name": "x"}],
    )
    state_df = daily_loan_state(spark, folder)
    assert collect_sorted_rows(
        state_df, "deal_id", "branch_id", "loan_type_name", "customer_type", "as_of"
    ) == [
        (*loan, as_of)
        for loan in [
            (None, BRANCH, None, "8"),
            (1, None, "x", None),
            (1, BRANCH, "x", "8"),
        ]
        for as_of in days("05-01", "05-02")
    ]


def test_duplicate_customer_does_not_fan_out_loan_days(spark, book):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "05-01", customer_id=8)],
        counterparty=[{"customer_id": 8, "branch_id": BRANCH, "customer_type_id": "8"}]
        * 2,
    )
    state_df = daily_loan_state(spark, folder)
    assert collect_sorted_rows(state_df, "as_of", "customer_type") == [
        (day("05-01"), "8")
    ]


def test_report_balances_are_rounded_and_never_null(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "05-02", 1, principal=-1, currency_id=840),
            make_snapshot_row(2, "04-02", 1),
        ],
        fx_rate=[make_fx_rate_row("05-02", 840, "0.5")],
    )
    report = collect_sorted_rows(
        cure_report(spark, folder), "deal_id", "p1_balance", "p2_balance"
    )
    assert report == [(1, 0, Decimal("-0.01")), (2, 0, 0)]


def test_product_group_uses_latest_non_null_customer_type(spark, book):
    customers_by_deal = {1: [11, 8, 404], 2: [11, 8, 11], 3: [None]}
    folder = book(
        loan_snapshot=[
            make_snapshot_row(deal_id, as_of, customer_id=customer)
            for deal_id, customers in customers_by_deal.items()
            for as_of, customer in zip(days("04-29", "05-01"), customers)
        ]
        + [make_snapshot_row(4, "03-31", customer_id=8)],
        counterparty=[
            {"customer_id": n, "branch_id": BRANCH, "customer_type_id": f"{n} "}
            for n in (8, 11)
        ],
        loan_request_dim=[
            {"deal_id": n, "loan_type_name": "Микрокредит"} for n in range(1, 5)
        ],
    )
    assert collect_sorted_rows(
        product_groups(spark, folder), "deal_id", "customer_type", "product_group"
    ) == [
        (1, "8", "Микрокредит (ФЛ)"),
        (2, "11", "Микрокредит ИП"),
        (3, None, "Микрокредит ИП"),
        (4, None, "Другие кредиты"),
    ]


def test_corrections_add_remove_and_change_results(spark, book):
    folder = book(
        loan_snapshot=[
            row
            for n in range(1, 5)
            for row in make_snapshot_history(n, "04-09", [0, 0, 0])
        ],
        overdue_fact=[fact(n, "04-10", 1) for n in (2, 3, 4)],
        overdue_correction=[
            make_correction_row(1, 1, "04-10", 1),
            make_correction_row(2, 2, "04-10", None),
            make_correction_row(3, 3, "04-10", 31),
            make_correction_row(4, 4, "04-10", 30),
        ],
    )
    restated_df = cure_report_restatement(spark, folder)
    changes = collect_sorted_rows(restated_df, "deal_id", "change_type", "new_status")
    assert changes == [(1, "added", CURED), (2, "removed", None), (3, "changed", CURED)]


def test_flags_entry_spike_in_single_branch(spark, book):
    entries_by_branch = {1: 8, 2: 1, 3: 1}
    folder = book(
        loan_snapshot=[
            row
            for branch, count in entries_by_branch.items()
            for deal_id in range(20)
            for row in make_snapshot_history(
                deal_id, "04-09", [0, int(deal_id < count)], branch_id=branch
            )
        ]
    )
    spikes = collect_sorted_rows(
        branch_entry_spikes(spark, folder), "branch_id", "expected", "spike"
    )
    assert spikes == [(1, 1.0, True), (2, 4.5, False), (3, 4.5, False)]


def test_backfilled_month_matches_single_month_report(spark, odd_book):
    backfilled_df = cure_report_backfill(spark, odd_book).where(
        "report_month = DATE'2026-04-01'"
    )
    expected_df = cure_report(spark, odd_book, DEFAULTS.for_month(day("04-01")))
    assert_same_rows(backfilled_df.drop("report_month"), expected_df)


@pytest.mark.parametrize("may_dpd", [40, 0])
def test_rerun_overwrites_only_target_month_partition(spark, book, output, may_dpd):
    month_ends = ("02-28", "03-31", "04-30", "05-31")
    initial_folder = book(
        loan_snapshot=[
            make_snapshot_row(1, d, dpd) for d, dpd in zip(month_ends, (0, 5, 0, 5))
        ]
    )
    rerun_folder = book(
        loan_snapshot=[
            make_snapshot_row(2, d, dpd)
            for d, dpd in zip(month_ends, (0, 5, 0, may_dpd))
        ]
    )
    cure_report_backfill(spark, initial_folder, output=output)
    april_files = sorted(Path(output).glob("**/report_month=2026-04-01/*"))

    result_df = cure_report_backfill(
        spark, rerun_folder, output=output, months=[day("05-01")]
    )
    expected_may_rows = [(day("05-01"), 2)] if may_dpd else []
    assert collect_sorted_rows(result_df, "report_month", "deal_id") == [
        (day("04-01"), 1),
        *expected_may_rows,
    ]
    assert (
        sorted(Path(output).glob("**/report_month=2026-04-01/*")) == april_files != []
    )
