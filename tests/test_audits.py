"""Test that each audit detects an injected data quality issue."""

import pytest

from rollbook.plans.audits.duplicates import (
    duplicate_key_audit,
    inflow_duplicate_impact,
)
from rollbook.plans.audits.feeds import (
    booked_rate_drift,
    branch_snapshot_outages,
    cutover_reconciliation,
    dpd_jump_audit,
    dpd_source_agreement,
    snapshot_gaps,
)
from rollbook.plans.audits.lookups import loan_type_mismatches, lookup_coverage_audit
from rollbook.plans.audits.reports import (
    report_reconciliation,
    scope_exclusion_waterfall,
)
from tests.books import (
    BRANCH,
    FACT_BRANCH,
    day,
    fact,
    make_snapshot_history,
    make_legacy_row,
    make_fx_rate_row,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows


def test_distinguishes_conflicting_rows_from_exact_duplicates(spark, book):
    versions = [
        {"customer_name": "x", "contract_no": None},
        {"customer_name": None, "contract_no": "x"},
        {"customer_name": "", "contract_no": "x"},
    ]
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "04-01", **version) for version in versions]
        * 2,
        overdue_fact=[fact(1, "04-01", None)] * 2 + [fact(1, "04-02", None)],
    )
    assert collect_sorted_rows(duplicate_key_audit(spark, folder)) == [
        ("loan_snapshot", "1|1001|2026-04-01", 6, 3),
        ("overdue_fact", "1|1001|2026-04-01", 2, 1),
    ]


def test_flags_dpd_increase_exceeding_elapsed_days(spark, book):
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-01", [-3, -3, None, 2, 2, 2, 4, 0])
    )
    jumps = collect_sorted_rows(
        dpd_jump_audit(spark, folder), "as_of", "prev_date", "excess_days"
    )
    assert jumps == [(day("04-07"), day("04-06"), 1)]


def test_reports_gap_across_month_end_with_fact_coverage(spark, book):
    fact_dpd_by_date = {
        "04-27": 5,
        "04-28": 5,
        "04-30": 0,
        "05-01": 1,
        "05-02": None,
        "05-09": 1,
    }
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-28"),
            *make_snapshot_history(1, "05-03", [0, 0]),
        ],
        overdue_fact=[fact(1, as_of, dpd) for as_of, dpd in fact_dpd_by_date.items()],
    )
    gaps_df = snapshot_gaps(spark, folder).drop("deal_id", "branch_id")
    assert collect_sorted_rows(gaps_df) == [(day("04-29"), day("05-02"), 4, 2, 1)]


def test_flags_day_without_rows_as_outage(spark, book):
    boundary_rows = [
        make_snapshot_row(n, as_of) for n in (1, 2) for as_of in ("04-01", "04-04")
    ]
    outages_df = branch_snapshot_outages(
        spark, book(loan_snapshot=[*boundary_rows, make_snapshot_row(1, "04-02")])
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(outages_df, "as_of", "missing_loans", "outage")
    ]
    assert actual == [(0, False), (1, False), (2, True), (0, False)]


def test_distinguishes_ongoing_outage_from_loan_closures(spark, book):
    loans_per_day = {
        1: [5, 5, 0, 0],
        2: [5, 5, 5, 1],
        3: [5, 4, 3, 2],
        FACT_BRANCH: [0, 2, 0, 0],
    }
    rows = [
        make_snapshot_row(deal, as_of, branch_id=branch)
        for branch, counts in loans_per_day.items()
        for as_of, count in zip(("05-30", "05-31", "06-01", "06-02"), counts)
        for deal in range(count)
    ]
    outages_df = branch_snapshot_outages(spark, book(loan_snapshot=rows)).where(
        "missing_loans > 0"
    )
    assert collect_sorted_rows(outages_df) == [
        (day("06-01"), 1, 5, 5, True),
        (day("06-02"), 1, 5, 5, True),
        (day("06-02"), 2, 5, 4, True),
    ]


def test_duplicates_inflate_raw_but_not_deduplicated_totals(spark, book):
    folder = book(
        loan_snapshot=[
            *make_snapshot_history(1, "04-30", [0, 1], owes=100) * 2,
            make_snapshot_row(2, "04-30", owes=50),
        ],
        loan_request=[{"deal_id": 1}] * 3,
    )
    assert collect_sorted_rows(inflow_duplicate_impact(spark, folder)) == [
        (BRANCH, 7, 2, 650, 150, 1200, 100)
    ]


def test_distinguishes_null_from_unmatched_join_keys(spark, book):
    rows = [
        make_snapshot_row(n, "04-14", currency_id=c)
        for n, c in enumerate((None, 840, 840, 392))
    ]
    folder = book(
        loan_snapshot=[*rows, rows[1], make_snapshot_row(0, "04-15")],
        fx_rate=[make_fx_rate_row("04-14", 840, None)],
        legacy_snapshot=[make_legacy_row(0, "04-14")] * 2,
    )
    coverage_df = lookup_coverage_audit(spark, folder)
    assert collect_sorted_rows(
        coverage_df.where("lookup_table IN ('fx_rate', 'legacy_snapshot')")
    ) == [
        (day("04-14"), "fx_rate", 4, 1, 1, 2),
        (day("04-14"), "legacy_snapshot", 4, 0, 3, 1),
        (day("04-15"), "fx_rate", 1, 0, 1, 0),
    ]


def test_assigns_each_loan_day_to_one_agreement_category(spark, book):
    fact_dpd_by_date = {
        "04-26": None,
        "04-27": 0,
        "04-28": 1,
        "04-29": 2,
        "04-30": 6,
        "05-01": 7,
    }
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-25", [0, 0, None, 0, 5, 5]),
        overdue_fact=[
            fact(1, *observation) for observation in fact_dpd_by_date.items()
        ],
    )
    assert collect_sorted_rows(
        dpd_source_agreement(spark, folder).drop("branch_id")
    ) == [
        (day("04-01"), 1, 0, 1, 1, 2, 1, 1),
        (day("05-01"), 0, 1, 0, 0, 0, 0, 0),
    ]


def test_rate_drift_requires_fx_quote(spark, book):
    usd_fields = {"owes": 10, "currency_id": 840, "principal_eq": 9000}
    folder = book(
        loan_snapshot=[
            *make_snapshot_history(1, "05-04", [0, 0], **usd_fields) * 2,
            make_snapshot_row(2, "05-04"),
        ],
        fx_rate=[
            make_fx_rate_row("05-04", 840, "10"),
            make_fx_rate_row("05-04", 0, "1"),
        ],
    )
    assert collect_sorted_rows(booked_rate_drift(spark, folder)) == [
        (day("05-04"), 840, 1, 100, 90, pytest.approx(-0.1))
    ]


def test_exclusion_waterfall_uses_first_matching_reason(spark, book):
    cases = [
        {"deal_type_id": None, "office_id": 1},
        {"office_id": None, "commercial_type_id": 9},
        {"commercial_type_id": 9, "dpd": 4},
        {"dpd": -1, "owes": 0},
        {"overdue": None},
        {"owes": 0},
        {"owes": 1},
    ]
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-30", **overrides)
            for n, overrides in enumerate(cases)
        ],
        commercial_type=[{"commercial_type_id": 9, "description": "Реализация залога"}],
    )
    assert collect_sorted_rows(
        scope_exclusion_waterfall(spark, folder), "reason", "loans", "balance"
    ) == [
        ("cohort", 1, 1),
        ("collateral_sale", 1, 1000),
        ("deal_type", 1, 1000),
        ("no_balance", 1, 0),
        ("not_current", 1, 0),
        ("null_balance", 1, 0),
        ("office", 1, 1000),
    ]


def test_cutover_reconciles_overlapping_dates_with_one_cent_tolerance(spark, book):
    folder = book(
        loan_snapshot=[
            *(make_snapshot_row(n, "04-18") for n in (1, 2, 3, 4)),
            make_snapshot_row(1, "04-19"),
        ],
        legacy_snapshot=[
            make_legacy_row(1, "04-17"),
            make_legacy_row(1, "04-18", rest_eq=100001),
            make_legacy_row(2, "04-18", rest_eq=100002),
            make_legacy_row(3, "04-18", rest_eq=None),
            make_legacy_row(5, "04-18"),
        ],
    )
    findings = dict(
        collect_sorted_rows(cutover_reconciliation(spark, folder), "deal_id", "finding")
    )
    assert findings == {
        2: "differs",
        3: "null_balance",
        4: "snapshot_only",
        5: "legacy_only",
    }


def test_flags_ambiguous_or_mismatched_loan_types(spark, book):
    names = {1: "a", 2: "ab", 3: "a", 4: "b", 5: [""], 9: "a"}
    codes = {1: [1, 1], 2: [1, 2], 4: [1], 5: [7]}
    folder = book(
        loan_snapshot=[make_snapshot_row(n, "04-01") for n in range(1, 7)],
        loan_request_dim=[
            {"deal_id": n, "loan_type_name": x} for n in names for x in names[n]
        ],
        loan_request=[
            {"deal_id": n, "loan_type_code": x} for n in codes for x in codes[n]
        ],
        loan_type=[
            {"loan_type_code": n, "loan_type_name": x} for n, x in enumerate("ab", 1)
        ],
    )
    assert collect_sorted_rows(loan_type_mismatches(spark, folder), "deal_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_report_reconciliation_classifies_all_mismatch_types(spark, book):
    overdue_dates = {1: "05-05", 2: "05-05", 3: "05-27", 4: "05-05", 6: "05-05"}
    folder = book(
        loan_snapshot=[make_snapshot_row(n, "04-30") for n in range(1, 6)]
        + [make_snapshot_row(n, as_of, 1) for n, as_of in overdue_dates.items()],
        overdue_fact=[fact(2, "05-04", 1), fact(4, "05-05", 0), fact(5, "05-05", 1)],
    )
    assert dict(
        collect_sorted_rows(report_reconciliation(spark, folder), "deal_id", "verdict")
    ) == {
        1: "same_date",
        2: "other_date",
        3: "after_cutoff",
        4: "inflow_only",
        5: "cure_only",
        6: "not_in_cohort",
    }
