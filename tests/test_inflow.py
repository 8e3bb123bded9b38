"""Inflow tests with manually calculated expected results."""

from decimal import Decimal

from rollbook import InflowWindow, Scope, Settings
from rollbook.plans.inflow.breakdowns import (
    inflow_mix_decomposition,
    inflow_top_customers,
)
from rollbook.plans.inflow.report import (
    exposure_at_delinquency,
    inflow_rate,
    inflow_report,
    performing_cohort,
)
from rollbook.plans.inflow.sampling import cohort_audit_sample
from rollbook.plans.inflow.trends import inflow_rate_as_known, inflow_rate_backfill
from tests.books import (
    FACT_BRANCH,
    day,
    fact,
    make_snapshot_history,
    utc_timestamp,
    make_fx_rate_row,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows

TOTAL_LABEL = "★ ИТОГО INFLOW RATE"


def test_report_sorts_details_by_date_with_total_row_last(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-30", None, owes=1000),
            make_snapshot_row(2, "04-30", 0, owes=4000),
            make_snapshot_row(2, "05-31", 1, overdue=None),
            make_snapshot_row(3, "04-30", 12, owes=3000, branch_id=FACT_BRANCH),
            make_snapshot_row(4, "04-30", 3, owes=5000),
            make_snapshot_row(4, "05-01", 4, owes=5000),
            make_snapshot_row(5, "04-30", 0, owes=0),
            make_snapshot_row(5, "05-02", 1),
            make_snapshot_row(6, "04-30", 0, owes=2000),
            make_snapshot_row(6, "05-07", 1, owes=1900),
            make_snapshot_row(6, "05-09", 0, owes=0),
        ],
        overdue_fact=[fact(3, "05-20", 1, branch_id=FACT_BRANCH), fact(1, "05-20", 1)],
    )
    report = inflow_report(spark, folder).collect()
    columns = ("contract_no", "first_overdue_date", "opening_balance", "event_balance")
    assert [tuple(row[name] for name in columns) for row in report] == [
        ("L-6", day("05-07"), 2000, 1900),
        ("L-3", day("05-20"), 3000, 3000),
        ("L-2", day("05-31"), 4000, None),
        (TOTAL_LABEL, day("05-31"), 10000, 4900),
    ]
    assert [row.inflow_rate_pct for row in report] == [
        None,
        None,
        None,
        Decimal("49.00"),
    ]
    assert report[-1].customer_name == "МАЙ 2026 (355+356)"


def test_rate_is_null_without_inflow(spark, book):
    report = inflow_report(spark, book(loan_snapshot=[make_snapshot_row(1, "04-30")]))
    metrics = collect_sorted_rows(
        report, "contract_no", "denominator", "numerator", "inflow_rate_pct"
    )
    assert metrics == [(TOTAL_LABEL, 1000, None, None)]


def test_duplicate_rows_fan_out_in_joins(spark, book):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "04-30")] * 2
        + [make_snapshot_row(1, "05-05", 1, owes=900)] * 5
        + [make_snapshot_row(2, "04-30", branch_id=FACT_BRANCH)],
        overdue_fact=[fact(2, "04-30", 0, branch_id=FACT_BRANCH)] * 4
        + [fact(2, "05-05", 1, branch_id=FACT_BRANCH)] * 7
        + [fact(1, "04-30", 0)] * 9,
        loan_request=[{"deal_id": 1, "loan_type_code": code} for code in (1, 1, None)],
    )
    assert (
        collect_sorted_rows(performing_cohort(spark, folder), "deal_id")
        == [(1,)] * 6 + [(2,)] * 4
    )
    assert (
        collect_sorted_rows(exposure_at_delinquency(spark, folder), "deal_id")
        == [(1,)] * 30 + [(2,)] * 4
    )
    assert collect_sorted_rows(inflow_rate(spark, folder)) == [(10000, 31000, 310)]


def test_uses_only_opening_date_fx_rate(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-30", currency_id=840),
            make_snapshot_row(1, "05-05", 1, owes=500, currency_id=840),
        ],
        fx_rate=[
            make_fx_rate_row("04-30", 840, "10"),
            make_fx_rate_row("05-05", 840, "99"),
        ],
    )
    assert collect_sorted_rows(inflow_rate(spark, folder)) == [(10000, 5000, 50)]


def test_window_scope_and_fact_branches_are_configurable(spark, book):
    settings = Settings(
        scope=Scope(deal_types=(400,)),
        window=InflowWindow(day("07-10"), day("07-12"), day("07-20")),
        fact_branches=(7, 8),
    )
    folder = book(
        loan_snapshot=[
            *(
                make_snapshot_row(1, "07-10", branch_id=b, deal_type_id=400)
                for b in (7, 8, FACT_BRANCH)
            ),
            make_snapshot_row(
                1, "07-20", 1, owes=500, branch_id=FACT_BRANCH, deal_type_id=400
            ),
            make_snapshot_row(2, "07-10"),
        ],
        overdue_fact=[
            fact(1, "07-11", 1, branch_id=7),
            fact(1, "07-12", 1, branch_id=8),
        ],
    )
    total = inflow_report(spark, folder, settings).collect()[-1]
    assert total.customer_name == "ИЮЛЬ 2026 (400)"
    assert (total.denominator, total.numerator) == (3000, 1500)


def test_late_arriving_rows_update_rate_on_load_date(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "04-30"),
            make_snapshot_row(1, "05-20", 9, owes=500),
            make_snapshot_row(
                1, "05-12", 1, owes=800, loaded_at=utc_timestamp("06-05", 23)
            ),
            make_snapshot_row(2, "04-30", branch_id=FACT_BRANCH),
            make_snapshot_row(
                3, "04-30", owes=3000, loaded_at=utc_timestamp("06-20", 0)
            ),
        ],
        overdue_fact=[
            fact(2, "04-30", 4, branch_id=FACT_BRANCH, loaded_at=utc_timestamp("06-10"))
        ],
    )
    rates = collect_sorted_rows(
        inflow_rate_as_known(spark, folder), "known_on", "inflow_rate_pct"
    )
    assert [rate for _, rate in rates] == [25] * 4 + [40] * 5 + [80] * 10 + [20] * 11


def test_backfill_includes_month_with_empty_cohort(spark, book):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, d, 5) for d in ("01-31", "02-28", "04-30")]
    )
    assert collect_sorted_rows(inflow_rate_backfill(spark, folder)) == [
        (day("02-01"), 0, 0, None, None, None)
    ]


def test_null_customers_count_toward_branch_total_but_are_not_ranked(spark, book):
    loans = [(1, None, 600), (2, 8, 100), (3, 7, 100), (4, 9, 150), (5, 9, 50)]
    folder = book(
        loan_snapshot=[
            make_snapshot_row(deal_id, as_of, dpd, balance, customer_id=customer_id)
            for deal_id, customer_id, balance in loans
            for as_of, dpd in (("04-30", 0), ("05-01", 1))
        ]
    )
    top_customers = inflow_top_customers(spark, folder, places=2)
    assert collect_sorted_rows(
        top_customers, "place", "customer_id", "loans", "branch_share"
    ) == [
        (1, 9, 2, 0.2),
        (2, 7, 1, 0.1),
    ]


def test_shift_to_riskier_product_has_only_mix_effect(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, "03-31", owes=3000),
            make_snapshot_row(1, "04-30", owes=1000),
            *make_snapshot_history(2, "03-31", [0, 1]),
            *make_snapshot_history(2, "04-30", [0, 1]),
        ],
        loan_request=[{"deal_id": 2, "loan_type_code": 1}],
        loan_type=[{"loan_type_code": 1, "loan_type_name": "risky"}],
    )
    assert collect_sorted_rows(inflow_mix_decomposition(spark, folder)) == [
        ("", 0.75, 0.5, 0, 0, 0, 0),
        ("risky", 0.25, 0.5, 1, 1, 0.25, 0),
    ]


def test_sample_point_on_boundary_selects_earlier_loan(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-30", 0, balance)
            for n, balance in enumerate([1, 1, 6])
        ]
    )
    sample = cohort_audit_sample(spark, folder, points=4)
    assert collect_sorted_rows(sample, "deal_id", "running_balance", "hits") == [
        (0, 1, 1),
        (2, 8, 3),
    ]
