"""Test balances against hand-calculated values and rounding against exact fractions."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from rollbook import Settings
from rollbook.functions.money import percent, to_local_currency
from rollbook.plans.valuation.attributes import eligible_loans, enrich_loans
from rollbook.plans.valuation.balances import (
    cutover_balance,
    fx_revalue_daily,
    fx_revalue_fixed,
    fx_revalue_last_known,
    principal_balance,
)
from tests.books import (
    BRANCH,
    day,
    make_legacy_row,
    make_fx_rate_row,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows

BALANCE_COMPONENTS = {
    "principal": 100000,
    "overdue": 2000,
    "claim_principal": 300,
    "claim_overdue": 40,
    "revised_principal": -500,
    "revised_rollover": -60,
    "rollover": 7000,
}
ACCOUNTS = {
    "principal_account": "P",
    "rollover_account": "R",
    "revised_rollover_account": "V",
}
LEGACY_BALANCE_COMPONENTS = {
    f"{name}_eq": amount for name, amount in BALANCE_COMPONENTS.items()
}
LEGACY_BALANCE_COMPONENTS |= {
    "rest_eq": 110000,
    "hopeless_eq": 1000,
    "hopeless_overdue_eq": 200,
}


def make_loan_row(deal_id, as_of="04-30", **overrides):
    return make_snapshot_row(
        deal_id, as_of, **(BALANCE_COMPONENTS | ACCOUNTS | overrides)
    )


def test_principal_counts_each_account_once(spark, book):
    cases = [
        ({}, 1099),
        ({"principal_account": "R"}, 99),
        ({"principal_account": None}, 99),
        ({"principal_account": ""}, 99),
        ({"principal": None}, 99),
        ({"revised_rollover_account": "R"}, 1029),
        ({"revised_rollover_account": None}, 1099),
        ({"rollover_account": None, "rollover": None}, 1029),
        ({"rollover_account": "", "revised_rollover_account": None}, 1029),
        ({"rollover": None}, None),
        ({"overdue": None}, None),
        ({"principal": 10**20 - 1}, Decimal("1000000000000000098.99")),
    ]
    folder = book(
        loan_snapshot=[
            make_loan_row(n, **overrides) for n, (overrides, _) in enumerate(cases)
        ]
    )
    balances_df = principal_balance(spark, folder)
    actual_rows = collect_sorted_rows(
        balances_df, "deal_id", "nominal_balance", "booked_balance"
    )
    assert actual_rows == [
        (n, balance, balance) for n, (_, balance) in enumerate(cases)
    ]


def test_daily_and_fixed_revaluation_apply_fx_rates_differently(spark, book):
    booked_components = {
        f"{name}_eq": 8 * amount for name, amount in BALANCE_COMPONENTS.items()
    }
    folder = book(
        loan_snapshot=[
            make_loan_row(1),
            make_loan_row(2, currency_id=392),
            make_loan_row(3, "05-01", currency_id=392, **booked_components),
            make_loan_row(4, currency_id=840),
            make_loan_row(5, currency_id=978),
        ],
        fx_rate=[
            make_fx_rate_row("04-30", 0, "2"),
            make_fx_rate_row("04-30", 392, "85.5", 10),
            make_fx_rate_row("04-30", 840, "12000", 0),
            make_fx_rate_row("04-30", 978, None),
        ],
    )
    assert collect_sorted_rows(
        fx_revalue_daily(spark, folder), "deal_id", "basis", "balance"
    ) == [
        (1, "booked", 1099),
        (2, "revalued", Decimal("9396.45")),
        (3, "booked", 8792),
        (4, "revalued", None),
        (5, "booked", 1099),
    ]
    assert collect_sorted_rows(
        fx_revalue_fixed(spark, folder), "deal_id", "basis", "balance"
    ) == [
        (1, "revalued", 2198),
        (2, "revalued", Decimal("9396.45")),
        (3, "revalued", Decimal("9396.45")),
        (4, "revalued", None),
        (5, "booked", 1099),
    ]


def test_last_known_rate_skips_invalid_and_future_quotes(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(1, as_of, currency_id=840)
            for as_of in ("03-01", "03-02", "03-09", "06-01")
        ],
        fx_rate=[
            make_fx_rate_row("03-02", 840, "2"),
            make_fx_rate_row("03-05", 840, "9", 0),
            make_fx_rate_row("03-10", 840, "3"),
        ],
    )
    assert collect_sorted_rows(
        fx_revalue_last_known(spark, folder), "as_of", "rate_date", "balance"
    ) == [
        (day("03-01"), None, 1000),
        (day("03-02"), day("03-02"), 2000),
        (day("03-09"), day("03-02"), 2000),
        (day("06-01"), day("03-10"), 3000),
    ]


@pytest.mark.parametrize(
    ("cutover", "balances"),
    [("04-15", [94, 1088, 1088, None, 1099]), ("04-16", [94, 1088, 1088, None, 94])],
)
def test_uses_only_legacy_balances_before_cutover(spark, book, cutover, balances):
    folder = book(
        loan_snapshot=[
            *(make_loan_row(n, "04-14") for n in range(4)),
            make_loan_row(4, "04-15"),
        ],
        legacy_snapshot=[
            make_legacy_row(0, "04-14", **LEGACY_BALANCE_COMPONENTS),
            make_legacy_row(
                1, "04-14", **LEGACY_BALANCE_COMPONENTS | {"revised_rollover_eq": 0}
            ),
            make_legacy_row(
                2, "04-14", **LEGACY_BALANCE_COMPONENTS | {"revised_rollover_eq": None}
            ),
            make_legacy_row(4, "04-15", **LEGACY_BALANCE_COMPONENTS),
            make_legacy_row(5, "04-14", **LEGACY_BALANCE_COMPONENTS),
        ],
    )
    balances_df = cutover_balance(spark, folder, Settings(cutover=day(cutover)))
    assert collect_sorted_rows(balances_df, "deal_id", "balance") == list(
        enumerate(balances)
    )


def test_loan_with_unknown_commercial_type_remains_eligible(spark, book):
    cases = [
        {"commercial_type_id": 99},
        {"commercial_type_id": None},
        {"commercial_type_id": 2},
        {"commercial_type_id": 3},
        {"office_id": 1},
        {"office_id": None},
        {"deal_type_id": 400},
    ]
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-01", **overrides)
            for n, overrides in enumerate(cases)
        ],
        commercial_type=[
            {"commercial_type_id": 2, "description": "реализация залога"},
            {"commercial_type_id": 3, "description": "Авто: Реализация залога"},
        ],
    )
    eligible_rows = collect_sorted_rows(
        eligible_loans(spark, folder), "deal_id", "commercial_type_label"
    )
    assert eligible_rows == [(0, "99-"), (1, "-"), (2, "2-реализация залога")]


def test_lookup_joins_neither_add_nor_drop_rows(spark, book):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "04-01")] * 2
        + [make_snapshot_row(2, "04-01")],
        loan_request_dim=[
            {"deal_id": 1, "loan_type_name": name} for name in ("a", "b", "", None)
        ],
        counterparty=[
            {"customer_id": 101, "branch_id": BRANCH, "customer_type_id": " 08 "},
            {"customer_id": 102, "branch_id": 7, "customer_type_id": "8"},
        ],
    )
    enriched_rows = collect_sorted_rows(
        enrich_loans(spark, folder), "deal_id", "loan_type_name", "customer_type"
    )
    assert enriched_rows == [(1, "b", "08"), (2, None, None)]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(int(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


def test_revaluation_is_rounded_exactly_once(spark):
    rng = Random(3)
    cases = [
        (50, 1, 1),
        (-50, 1, 1),
        (149, 1, 3),
        (4999, 1, 100),
        (10**17 + 1, 16710300001, 7),
    ]
    cases += [
        (rng.randrange(-(10**17), 10**17), rng.randrange(10**10), rng.randrange(1, 101))
        for _ in range(500)
    ]
    rows = [
        (Decimal(minor_units), Decimal(rate).scaleb(-6), base)
        for minor_units, rate, base in cases
    ]
    amounts_df = spark.createDataFrame(
        rows, "minor decimal(26,0), rate decimal(18,6), base int"
    )
    for minor_units, rate, base, balance in amounts_df.select(
        "*", to_local_currency("minor")
    ).collect():
        assert balance == round_half_away_from_zero(
            Fraction(minor_units) * Fraction(rate) / base / 100, 6
        )


def test_percentage_is_rounded_exactly_once(spark):
    pairs = [
        ("1234496", "10000000"),
        ("12345", "100000"),
        ("-12345", "100000"),
        ("12344999999999999999.999999", "100000000000000000000"),
        ("99999999999", "0.000003"),
    ]
    totals_df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "part decimal(38,6), whole decimal(38,6)",
    )
    for numerator, denominator, rate in totals_df.select(
        "*", percent("part", "whole")
    ).collect():
        assert rate == round_half_away_from_zero(
            100 * Fraction(numerator) / Fraction(denominator), 2
        )
