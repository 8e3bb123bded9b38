"""Generate a small, synthetic loan book with a high proportion of edge cases."""

from datetime import date, timedelta
from random import Random

from tests.books import (
    AMOUNTS,
    FACT_BRANCH,
    make_correction_row,
    days,
    fact,
    make_legacy_row,
    utc_timestamp,
    make_posting_row,
    make_fx_rate_row,
    make_snapshot_row,
)

_CALENDAR = days("01-30", "06-03")
_BRANCHES = (FACT_BRANCH, 7, 1001)
_PRODUCTS = ("Микрозаем", "Автокредит", "Ипотечный кредит", "Микрокредит")
_TYPE_NAMES = (*_PRODUCTS, "Микрокредит ", "", None)
_FX_BASES = (1, 1, 1, 3, 7, 10, 100, -1, 0, None)
_ATTRIBUTES = {
    "deal_type_id": (355, 355, 355, 356, 356, 356, 400, None),
    "office_id": (2, 2, 2, 2, 3, 3, 3, 1, None),
    "commercial_type_id": (1, 1, 1, 2, 3, 4, 5, 99, None),
    "currency_id": (0, 0, 0, 840, 392, 999, None),
    "customer_id": (*range(1, 41), *[1] * 15, None, None, None),
    "customer_name": ('Say "hi", Ёлка', "two\nlines", " padded ", "", None),
    "contract_no": ("КД-1", "КД-2", None),
}


def _generate_amount(rng: Random) -> int | None:
    amounts = [0, 100_000, rng.randrange(10**9), -rng.randrange(10**6), 2**53 + 1, None]
    return rng.choices(amounts, weights=[30, 10, 20, 4, 1, 1])[0]


def _generate_loan_terms(rng: Random, deal_id: int) -> dict:
    accounts = (f"A{deal_id}", f"B{deal_id}", f"C{deal_id}", "", None)
    is_zero_balance = rng.random() < 0.05
    return {
        **{name: rng.choice(values) for name, values in _ATTRIBUTES.items()},
        **{
            name + suffix: 0 if is_zero_balance else _generate_amount(rng)
            for name in AMOUNTS
            for suffix in ("", "_eq")
        },
        "principal_account": rng.choice(accounts),
        "rollover_account": rng.choice(accounts),
        "revised_rollover_account": rng.choice(accounts),
    }


def _next_dpd(rng: Random, dpd: int, payment_prob: float) -> int:
    if rng.random() < 0.004:
        return rng.choice([30, 31, 90, 150, 180, 400])
    if dpd == 0:
        return int(rng.random() < 0.03)
    return (
        rng.choice([0, 0, max(dpd - 30, 0)]) if rng.random() < payment_prob else dpd + 1
    )


def _add_dpd_noise(rng: Random, dpd: int) -> int | None:
    dpd_values = [dpd, None, -1, dpd + 2, 2**31 - 1, -(2**31)]
    return rng.choices(dpd_values, weights=[2000, 20, 20, 8, 1, 1])[0]


def _simulate_arrivals(rng: Random, row: dict) -> list[dict]:
    """Return one to three copies of the row, loaded around midnight UTC and sometimes weeks late."""
    delay = timedelta(days=rng.choice([1] * 6 + [2, 20, 33, 40, 55]))
    delay += timedelta(microseconds=rng.choice([-1, 0, 9**10]))
    loaded_at = utc_timestamp(row["as_of"], 0) + delay
    return [row | {"loaded_at": loaded_at}] * rng.choices(
        [1, 2, 3], weights=[16, 3, 1]
    )[0]


def _add_loan(tables: dict, rng: Random, deal_id: int, branch_id: int) -> None:
    start = rng.choice([0, 0, rng.randrange(len(_CALENDAR))])
    active_dates = _CALENDAR[
        start : start + rng.choice([999, 999, 999, rng.randrange(1, 90)])
    ]
    snapshot_prob = rng.choice([1, 0.9, 0.9, 0.3, 0])
    fact_prob = rng.choice([0, 0.5, 0.95, 1])
    dpd = rng.choice([0, 0, 0, 25, 170])
    payment_prob = rng.choice([0.005, 0.05, 0.3])
    terms = _generate_loan_terms(rng, deal_id)
    for as_of in active_dates:
        dpd = _next_dpd(rng, dpd, payment_prob)
        if rng.random() < (0.5 if dpd == 0 and as_of.day % 9 == 0 else 0.03):
            terms |= rng.sample(sorted(_generate_loan_terms(rng, deal_id).items()), 6)
        is_month_end = (as_of + timedelta(1)).day == 1
        if rng.random() < (
            0.9 if is_month_end else 0.03 if branch_id == FACT_BRANCH else snapshot_prob
        ):
            row = make_snapshot_row(
                deal_id, as_of, _add_dpd_noise(rng, dpd), branch_id=branch_id, **terms
            )
            tables["loan_snapshot"] += _simulate_arrivals(rng, row)
        if rng.random() < fact_prob:
            row = fact(deal_id, as_of, _add_dpd_noise(rng, dpd), branch_id=branch_id)
            tables["overdue_fact"] += _simulate_arrivals(rng, row)
        if as_of <= date(2026, 4, 20) and as_of.day != 3 and rng.random() < 0.8:
            row = make_legacy_row(deal_id, as_of, branch_id=branch_id)
            row |= {name: _generate_amount(rng) for name in row if name.endswith("_eq")}
            tables["legacy_snapshot"] += _simulate_arrivals(rng, row)


def _generate_corrections(rng: Random, loans: list[tuple[int, int]]) -> list[dict]:
    rows = []
    targets = [(*rng.choice(loans), rng.choice(_CALENDAR[55:])) for _ in range(150)]
    targets += [(*loan, date(2026, 3, 31)) for loan in loans[:12]]
    for correction_id in range(400):
        deal_id, branch_id, as_of = rng.choice(targets)
        dpd = rng.choice([0, 1, 45, None])
        row = make_correction_row(
            correction_id, deal_id, as_of, dpd, branch_id=branch_id
        )
        row["issued_at"] = utc_timestamp("06-01", rng.randrange(3))
        if rng.random() < 0.2:
            null_overrides = [(name, None) for name in row if name != "correction_id"]
            row.update(
                [rng.choice([*null_overrides, ("change_kind", "SET"), ("dpd", -5)])]
            )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_postings(rng: Random) -> list[dict]:
    kinds = (*["handover"] * 3, *["recovery"] * 6, "write_off", "Handover", "recovery ")
    cases = [
        (n % 9, rng.choice(_BRANCHES), _CALENDAR[-1] - timedelta(rng.randrange(1300)))
        for n in range(30)
    ]
    rows = []
    for posting_id in range(500):
        deal_id, branch_id, opened_on = rng.choice(cases)
        offset_days = rng.choice(
            [-1, 0, 29, 30, rng.randrange(200), rng.randrange(1200)]
        )
        kind = rng.choice(kinds)
        amount = rng.randrange(-(10**4), 10**6 if kind == "handover" else 10**5)
        row = make_posting_row(
            posting_id, deal_id, opened_on, offset_days, kind, amount
        ) | {"branch_id": branch_id}
        if rng.random() < 0.05:
            row[rng.choice(sorted(row.keys() - {"posting_id"}))] = None
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def generate_edge_case_tables(seed: int, num_deals: int = 70) -> dict[str, list[dict]]:
    """Return randomly ordered rows for each table. Rows sharing a key are exact duplicates."""
    rng = Random(seed)
    tables = {"loan_snapshot": [], "overdue_fact": [], "legacy_snapshot": []}
    candidate_loans = [
        (deal, branch) for deal in range(num_deals) for branch in _BRANCHES
    ]
    loans = [loan for loan in candidate_loans if rng.random() < 0.5]
    for loan in loans:
        _add_loan(tables, rng, *loan)

    def generate_requests(column: str, values: tuple) -> list[dict]:
        counts = (
            (deal, rng.choice([0, 1, 1, 1, 2, 3])) for deal in range(num_deals + 5)
        )
        return [
            {"deal_id": d, column: rng.choice(values)}
            for d, n in counts
            for _ in range(n)
        ]

    rates = (
        "1",
        "2",
        "85.5",
        "12650.555555",
        "0.000005",
        "0.333333",
        "7.25",
        "0",
        "-3",
        None,
    )
    descriptions = (
        "Plain",
        None,
        "Реализация залога (авто)",
        "реализация залога",
        " padded ",
    )
    tables |= {
        "overdue_correction": _generate_corrections(rng, loans),
        "loan_request": generate_requests(
            "loan_type_code", (*range(len(_TYPE_NAMES) + 1), None)
        ),
        "loan_request_dim": generate_requests(
            "loan_type_name", (*_TYPE_NAMES, "Микрокредит", "￿", "𝒜")
        ),
        "loan_type": [
            {"loan_type_code": n, "loan_type_name": name}
            for n, name in enumerate(_TYPE_NAMES)
        ],
        "commercial_type": [
            {"commercial_type_id": n, "description": text}
            for n, text in enumerate(descriptions, 1)
        ],
        "counterparty": [
            {"customer_id": customer, "branch_id": branch, "customer_type_id": code}
            for customer in range(1, 41)
            for branch in rng.sample(_BRANCHES, 2)
            for code in [
                rng.choice(["8", " 8 ", "8", "08", "11", "\t8", " ", "", None])
            ]
        ],
        "fx_rate": [
            make_fx_rate_row(as_of, currency, rng.choice(rates), rng.choice(_FX_BASES))
            for as_of in _CALENDAR[5:-5]
            for currency in (0, 840, 392)
            if rng.random() < 0.8
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"workout_posting": _generate_postings(rng)}
