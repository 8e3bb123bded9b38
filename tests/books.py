"""Builders for small test loan books. All names, accounts and amounts are synthetic."""

import tempfile
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.sources.schemas import SCHEMAS

BRANCH = 1001
FACT_BRANCH = 1158
AMOUNTS = [name[:-3] for name in SCHEMAS["loan_snapshot"].names if name.endswith("_eq")]


def day(text: str | date) -> date:
    """Parse ``MM-DD`` as a date in 2026. Dates are returned unchanged."""
    return text if isinstance(text, date) else date.fromisoformat(f"2026-{text}")


def days(start: str | date, end: str | date) -> list[date]:
    return [day(start) + timedelta(n) for n in range((day(end) - day(start)).days + 1)]


def utc_timestamp(as_of: str | date, hour: int = 1) -> datetime:
    return datetime.combine(day(as_of), time(hour), UTC)


def _make_loan_day(deal_id: int, as_of: str | date) -> dict:
    loaded_at = utc_timestamp(day(as_of) + timedelta(1))
    return {
        "deal_id": deal_id,
        "branch_id": BRANCH,
        "as_of": day(as_of),
        "loaded_at": loaded_at,
    }


def make_snapshot_row(
    deal_id: int, as_of: str | date, dpd: int | None = 0, owes: int = 1000, **overrides
) -> dict:
    """Build an eligible local-currency snapshot row with a principal of ``owes`` major units.

    The ``_eq`` amounts default to their nominal values.
    """
    row = {
        **_make_loan_day(deal_id, as_of),
        **dict.fromkeys(AMOUNTS, 0),
        "dpd": dpd,
        "deal_type_id": 355,
        "office_id": 2,
        "customer_id": 100 + deal_id,
        "customer_name": f"Customer {deal_id}",
        "contract_no": f"L-{deal_id}",
        "currency_id": 0,
        "commercial_type_id": 1,
        "principal_account": f"P{deal_id}",
        "principal": owes * 100,
        **overrides,
    }
    return {f"{name}_eq": row[name] for name in AMOUNTS} | row


def fact(deal_id: int, as_of: str | date, dpd: int | None, **overrides) -> dict:
    return {**_make_loan_day(deal_id, as_of), "dpd": dpd, **overrides}


def make_legacy_row(deal_id: int, as_of: str | date, **overrides) -> dict:
    amount_cols = [
        name for name in SCHEMAS["legacy_snapshot"].names if name.endswith("_eq")
    ]
    return {
        **_make_loan_day(deal_id, as_of),
        **dict.fromkeys(amount_cols, 0),
        **overrides,
    }


def make_fx_rate_row(
    as_of: str | date, currency_id: int, rate: str | None, base: int | None = 1
) -> dict:
    decimal_rate = None if rate is None else Decimal(rate)
    return {
        "as_of": day(as_of),
        "currency_id": currency_id,
        "rate": decimal_rate,
        "base": base,
    }


def make_correction_row(
    seq_num: int, deal_id: int | None, as_of: str, dpd: int | None, **overrides
) -> dict:
    """Build a ``set`` correction (``delete`` if ``dpd`` is None), issued in ``seq_num`` order."""
    return {
        **_make_loan_day(deal_id, as_of),
        "correction_id": seq_num,
        "change_kind": "delete" if dpd is None else "set",
        "dpd": dpd,
        "issued_at": utc_timestamp("06-01") + timedelta(hours=seq_num),
        **overrides,
    }


def make_posting_row(
    posting_id: int,
    deal_id: int,
    opened_on: str,
    day_offset: int,
    kind: str,
    amount: int,
) -> dict:
    """Build a posting of ``amount`` major units, dated ``day_offset`` days after the case opened."""
    return {
        "posting_id": posting_id,
        "deal_id": deal_id,
        "branch_id": BRANCH,
        "opened_on": day(opened_on),
        "posted_on": day(opened_on) + timedelta(day_offset),
        "posting_kind": kind,
        "amount_eq": amount * 100,
    }


def make_snapshot_history(
    deal_id: int, start: str, dpds: Iterable[int | None], **overrides
) -> list[dict]:
    """Build snapshot rows with the given DPDs on consecutive days."""
    return [
        make_snapshot_row(deal_id, day(start) + timedelta(n), dpd, **overrides)
        for n, dpd in enumerate(dpds)
    ]


def add_file(folder: str | Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def write_book(parent: Path, **tables: list[dict]) -> str:
    """Write a loan book to a new directory under ``parent``. Omitted tables are written empty."""
    folder = tempfile.mkdtemp(prefix="book-", dir=parent)
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return folder
