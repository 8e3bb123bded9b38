"""Schemas and key columns for the loan book tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rollbook.functions.columns import LOAN_DAY_KEY

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_MINOR_UNITS = DecimalType(20, 0)

_LOAN_DAY_FIELDS = {"deal_id": _ID, "branch_id": _ID, "as_of": DateType()}

# Each amount is stored in the loan's currency and, with the _eq suffix, as booked in local currency.
_SNAPSHOT_AMOUNTS = (
    "principal",
    "overdue",
    "claim_principal",
    "claim_overdue",
    "revised_principal",
    "revised_rollover",
    "rollover",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "loan_snapshot": _build_schema(
        **_LOAN_DAY_FIELDS,
        dpd=_INT,
        deal_type_id=_INT,
        office_id=_ID,
        office_name=_TEXT,
        customer_id=_ID,
        customer_name=_TEXT,
        contract_no=_TEXT,
        currency_id=_ID,
        commercial_type_id=_ID,
        principal_account=_TEXT,
        rollover_account=_TEXT,
        revised_rollover_account=_TEXT,
        **{
            name + suffix: _MINOR_UNITS
            for name in _SNAPSHOT_AMOUNTS
            for suffix in ("", "_eq")
        },
        loaded_at=TimestampType(),
    ),
    "legacy_snapshot": _build_schema(
        **_LOAN_DAY_FIELDS,
        revised_rollover_eq=_MINOR_UNITS,
        rollover_eq=_MINOR_UNITS,
        overdue_eq=_MINOR_UNITS,
        claim_principal_eq=_MINOR_UNITS,
        claim_overdue_eq=_MINOR_UNITS,
        rest_eq=_MINOR_UNITS,
        hopeless_eq=_MINOR_UNITS,
        hopeless_overdue_eq=_MINOR_UNITS,
    ),
    "overdue_fact": _build_schema(
        **_LOAN_DAY_FIELDS, dpd=_INT, loaded_at=TimestampType()
    ),
    "fx_rate": _build_schema(
        as_of=DateType(), currency_id=_ID, rate=DecimalType(18, 6), base=_INT
    ),
    "commercial_type": _build_schema(commercial_type_id=_ID, description=_TEXT),
    "loan_request_dim": _build_schema(deal_id=_ID, loan_type_name=_TEXT),
    "counterparty": _build_schema(
        customer_id=_ID, branch_id=_ID, customer_type_id=_TEXT
    ),
    "loan_request": _build_schema(deal_id=_ID, loan_type_code=_ID),
    "loan_type": _build_schema(loan_type_code=_ID, loan_type_name=_TEXT),
    "overdue_correction": _build_schema(
        correction_id=_ID,
        **_LOAN_DAY_FIELDS,
        change_kind=_TEXT,
        dpd=_INT,
        issued_at=TimestampType(),
    ),
    "workout_posting": _build_schema(
        posting_id=_ID,
        deal_id=_ID,
        branch_id=_ID,
        opened_on=DateType(),
        posted_on=DateType(),
        posting_kind=_TEXT,
        amount_eq=_MINOR_UNITS,
    ),
}

# Key columns are never null. Rows with the same key are duplicates, except in the two request
# tables, where a deal can have several distinct rows.
KEYS = {
    "loan_snapshot": LOAN_DAY_KEY,
    "legacy_snapshot": LOAN_DAY_KEY,
    "overdue_fact": LOAN_DAY_KEY,
    "fx_rate": ["as_of", "currency_id"],
    "commercial_type": ["commercial_type_id"],
    "loan_request_dim": ["deal_id"],
    "counterparty": ["customer_id", "branch_id"],
    "loan_request": ["deal_id"],
    "loan_type": ["loan_type_code"],
    "overdue_correction": ["correction_id"],
    "workout_posting": ["posting_id"],
}

# REPORT_TABLES are the inputs to the two reports. DAILY_TABLES have one row per loan-day, and FEEDS
# are the daily tables that are appended to nightly. LOOKUP_TABLES do not grow with the loan count.
REPORT_TABLES = tuple(
    name for name in SCHEMAS if name not in ("overdue_correction", "workout_posting")
)
DAILY_TABLES = ("loan_snapshot", "legacy_snapshot", "overdue_fact")
FEEDS = ("loan_snapshot", "overdue_fact")
LOOKUP_TABLES = ("fx_rate", "commercial_type", "loan_type")
