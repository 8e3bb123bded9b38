"""Audits for unmatched join keys and conflicting values in the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import merge_runs, union_by_name, totals_by_day
from rollbook.operators.lookups import with_loan_type_name
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.schemas import KEYS

# Maps each of the reports' lookup tables to the join key column that can be null in the snapshot.
_NULLABLE_KEY = {
    "loan_request": None,
    "loan_request_dim": None,
    "counterparty": "customer_id",
    "commercial_type": "commercial_type_id",
    "fx_rate": "currency_id",
    "legacy_snapshot": None,
}


def _with_match_flag(
    df: DataFrame, book: LoanBook, table: str, *, repeats: bool = False
) -> DataFrame:
    """Add ``in_<table>``: true if the row's join key exists in the table, otherwise null."""
    keys_df = book.table(table).select(KEYS[table])
    lookup_df = (keys_df.distinct() if repeats else keys_df).selectExpr(
        "*", f"true AS in_{table}"
    )
    return df.join(lookup_df, KEYS[table], "left")


def lookup_coverage_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count loans with null, unmatched and matched join keys, per day and lookup table.

    The legacy snapshot is only checked and reported for dates before the cutover.
    """
    book = open_book(spark, source)
    before_cutover = f"as_of < DATE'{settings.cutover}'"
    nullable_keys = [column for column in _NULLABLE_KEY.values() if column]
    snapshot_df = book.loan_snapshot.selectExpr(
        *LOAN_DAY_KEY, *nullable_keys, "true AS in_snapshot"
    )
    legacy_df = book.legacy_snapshot.selectExpr(
        *LOAN_DAY_KEY, "true AS in_legacy_snapshot"
    )
    runs_df = merge_runs(
        union_by_name(snapshot_df, legacy_df.where(before_cutover))
    ).where("in_snapshot")
    for table in ("commercial_type", "counterparty"):
        runs_df = _with_match_flag(runs_df, book, table)
    for table in ("loan_request", "loan_request_dim"):
        runs_df = _with_match_flag(runs_df, book, table, repeats=True)

    # An FX rate can be missing on any day of a run, so join rates to the daily totals instead.
    run_level_tables = [table for table in _NULLABLE_KEY if table != "fx_rate"]
    count_exprs = {
        f"matched_{table}": f"count(in_{table})" for table in run_level_tables
    }
    for table in run_level_tables:
        key = _NULLABLE_KEY[table]
        count_exprs[f"keyless_{table}"] = f"count_if({key} IS NULL)" if key else "0L"
    daily_df = _with_match_flag(
        totals_by_day(runs_df, ["currency_id"], loans="count(*)", **count_exprs),
        book,
        "fx_rate",
    )
    stack_rows = [
        f"'{table}', keyless_{table}, matched_{table}" for table in run_level_tables
    ]
    stack_rows.append(
        "'fx_rate', nvl2(currency_id, 0L, loans), if(in_fx_rate, loans, 0L)"
    )
    return (
        daily_df.selectExpr(
            "as_of",
            "loans",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (lookup_table, null_keys, matched)",
        )
        .where(f"lookup_table != 'legacy_snapshot' OR {before_cutover}")
        .groupBy("as_of", "lookup_table")
        .agg(
            *alias_columns(
                loans="sum(loans)",
                null_keys="sum(null_keys)",
                unmatched="sum(loans - null_keys - matched)",
                matched="sum(matched)",
            )
        )
    )


def loan_type_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find deals whose loan type is ambiguous or differs between the reports' request tables."""
    book = open_book(spark, source)
    loan_types_df = union_by_name(
        book.loan_request_dim.selectExpr("*", "true AS in_dim"),
        with_loan_type_name(book.loan_request, book.loan_type).selectExpr(
            "*", "true AS in_request"
        ),
    )
    return (
        loan_types_df.where("loan_type_name != ''")
        .groupBy("deal_id", "loan_type_name")
        .agg(*alias_columns(in_dim="max(in_dim)", in_request="max(in_request)"))
        .groupBy("deal_id")
        .agg(
            *alias_columns(
                dim_names="count(in_dim)",
                request_names="count(in_request)",
                dim_name="max(if(in_dim, loan_type_name, NULL))",
                request_name="max(if(in_request, loan_type_name, NULL))",
            )
        )
        .where("dim_names != 1 OR request_names != 1 OR dim_name != request_name")
        .join(book.loan_snapshot.select("deal_id").distinct(), "deal_id")
    )
