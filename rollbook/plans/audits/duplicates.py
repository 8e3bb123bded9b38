"""Audits for duplicate keys and their impact on the inflow report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import side_by_side
from rollbook.functions.columns import alias_columns
from rollbook.functions.money import sum_money
from rollbook.operators.cohort import (
    EVENT_AMOUNT,
    OPENING_AMOUNT,
    track_cohort,
    with_requests,
)
from rollbook.operators.history import union_by_name
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.schemas import DAILY_TABLES, KEYS
from rollbook.sources.tables import materialize

_AUDITED_TABLES = (*DAILY_TABLES, "loan_request", "loan_request_dim")


def _find_duplicate_keys(book: LoanBook, table: str) -> DataFrame:
    df, key_columns = book.table(table), KEYS[table]
    # xxhash64 skips nulls, so hash each column separately first to preserve its position.
    hashes = (F.xxhash64(name) for name in df.columns if name not in key_columns)
    by_key = df.select(*key_columns, F.xxhash64(*hashes).alias("fingerprint")).groupBy(
        key_columns
    )
    key_text = F.concat_ws("|", *(F.col(name).cast("string") for name in key_columns))

    def count_duplicates(distinct_rows_sql: str) -> DataFrame:
        return (
            by_key.agg(
                *alias_columns(row_count="count(*)", distinct_rows=distinct_rows_sql)
            )
            .where("row_count > 1")
            .withColumns({"table_name": F.lit(table), "key_text": key_text})
            .select("table_name", "key_text", "row_count", "distinct_rows")
        )

    if table in DAILY_TABLES:
        duplicates_df = materialize(
            count_duplicates("if(min(fingerprint) = max(fingerprint), 1L, NULL)"),
            "repeats",
        )
        if duplicates_df.where("distinct_rows IS NULL").isEmpty():
            return duplicates_df
    return count_duplicates("count(DISTINCT fingerprint)")


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return every key with more than one row; ``distinct_rows`` above 1 means the rows conflict.

    Rows are compared by a 64-bit hash to avoid shuffling wide rows. Daily tables are checked for
    conflicts in one shuffle; the two-shuffle distinct count runs only if a conflict is found.
    """
    book = open_book(spark, source)
    return union_by_name(
        *side_by_side(spark, partial(_find_duplicate_keys, book), _AUDITED_TABLES)
    )


def inflow_duplicate_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each branch's reported inflow totals with the totals deduplicated by loan."""
    book = open_book(spark, source)
    return (
        with_requests(track_cohort(book, settings), book.loan_request)
        .groupBy("branch_id")
        .agg(
            *alias_columns(
                cohort_rows="sum(cohort_rows)",
                cohort_loans="count(*)",
                denominator=sum_money(OPENING_AMOUNT),
                clean_denominator=sum_money("opening_balance"),
                numerator=sum_money(EVENT_AMOUNT),
                clean_numerator=sum_money("event_balance"),
            )
        )
    )
