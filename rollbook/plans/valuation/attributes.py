"""Filter loan-days to the reporting scope and enrich them with classification attributes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_DAY_KEY
from rollbook.functions.dates import in_date_range
from rollbook.operators.history import pack_days, unpack_days
from rollbook.operators.lookups import (
    with_loan_type_name,
    type_name_per_deal,
    with_customer_type,
)
from rollbook.operators.scope import filter_eligible_rows, with_commercial_label
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def eligible_loans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the in-scope snapshot rows for both cure periods, including duplicates."""
    book = open_book(spark, source)
    periods = settings.periods
    in_range_df = book.loan_snapshot.where(in_date_range(periods.p1_start, periods.end))
    return filter_eligible_rows(
        in_range_df, book.commercial_type, settings.scope
    ).select(
        *LOAN_DAY_KEY,
        "dpd",
        "deal_type_id",
        "office_id",
        "customer_id",
        "commercial_type_label"
    )


def enrich_loans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each loan-day with loan type (from both request tables), customer type and programme.

    Days are packed into about one row per loan and month for the lookup joins, then unpacked.
    """
    book = open_book(spark, source)
    packed_df = pack_days(
        book.loan_snapshot.select(*LOAN_DAY_KEY, "customer_id", "commercial_type_id")
    )
    labelled_df = with_commercial_label(packed_df, book.commercial_type, settings.scope)
    requests_df = with_loan_type_name(book.loan_request, book.loan_type)
    enriched_df = (
        with_customer_type(labelled_df, book.counterparty)
        .join(type_name_per_deal(book.loan_request_dim), "deal_id", "left")
        .join(type_name_per_deal(requests_df, "request_type_name"), "deal_id", "left")
    )
    return unpack_days(enriched_df).select(
        *LOAN_DAY_KEY,
        "loan_type_name",
        "request_type_name",
        "customer_type",
        "commercial_type_label"
    )
