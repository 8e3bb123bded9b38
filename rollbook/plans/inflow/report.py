"""The inflow report, the overall rate, and the detail rows of its numerator and denominator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.labels import TOTAL_MARKER, total_caption
from rollbook.functions.money import BALANCE_TYPE
from rollbook.operators.cohort import (
    EVENT_ROWS,
    eligible_positions,
    track_cohort,
    performing_loans,
    rate_columns,
    uses_fact_dpd,
    with_requests,
)
from rollbook.operators.history import union_by_name
from rollbook.operators.lookups import with_loan_type_name
from rollbook.operators.repeats import repeat_rows
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import LoanBook, Source, open_book

BECAME_OVERDUE = "first_overdue_date IS NOT NULL"

_DESCRIPTIVE_COLUMNS = (
    "contract_no",
    "customer_id",
    "customer_name",
    "loan_type_name",
    "commercial_type_label",
)


def with_loan_types(cohort: DataFrame, book: LoanBook) -> DataFrame:
    """Return one row per loan and requested ``loan_type_name``, weighted by request count."""
    requests = with_loan_type_name(book.loan_request, book.loan_type)
    return with_requests(cohort, requests, ["loan_type_name"])


def routed_dpd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the DPD that determines each eligible loan's cohort membership, and its source."""
    dpd_source = F.when(uses_fact_dpd(settings), "fact").otherwise("snapshot")
    return eligible_positions(open_book(spark, source), settings).select(
        *LOAN_KEY,
        *alias_columns(dpd_source=dpd_source, snapshot_dpd="dpd"),
        "routed_dpd",
    )


def performing_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the denominator rows: current loans with outstanding principal on the opening date."""
    book = open_book(spark, source)
    cohort = with_loan_types(performing_loans(book, settings), book).select(
        *LOAN_KEY,
        "deal_type_id",
        "office_id",
        *_DESCRIPTIVE_COLUMNS,
        "opening_balance",
        "cohort_rows",
    )
    return repeat_rows(cohort, "cohort_rows")


def first_delinquency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort loan's first overdue date in the window, even if it later cured."""
    tracked_cohort = track_cohort(open_book(spark, source), settings)
    return tracked_cohort.where(BECAME_OVERDUE).select(*LOAN_KEY, "first_overdue_date")


def exposure_at_delinquency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the numerator rows: balances on the first overdue date, at opening-date FX rates."""
    book = open_book(spark, source)
    overdue = track_cohort(book, settings).where(BECAME_OVERDUE)
    exposures = with_requests(overdue, book.loan_request).selectExpr(
        *LOAN_KEY,
        "first_overdue_date",
        "opening_balance",
        "event_balance",
        f"{EVENT_ROWS} AS times",
    )
    return repeat_rows(exposures, "times")


def inflow_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the percentage of opening performing principal that became overdue.

    The numerator and rate are null if there is no inflow. The rate can exceed 100 because balances
    can grow after the opening date.
    """
    book = open_book(spark, source)
    return with_requests(track_cohort(book, settings), book.loan_request).agg(
        *rate_columns()
    )


def inflow_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List newly overdue cohort loans by date, followed by a total row with the inflow rate.

    The total's opening balance covers the whole cohort, so it is not the sum of the detail rows.
    """
    book = open_book(spark, source)
    window = settings.window
    tracked_cohort = with_loan_types(track_cohort(book, settings), book)
    columns = [
        "deal_id",
        *_DESCRIPTIVE_COLUMNS,
        "opening_date",
        "first_overdue_date",
        "opening_balance",
        "event_balance",
    ]
    overdue = tracked_cohort.where(BECAME_OVERDUE)
    details = overdue.select(*columns, *alias_columns(sort_order="1", times=EVENT_ROWS))
    summary = tracked_cohort.agg(*rate_columns()).select(
        *alias_columns(
            contract_no=F.lit(TOTAL_MARKER),
            customer_name=F.lit(total_caption(settings)),
            opening_date=F.lit(window.opening_date),
            first_overdue_date=F.lit(window.end),
            opening_balance=f"cast(denominator AS {BALANCE_TYPE})",
            event_balance=f"cast(numerator AS {BALANCE_TYPE})",
            denominator=f"cast(denominator AS {BALANCE_TYPE})",
            numerator=f"cast(numerator AS {BALANCE_TYPE})",
            inflow_rate_pct="inflow_rate_pct",
            sort_order="2",
            times="1L",
        )
    )
    sort_columns = ["sort_order", "first_overdue_date", "deal_id", "contract_no"]
    return repeat_rows(union_by_name(details, summary), "times", sort_columns).select(
        *columns, "denominator", "numerator", "inflow_rate_pct", "sort_order"
    )
