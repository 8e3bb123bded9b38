"""The inflow cohort: loans that are current on an opening date, tracked to their first delinquency.

Inflow metrics count every duplicate snapshot, fact and request row, and the duplicate counts
multiply. Joining the duplicates would fan out into a single skewed task, so each loan stays one row
with weights for the number of report rows it represents:

* ``cohort_rows``: how many times its opening balance is counted in the denominator;
* ``event_copies``: how many times each of those rows is counted in the numerator.

Multiple windows can be processed in one pass, as long as they do not overlap. A row's
``opening_date`` identifies its window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.functions.money import booked_balance, nominal_minor, percent, sum_money
from rollbook.operators.history import union_by_name
from rollbook.operators.scope import is_covered_deal_type, filter_eligible_rows
from rollbook.operators.valuation import revalue_fixed
from rollbook.settings import InflowWindow, Settings
from rollbook.sources.book import LoanBook

COHORT_KEY = [*LOAN_KEY, "opening_date"]
OPENING_AMOUNT = "opening_balance * cohort_rows"
EVENT_ROWS = "cohort_rows * event_copies"
EVENT_AMOUNT = f"event_balance * ({EVENT_ROWS})"

# Columns retained from each loan's opening row. Spark prunes those that a job does not use.
_OPENING_DETAIL_COLUMNS = (
    "deal_type_id",
    "office_id",
    "contract_no",
    "customer_id",
    "customer_name",
    "commercial_type_label",
    "label_excluded",
    "loaded_at",
)
_VALUATION_COLUMNS = ("balance", "currency_id", "nominal_minor", "booked_balance")


def uses_fact_dpd(settings: Settings) -> Column:
    """Return whether a row's branch takes its DPD from the fact table instead of the snapshot."""
    return F.col("branch_id").isin(list(settings.fact_branches))


def _revalue_at_opening_rate(df: DataFrame, book: LoanBook) -> DataFrame:
    return revalue_fixed(df, book.fx_rate, "opening_date").withColumns(
        {"nominal_minor": nominal_minor(), "booked_balance": booked_balance()}
    )


def _first_non_null(columns: Sequence[str]) -> list[Column]:
    return alias_columns(**{column: f"first({column}, true)" for column in columns})


def opening_positions(
    snapshot: DataFrame, fact: DataFrame, book: LoanBook, settings: Settings
) -> DataFrame:
    """Deduplicate the labelled opening ``snapshot`` per loan, with ``routed_dpd`` and its balance.

    ``fact`` holds the fact rows for the same dates. Fact branches never fall back to the snapshot
    DPD, which can be stale for them. A missing DPD defaults to 0 for either source.
    """
    detail_cols = [*_OPENING_DETAIL_COLUMNS, *_VALUATION_COLUMNS, "dpd"]
    revalued = _revalue_at_opening_rate(
        snapshot.withColumnRenamed("as_of", "opening_date"), book
    )
    fact = fact.where(uses_fact_dpd(settings)).selectExpr(
        *LOAN_KEY,
        "as_of AS opening_date",
        "dpd AS fact_dpd",
        "loaded_at AS fact_loaded_at",
    )
    routed_dpd = F.when(uses_fact_dpd(settings), F.col("fact_dpd")).otherwise(
        F.col("dpd")
    )
    return (
        union_by_name(
            revalued.selectExpr(*COHORT_KEY, *detail_cols, "true AS in_snapshot"), fact
        )
        .groupBy(*COHORT_KEY)
        .agg(
            *alias_columns(
                copies="count(in_snapshot)", fact_copies="count_if(in_snapshot IS NULL)"
            ),
            *_first_non_null([*detail_cols, "fact_dpd", "fact_loaded_at"]),
        )
        .where("copies > 0")
        .withColumns(
            {
                "routed_dpd": F.coalesce(routed_dpd, F.lit(0)),
                "cohort_rows": F.expr("copies * greatest(fact_copies, 1)"),
            }
        )
        .withColumnRenamed("balance", "opening_balance")
    )


def eligible_positions(
    book: LoanBook, settings: Settings, windows: Sequence[InflowWindow] | None = None
) -> DataFrame:
    """Return :func:`opening_positions` for the loans that are in scope on an opening date."""
    windows = [settings.window] if windows is None else windows
    is_opening_date = F.col("as_of").isin([window.opening_date for window in windows])
    snapshot = filter_eligible_rows(
        book.loan_snapshot.where(is_opening_date), book.commercial_type, settings.scope
    )
    return opening_positions(
        snapshot, book.overdue_fact.where(is_opening_date), book, settings
    )


def performing_loans(
    book: LoanBook, settings: Settings, windows: Sequence[InflowWindow] | None = None
) -> DataFrame:
    """Return the cohort: eligible loans with outstanding principal and a routed DPD of exactly 0."""
    positions = eligible_positions(book, settings, windows)
    return positions.where("routed_dpd = 0 AND opening_balance > 0")


def observation_rows(
    book: LoanBook, settings: Settings, windows: Sequence[InflowWindow] | None = None
) -> DataFrame:
    """Return the daily rows within the windows from each branch's DPD source. Supports streaming.

    Scope is fixed on the opening date, except that a snapshot row must still have a covered deal
    type. Snapshot rows are revalued at the opening date's FX rate; fact rows have no amounts.
    """
    windows = [settings.window] if windows is None else windows
    in_any_window = F.lit(False)
    opening_date = F.lit(None).cast("date")
    for window in windows:
        in_window = in_date_range(window.start, window.end)
        in_any_window |= in_window
        opening_date = F.when(in_window, window.opening_date).otherwise(opening_date)

    is_fact_branch = uses_fact_dpd(settings)
    snapshot = book.loan_snapshot.where(
        in_any_window & ~is_fact_branch & is_covered_deal_type(settings.scope)
    )
    revalued = _revalue_at_opening_rate(
        snapshot.withColumn("opening_date", opening_date), book
    )
    fact = book.overdue_fact.where(in_any_window & is_fact_branch).withColumn(
        "opening_date", opening_date
    )
    columns = [*COHORT_KEY, "as_of", "dpd", "loaded_at"]
    return union_by_name(
        revalued.select(*columns, *_VALUATION_COLUMNS), fact.select(*columns)
    )


def overdue_days(observations: DataFrame) -> DataFrame:
    """Deduplicate overdue :func:`observation_rows` per loan-day, with the row count in ``copies``."""
    return (
        observations.where("dpd >= 1")
        .groupBy(*COHORT_KEY, "as_of")
        .agg(
            *alias_columns(copies="count(*)"),
            *_first_non_null(["loaded_at", *_VALUATION_COLUMNS]),
        )
    )


def first_delinquencies(observations: DataFrame) -> DataFrame:
    """Return each loan's ``first_overdue_date`` and that day's row count and valuation as ``event_*``."""
    event_exprs = {
        f"event_{name}": f"min_by({name}, as_of)"
        for name in ("copies", *_VALUATION_COLUMNS)
    }
    return (
        overdue_days(observations)
        .groupBy(*COHORT_KEY)
        .agg(*alias_columns(first_overdue_date="min(as_of)", **event_exprs))
    )


def carry_forward_opening_value(cohort: DataFrame, settings: Settings) -> DataFrame:
    """Fill ``event_*`` from the opening row for overdue fact-branch loans, which lack daily balances."""
    fill_values = {name: F.col(name) for name in _VALUATION_COLUMNS}
    fill_values |= {"balance": F.col("opening_balance"), "copies": F.lit(1)}
    needs_fill = uses_fact_dpd(settings) & F.expr("first_overdue_date IS NOT NULL")
    existing_cols = cohort.columns
    return cohort.withColumns(
        {
            f"event_{name}": F.when(needs_fill, value).otherwise(F.col(f"event_{name}"))
            for name, value in fill_values.items()
            if f"event_{name}" in existing_cols
        }
    )


def track_cohort(
    book: LoanBook, settings: Settings, windows: Sequence[InflowWindow] | None = None
) -> DataFrame:
    """Return one row per cohort loan, with its first delinquency if it has one."""
    events = first_delinquencies(observation_rows(book, settings, windows))
    cohort = performing_loans(book, settings, windows).join(events, COHORT_KEY, "left")
    return carry_forward_opening_value(cohort, settings)


def with_requests(
    cohort: DataFrame, requests: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Multiply each loan's ``cohort_rows`` by its deal's request count, or by 1 if it has none.

    Each loan expands to one row per distinct value of the request columns in ``split_by``.
    """
    request_counts = requests.groupBy("deal_id", *split_by).agg(
        *alias_columns(requests="count(*)")
    )
    return cohort.join(request_counts, "deal_id", "left").withColumn(
        "cohort_rows", F.expr("cohort_rows * coalesce(requests, 1)")
    )


def rate_columns(
    opening_expr: str = OPENING_AMOUNT, event_expr: str = EVENT_AMOUNT
) -> list[Column]:
    """Return the aggregate columns ``denominator``, ``numerator`` and ``inflow_rate_pct``."""
    return alias_columns(
        denominator=sum_money(opening_expr),
        numerator=sum_money(event_expr),
        inflow_rate_pct=percent(f"sum({event_expr})", f"sum({opening_expr})"),
    )
