"""DPD readings for each loan-day from the snapshot and the fact table.

A null DPD in the snapshot means the loan is current and is read as 0, so after merging,
``snapshot_dpd`` is null exactly where there is no snapshot row. A null DPD in the fact table means
"unknown", so its rows also have an ``in_fact`` flag.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.buckets import dpd_bucket
from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import merge_runs, union_by_name
from rollbook.operators.scope import filter_eligible_rows
from rollbook.settings import Scope
from rollbook.sources.book import LoanBook

SNAPSHOT_DPD = "coalesce(dpd, 0)"

# A non-null fact DPD takes precedence over the snapshot.
PREFERRED_DPD = "coalesce(fact_dpd, snapshot_dpd)"


def bucket_dpd(
    book: LoanBook, thresholds: Collection[int], *, exact_from: int | None = None
) -> LoanBook:
    """Return the book with each non-null DPD rounded down to the nearest threshold, or to 0.

    An overdue loan's DPD changes daily, but its bucket does not, so bucketing lets overdue days
    form long runs too. Results are unchanged for jobs that only compare DPD with these thresholds.
    A DPD of ``exact_from`` or more is not rounded.
    """
    should_bucket = (
        F.col("dpd").isNotNull() if exact_from is None else F.col("dpd") < exact_from
    )
    bucketed_dpd = F.when(
        should_bucket, dpd_bucket("dpd", sorted(thresholds))
    ).otherwise(F.col("dpd"))
    return book.replace(
        loan_snapshot=book.loan_snapshot.withColumn("dpd", bucketed_dpd),
        overdue_fact=book.overdue_fact.withColumn("dpd", bucketed_dpd),
    )


def select_snapshot_readings(
    snapshot: DataFrame, **extra_cols: str | Column
) -> DataFrame:
    """Select the loan-day key, ``snapshot_dpd`` and ``extra_cols`` from the snapshot."""
    return snapshot.select(
        *LOAN_DAY_KEY, *alias_columns(snapshot_dpd=SNAPSHOT_DPD, **extra_cols)
    )


def select_fact_readings(fact: DataFrame) -> DataFrame:
    """Select the loan-day key, ``in_fact`` and ``fact_dpd`` from the fact table."""
    return fact.selectExpr(*LOAN_DAY_KEY, "true AS in_fact", "dpd AS fact_dpd")


def build_dpd_runs(
    snapshot: DataFrame, fact: DataFrame, **extra_cols: str | Column
) -> DataFrame:
    """Build runs over all loan-days in either source, with both readings and the preferred ``dpd``.

    ``dpd`` is null on days that have only a fact row with a null DPD. ``extra_cols`` are
    computed on the snapshot's rows.
    """
    runs = merge_runs(
        union_by_name(
            select_snapshot_readings(snapshot, **extra_cols), select_fact_readings(fact)
        )
    )
    return runs.withColumn("dpd", F.expr(PREFERRED_DPD))


def build_eligible_runs(
    book: LoanBook, scope: Scope, **extra_cols: str | Column
) -> DataFrame:
    """Apply :func:`build_dpd_runs`, keeping only the days that have an eligible snapshot row."""
    eligible = filter_eligible_rows(book.loan_snapshot, book.commercial_type, scope)
    return build_dpd_runs(eligible, book.overdue_fact, **extra_cols).where(
        "snapshot_dpd IS NOT NULL"
    )
