"""Transitions between delinquency buckets from one month-end to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import ABSENT, CURRENT, bucket_label, dpd_bucket
from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.money import booked_balance, sum_money_or_zero
from rollbook.operators.history import union_by_name
from rollbook.operators.readings import select_fact_readings, select_snapshot_readings
from rollbook.operators.scope import filter_eligible_rows
from rollbook.operators.timeline import find_complete_months
from rollbook.settings import DEFAULTS, ONE_DAY, Settings, month_end
from rollbook.sources.book import LoanBook, Source, open_book


def compute_bucket_transitions(book: LoanBook, settings: Settings) -> DataFrame:
    """Aggregate loans and balances by month-end, branch, ``from_threshold`` and ``to_threshold``.

    A month-end row closes its own month and opens the next. It is emitted once for each, so a
    single aggregation merges the two DPD sources and pairs the opening and closing values.
    """
    months = find_complete_months(book.loan_snapshot)
    month_ends = [month_end(month) for month in months]
    is_boundary_date = F.col("as_of").isin(
        sorted({*month_ends, *(month - ONE_DAY for month in months)})
    )
    snapshot = book.loan_snapshot.where(is_boundary_date)
    fact = book.overdue_fact.where(is_boundary_date)
    eligible = filter_eligible_rows(snapshot, book.commercial_type, settings.scope)
    readings = union_by_name(
        select_snapshot_readings(eligible, balance=booked_balance()),
        select_fact_readings(fact),
    )
    stacked = readings.selectExpr(
        "*",
        "stack(2, true, as_of, false, last_day(date_add(as_of, 1))) AS (closes, month_end)",
    )

    pivot_exprs, bucket_exprs = {}, {}
    for boundary, direction, condition in (
        ("opening", "from", "NOT closes"),
        ("closing", "to", "closes"),
    ):
        for column in ("snapshot_dpd", "fact_dpd", "balance"):
            pivot_exprs[f"{boundary}_{column}"] = (
                f"max(if({condition}, {column}, NULL))"
            )
        dpd = f"nvl2({boundary}_snapshot_dpd, coalesce({boundary}_fact_dpd, {boundary}_snapshot_dpd), NULL)"
        bucket_exprs[f"{direction}_threshold"] = dpd_bucket(
            dpd, settings.thresholds, unknown=ABSENT
        )
    return (
        stacked.where(stacked.month_end.isin(month_ends))
        .groupBy(*LOAN_KEY, "month_end")
        .agg(*alias_columns(**pivot_exprs))
        .where("opening_snapshot_dpd IS NOT NULL OR closing_snapshot_dpd IS NOT NULL")
        .groupBy("month_end", "branch_id", *alias_columns(**bucket_exprs))
        .agg(
            *alias_columns(
                loans="count(*)",
                opening_balance=sum_money_or_zero("opening_balance"),
                closing_balance=sum_money_or_zero("closing_balance"),
            )
        )
    )


def month_end_migration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the migration matrix per month and branch, using ``absent`` for entries and exits."""
    return compute_bucket_transitions(open_book(spark, source), settings).select(
        "month_end",
        "branch_id",
        *alias_columns(
            from_bucket=bucket_label("from_threshold", settings.thresholds),
            to_bucket=bucket_label("to_threshold", settings.thresholds),
        ),
        "loans",
        "opening_balance",
        "closing_balance",
    )


def overdue_balance_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile opening to closing overdue principal exactly, per month and branch.

    closing_overdue = opening_overdue + entered + added - cured - exited + changed
    """
    was_overdue = f"from_threshold > {CURRENT}"
    is_overdue = f"to_threshold > {CURRENT}"
    bridge_items = {
        "opening_overdue": (was_overdue, "opening_balance"),
        "entered": (f"from_threshold = {CURRENT} AND {is_overdue}", "closing_balance"),
        "added": (f"from_threshold = {ABSENT} AND {is_overdue}", "closing_balance"),
        "cured": (f"{was_overdue} AND to_threshold = {CURRENT}", "opening_balance"),
        "exited": (f"{was_overdue} AND to_threshold = {ABSENT}", "opening_balance"),
        "changed": (
            f"{was_overdue} AND {is_overdue}",
            "closing_balance - opening_balance",
        ),
        "closing_overdue": (is_overdue, "closing_balance"),
    }
    agg_exprs = {
        name: sum_money_or_zero(f"if({condition}, {amount}, NULL)")
        for name, (condition, amount) in bridge_items.items()
    }
    transitions = compute_bucket_transitions(open_book(spark, source), settings)
    return transitions.groupBy("month_end", "branch_id").agg(
        *alias_columns(**agg_exprs)
    )
