"""Audits for gaps, DPD jumps and mismatches in the daily feeds, including out-of-scope loans."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import is_month_end
from rollbook.functions.money import (
    BALANCE_TYPE,
    booked_balance,
    safe_ratio,
    legacy_principal,
    sum_money,
)
from rollbook.operators.cohort import uses_fact_dpd
from rollbook.operators.history import (
    LAST_DAY,
    preceding_window,
    expand_runs,
    date_ordered_window,
    merge_runs,
    cumulative_window,
    union_by_name,
    totals_by_day,
)
from rollbook.operators.readings import build_dpd_runs
from rollbook.operators.timeline import collect_distinct_dates, latest_date
from rollbook.operators.valuation import revalue_daily
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book
from rollbook.sources.schemas import FEEDS

_RECONCILIATION_CONDITIONS = {
    "snapshot_only": "in_fact IS NULL",
    "fact_only": "snapshot_dpd IS NULL",
    "fact_null": "snapshot_dpd IS NOT NULL AND in_fact AND fact_dpd IS NULL",
    "equal_days": "fact_dpd = snapshot_dpd",
    "fact_higher": "fact_dpd > snapshot_dpd",
    "snapshot_higher": "fact_dpd < snapshot_dpd",
    "status_differs": "(fact_dpd >= 1) != (snapshot_dpd >= 1)",
}


def dpd_source_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count loan-days by DPD source coverage and agreement, per branch and month."""
    book = open_book(spark, source)
    return (
        build_dpd_runs(book.loan_snapshot, book.overdue_fact)
        .groupBy("branch_id", *alias_columns(report_month="trunc(as_of, 'MM')"))
        .agg(
            *alias_columns(
                **{
                    name: f"sum(if({condition}, days, 0))"
                    for name, condition in _RECONCILIATION_CONDITIONS.items()
                }
            )
        )
    )


def dpd_jump_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find loan-days where a source's DPD rose by more than the days since its previous value."""
    book = open_book(spark, source)
    feed_dfs = [
        book.table(table)
        .where("dpd IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name", *LOAN_DAY_KEY, "greatest(dpd, 0) AS dpd"
        )
        for table in FEEDS
    ]
    key_columns = [*LOAN_KEY, "table_name"]
    history_window = date_ordered_window(key_columns)
    return (
        merge_runs(union_by_name(*feed_dfs), key_columns)
        .select(
            "table_name",
            *LOAN_DAY_KEY,
            *alias_columns(
                prev_date=F.expr(f"lag({LAST_DAY})").over(history_window),
                prev_dpd=F.lag("dpd").over(history_window),
            ),
            "dpd",
        )
        .where("dpd - prev_dpd > datediff(as_of, prev_date)")
        .selectExpr("*", "dpd - prev_dpd - datediff(as_of, prev_date) AS excess_days")
    )


def snapshot_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date gaps between a loan's snapshot rows, and the fact table's coverage of each gap."""
    book = open_book(spark, source)
    snapshot_days_df = book.loan_snapshot.selectExpr(
        *LOAN_DAY_KEY, "true AS in_snapshot"
    )
    non_null_fact_df = book.overdue_fact.where("dpd IS NOT NULL")
    fact_days_df = non_null_fact_df.selectExpr(*LOAN_DAY_KEY, "dpd >= 1 AS overdue")
    # A gap's fact rows and the snapshot run that ends it share a gap_start, so they group together.
    gap_start = F.expr("max(if(in_snapshot, date_add(as_of, days), NULL))").over(
        preceding_window()
    )
    next_snapshot_date = "min(if(in_snapshot, as_of, NULL))"
    return (
        merge_runs(union_by_name(snapshot_days_df, fact_days_df))
        .withColumn("gap_start", gap_start)
        .groupBy(*LOAN_KEY, "gap_start")
        .agg(
            *alias_columns(
                gap_end=f"date_sub({next_snapshot_date}, 1)",
                missing_days=f"datediff({next_snapshot_date}, gap_start)",
                covered_days="sum(if(in_snapshot, 0, days))",
                overdue_days="sum(if(in_snapshot IS NULL AND overdue, days, 0))",
            )
        )
        .where("missing_days > 0")
    )


def _compute_daily_coverage(snapshot_df: DataFrame) -> DataFrame:
    """Count loans per branch and day, from the branch's first date to the snapshot's last: present
    (``listed``), missing between two rows (``skipped``), and on their last row (``ending``).
    """
    spans_df = (
        merge_runs(snapshot_df.selectExpr(*LOAN_DAY_KEY, "'listed' AS kind"))
        .withColumn("resumes", F.lead("as_of").over(date_ordered_window()))
        .selectExpr(
            "branch_id",
            f"""stack(3,
                      kind, as_of, days,
                      'skipped', date_add(as_of, days), datediff(resumes, as_of) - days,
                      'ending', {LAST_DAY}, int(resumes IS NULL)
                ) AS (kind, as_of, days)""",
        )
    )
    calendar_df = (
        snapshot_df.groupBy("branch_id")
        .agg(*alias_columns(as_of="min(as_of)"))
        .withColumn("days", F.datediff(latest_date(snapshot_df), "as_of") + 1)
    )
    count_exprs = {
        kind: f"count_if(kind = '{kind}')" for kind in ("listed", "skipped", "ending")
    }
    return totals_by_day(
        union_by_name(spans_df.where("days > 0"), calendar_df),
        ["branch_id"],
        **count_exprs,
    )


def branch_snapshot_outages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    outage_share: float = 0.5,
) -> DataFrame:
    """Count the open loans missing from the snapshot, per day and branch.

    Check this before publishing: an ``outage`` on an opening or baseline date shrinks the cohort or
    creates false bucket entries. Branches that use fact DPD are only expected on month-ends.

    A loan is treated as closed after its last row, unless its branch lost more than
    ``outage_share`` of its rows at once and has not recovered. In that case the outage is ongoing
    and the affected loans stay open.
    """
    key_columns = ["branch_id"]
    is_expected = ~uses_fact_dpd(settings) | is_month_end()
    delivered_count = F.when(is_expected, F.col("listed"))
    descending_window = Window.partitionBy(*key_columns).orderBy(F.desc("as_of"))
    max_later_count = F.max(delivered_count).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ongoing_outage_loans = F.expr("sum(if(collapsed, ending, 0))").over(
        preceding_window(key_columns)
    )
    return (
        _compute_daily_coverage(open_book(spark, source).loan_snapshot)
        .withColumn("collapses", max_later_count < (1 - outage_share) * delivered_count)
        .withColumn(
            "collapsed", F.bool_or("collapses").over(cumulative_window(key_columns))
        )
        .withColumn(
            "missing_loans", F.col("skipped") + F.zeroifnull(ongoing_outage_loans)
        )
        .selectExpr(
            "as_of",
            "branch_id",
            "listed + missing_loans AS open_loans",
            "missing_loans",
        )
        .where(is_expected & (F.col("open_loans") > 0))
        .selectExpr("*", f"missing_loans > {outage_share}D * open_loans AS outage")
    )


def booked_rate_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the drift between booked and revalued amounts, per day and foreign currency.

    Both reports fall back to booked amounts when an FX rate is missing. This estimates the
    resulting error from the days that have a rate.
    """
    book = open_book(spark, source)
    foreign_currency_df = book.loan_snapshot.where(
        f"currency_id != {settings.local_currency}"
    )
    return (
        revalue_daily(foreign_currency_df, book.fx_rate, settings.local_currency)
        .where("basis = 'revalued'")
        .groupBy(*LOAN_DAY_KEY, "currency_id")
        .agg(
            *alias_columns(revalued="first(balance)", booked=F.first(booked_balance()))
        )
        .where("revalued IS NOT NULL AND booked IS NOT NULL")
        .groupBy("as_of", "currency_id")
        .agg(
            *alias_columns(
                loans="count(*)",
                revalued_balance=sum_money("revalued"),
                booked_balance=sum_money("booked"),
                drift=safe_ratio("sum(booked) - sum(revalued)", "sum(revalued)"),
            )
        )
    )


def cutover_reconciliation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find loan-days where the legacy and new systems disagree, on the dates that both cover."""
    book = open_book(spark, source)
    overlap_df = book.loan_snapshot.where(
        F.col("as_of").isin(collect_distinct_dates(book.legacy_snapshot))
    )
    is_overlap_date = F.col("as_of").isin(collect_distinct_dates(overlap_df))
    snapshot_df = revalue_daily(
        overlap_df, book.fx_rate, settings.local_currency
    ).selectExpr(*LOAN_DAY_KEY, "true AS in_snapshot", "balance AS new_balance")
    legacy_df = book.legacy_snapshot.where(is_overlap_date).select(
        *LOAN_DAY_KEY, *alias_columns(in_legacy="true", old_balance=legacy_principal())
    )
    finding = f"""CASE WHEN in_snapshot IS NULL THEN 'legacy_only'
                       WHEN in_legacy IS NULL THEN 'snapshot_only'
                       WHEN difference IS NULL THEN 'null_balance'
                       WHEN abs(difference) > {tolerance:f} THEN 'differs' END"""
    mismatches_df = (
        merge_runs(union_by_name(snapshot_df, legacy_df))
        .withColumn(
            "difference", F.expr(f"cast(new_balance - old_balance AS {BALANCE_TYPE})")
        )
        .withColumn("finding", F.expr(finding))
        .where("finding IS NOT NULL")
    )
    return expand_runs(mismatches_df).select(
        *LOAN_DAY_KEY, "old_balance", "new_balance", "difference", "finding"
    )
