"""Daily distribution of the loan book across delinquency buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import bucket_label, dpd_bucket
from rollbook.functions.columns import alias_columns
from rollbook.functions.money import booked_balance, safe_ratio, sum_money_or_zero
from rollbook.operators.history import cumulative_window, totals_by_day
from rollbook.operators.readings import (
    PREFERRED_DPD,
    bucket_dpd,
    build_dpd_runs,
    build_eligible_runs,
)
from rollbook.operators.scope import is_eligible, with_commercial_label
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def daily_bucket_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ageing table: eligible loan count and booked principal per day, branch and bucket.

    Days without a snapshot row are not filled.
    """
    book = bucket_dpd(open_book(spark, source), settings.thresholds)
    runs = build_eligible_runs(book, settings.scope, balance=booked_balance())
    totals = totals_by_day(
        runs.withColumn("threshold", dpd_bucket("dpd", settings.thresholds)),
        ["branch_id", "threshold"],
        loans="count(*)",
        balance=sum_money_or_zero("balance"),
    )
    bucket = bucket_label("threshold", settings.thresholds)
    return totals.select(
        "as_of", "branch_id", *alias_columns(bucket=bucket), "loans", "balance"
    )


def portfolio_at_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    depths: Sequence[int] = (1, 31, 91),
) -> DataFrame:
    """Compute the share of booked principal at or above each DPD in ``depths``, per day and branch.

    On days present only in the fact table, balance and eligibility are forward-filled from the
    loan's latest snapshot row, so branches with only month-end snapshots also get daily values.
    """
    book = bucket_dpd(open_book(spark, source), depths)
    runs = build_dpd_runs(
        with_commercial_label(book.loan_snapshot, book.commercial_type, settings.scope),
        book.overdue_fact,
        eligible=is_eligible(settings.scope),
        balance=F.coalesce(booked_balance(), F.lit(0)),
    )
    history_window = cumulative_window()
    filled_runs = runs.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(history_window)
            for name in ("eligible", "balance", "snapshot_dpd")
        }
    )
    par_exprs = {
        f"par_{days}": f"sum(if({PREFERRED_DPD} >= {days}, balance, 0))"
        for days in depths
    }
    totals = totals_by_day(
        filled_runs.where("eligible"),
        ["branch_id"],
        loans="count(*)",
        balance=sum_money_or_zero("balance"),
        **par_exprs,
    )
    return totals.withColumns({name: safe_ratio(name, "balance") for name in par_exprs})
