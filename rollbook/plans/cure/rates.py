"""Aggregate rates and totals derived from the loan-level cure report."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.functions.labels import transition
from rollbook.functions.money import safe_ratio, sum_money_or_zero
from rollbook.operators.entries import crossings, first_entries, worst_entries
from rollbook.operators.history import LAST_DAY, date_ordered_window, totals_by_day
from rollbook.operators.panel import (
    LOAN_MONTH_KEY,
    build_cure_panel,
    build_monthly_panels,
)
from rollbook.operators.readings import bucket_dpd, build_dpd_runs
from rollbook.operators.timeline import (
    intervals_to_runs,
    build_calendar,
    find_complete_months,
)
from rollbook.plans.cure.report import build_cure_rows, entry_columns
from rollbook.settings import DEFAULTS, ONE_DAY, Settings, month_end
from rollbook.sources.book import Source, open_book

_MONEY_TYPE = "decimal(38,2)"


def _build_roll_and_cure_aggs(roll_step: int) -> list[Column]:
    """Build count, balance and rate aggregates for report rows with a first-period entry."""
    is_rolled = f"p2_threshold - p1_threshold = {roll_step}"
    is_cured = "p2_threshold IS NULL"
    rolled_balance, cured_balance = (
        f"if({condition}, p1_balance, 0)" for condition in (is_rolled, is_cured)
    )
    return alias_columns(
        loans="count(*)",
        rolled_loans=f"count_if({is_rolled})",
        cured_loans=f"count_if({is_cured})",
        balance=sum_money_or_zero("p1_balance", _MONEY_TYPE),
        rolled_balance=sum_money_or_zero(rolled_balance, _MONEY_TYPE),
        cured_balance=sum_money_or_zero(cured_balance, _MONEY_TYPE),
        roll_rate=safe_ratio(f"sum({rolled_balance})", "sum(p1_balance)"),
        cure_rate=safe_ratio(f"sum({cured_balance})", "sum(p1_balance)"),
    )


def roll_cure_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute roll and cure rates of first-period entries by product and bucket.

    Subtotal rows are labelled ``ALL``.
    """
    return (
        build_cure_rows(
            bucket_dpd(open_book(spark, source), settings.thresholds), settings
        )
        .where("p1_threshold IS NOT NULL")
        .cube("product_group", "p1_bucket")
        .agg(*_build_roll_and_cure_aggs(settings.roll_step))
        .fillna("ALL", ["product_group", "p1_bucket"])
    )


def roll_rate_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute roll and cure rates by bucket for every complete month, with a month-end cutoff."""
    book = bucket_dpd(open_book(spark, source), settings.thresholds)
    panels_df = build_monthly_panels(
        book, settings, find_complete_months(book.loan_snapshot, span=2)
    )
    return (
        worst_entries(panels_df, settings.thresholds, LOAN_MONTH_KEY)
        .where("p1_threshold IS NOT NULL")
        .select("report_month", *entry_columns(settings.thresholds))
        .groupBy("report_month", "p1_bucket")
        .agg(*_build_roll_and_cure_aggs(settings.roll_step))
    )


def entry_transition_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate the two periods' worst bucket entries to break down the "other" status."""
    book = bucket_dpd(open_book(spark, source), settings.thresholds)
    return (
        worst_entries(
            build_cure_panel(book, settings, balances=True), settings.thresholds
        )
        .select(entry_columns(settings.thresholds))
        .fillna("none", ["p1_bucket", "p2_bucket"])
        .groupBy("p1_bucket", "p2_bucket")
        .agg(
            *alias_columns(
                loans="count(*)",
                p1_balance=sum_money_or_zero("p1_balance", _MONEY_TYPE),
                p2_balance=sum_money_or_zero("p2_balance", _MONEY_TYPE),
            )
        )
        .withColumn(
            "share",
            F.col("loans") / F.sum("loans").over(Window.partitionBy("p1_bucket")),
        )
    )


def matured_roll_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    follow_days: int = 31,
) -> DataFrame:
    """Compute roll rates over a fixed-length observation window after each first-period entry.

    The report's cutoff leaves late entries no time to roll. Here each entry is tracked past the
    cutoff, regardless of eligibility, and classified as rolled, repaid or unresolved.
    """
    next_thresholds = (
        threshold + settings.roll_step for threshold in settings.thresholds
    )
    book = bucket_dpd(
        open_book(spark, source), {*settings.thresholds, *next_thresholds}
    )
    periods = settings.periods
    crossings_df = crossings(
        build_cure_panel(book, settings, balances=True), settings.thresholds
    )
    entries_df = first_entries(
        crossings_df.where(f"period = 1 AND threshold < {settings.thresholds[-1]}")
    )

    in_follow_up = in_date_range(
        periods.p1_start + ONE_DAY, periods.p1_end + timedelta(days=follow_days)
    )
    follow_up_df = build_dpd_runs(
        book.loan_snapshot.where(in_follow_up), book.overdue_fact.where(in_follow_up)
    )
    overlaps = (
        f"{LAST_DAY} > entry_date AND as_of <= date_add(entry_date, {follow_days})"
    )
    outcomes_df = (
        entries_df.join(follow_up_df, LOAN_KEY, "left")
        .groupBy(*LOAN_KEY, "threshold", "balance")
        .agg(
            *alias_columns(
                deepened=f"count_if({overlaps} AND dpd >= threshold + {settings.roll_step}) > 0",
                cleared=f"count_if({overlaps} AND dpd <= 0) > 0",
            )
        )
    )
    return (
        outcomes_df.groupBy("threshold")
        .agg(
            *alias_columns(
                entries="count(*)",
                rolled="count_if(deepened)",
                repaid="count_if(cleared AND NOT deepened)",
                unresolved="count_if(NOT cleared AND NOT deepened)",
                balance=sum_money_or_zero("balance"),
                rolled_balance=sum_money_or_zero("if(deepened, balance, NULL)"),
            )
        )
        .withColumn("roll_rate", safe_ratio("rolled_balance", "balance"))
    )


def cure_status_by_cutoff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count loans by report status for every possible cutoff date in the second period's month.

    To avoid rerunning the report per cutoff, each status is counted over its validity interval. A
    loan appears on its first eligible day and changes status only when it crosses a threshold.
    """
    start_date = settings.periods.p2_start
    end_date = month_end(settings.periods.end)
    book = bucket_dpd(open_book(spark, source), settings.thresholds)
    panel_df = build_cure_panel(book, settings.with_cutoff(end_date))
    history_window = date_ordered_window()
    statuses_df = crossings(panel_df, settings.thresholds).withColumns(
        {
            "p1_threshold": F.expr("max(if(period = 1, threshold, NULL))").over(
                history_window
            ),
            "p2_threshold": F.expr("max(if(period = 2, threshold, NULL))").over(
                history_window
            ),
            "next_crossing": F.lead("as_of").over(history_window),
        }
    )
    status_runs_df = intervals_to_runs(
        statuses_df,
        "greatest(as_of, first_listed)",
        "next_crossing",
        start_date,
        end_date,
    )
    counts_df = totals_by_day(
        status_runs_df.withColumn("move", transition(settings.roll_step)),
        [],
        rolled="count_if(move = 'rolled')",
        cured="count_if(move = 'cured')",
        new_entries="count_if(move = 'new_entry')",
        other_loans="count_if(move = 'other')",
    )
    cutoffs_df = build_calendar(spark, start_date, end_date).join(
        counts_df, "as_of", "left"
    )
    return cutoffs_df.fillna(0).withColumnRenamed("as_of", "cutoff_date")
