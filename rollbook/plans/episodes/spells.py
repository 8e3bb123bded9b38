"""Delinquency episodes, their duration, and relapse rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.buckets import dpd_bucket
from rollbook.functions.columns import alias_columns
from rollbook.operators.episodes import build_default_spells, build_overdue_episodes
from rollbook.operators.readings import bucket_dpd, build_dpd_runs
from rollbook.operators.timeline import latest_date
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def delinquency_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delinquency episode with its maximum DPD and cure date, if any."""
    book = open_book(spark, source)
    return build_overdue_episodes(build_dpd_runs(book.loan_snapshot, book.overdue_fact))


def default_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    probation_days: int = 30,
) -> DataFrame:
    """Every default, cured only once the loan has stayed current through a probation period.

    This is cure as supervisors understand it. One payment ends a delinquency episode, but a loan
    that falls behind again during its probation is still in the same default.
    """
    book = bucket_dpd(open_book(spark, source), [1], exact_from=settings.default_dpd)
    runs = build_dpd_runs(book.loan_snapshot, book.overdue_fact)
    return build_default_spells(runs, settings.default_dpd, probation_days)


def time_to_cure_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of episodes still overdue, by start month and days elapsed.

    Uses the Kaplan-Meier estimator: open episodes are right-censored at their last observed date.
    Episodes with no observed start have an unknown duration and are excluded.
    """
    duration_counts = (
        delinquency_episodes(spark, bucket_dpd(open_book(spark, source), [1]))
        .where("start_seen")
        .groupBy(
            *alias_columns(
                start_month="trunc(start_date, 'MM')",
                day_number="datediff(coalesce(cure_date, last_date), start_date)",
            )
        )
        .agg(*alias_columns(ended="count(*)", cured="count(cure_date)"))
    )
    month_window = Window.partitionBy("start_month")
    survival_rate = F.product(F.expr("1 - cured / at_risk")).over(
        month_window.orderBy("day_number")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("ended").over(month_window.orderBy(F.desc("day_number")))
        )
        .where("cured > 0")
        .select("start_month", "day_number", "at_risk", "cured")
        .withColumn("still_overdue", survival_rate)
    )


def relapse_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    within_days: int = 30,
) -> DataFrame:
    """Compute the share of cures that relapse, by cure month and maximum DPD bucket.

    A relapse is a new episode starting at most ``within_days`` after the cure. Cures too recent to
    have been observed for that long are excluded.
    """
    book = open_book(spark, source)
    max_date = latest_date(book.loan_snapshot, book.overdue_fact)
    next_start = (
        "lead(start_date) OVER (PARTITION BY deal_id, branch_id ORDER BY start_date)"
    )
    return (
        delinquency_episodes(spark, bucket_dpd(book, {1, *settings.thresholds}))
        .withColumn("days_clear", F.expr(f"datediff({next_start}, cure_date)"))
        .where(F.date_add("cure_date", within_days) <= max_date)
        .groupBy(
            *alias_columns(
                cure_month="trunc(cure_date, 'MM')",
                threshold=dpd_bucket("max_dpd", settings.thresholds),
            )
        )
        .agg(
            *alias_columns(
                cures="count(*)", relapses=f"count_if(days_clear <= {within_days})"
            )
        )
        .selectExpr("*", "relapses / cures AS relapse_rate")
    )
