"""Overdue episodes and default spells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.operators.history import (
    LAST_DAY,
    preceding_window,
    date_ordered_window,
    cumulative_window,
)


def build_overdue_episodes(runs: DataFrame) -> DataFrame:
    """Group runs with a non-null ``dpd`` into episodes in which every observed day is overdue.

    Missing days never end an episode. It ends on the next day the loan is current, which is its
    ``cure_date``. ``start_seen`` is false if the loan was overdue when it was first observed.
    """
    # Gaps and islands: an episode and its cure day share the same count of preceding current runs.
    current_before = F.expr("count(if(dpd <= 0, 1, NULL))").over(preceding_window())
    return (
        runs.where("dpd IS NOT NULL")
        .withColumn("current_before", current_before)
        .groupBy(*LOAN_KEY, "current_before")
        .agg(
            *alias_columns(
                start_date="min(if(dpd >= 1, as_of, NULL))",
                last_date=f"max(if(dpd >= 1, {LAST_DAY}, NULL))",
                observed_days="sum(if(dpd >= 1, days, 0))",
                max_dpd="max(dpd)",
                cure_date="min(if(dpd <= 0, as_of, NULL))",
                start_seen="current_before > 0",
            )
        )
        .where("max_dpd >= 1")
        .drop("current_before")
    )


def build_default_spells(
    runs: DataFrame, default_dpd: int, probation_days: int
) -> DataFrame:
    """Group runs with a non-null ``dpd`` into default spells, which end only after probation.

    Probation starts when the loan becomes current. It fails if the loan is overdue again before
    being observed current at least ``probation_days`` later. The date of that observation is the
    spell's ``cure_date``.
    """
    dpd = F.col("dpd")
    prev_dpd = F.lag("dpd").over(date_ordered_window())
    becomes_current = (dpd <= 0) & (F.coalesce("prev_dpd", F.lit(1)) >= 1)
    current_since = F.max(F.when(becomes_current, F.col("as_of"))).over(
        cumulative_window()
    )
    passes_probation = (dpd <= 0) & (F.col("probation_end") <= F.expr(LAST_DAY))
    # A spell and the run that cures it share the same count of preceding passed probations.
    spell_key = [*LOAN_KEY, "passed_before"]
    return (
        runs.where(dpd.isNotNull())
        .withColumn("prev_dpd", prev_dpd)
        .withColumn("probation_end", F.date_add(current_since, probation_days))
        .withColumn(
            "passed_on", F.when(passes_probation, F.greatest("as_of", "probation_end"))
        )
        .withColumn("passed_before", F.count("passed_on").over(preceding_window()))
        .withColumn(
            "in_default", F.max(dpd).over(preceding_window(spell_key)) >= default_dpd
        )
        .groupBy(*spell_key)
        .agg(
            *alias_columns(
                default_date=F.min(F.when(dpd >= default_dpd, F.col("as_of"))),
                max_dpd="max(dpd)",
                failed_probations="count_if(in_default AND dpd >= 1 AND prev_dpd <= 0)",
                cure_date="min(passed_on)",
            )
        )
        .where("default_date IS NOT NULL")
        .drop("passed_before")
    )
