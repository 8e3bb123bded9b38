"""Entries into delinquency buckets. All three steps reuse the panel's partitioning by loan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns

PERIODS = (1, 2)


def crossings(panel: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return one row per ``threshold`` that a panel row's DPD crossed upwards.

    A null previous DPD is treated as 0, so a loan first observed with a high DPD crosses
    several thresholds at once. The baseline day is excluded.
    """
    return (
        panel.withColumn("prev_dpd", F.expr("coalesce(prev_dpd, 0)"))
        .where("period > 0 AND dpd > prev_dpd")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, thresholds))})) AS threshold"
        )
        .where("prev_dpd < threshold AND threshold <= dpd")
    )


def first_entries(crossings_df: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return each loan's first crossing of each threshold per period.

    The result has ``entry_date``, ``entry_dpd`` and, if present in the input, ``balance``.
    """
    agg_exprs = {"entry_date": "min(as_of)", "entry_dpd": "min_by(dpd, as_of)"}
    if "balance" in crossings_df.columns:
        agg_exprs["balance"] = "min_by(balance, as_of)"
    return crossings_df.groupBy(*by, "period", "threshold").agg(
        *alias_columns(**agg_exprs)
    )


def worst_entry_by_period(
    entries: DataFrame, by: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Pivot each loan's highest-threshold entry per period into ``p1_*`` and ``p2_*`` columns."""
    value_cols = [column for column in entries.columns if column not in (*by, "period")]
    agg_exprs = {
        f"p{period}_{column}": f"max_by({column}, if(period = {period}, threshold, NULL))"
        for period in PERIODS
        for column in value_cols
    }
    return entries.groupBy(*by).agg(*alias_columns(**agg_exprs))


def worst_entries(
    panel: DataFrame, thresholds: Sequence[int], by: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Return one row per loan that crossed a threshold, with its worst entry in each period.

    This is the core of the cure report.
    """
    return worst_entry_by_period(first_entries(crossings(panel, thresholds), by), by)
