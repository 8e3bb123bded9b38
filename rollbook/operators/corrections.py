"""Manual corrections to the DPD fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import union_by_name


def correction_rejection_reason() -> Column:
    """Return the reason a correction is rejected, or null if it is valid."""
    return F.expr(
        """CASE WHEN deal_id IS NULL OR branch_id IS NULL OR as_of IS NULL THEN 'missing_loan_day'
                WHEN issued_at IS NULL THEN 'missing_issue_time'
                WHEN change_kind = 'delete' OR (change_kind = 'set' AND dpd >= 0) THEN NULL
                WHEN change_kind = 'set' THEN 'invalid_dpd'
                ELSE 'unknown_change_kind' END"""
    )


def latest_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued valid correction per loan-day, breaking ties by highest id.

    For deletes, ``kept`` is false and ``new_dpd`` is null.
    """
    latest_first = Window.partitionBy(*LOAN_DAY_KEY).orderBy(
        F.desc("issued_at"), F.desc("correction_id")
    )
    return (
        corrections.where(correction_rejection_reason().isNull())
        .withColumn("place", F.row_number().over(latest_first))
        .where("place = 1")
        .selectExpr(
            *LOAN_DAY_KEY,
            "correction_id",
            "change_kind = 'set' AS kept",
            "if(change_kind = 'set', dpd, NULL) AS new_dpd",
        )
    )


def merge_fact_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest valid upserts and deletes to the fact table, returning one row per loan-day."""
    value_cols = ("dpd", "correction_id", "kept", "new_dpd")
    return (
        union_by_name(
            fact.select(*LOAN_DAY_KEY, "dpd"), latest_valid_corrections(corrections)
        )
        .groupBy(*LOAN_DAY_KEY)
        .agg(*alias_columns(**{column: f"max({column})" for column in value_cols}))
        .where("kept IS NOT false")
        .selectExpr(*LOAN_DAY_KEY, "coalesce(new_dpd, dpd) AS dpd", "correction_id")
    )
