"""Approximate quantiles that always return amounts present in the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import alias_columns
from rollbook.functions.money import BALANCE_TYPE
from rollbook.sources.tables import materialize

# The sketch's relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 4000

# Below this magnitude, a double preserves cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def _look_up_exact_amounts(
    df: DataFrame, estimates: DataFrame, by: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the amount nearest the target rank among those that cast to each estimate's double."""
    key = [*by, "quantile"]
    candidates = (
        df.join(estimates, list(by))
        .where(f"double({amount_col}) <= estimate")
        .groupBy(
            *key,
            "count",
            *alias_columns(
                found=f"if(double({amount_col}) = estimate, {amount_col}, NULL)"
            ),
        )
        .agg(*alias_columns(occurrences="count(*)"))
    )
    amount_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("found"))
    position = F.sum("occurrences").over(amount_window)
    nearest = "coalesce(min(if(position >= quantile * count, found, NULL)), max(found))"
    return (
        candidates.withColumn("position", position)
        .groupBy(*key)
        .agg(*alias_columns(found=nearest))
    )


def approx_money_quantiles(
    df: DataFrame, by: Sequence[str], amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` of non-null amounts and the named quantiles for each group.

    Amounts must be whole cents. Mergeable sketches avoid sorting a large group in a single task.
    They store doubles, which lose cent precision for very large amounts. The input is rescanned
    for the exact amount only if a quantile is that large.
    """
    probabilities = f"array({', '.join(f'{q}D' for q in quantiles.values())})"
    approx_quantiles = (
        df.groupBy(*by)
        .agg(
            *alias_columns(
                count=f"count({amount_col})",
                estimates=f"percentile_approx(double({amount_col}), {probabilities}, {_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({probabilities}, estimates)) AS (quantile, estimate)",
        )
        .drop("estimates")
    )
    estimates = materialize(approx_quantiles, "quantiles")
    value_expr = f"cast(cast(estimate AS decimal(22,2)) AS {BALANCE_TYPE})"
    large_estimates = estimates.where(f"abs(estimate) >= {_MAX_EXACT_DOUBLE_AMOUNT}")
    if not large_estimates.isEmpty():
        exact_amounts = _look_up_exact_amounts(df, large_estimates, by, amount_col)
        estimates = estimates.join(exact_amounts, [*by, "quantile"], "left")
        value_expr = f"coalesce(found, {value_expr})"
    agg_exprs = {
        name: f"max(if(quantile = {q}D, {value_expr}, NULL))"
        for name, q in quantiles.items()
    }
    return estimates.groupBy(*by, "count").agg(*alias_columns(**agg_exprs))
