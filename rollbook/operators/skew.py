"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows to an aggregate over the same keys, allowing AQE to split a hot key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys and would be joined without one, leaving the hot
    key in a single task. Rebalancing the small side discards that partitioning.
    """
    return df.join(agg_df.hint("rebalance"), list(on))
