"""Expand rows with a count column back into duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_COPIES_PER_SLICE = 10_000


def repeat_rows(
    df: DataFrame, count_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be at least 1, and optionally sort.

    Counts can be heavily skewed, so each is first split into slices that are distributed across
    the cluster. The partition count is explicit because AQE sizes partitions by input bytes and
    would coalesce the small slices again.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = df.selectExpr(
        "*",
        f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_SLICE}L)) AS copies_before",
    )
    if order_by:
        slices = slices.repartitionByRange(num_partitions, *order_by, "copies_before")
        slices = slices.sortWithinPartitions(*order_by)
    else:
        slices = slices.repartition(num_partitions)
    copy_indices = (
        f"sequence(1L, least({count_col} - copies_before, {_COPIES_PER_SLICE}L))"
    )
    return slices.selectExpr("*", f"explode({copy_indices}) AS copy").drop(
        count_col, "copies_before", "copy"
    )
