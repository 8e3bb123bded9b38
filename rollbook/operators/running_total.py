"""Compute a global running total without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import alias_columns
from rollbook.functions.money import TOTAL_TYPE
from rollbook.sources.tables import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``grand_total`` of ``amount_col``.

    ``order_by`` must define a unique order. The rows are range-partitioned and each partition is
    summed independently. Only the subtotals, one row per shuffle partition, are combined in a
    single task. Range bounds come from sampling, so the partitioned data is materialized before
    use to keep them stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id()),
        "ranges",
    )
    offsets = (
        partitioned.groupBy("range_id")
        .agg(*alias_columns(subtotal=f"sum({amount_col})"))
        .selectExpr(
            "range_id",
            "sum(subtotal) OVER (ORDER BY range_id) - subtotal AS total_before",
            "sum(subtotal) OVER () AS grand_total",
        )
    )
    partition_running_total = F.sum(amount_col).over(
        Window.partitionBy("range_id").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("running_total", partition_running_total)
        .join(offsets, "range_id")
        .withColumn(
            "running_total",
            F.expr(f"cast(total_before + running_total AS {TOTAL_TYPE})"),
        )
        .drop("range_id", "total_before")
    )
