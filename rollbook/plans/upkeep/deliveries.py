"""Split a backlog into batches so that an interrupted run loses only the batch in progress."""

from pyspark.sql import DataFrame

# SQL templates that convert each column type to an integer ordinal and back.
_ORDINAL_CONVERSIONS = {
    "timestamp": ("unix_micros({})", "timestamp_micros({}L)"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
}


def split_into_batches(
    df: DataFrame, order_col: str, max_batches: int, after: int | None = None
) -> list[tuple[DataFrame, int]]:
    """Split rows into at most ``max_batches`` equal-width ranges of a date or timestamp column.

    Returns ``(batch, upper bound)`` pairs in ascending order, with each bound as an integer
    ordinal. Rows with a null ``order_col`` go into the first batch. To resume on identical input,
    pass the bound of the last completed batch as ``after``.
    """
    if max_batches < 1:
        raise ValueError("At least one delivery is needed")
    to_ordinal, from_ordinal = (
        template.format
        for template in _ORDINAL_CONVERSIONS[df.schema[order_col].dataType.typeName()]
    )
    pending_df = (
        df if after is None else df.where(f"{order_col} > {from_ordinal(after)}")
    )
    bound_exprs = (
        f"coalesce({agg_func}({to_ordinal(order_col)}), 0)"
        for agg_func in ("min", "max")
    )
    low, high, row_count = pending_df.selectExpr(*bound_exprs, "count(*)").first()
    width = (high - low) // max_batches + 1
    batches = []
    for start in range(low, high + 1, width) if row_count else ():
        end = min(start + width - 1, high)
        range_filter = f"{order_col} >= {from_ordinal(start)} AND {order_col} <= {from_ordinal(end)}"
        null_clause = f" OR {order_col} IS NULL" if start == low else ""
        batches.append((pending_df.where(range_filter + null_clause), end))
    return batches
