"""Run-length encoding of daily loan history.

Most loan-days are identical to the previous day: the loan is current and has the same principal.
Jobs that process histories therefore work on *runs*: rows whose ``as_of`` is the first of ``days``
consecutive days on which no source changed. Only one aggregation processes every daily row, and it
collapses any number of duplicates before the shuffle. Sorts, windows and joins then handle a
fraction of the loan book, and the number of runs per loan is bounded by the number of calendar
days.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns, sum_columns
from rollbook.sources.sizing import is_small, estimate_task_count

LAST_DAY = "date_add(as_of, days - 1)"

# Target task size for a job's sorts and windows, in daily rows before run-length encoding.
DAYS_PER_TASK = 750_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def date_ordered_window(by: Sequence[str] = LOAN_KEY) -> WindowSpec:
    """Return a window over one loan's history, ordered by ``as_of``."""
    return Window.partitionBy(*by).orderBy("as_of")


def cumulative_window(by: Sequence[str] = LOAN_KEY) -> WindowSpec:
    """Return a window over a loan's history up to and including the current row."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(by: Sequence[str] = LOAN_KEY) -> WindowSpec:
    """Return a window over a loan's history before the current row."""
    return date_ordered_window(by).rowsBetween(Window.unboundedPreceding, -1)


def full_history_window(by: Sequence[str] = LOAN_KEY) -> WindowSpec:
    """Return a window over a loan's entire history, in date order."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def pack_days(df: DataFrame) -> DataFrame:
    """Collapse the rows of a ``month`` that differ only in ``as_of`` into one row with a bitmask.

    Bit *n* of ``day_mask`` is set if the row occurs at least once on day *n* + 1.
    """
    group_cols = [column for column in df.columns if column != "as_of"]
    return df.groupBy(*group_cols, *alias_columns(month="trunc(as_of, 'MM')")).agg(
        *alias_columns(day_mask="bit_or(shiftleft(1L, day(as_of) - 1))")
    )


def unpack_days(packed: DataFrame) -> DataFrame:
    """Expand the output of :func:`pack_days` into deduplicated daily rows."""
    passthrough_cols = [
        column for column in packed.columns if column not in ("month", "day_mask")
    ]
    return (
        packed.selectExpr("*", "explode(sequence(0, 30)) AS day_bit")
        .where("getbit(day_mask, day_bit) = 1")
        .selectExpr(*passthrough_cols, "date_add(month, day_bit) AS as_of")
    )


def _pack_and_repartition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply :func:`pack_days` and repartition on ``by``, sizing tasks by the daily row count.

    Adaptive query execution (AQE) would size the tasks by the much smaller packed data, although
    every downstream sort and aggregation processes it unpacked.
    """
    if is_small(df):
        return pack_days(df).repartition(*by)
    num_partitions = estimate_task_count(df.sparkSession, df.count(), DAYS_PER_TASK)
    return pack_days(df).repartition(num_partitions, *by)


def merge_runs(df: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Merge the unioned daily rows of several sources and run-length encode each loan's history.

    The result is equivalent to a full outer join of the deduplicated sources on the loan-day,
    taking the maximum of each column and collapsing unchanged consecutive days. Runs never cross
    a month-end. The result is partitioned by ``by``, so downstream per-loan windows and
    aggregations need no further shuffle. Large inputs are counted eagerly to size the tasks.

    Example for one loan and month, with bits listed from day 1::

        snapshot, DPD 0   1 1 1 1 0 0 0 0
        snapshot, DPD 1   0 0 0 0 1 0 0 0
        fact, DPD 0       0 0 1 1 1 1 1 0
        breaks            1 0 1 0 1 1 0 1    so the runs are days 1-2, 3-4, 5 and 6-7
    """
    value_cols = [column for column in df.columns if column not in (*by, "as_of")]
    # A run ends wherever any of the loan's day masks changes from one day to the next.
    breaks = F.expr("bit_or(day_mask ^ shiftleft(day_mask, 1))")
    run_starts = unpack_days(
        _pack_and_repartition(df, by)
        .withColumn("breaks", breaks.over(Window.partitionBy(*by, "month")))
        .withColumn("day_mask", F.expr("day_mask & breaks"))
    )
    # x ^ (x - 1) sets every bit up to and including the lowest set bit of x.
    later_breaks = "shiftright(breaks, day(as_of))"
    days_to_next_break = f"bit_count({later_breaks} ^ ({later_breaks} - 1))"
    return run_starts.groupBy(
        *by, "as_of", *alias_columns(days=days_to_next_break)
    ).agg(*alias_columns(**{column: f"max({column})" for column in value_cols}))


def expand_runs(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per day, with a zero-based ``day_of_run``."""
    passthrough_cols = [
        column for column in runs.columns if column not in ("as_of", "days")
    ]
    return runs.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS day_of_run"
    ).selectExpr(
        *passthrough_cols, "date_add(as_of, day_of_run) AS as_of", "day_of_run"
    )


def split_runs(runs: DataFrame, condition: str) -> DataFrame:
    """Split runs matching ``condition`` into single-day runs, leaving the others unchanged."""
    return (
        runs.withColumn("pieces", F.expr(f"if({condition}, days, 1)"))
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .withColumns(
            {"as_of": F.date_add("as_of", "piece"), "days": F.expr("days - pieces + 1")}
        )
        .drop("pieces", "piece")
    )


def totals_by_day(
    runs: DataFrame, by: Sequence[str], **measures: str | Column
) -> DataFrame:
    """Aggregate additive ``measures`` over the runs that cover each ``as_of``.

    Runs with the same date range are pre-aggregated, so only their subtotals are exploded by day.
    """
    subtotals = runs.groupBy(*by, "as_of", "days").agg(*alias_columns(**measures))
    return expand_runs(subtotals).groupBy("as_of", *by).agg(*sum_columns(*measures))
