"""Table date coverage and reporting calendars.

Their size is bounded by the number of calendar days, regardless of the size of the loan book.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import is_month_end
from rollbook.operators.history import union_by_name
from rollbook.settings import shift_months


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one ``as_of`` per day from ``start_date`` through ``end_date``."""
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.selectExpr(f"date_add(DATE'{start_date}', int(id)) AS as_of")


def dates_to_df(
    spark: SparkSession, dates: Sequence[date], output_col: str
) -> DataFrame:
    """Return the given dates as a single-column DataFrame."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return spark.sql(
        f"SELECT explode(cast(array({literals}) AS array<date>)) AS {output_col}"
    )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct ``as_of`` dates, for use as literals that prune later scans."""
    return sorted(row.as_of for row in df.select("as_of").distinct().collect())


def find_complete_months(snapshot: DataFrame, span: int = 1) -> list[date]:
    """Return the first day of each complete month.

    A month is complete if snapshots exist for its last day and for the month-end ``span`` months
    earlier.
    """
    month_ends = collect_distinct_dates(snapshot.where(is_month_end()))
    return [
        end.replace(day=1)
        for end in month_ends
        if shift_months(end, -span) in month_ends
    ]


def earliest_date(*tables: DataFrame) -> Column:
    """Return the minimum ``as_of`` across the tables as a scalar subquery."""
    return (
        union_by_name(*(table.select("as_of") for table in tables))
        .agg(F.min("as_of"))
        .scalar()
    )


def latest_date(*tables: DataFrame) -> Column:
    """Return the maximum ``as_of`` across the tables as a scalar subquery."""
    return (
        union_by_name(*(table.select("as_of") for table in tables))
        .agg(F.max("as_of"))
        .scalar()
    )


def intervals_to_runs(
    intervals: DataFrame, start: str, stop: str, min_date: date, max_date: date
) -> DataFrame:
    """Convert ``[start, stop)`` intervals to runs clipped to ``[min_date, max_date]``.

    A null bound is treated as unbounded. Intervals that do not overlap the range are dropped.
    """
    run_start = f"greatest({start}, DATE'{min_date}')"
    run_stop = f"least({stop}, date_add(DATE'{max_date}', 1))"
    run_cols = {
        "as_of": F.expr(run_start),
        "days": F.expr(f"datediff({run_stop}, {run_start})"),
    }
    return intervals.withColumns(run_cols).where("days > 0")
