"""Size tasks by row count, so that per-task memory does not grow with the loan book.

Spark sizes tasks by compressed bytes, but daily rows can be 40 times larger in memory.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.sources import folders

# Size limits for tasks that process full-width rows.
ROWS_PER_TASK = 200_000
BYTES_PER_SCAN = 8 * 1024 * 1024

# Inputs up to this total size do not justify an extra pass to count their rows.
SMALL_INPUT_BYTES = 16 * 1024 * 1024

DaySizes = Mapping[date | None, int]


def estimate_task_count(
    spark: SparkSession, rows: int, per_task: int | None = None
) -> int:
    """Estimate the task count for ``rows``. Tasks can shrink to 10% size to use idle cores."""
    required_tasks = rows / (per_task or ROWS_PER_TASK)
    return max(
        1,
        math.ceil(required_tasks),
        min(spark.sparkContext.defaultParallelism, int(10 * required_tasks)),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is file-based and small enough for Spark's default partitioning."""
    files = rows.inputFiles()
    file_sizes = (
        folders.size_in_bytes(rows.sparkSession, unquote(path)) for path in files
    )
    return bool(files) and all(
        total <= SMALL_INPUT_BYTES for total in accumulate(file_sizes)
    )


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's scan partition size, as a shuffle buffers a task's full input."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if original_value is not None and parse_bytes(original_value) <= BYTES_PER_SCAN:
        yield
        return
    spark.conf.set(conf_key, BYTES_PER_SCAN)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)


def count_rows_per_day(
    rows: DataFrame, key: Sequence[str] = LOAN_DAY_KEY
) -> tuple[DaySizes, Column]:
    """Return row counts per ``as_of`` and a predicate for hot keys exceeding ``ROWS_PER_TASK``."""
    key_hash_sql = f"xxhash64({', '.join(key)})"
    hot_keys_sql = f"filter(approx_top_k({key_hash_sql}, 100, 100), top -> top.count > {ROWS_PER_TASK}).item"
    daily_stats = (
        rows.groupBy("as_of")
        .agg(*alias_columns(size="count(*)", floods=hot_keys_sql))
        .collect()
    )
    is_hot_key = F.expr(key_hash_sql).isin(
        [key_hash for row in daily_stats for key_hash in row.floods]
    )
    return {row.as_of: row.size for row in daily_stats}, is_hot_key


def _build_day_lookup_sql(values_by_day: DaySizes) -> str:
    """Build a SQL expression that looks up the value for a row's ``as_of``, which may be null."""
    map_entries = ", ".join(
        f"DATE'{day}', {value}L" for day, value in values_by_day.items() if day
    )
    lookup_sql = f"try_element_at(cast(map({map_entries}) AS map<date, bigint>), as_of)"
    return f"coalesce({lookup_sql}, {values_by_day.get(None, 0)}L)"


def repartition_by_day(
    rows: DataFrame,
    row_counts: DaySizes,
    num_partitions: int,
    key: Sequence[str] = LOAN_DAY_KEY,
) -> DataFrame:
    """Repartition into evenly sized date ranges, adding the partition ID as a ``task`` column.

    The cumulative ``row_counts`` are divided into equal ranges, so small days share a partition and
    large days are split. Rows with the same ``key`` and day are colocated, and a grouping or window
    that includes ``task`` needs no further shuffle.
    """
    days = sorted(row_counts, key=str)
    day_offsets = dict(
        zip(days, accumulate((row_counts[day] for day in days), initial=0))
    )
    row_offset_sql = f"pmod(xxhash64({', '.join(key)}), greatest({_build_day_lookup_sql(row_counts)}, 1))"
    partition_size = max(1, math.ceil(sum(row_counts.values()) / num_partitions))
    partition_id = F.expr(
        f"int(({_build_day_lookup_sql(day_offsets)} + {row_offset_sql}) div {partition_size})"
    )
    return rows.withColumn("task", partition_id).repartitionById(num_partitions, "task")
