"""Intermediate and append-only Parquet tables for restartable jobs."""

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources import folders
from rollbook.sources.sizing import (
    count_rows_per_day,
    repartition_by_day,
    estimate_task_count,
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if folders.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    return create_empty_df(spark, schema)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    spark = df.sparkSession
    path = folders.new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for evenly sized output files, merging small partitions and splitting large ones."""
    return df.hint("rebalance", partition_col)


def _append_parquet(writer: DataFrameWriter, path: str) -> None:
    # Appends normally share a staging directory, so the next append would also commit files left
    # by a killed job. A random attempt ID gives each append its own staging directory.
    writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
    writer.parquet(path, mode="append")


def append(df: DataFrame, path: str, *, by_day: bool = False) -> None:
    """Append rows to a table, partitioned by ``as_of`` if ``by_day`` is set."""
    writer = (
        rebalance_for_write(df, "as_of").write.partitionBy("as_of")
        if by_day
        else df.write
    )
    _append_parquet(writer, path)


def _deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Like dropDuplicates, a top-1 window deduplicates before the shuffle, but keeps wide rows intact.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def _find_new_rows_by_day(
    df: DataFrame, existing_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key not in ``existing_keys``, in evenly sized partitions sorted by day."""
    spark = df.sparkSession
    row_counts, is_hot_key = count_rows_per_day(df, key)
    incoming_count = sum(row_counts.values())
    df = df.where(~is_hot_key).union(_deduplicate(df.where(is_hot_key).distinct(), key))
    if existing_count := existing_keys.count():
        num_partitions = estimate_task_count(spark, incoming_count + existing_count)
        df = df.repartition(num_partitions, *key)
        existing_keys = existing_keys.repartition(num_partitions, *key)
        df = df.join(existing_keys, list(key), "left_anti")
    repartitioned_df = repartition_by_day(
        df, row_counts, estimate_task_count(spark, incoming_count), key
    )
    # Put the date first so that the writer can reuse the sort order.
    other_key_cols = [column for column in key if column != "as_of"]
    return _deduplicate(repartitioned_df, ["as_of", *other_key_cols, "task"]).drop(
        "task"
    )


def append_unseen(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    days: Sequence[date] | None = None,
    *,
    by_day: bool = False,
) -> None:
    """Idempotently :func:`append` one row for each key that is not already in the table.

    If ``days`` is given, only existing keys on those dates are checked, so it must cover every date
    that may overlap. With ``by_day``, the key must include ``as_of``.
    """
    existing_df = read_table(df.sparkSession, path, df.schema)
    if days is not None:
        existing_df = existing_df.where(F.col("as_of").isin(list(days)))
    existing_keys = existing_df.select(*key)
    if by_day:
        _append_parquet(
            _find_new_rows_by_day(df, existing_keys, key).write.partitionBy("as_of"),
            path,
        )
    else:
        append(_deduplicate(df, key).join(existing_keys, list(key), "left_anti"), path)
