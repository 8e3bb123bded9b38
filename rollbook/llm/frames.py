"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import clean_text, limit_arrow_batch_size
from rollbook.sources.tables import materialize

BROADCAST_LIMIT_ROWS = 500_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_RANGE = 1 << 52


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python UDFs, replacing null text with an empty string."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared work directory and clean up its shuffle files.

    Otherwise those files would fill the executors' disks until garbage collection removes them.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count that gives about ``partition_bytes`` of ``text`` in each."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    return max(1, math.ceil(total_bytes / partition_bytes))


def hash_partition_id(n_partitions: int | Column, *columns: Column | str) -> Column:
    """Hash the column values to a deterministic partition id in ``[0, n_partitions)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_partitions))


def in_sample(fraction: float | Column) -> Column:
    """Return a deterministic predicate that selects about ``fraction`` of all ``doc_id`` values."""
    return (
        hash_partition_id(_HASH_RANGE, "doc_id", F.lit("sample"))
        < F.lit(fraction) * _HASH_RANGE
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by hash; return ``doc_id``, ``text`` and ``label``.

    Null labels are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.groupBy("doc_id").agg(F.max(label).alias(label)).dropna()
    # Downsample first so the input to the exact top-k stays small regardless of the label count.
    candidates = valid_labels.where(in_sample(2 * limit / max(valid_labels.count(), 1)))
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id")).limit(limit)
    texts = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", label).agg(F.max("text").alias("text"))


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_LIMIT_ROWS else ids


def with_group_value(
    df: DataFrame,
    key: str,
    row_id: str,
    output_col: str,
    agg_func: Callable,
    value: Column | str,
) -> DataFrame:
    """Add ``output_col``, the ``agg_func`` (``F.min`` or ``F.max``) of ``value`` per ``key``.

    Groups are salted by ``row_id`` across all partitions, so even a heavily skewed key sends only
    one row per salt to the final aggregation.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", hash_partition_id(n_salts, row_id))
    aggregated = (
        salted.groupBy(key, "salt")
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(Window.partitionBy(key)))
    )
    return salted.join(aggregated, [key, "salt"]).drop("salt")
