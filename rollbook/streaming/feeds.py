"""Read the daily tables as file streams and pass each micro-batch to a sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.settings import Settings
from rollbook.sources import folders
from rollbook.sources.book import LoanBook
from rollbook.sources.schemas import FEEDS, SCHEMAS

# The streams hold one state entry per loan, so keep state on disk and checkpoint only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{folder}/{table}.parquet"
    if not folders.is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{folder}/{{{table}.parquet}}"
    return reader.parquet(path)


def open_streaming_book(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> LoanBook:
    """Open the book in ``folder`` with both DPD sources as streams, for use with batch operators."""
    streams = {
        table: read_feed(spark, folder, table, files_per_batch) for table in FEEDS
    }
    return LoanBook.from_folder(spark, folder).replace(**streams)


def run_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame], None],
    output: str,
    *,
    mode: str = "append",
    every: str | None = None,
) -> None:
    """Pass each micro-batch to ``sink``, checkpointing to ``<output>/checkpoint``.

    Interrupted batches are replayed, so the sink must be idempotent. Blocks until the available
    files are processed or, if ``every`` sets a trigger interval, until the query is stopped.
    Uses the RocksDB state store unless the session configures another provider.
    """
    for key, value in _STATE_STORE_CONF.items():
        stream.sparkSession.conf.set(key, stream.sparkSession.conf.get(key, value))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, _: sink(batch))
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully materialize a stateful batch and keep it cached while the sink runs.

    Spark commits a partition's state when that partition is fully consumed, but a sink may read its
    batch twice, partially or, on replay, not at all.
    """
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def require_unchanged_settings(
    spark: SparkSession, output: str, settings: Settings
) -> None:
    """Refuse to go on from state that was built up under other settings."""
    folder = f"{output}/settings"
    metadata = {"settings": repr(settings)}
    stored_metadata = folders.read_commit_metadata(spark, folder)
    if stored_metadata is None:
        folders.mark_finished(spark, folder, metadata)
    elif stored_metadata != metadata:
        raise ValueError(
            f"{output} was started with other settings; give this run a new folder"
        )
