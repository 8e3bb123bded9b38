"""An archive of the two DPD feeds, clustered by loan for jobs that scan each loan's history.

The feeds are delivered and stored by day. In a large book each task therefore reads a single day,
cannot merge unchanged days into runs, and shuffles every row. The archive stores a loan's days
contiguously, so they can be merged before the shuffle. One full shuffle per month thus removes most
of the shuffle volume from later jobs. Jobs that read only a few dates, such as month-ends, perform
better without the archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import side_by_side
from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import union_by_name
from rollbook.sources.arrivals import arrivals
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.schemas import FEEDS, SCHEMAS
from rollbook.sources.versioned import VersionedTable


def _get_archive_table(
    spark: SparkSession, folder: str, table_name: str
) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/{table_name}", SCHEMAS[table_name])


def _update_archive(archive: VersionedTable, feed: DataFrame) -> None:
    """Append files added since the last run, or rebuild if an archived source file was removed."""
    metadata = archive.note()
    changes = arrivals(feed, metadata.get("files", []))
    if changes.files == metadata.get("files"):
        return
    rows, retained_folders = (
        (feed, []) if changes.withdrawn else (changes.rows, metadata.get("folders", []))
    )
    clustered = (
        rows.withColumn("month", F.trunc("as_of", "MM"))
        .hint("rebalance", *LOAN_KEY)
        .sortWithinPartitions("month", *LOAN_DAY_KEY)
    )
    archive.write(clustered, "month", retained_folders, files=changes.files)


def archive_by_loan(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Update the archive in ``output`` and return row and loan counts per table and month.

    Rows are copied unchanged, including duplicates. Run monthly; see :func:`with_archive`.
    """
    book, output = open_book(spark, source), output or new_scratch_path(
        spark, "archive"
    )

    def update_and_read(table_name: str) -> DataFrame:
        archive = _get_archive_table(spark, output, table_name)
        _update_archive(archive, book.table(table_name))
        return archive.read().select(
            *LOAN_DAY_KEY, F.lit(table_name).alias("table_name")
        )

    return (
        union_by_name(*side_by_side(spark, update_and_read, FEEDS))
        .groupBy("table_name", F.trunc("as_of", "MM").alias("month"))
        .agg(
            *alias_columns(
                row_count="count(*)", loans="count(DISTINCT deal_id, branch_id)"
            )
        )
    )


def with_archive(spark: SparkSession, source: Source, folder: str) -> LoanBook:
    """Return the book with its feeds read from the archive in ``folder`` plus any newer files.

    The rows are the same even if the archive is stale: newer files are read from the source, and
    an archive that includes a file since removed from the source is ignored.
    """
    book = open_book(spark, source)

    def read_feed(table_name: str) -> DataFrame:
        archive = _get_archive_table(spark, folder, table_name)
        feed = book.table(table_name)
        metadata = archive.note()
        changes = arrivals(feed, metadata.get("files", []))
        if not metadata or changes.withdrawn:
            return feed
        return union_by_name(
            changes.rows, archive.read(metadata["version"]).drop("month")
        )

    return book.replace(**{table_name: read_feed(table_name) for table_name in FEEDS})
