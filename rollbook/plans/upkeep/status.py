"""Incrementally maintain a status table with one row per loan, using only snapshot batches."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.money import booked_balance
from rollbook.plans.upkeep.deliveries import split_into_batches
from rollbook.sources.arrivals import arrivals
from rollbook.sources.book import Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.versioned import VersionedTable


def snapshot_to_status(snapshot_df: DataFrame) -> DataFrame:
    """Map each snapshot row to the status schema, treating it as the loan's only record."""
    return snapshot_df.select(
        *LOAN_KEY,
        *alias_columns(
            first_seen="as_of",
            last_seen="as_of",
            dpd="coalesce(dpd, 0)",
            customer_id="customer_id",
            balance=booked_balance(),
            max_dpd="coalesce(dpd, 0)",
            last_overdue_date="if(dpd >= 1, as_of, NULL)",
        ),
    )


def upsert_status(status_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch of snapshot rows into the status table. Rows may be late or replayed."""
    return (
        status_df.unionByName(snapshot_to_status(batch_df))
        .groupBy(*LOAN_KEY)
        .agg(
            *alias_columns(
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                dpd="max_by(dpd, last_seen)",
                customer_id="max_by(customer_id, last_seen)",
                balance="max_by(balance, last_seen)",
                max_dpd="max(max_dpd)",
                last_overdue_date="max(last_overdue_date)",
            )
        )
    )


def incremental_loan_status(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update ``<output>/loan_status`` from the files added since the last run.

    Each table version records the processed files and a ``loaded_at`` watermark for the new ones,
    so progress and data are committed atomically. The backlog is processed in at most
    ``deliveries`` batches; a nightly run needs only one.
    """
    snapshot_df = open_book(spark, source).loan_snapshot
    path = f"{output or new_scratch_path(spark, 'status')}/loan_status"
    status_table = VersionedTable(spark, path, snapshot_to_status(snapshot_df).schema)
    metadata = status_table.note()
    processed_files = metadata.get("files", [])
    changes = arrivals(snapshot_df, processed_files)
    # Resume from the watermark only if the file list is unchanged. Otherwise reprocess the
    # backlog, which is safe because the upsert is idempotent.
    watermark = (
        metadata["loaded_through"]
        if metadata.get("working_on") == changes.files
        else None
    )
    batches = split_into_batches(changes.rows, "loaded_at", deliveries, after=watermark)
    for batch_number, (batch_df, upper_bound) in enumerate(batches, 1):
        partial_progress = {"files": processed_files, "working_on": changes.files}
        progress = (
            {"files": changes.files}
            if batch_number == len(batches)
            else partial_progress
        )
        status_table.write(
            upsert_status(status_table.read(), batch_df),
            loaded_through=upper_bound,
            **progress,
        )
    return status_table.read()
