"""Maintain a copy of the DPD fact table with manual corrections merged in."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.corrections import (
    merge_fact_corrections,
    correction_rejection_reason,
)
from rollbook.operators.history import union_by_name
from rollbook.operators.timeline import collect_distinct_dates
from rollbook.plans.upkeep.deliveries import split_into_batches
from rollbook.sources.arrivals import arrivals
from rollbook.sources.book import Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.schemas import KEYS, SCHEMAS
from rollbook.sources.tables import append_unseen, read_table
from rollbook.sources.versioned import VersionedTable

_CORRECTION_KEY = KEYS["overdue_correction"]


class CorrectedFact:
    """The corrected fact table, stored in ``<output>/corrected`` and partitioned by date.

    Valid corrections, including deletes, are appended to a ledger, and each partition is always
    rebuilt from the original fact rows and that ledger. Batches can therefore arrive out of order
    or be replayed, a stale update cannot restore a deleted row, and a partially applied batch is
    safe to retry.
    """

    def __init__(self, fact: DataFrame, output: str):
        self.spark, self.fact = fact.sparkSession, fact
        self.table = VersionedTable(self.spark, f"{output}/corrected")
        self.ledger = f"{output}/ledger"
        self.quarantine = f"{output}/quarantine"

    def _recorded(self, path: str) -> DataFrame:
        return read_table(self.spark, path, SCHEMAS["overdue_correction"])

    def _write(
        self, days: Collection[date], *pending_dfs: DataFrame, **metadata: object
    ) -> None:
        date_filter = F.col("as_of").isin(list(days))
        corrections_df = union_by_name(self._recorded(self.ledger), *pending_dfs)
        merged_df = merge_fact_corrections(
            self.fact.where(date_filter), corrections_df.where(date_filter)
        )
        metadata = {"fact_files": self.table.note().get("fact_files", [])} | metadata
        self.table.replace_partitions(merged_df, "as_of", days, **metadata)

    def catch_up(self, rebuilt_days: Collection[date] = ()) -> None:
        """Rewrite the date partitions that have new fact rows, skipping ``rebuilt_days``."""
        metadata = self.table.note()
        changes = arrivals(self.fact, metadata.get("fact_files", []))
        if changes.files != metadata.get("fact_files"):
            # The dates covered by a removed file are unknown, so any partition may be stale.
            changed_df = (
                union_by_name(self.fact, self.read())
                if changes.withdrawn
                else changes.rows
            )
            self._write(
                set(collect_distinct_dates(changed_df)) - set(rebuilt_days),
                fact_files=changes.files,
            )

    def apply(self, batch_df: DataFrame) -> list[date]:
        """Apply the new corrections in a batch and return the dates of the rewritten partitions.

        Invalid corrections are written to ``<output>/quarantine`` with a ``reason``.
        """
        processed_df = union_by_name(
            self._recorded(self.ledger), self._recorded(self.quarantine)
        )
        new_df = batch_df.join(processed_df, _CORRECTION_KEY, "left_anti").withColumn(
            "reason", correction_rejection_reason()
        )
        valid_df = new_df.where("reason IS NULL").drop("reason")
        invalid_df = new_df.where("reason IS NOT NULL")
        if days := collect_distinct_dates(valid_df):
            # Write the table first so that the ledger only lists corrections already applied.
            self._write(days, valid_df)
            append_unseen(valid_df, self.ledger, _CORRECTION_KEY)
        if not invalid_df.isEmpty():
            append_unseen(invalid_df, self.quarantine, _CORRECTION_KEY)
        return days

    def read(self) -> DataFrame:
        """Return the corrected loan-days; ``correction_id`` is null for uncorrected rows."""
        return self.table.read()


def apply_overdue_corrections(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Incrementally update the corrected fact table, writing only the changed date partitions.

    Corrections are split by date range into at most ``deliveries`` batches, so no partition is
    written twice.
    """
    book = open_book(spark, source)
    corrected_fact = CorrectedFact(
        book.overdue_fact, output or new_scratch_path(spark, "corrections")
    )
    batches = split_into_batches(book.overdue_correction, "as_of", deliveries)
    corrected_fact.catch_up(
        [day for batch_df, _ in batches for day in corrected_fact.apply(batch_df)]
    )
    return corrected_fact.read()
