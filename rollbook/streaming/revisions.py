"""A merge-on-read table in which each batch writes replacement rows only for the updated loans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.columns import LOAN_KEY
from rollbook.operators.history import union_by_name
from rollbook.sources.tables import create_empty_df
from rollbook.sources.versioned import VersionedTable

MAX_FOLDERS = 500


class LoanRevisions:
    """A log of per-loan revisions, each a tombstone plus new rows. Reads use the latest revision.

    The log is compacted once the number of loan revisions exceeds the row count at the last
    compaction, or it reaches ``MAX_FOLDERS`` directories. This keeps amortized write cost
    proportional to batch size and read cost proportional to table size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._columns = schema.names
        log_schema = (
            StructType(list(schema))
            .add("revision", "integer")
            .add("is_marker", "boolean")
        )
        self.log = VersionedTable(spark, path, log_schema)

    def _entries(self, metadata: dict) -> DataFrame:
        return (
            self.log.read(metadata["version"])
            if metadata
            else create_empty_df(self.log.spark, self.log.schema)
        )

    @staticmethod
    def _current(entries: DataFrame) -> DataFrame:
        with_latest_revision = entries.withColumn(
            "latest", F.max("revision").over(Window.partitionBy(*LOAN_KEY))
        )
        return with_latest_revision.where(
            "revision = latest AND is_marker IS NULL"
        ).drop("latest")

    def read(self, metadata: dict, loans: DataFrame | None = None) -> DataFrame:
        """Read rows as of the commit described by ``metadata``, optionally filtered to ``loans``."""
        entries = self._entries(metadata)
        filtered_entries = (
            entries if loans is None else entries.join(loans, LOAN_KEY, "left_semi")
        )
        return self._current(filtered_entries).select(self._columns)

    def revise(self, metadata: dict, loans: DataFrame, new_rows: DataFrame) -> int:
        """Replace all rows for ``loans`` on top of the given commit, and return the new version."""
        tombstones = loans.select(*LOAN_KEY, F.lit(True).alias("is_marker"))
        entries = union_by_name(new_rows, tombstones).withColumn(
            "revision", F.lit(self.log.next_version())
        )
        existing_dirs = metadata.get("folders", [])
        base_row_count = metadata.get("size", 0)
        revised_count = metadata.get("revised", 0) + loans.count()
        if revised_count <= base_row_count and len(existing_dirs) < MAX_FOLDERS:
            return self.log.write(
                entries, keep=existing_dirs, size=base_row_count, revised=revised_count
            )
        compacted_df = self._current(
            union_by_name(self._entries(metadata), entries)
        ).persist()
        try:
            return self.log.write(compacted_df, size=compacted_df.count(), revised=0)
        finally:
            compacted_df.unpersist()
