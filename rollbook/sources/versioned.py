"""Versioned storage for tables and models. Updates never modify or delete existing files."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.columns import quoted
from rollbook.sources import folders
from rollbook.sources.tables import rebalance_for_write, create_empty_df

_log = logging.getLogger(__name__)


class UncommittedVersionError(LookupError):
    """Raised when a table, or the requested version of it, has not been committed."""


class VersionedFolder:
    """A directory that stores each update in a new ``version=<n>`` subdirectory.

    A version becomes visible once its commit metadata is written. Readers therefore never see a
    partial update, and an interrupted write leaves the current version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def folder(self, version: int) -> str:
        """Return the directory containing the files written by a version."""
        return f"{self.path}/version={version}"

    def _numbers(self) -> list[int]:
        """List all version numbers, committed or not, in descending order."""
        names = folders.children(self.spark, self.path, "version=")
        return sorted(
            (int(name.removeprefix("version=")) for name in names), reverse=True
        )

    def next_version(self) -> int:
        """Return the next unused version number."""
        return max(self._numbers(), default=-1) + 1

    def finish(self, version: int, **metadata: object) -> None:
        """Commit a fully written version."""
        folders.mark_finished(
            self.spark, self.folder(version), {**metadata, "version": version}
        )
        _log.info("Wrote %s", self.folder(version))

    def note(self, version: int | None = None) -> dict:
        """Return a version's commit metadata (latest by default), or ``{}`` if there is none."""
        for candidate in self._numbers() if version is None else [version]:
            if metadata := folders.read_commit_metadata(
                self.spark, self.folder(candidate)
            ):
                return metadata
        return {}


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Commit metadata lists the directories that make up each version.

    An update can read the rows that it replaces. If ``schema`` is given, the table reads as empty
    until its first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a committed version (latest by default)."""
        metadata = self.note(version)
        if not metadata and (version is not None or self.schema is None):
            raise UncommittedVersionError(self.path)
        schema = StructType.fromJson(metadata["schema"]) if metadata else self.schema
        paths = [f"{self.path}/{folder}" for folder in metadata.get("folders", [])]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def write(
        self,
        df: DataFrame,
        partition_col: str | None = None,
        keep: Sequence[str] = (),
        **metadata: object,
    ) -> int:
        """Commit ``df`` plus the existing directories in ``keep``, and return the new version."""
        version = self.next_version()
        version_dir = f"version={version}"
        target_path = self.folder(version)
        df.write.parquet(target_path, partitionBy=partition_col)
        new_dirs = [version_dir]
        if partition_col:
            new_dirs = [
                f"{version_dir}/{name}"
                for name in folders.children(self.spark, target_path, partition_col)
            ]
        self.finish(
            version,
            folders=[*keep, *new_dirs],
            schema=df.schema.jsonValue(),
            **metadata,
        )
        return version

    def other_partitions(
        self, metadata: dict, partition_col: str, values: Collection[date]
    ) -> list[str]:
        """List the directories in the commit metadata, excluding the given partitions."""
        excluded_dirs = {f"{partition_col}={value}" for value in values}
        return [
            name
            for name in metadata.get("folders", [])
            if name.split("/")[-1] not in excluded_dirs
        ]

    def replace_partitions(
        self,
        df: DataFrame,
        partition_col: str,
        values: Collection[date],
        **metadata: object,
    ) -> None:
        """Replace the given partitions with ``df``, leaving all other partitions unchanged."""
        retained_dirs = self.other_partitions(self.note(), partition_col, values)
        self.write(
            rebalance_for_write(df, partition_col),
            partition_col,
            retained_dirs,
            **metadata,
        )
