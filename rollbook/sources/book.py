"""The loan book: storage-independent access to the input tables of every job."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources import folders
from rollbook.sources.extracts import conform_to_schema, read_extract
from rollbook.sources.schemas import LOOKUP_TABLES, SCHEMAS
from rollbook.sources.versioned import VersionedTable

# Lookup tables larger than this on disk do not get a broadcast hint.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def _require_known(tables: Mapping[str, object]) -> None:
    if unknown_tables := sorted(tables.keys() - SCHEMAS.keys()):
        raise ValueError(f"A loan book has no tables {unknown_tables}")


class LoanBook:
    """The loan book's tables, exposed as attributes and opened lazily on first access."""

    loan_snapshot: DataFrame
    legacy_snapshot: DataFrame
    overdue_fact: DataFrame
    overdue_correction: DataFrame
    fx_rate: DataFrame
    commercial_type: DataFrame
    loan_request_dim: DataFrame
    counterparty: DataFrame
    loan_request: DataFrame
    loan_type: DataFrame
    workout_posting: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self.table = cache(open_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | os.PathLike, *, verify: bool = False
    ) -> LoanBook:
        """Create a book from the tables in a directory, read with their declared schemas.

        Uses the versions last loaded by ``load_source_tables``, falling back to plain Parquet files
        or directories named ``<table>.parquet``. Spark reads columns missing from those as null.
        Pass ``verify`` to raise ``MissingColumns`` instead, at the cost of inspecting each table's
        files.
        """
        versions = (
            VersionedTable(spark, f"{folder}/load_counts").note().get("tables", {})
        )

        def open_table(name: str) -> DataFrame:
            if name in versions:
                table = VersionedTable(spark, f"{folder}/loaded/{name}")
                path = table.folder(versions[name])
                df = table.read(versions[name])
            else:
                path = f"{folder}/{name}.parquet"
                reader = spark.read.schema(SCHEMAS[name])
                df = read_extract(spark, path, name) if verify else reader.parquet(path)
            is_lookup = name in LOOKUP_TABLES
            if (
                is_lookup
                and folders.size_in_bytes(spark, path) <= BROADCAST_LIMIT_BYTES
            ):
                return F.broadcast(df)
            return df

        return cls(open_table)

    @classmethod
    def from_extracts(
        cls,
        spark: SparkSession,
        folder: str | os.PathLike,
        file_format: str = "parquet",
    ) -> LoanBook:
        """Create a book from ``<folder>/<table>.<format>`` extracts, validating their schemas."""
        return cls(
            lambda name: read_extract(
                spark, f"{folder}/{name}.{file_format}", name, file_format
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Mapping[str, str]) -> LoanBook:
        """Create a book from catalog tables or views; ``loaded_at`` is optional.

        ``names`` maps table names to catalog names where they differ.
        """
        _require_known(names)
        return cls(
            lambda name: conform_to_schema(
                spark.table(names.get(name, name)), name, stamped=False
            )
        )

    def replace(self, **tables: DataFrame) -> LoanBook:
        """Return a copy with the given tables replaced, for example by their corrected versions."""
        _require_known(tables)
        return LoanBook(
            lambda name: tables[name] if name in tables else self.table(name)
        )


Source = str | os.PathLike | Mapping[str, str] | LoanBook


def open_book(spark: SparkSession, source: Source, *, verify: bool = False) -> LoanBook:
    """Resolve an existing book, a mapping of catalog names or a directory to a ``LoanBook``."""
    if isinstance(source, LoanBook):
        return source
    if isinstance(source, Mapping):
        return LoanBook.from_catalog(spark, source)
    return LoanBook.from_folder(spark, source, verify=verify)
