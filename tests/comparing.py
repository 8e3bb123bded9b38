"""Compare job output with reference SQL or another DataFrame, as multisets of typed rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.plain_sql import load_statement
from rollbook.sources.schemas import SCHEMAS


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_cols])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if not actual_col.equals(expected_col):
            for row_index, is_match in enumerate(
                map(_values_match, actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert is_match, [
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual, expected)
                ]


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, folder: str | Path
) -> None:
    """Assert that ``actual`` matches the named reference SQL query run against ``folder``."""
    assert_same_rows(actual, run_sql(folder, load_statement(query_name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
