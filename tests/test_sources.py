import os
import shutil
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from rollbook import LoanBook
from rollbook.plans.inflow.report import inflow_rate
from rollbook.plans.valuation.balances import fx_revalue_daily
from rollbook.sources import book as book_module
from rollbook.sources.extracts import (
    FORMAT_OPTIONS,
    SOURCE_COLUMN_NAMES,
    MissingColumns,
    conform_to_schema,
    read_extract,
    write_extract,
)
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.schemas import REPORT_TABLES, SCHEMAS
from rollbook.sources.tables import append_unseen
from rollbook.sources.versioned import UncommittedVersionError, VersionedTable
from tests.books import day, fact
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_conforms_source_column_names_and_types(spark):
    source_df = spark.createDataFrame(
        [(Decimal(7), "1158", datetime(2026, 5, 3), 12, "ignored")],
        "`Код сделки Кредита` decimal(38,10), `мфо` string, `Дата отчета` timestamp_ntz,"
        " `Макс.дни просрочки` long, extra string",
    )
    conformed_df = conform_to_schema(source_df, "overdue_fact")
    assert conformed_df.schema == SCHEMAS["overdue_fact"]
    assert collect_sorted_rows(conformed_df) == [(7, 1158, day("05-03"), 12, None)]


@pytest.mark.parametrize("column", ["dpd", "loaded_at"])
def test_schema_error_names_missing_column(spark, odd_book, column):
    source_df = LoanBook.from_folder(spark, odd_book).overdue_fact.drop(column)
    with pytest.raises(
        MissingColumns, match=f"overdue_fact lacks the columns {column}"
    ):
        conform_to_schema(source_df, "overdue_fact")


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_extract_round_trip_preserves_values(spark, odd_book, tmp_path, file_format):
    snapshot_df = LoanBook.from_folder(spark, odd_book).loan_snapshot
    write_extract(snapshot_df, str(tmp_path / "extract"), file_format)
    reloaded_df = read_extract(
        spark, str(tmp_path / "extract"), "loan_snapshot", file_format
    )
    assert_same_rows(reloaded_df, snapshot_df)


@pytest.mark.parametrize(
    "extra", [[], ["'two\\nlines' AS remark"]], ids=["numbers", "text"]
)
def test_csv_is_splittable_only_without_text_columns(
    spark, odd_book, output, configure, extra
):
    facts_df = LoanBook.from_folder(spark, odd_book).overdue_fact
    source_df = facts_df.selectExpr("*", *extra).withColumnsRenamed(
        SOURCE_COLUMN_NAMES["overdue_fact"]
    )
    write_extract(source_df.coalesce(1), output, "csv")
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    reloaded_df = read_extract(spark, output, "overdue_fact", "csv")
    num_partitions = reloaded_df.selectExpr("spark_partition_id()").distinct().count()
    assert (num_partitions == 1) == bool(extra)
    assert_same_rows(reloaded_df, facts_df)


def test_report_reads_catalog_tables_with_source_column_names(spark, odd_book):
    session = spark.newSession()
    file_book = LoanBook.from_folder(session, odd_book)
    for table in REPORT_TABLES:
        column_mapping = {
            name: source_name.upper()
            for name, source_name in SOURCE_COLUMN_NAMES[table].items()
        }
        source_df = (
            file_book.table(table).drop("loaded_at").withColumnsRenamed(column_mapping)
        )
        source_df.createTempView(f"v_{table}")
    catalog_book = LoanBook.from_catalog(
        session, {table: f"v_{table}" for table in REPORT_TABLES}
    )
    assert_same_rows(inflow_rate(session, catalog_book), inflow_rate(spark, odd_book))


@pytest.mark.parametrize(("limit", "broadcast"), [(10**7, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, odd_book, configure, monkeypatch, capsys, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(book_module, "BROADCAST_LIMIT_BYTES", limit)
    fx_revalue_daily(spark, odd_book).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", None), "x")


def test_version_with_truncated_commit_marker_is_uncommitted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    (tmp_path / "version=8").mkdir()
    assert [table.write(spark.range(num_rows)) for num_rows in (1, 2)] == [9, 10]
    assert table.read().count() == 2

    (tmp_path / "version=10/._FINISHED.json.crc").unlink()
    (tmp_path / "version=10/_FINISHED.json").write_text('{"sche')
    assert table.read().count() == 1
    with pytest.raises(UncommittedVersionError):
        table.read(10)
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    df = spark.range(5)
    df.write.parquet(str(tmp_path / "task"))
    orphaned_task_dir = tmp_path / "table/_temporary/0/task_202605010000_0001_m_000000"
    shutil.copytree(tmp_path / "task", orphaned_task_dir)
    for _ in range(2):
        append_unseen(df, str(tmp_path / "table"), ["id"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), df)
