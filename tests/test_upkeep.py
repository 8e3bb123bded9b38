"""Test the output and failure recovery of jobs that write tables."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import DEFAULTS, InflowWindow, LoanBook, Settings
from rollbook.plans.inflow.report import inflow_rate
from rollbook.plans.upkeep import corrections, publishing
from rollbook.plans.upkeep.archive import archive_by_loan, with_archive
from rollbook.plans.upkeep.corrections import CorrectedFact, apply_overdue_corrections
from rollbook.plans.upkeep.month_end import catalog_month_end
from rollbook.plans.upkeep.publishing import publish_reports, read_published
from rollbook.plans.upkeep.status import incremental_loan_status
from rollbook.sources import folders
from rollbook.sources.schemas import FEEDS, REPORT_TABLES
from rollbook.sources.versioned import UncommittedVersionError, VersionedTable
from tests.books import (
    add_file,
    make_correction_row,
    day,
    fact,
    make_snapshot_history,
    utc_timestamp,
    make_snapshot_row,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.stopping import stops_after

MAY = day("05-01")


def list_data_files(folder, pattern="**"):
    return sorted(Path(folder).glob(f"{pattern}/part-*"))


def test_published_reports_match_reference_sql(spark, odd_book, output):
    publish_reports(spark, odd_book, output=output)
    jobs = {
        "cure": "cure_report",
        "inflow": "inflow_report",
        "manifest": "publish_reports",
    }
    for name, job in jobs.items():
        assert_matches_sql(read_published(spark, output, name, MAY), job, odd_book)


def test_rejects_mismatched_report_months_before_reading(spark):
    with pytest.raises(ValueError, match="Inconsistent settings"):
        publish_reports(
            spark, "/nowhere", Settings(window=InflowWindow.of_month(day("03-01")))
        )


def publish_with_failing_inflow(spark, folder, settings, output):
    def build_failing_report(*_):
        return spark.range(8).selectExpr(
            "if(id = 7, raise_error('stopped by the test'), id) AS id"
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setitem(publishing.REPORTS, "inflow", (build_failing_report, "id"))
        publish_reports(spark, folder, settings, output=output)


def test_restart_reuses_committed_report_and_retries_failed_report(spark, book, output):
    folder = book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    publish_with_failing_inflow(spark, folder, DEFAULTS, output)
    cure_files = list_data_files(output, "cure/**")
    with pytest.raises(UncommittedVersionError):
        read_published(spark, output, "inflow", MAY)

    assert_matches_sql(
        publish_reports(spark, folder, output=output), "publish_reports", folder
    )
    assert list_data_files(output, "cure/**") == cure_files != []


def test_restart_with_different_settings_recomputes_all_reports(spark, book, output):
    folder = book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    publish_with_failing_inflow(spark, folder, Settings(thresholds=(5,)), output)
    assert_matches_sql(
        publish_reports(spark, folder, output=output), "publish_reports", folder
    )


@pytest.mark.parametrize("repair", ["another folder", "another file"])
def test_restart_with_changed_input_recomputes_all_reports(spark, book, output, repair):
    folder = book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    publish_with_failing_inflow(spark, folder, DEFAULTS, output)
    if repair == "another folder":
        folder = book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    add_file(folder, "loan_snapshot", make_snapshot_history(2, "04-30", [0, 1]))
    publish_reports(spark, folder, output=output)
    assert collect_sorted_rows(
        read_published(spark, output, "cure", MAY), "deal_id"
    ) == [(1,), (2,)]


def test_publishes_each_month_from_catalog_with_month_specific_labels(
    spark, book, output
):
    session = spark.newSession()
    month_ends = ("02-28", "03-31", "04-30", "05-31")
    rows = [
        make_snapshot_row(1, as_of, dpd, owes=700)
        for as_of, dpd in zip(month_ends, (0, 0, 5, 36))
    ]
    rows += [
        make_snapshot_row(2, as_of, dpd, owes=300)
        for as_of, dpd in zip(month_ends, (0, 0, 0, 2))
    ]
    file_book = LoanBook.from_folder(session, book(loan_snapshot=rows))
    view_names = {table: f"dwh_{table}" for table in REPORT_TABLES}
    for table, view_name in view_names.items():
        file_book.table(table).drop("loaded_at").createTempView(view_name)

    april = day("04-01")
    assert collect_sorted_rows(
        catalog_month_end(session, view_names, output=output)
    ) == [
        (april, "cure", "Вход только в апреле", "Апрель: ОД", 1, 700),
        (april, "inflow", "АПРЕЛЬ 2026 (355+356)", "Остаток ОД на 31.03.2026", 1, 700),
        (MAY, "cure", "Вход только в мае", "Май: ОД", 1, 300),
        (MAY, "cure", "Деградация (числитель)", "Май: ОД", 1, 700),
        (MAY, "inflow", "МАЙ 2026 (355+356)", "Остаток ОД на 30.04.2026", 1, 300),
    ]
    columns = read_published(session, output, "cure", april).columns
    assert (len(columns), columns[3], columns[-1]) == (14, "Март: Порог DPD", "Статус")


def test_rerun_atomically_overwrites_only_target_month(spark, book, output):
    def read_published_deal_ids(month):
        return collect_sorted_rows(
            read_published(spark, output, "cure", month), "deal_id"
        )

    first_folder, second_folder = (
        book(loan_snapshot=make_snapshot_history(n, "04-10", [0, 1])) for n in (1, 2)
    )
    publish_reports(spark, first_folder, DEFAULTS.months_back(1), output=output)
    publish_reports(spark, first_folder, output=output)
    publish_with_failing_inflow(spark, second_folder, DEFAULTS, output)
    assert read_published_deal_ids(MAY) == [(1,)]

    publish_reports(spark, second_folder, output=output)
    assert (read_published_deal_ids(day("04-01")), read_published_deal_ids(MAY)) == (
        [(1,)],
        [(2,)],
    )


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (4, 2, 3, 1, 2)])
def test_corrections_are_independent_of_batch_order(spark, book, output, order):
    loan_book = LoanBook.from_folder(
        spark,
        book(
            overdue_fact=[fact(1, "05-01", 3), fact(2, "05-02", None)] * 2,
            overdue_correction=[
                make_correction_row(1, 1, "05-01", 8),
                make_correction_row(2, 1, "05-01", None),
                make_correction_row(3, 3, "05-09", 5),
                make_correction_row(4, 2, "05-02", -1),
            ],
        ),
    )
    corrected_fact = CorrectedFact(loan_book.overdue_fact, output)
    corrected_fact.catch_up()
    for correction_id in order:
        corrected_fact.apply(
            loan_book.overdue_correction.where(f"correction_id = {correction_id}")
        )

    corrected_rows = collect_sorted_rows(
        corrected_fact.read(), "deal_id", "dpd", "correction_id"
    )
    assert corrected_rows == [(2, None, None), (3, 5, 3)]
    quarantined_df = spark.read.parquet(corrected_fact.quarantine)
    assert collect_sorted_rows(quarantined_df, "correction_id", "reason") == [
        (4, "invalid_dpd")
    ]


@pytest.mark.parametrize(
    "step", [(VersionedTable, "write", 2), (corrections, "append_unseen", 4)]
)
def test_interrupted_corrections_complete_on_rerun(spark, odd_book, output, step):
    with stops_after(*step):
        apply_overdue_corrections(spark, odd_book, output=output)
    corrected_df = apply_overdue_corrections(
        spark, odd_book, output=output, deliveries=3
    )
    assert_matches_sql(corrected_df, "apply_overdue_corrections", odd_book)
    quarantined_df = spark.read.parquet(f"{output}/quarantine")
    assert (
        quarantined_df.count()
        == quarantined_df.select("correction_id").distinct().count()
        > 0
    )


def test_writes_only_partitions_with_new_corrections_or_facts(spark, book, output):
    def run_and_list_written_dirs():
        existing_files = set(list_data_files(output))
        apply_overdue_corrections(spark, folder, output=output)
        return sorted(
            file.parent.name for file in set(list_data_files(output)) - existing_files
        )

    folder = book(
        overdue_fact=[fact(1, as_of, 3) for as_of in ("05-01", "05-02", "05-03")],
        overdue_correction=[
            make_correction_row(1, 1, "05-01", 8),
            make_correction_row(2, None, "05-01", 8),
        ],
    )
    all_partitions = [f"as_of=2026-05-0{n}" for n in (1, 2, 3)]
    assert [
        name for name in run_and_list_written_dirs() if "=" in name
    ] == all_partitions
    assert run_and_list_written_dirs() == []
    add_file(folder, "overdue_correction", [make_correction_row(0, 1, "05-02", 9)])
    assert set(run_and_list_written_dirs()) == {"as_of=2026-05-02", "ledger"}
    add_file(folder, "overdue_fact", [fact(2, "05-01", 4)])
    assert run_and_list_written_dirs() == ["as_of=2026-05-01"]
    corrected_df = VersionedTable(spark, f"{output}/corrected").read()
    assert collect_sorted_rows(corrected_df, "deal_id", "dpd") == [
        (1, 3),
        (1, 8),
        (1, 9),
        (2, 4),
    ]


def test_status_resumes_from_last_committed_batch(spark, odd_book, output):
    with stops_after(VersionedTable, "write", calls=2):
        incremental_loan_status(spark, odd_book, output=output, deliveries=5)
    committed_files = list_data_files(output)
    status_df = incremental_loan_status(spark, odd_book, output=output, deliveries=2)
    assert_matches_sql(status_df, "incremental_loan_status", odd_book)
    assert list_data_files(output, "*/version=[01]") == committed_files


def test_incremental_run_ingests_new_files_regardless_of_load_timestamp(
    spark, book, output
):
    def run_and_collect_status():
        status_df = incremental_loan_status(spark, folder, output=output, deliveries=2)
        return collect_sorted_rows(
            status_df, "deal_id", "first_seen", "dpd", "balance", "max_dpd"
        )

    watermark = utc_timestamp("05-03")
    folder = book(loan_snapshot=[make_snapshot_row(1, "05-02", 0, loaded_at=watermark)])
    assert run_and_collect_status() == [(1, day("05-02"), 0, 1000, 0)]
    existing_files = list_data_files(output)
    assert (
        len(run_and_collect_status()) == 1 and list_data_files(output) == existing_files
    )

    add_file(
        folder, "loan_snapshot", [make_snapshot_row(2, "05-02", 0, loaded_at=watermark)]
    )
    assert len(run_and_collect_status()) == 2
    late_rows = [
        make_snapshot_row(1, "04-20", 7, owes=5, loaded_at=utc_timestamp("05-04")),
        make_snapshot_row(3, "05-01", 0, loaded_at=watermark - timedelta(days=1)),
        make_snapshot_row(4, "05-01", 0, loaded_at=None),
    ]
    add_file(folder, "loan_snapshot", late_rows)
    assert run_and_collect_status() == [
        (1, day("04-20"), 0, 1000, 7),
        (2, day("05-02"), 0, 1000, 0),
        (3, day("05-01"), 0, 1000, 0),
        (4, day("05-01"), 0, 1000, 0),
    ]


def test_file_added_to_interrupted_backlog_is_fully_processed(spark, book, output):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "05-01"), make_snapshot_row(2, "05-20")]
    )
    with stops_after(VersionedTable, "write"):
        incremental_loan_status(spark, folder, output=output, deliveries=2)
    add_file(folder, "loan_snapshot", [make_snapshot_row(3, "05-01")])
    assert (
        incremental_loan_status(spark, folder, output=output, deliveries=1).count() == 3
    )


@pytest.mark.parametrize(
    "stamp", [utc_timestamp("06-01"), None], ids=["one load", "no stamp"]
)
def test_with_archive_includes_all_archived_rows_and_late_files(
    spark, book, output, stamp
):
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-30", [0, 1], loaded_at=stamp)
    )
    assert collect_sorted_rows(
        archive_by_loan(spark, folder, output=output), "row_count"
    ) == [(1,), (1,)]
    add_file(
        folder,
        "loan_snapshot",
        [make_snapshot_row(2, "04-30", loaded_at=utc_timestamp("05-01"))],
    )
    inflow_df = inflow_rate(spark, with_archive(spark, folder, output))
    assert collect_sorted_rows(inflow_df, "inflow_rate_pct") == [(50,)]


def test_with_archive_matches_source_regardless_of_archive_age(
    spark, book, odd_rows, output
):
    def assert_matches_source():
        source_book = LoanBook.from_folder(spark, folder)
        combined_book = with_archive(spark, folder, output)
        for feed in FEEDS:
            assert_same_rows(combined_book.table(feed), source_book.table(feed))

    folder = book(**{feed: odd_rows[feed][::2] for feed in FEEDS})
    archive_by_loan(
        spark, book(loan_snapshot=[make_snapshot_row(999, "05-01")]), output=output
    )
    assert_matches_source()
    archive_by_loan(spark, folder, output=output)
    for feed in FEEDS:
        add_file(folder, feed, odd_rows[feed][1::2])
    assert_matches_source()
    with stops_after(folders, "mark_finished"):
        archive_by_loan(spark, folder, output=output)
    assert_matches_sql(
        archive_by_loan(spark, folder, output=output), "archive_by_loan", folder
    )
    assert_matches_source()
    for file in list_data_files(output):
        deal_ids = pq.read_table(file, columns=["deal_id"])["deal_id"].to_pylist()
        assert deal_ids == sorted(deal_ids)
