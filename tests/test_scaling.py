"""Tests of physical plan properties that results on a small dataset cannot verify."""

import inspect
import re

import pytest

from rollbook import LoanBook
from rollbook.jobs import JOBS
from rollbook.operators.skew import skew_join_aggregate
from rollbook.plans.audits import duplicates
from rollbook.plans.upkeep.archive import archive_by_loan, with_archive
from tests.books import (
    FACT_BRANCH,
    add_file,
    days,
    fact,
    make_snapshot_history,
    make_legacy_row,
    make_snapshot_row,
)

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]

# Simulate joins on a large dataset: disable auto-broadcast and lower the partition skew thresholds.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("name", ["cure_report", "inflow_report"])
def test_reports_push_down_date_filters_to_all_daily_scans(
    spark, sample_book, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    scans = re.findall("FileScan.*", get_physical_plan(JOBS[name](spark, sample_book)))
    daily_scans = [
        scan for scan in scans if re.search("(_snapshot|_fact).parquet", scan)
    ]
    assert len(daily_scans) >= 3
    for scan in daily_scans:
        assert re.search(r"PushedFilters: .*(EqualTo|GreaterThanOrEqual)\(as_of", scan)


@pytest.mark.parametrize(
    "name", ["threshold_crossings", "delinquency_episodes", "enrich_loans"]
)
def test_unused_amount_columns_are_pruned(spark, sample_book, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert "decimal" not in get_physical_plan(JOBS[name](spark, sample_book))


def test_first_bucket_entries_uses_two_shuffles(spark, sample_book):
    plan = get_physical_plan(JOBS["first_bucket_entries"](spark, sample_book))
    assert plan.count("Exchange hashpartitioning") == 2


def test_cutover_balance_uses_one_shuffle_and_no_window(spark, sample_book):
    plan = get_physical_plan(JOBS["cutover_balance"](spark, sample_book))
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


@pytest.mark.parametrize(
    "name", ["inflow_report", "customer_cross_default", "exposure_concentration"]
)
def test_shared_subplan_reuses_shuffle_exchange(spark, sample_book, name):
    plan = get_final_plan(JOBS[name](spark, sample_book))
    assert re.search("ReusedExchange .*, Exchange hash", plan)


@pytest.mark.parametrize(
    "name", ["inflow_top_customers", "exposure_concentration", "collection_worklist"]
)
def test_top_n_per_branch_applies_partial_limit_before_shuffle(
    spark, sample_book, name
):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(JOBS[name](spark, sample_book))
    )


@pytest.mark.parametrize(
    "name",
    [
        "cure_report",
        "inflow_rate",
        "enrich_loans",
        "duplicate_key_audit",
        "month_end_migration",
    ],
)
@pytest.mark.parametrize("sizing", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_duplicates_are_aggregated_before_shuffle(
    spark, book, configure, monkeypatch, name, sizing
):
    configure(sizing)
    # Skip materializing the intermediate table so all of the audit's shuffles appear in its plan.
    monkeypatch.setattr(duplicates, "materialize", lambda df, _: df)
    copies = 5000
    folder = book(
        loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]) * copies
        + [make_snapshot_row(1, "05-31", 31)] * copies,
        overdue_fact=[fact(1, "04-30", 0, branch_id=FACT_BRANCH)] * copies,
        legacy_snapshot=[make_legacy_row(1, "04-02")] * copies,
        loan_request=[{"deal_id": 1, "loan_type_code": 1}] * copies,
        loan_request_dim=[{"deal_id": 1, "loan_type_name": "x"}] * copies,
    )
    result = JOBS[name](spark, folder)
    result.collect()
    assert 0 < count_shuffled_rows(result._jdf.queryExecution().executedPlan()) < 50


@pytest.mark.parametrize(
    "name",
    [
        "customer_cross_default",
        "daily_loan_state",
        "enrich_loans",
        "lookup_coverage_audit",
        "product_groups",
    ],
)
def test_jobs_use_skew_join_for_hot_customer_key(spark, book, configure, name):
    configure(LARGE_INPUT_CONF)
    loans = [
        make_snapshot_row(
            n, "05-01", dpd=0 if n % 50 else 100, customer_id=n if n % 3 else 0
        )
        for n in range(12_000)
    ]
    folder = book(loan_snapshot=loans, counterparty=loans[:3] + loans[4::3])
    assert "skew=true" in get_final_plan(JOBS[name](spark, folder))


def test_cure_report_uses_skew_join_for_hot_customer_key(spark, book, configure):
    configure(LARGE_INPUT_CONF)
    loans = [
        make_snapshot_row(n, "05-01", 5, customer_id=n if n % 3 else 0)
        for n in range(12_000)
    ]
    folder = book(loan_snapshot=loans, counterparty=loans[:3] + loans[4::3])
    assert "skew=true" in get_final_plan(JOBS["cure_report"](spark, folder))


def test_skew_join_aggregate_splits_hot_key_partition(spark, configure):
    configure(LARGE_INPUT_CONF)
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert "skew=true" in get_final_plan(
        skew_join_aggregate(df, df.groupBy("key").count(), ["key"])
    )


def test_date_partitions_are_pruned_to_requested_dates(spark, book, output, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    loan_book = LoanBook.from_folder(
        spark, book(loan_snapshot=make_snapshot_history(1, "04-30", [0] * 32))
    )
    loan_book.loan_snapshot.write.partitionBy("as_of").parquet(
        f"{output}/loan_snapshot.parquet"
    )
    partitioned_book = loan_book.replace(
        loan_snapshot=LoanBook.from_folder(spark, output).loan_snapshot
    )
    dates_by_job = {
        "performing_cohort": "2026-04-30",
        "month_end_migration": "2026-04-30,2026-05-31",
    }
    for name, dates in dates_by_job.items():
        assert re.search(
            rf"PartitionFilters: \[[^\]]*{dates}",
            get_physical_plan(JOBS[name](spark, partitioned_book)),
        )


def test_archive_shuffles_fewer_rows_than_daily_files(spark, book, output, configure):
    configure({"spark.sql.files.openCostInBytes": "1g"})
    folder = book()
    for as_of in days("05-01", "05-20"):
        add_file(
            folder,
            "loan_snapshot",
            [make_snapshot_row(n, as_of, dpd=n % 2) for n in range(50)],
        )
    archive_by_loan(spark, folder, output=output)

    def measure_shuffled_rows(source):
        result = JOBS["delinquency_episodes"](spark, source)
        assert len(result.collect()) == 25
        return count_shuffled_rows(result._jdf.queryExecution().executedPlan())

    assert (
        measure_shuffled_rows(with_archive(spark, folder, output))
        < measure_shuffled_rows(folder) / 5
    )
