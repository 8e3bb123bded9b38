"""Incrementally maintain each branch's month-to-date inflow rate."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.money import TOTAL_TYPE, percent, sum_money
from rollbook.operators.cohort import (
    carry_forward_opening_value,
    performing_loans,
    observation_rows,
)
from rollbook.operators.history import union_by_name
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import LoanBook
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.feeds import (
    computed_once,
    require_unchanged_settings,
    run_stream,
    open_streaming_book,
)
from rollbook.streaming.revisions import LoanRevisions


def _stream_overdue_loans(
    cohort_table: VersionedTable, book: LoanBook, settings: Settings
) -> DataFrame:
    """Return a stream of overdue cohort loans. The first batch loads the cohort into state."""
    reader = cohort_table.spark.readStream.schema(cohort_table.read().schema)
    cohort_stream = reader.parquet(cohort_table.folder(cohort_table.note()["version"]))
    loans = (
        union_by_name(observation_rows(book, settings).where("dpd >= 1"), cohort_stream)
        .groupBy(*LOAN_KEY)
        .agg(
            *alias_columns(
                opening_balance="max(opening_balance)",
                first_overdue_date="min(as_of)",
                event_balance="min_by(balance, as_of)",
            )
        )
        .where("opening_balance IS NOT NULL AND first_overdue_date IS NOT NULL")
    )
    return carry_forward_opening_value(loans, settings).select(
        *LOAN_KEY, "first_overdue_date", "event_balance"
    )


def _compute_signed_contributions(overdue_loans: DataFrame, sign: str) -> DataFrame:
    return overdue_loans.selectExpr(
        "branch_id",
        f"{sign}1L AS overdue_loans",
        f"{sign}bigint(event_balance IS NOT NULL) AS valued_loans",
        f"{sign}event_balance AS numerator",
    )


def _aggregate_by_branch(contributions: DataFrame) -> DataFrame:
    numerator_sql = "if(sum(valued_loans) > 0, sum(numerator), NULL)"
    return contributions.groupBy("branch_id").agg(
        *alias_columns(
            cohort_loans="sum(cohort_loans)",
            overdue_loans="sum(overdue_loans)",
            denominator=sum_money("denominator"),
            numerator=f"cast({numerator_sql} AS {TOTAL_TYPE})",
            inflow_rate_pct=percent(numerator_sql, "sum(denominator)"),
            valued_loans="sum(valued_loans)",
        )
    )


def stream_inflow_monitor(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``<output>/branch_figures``, counting each cohort loan once.

    The first run freezes the cohort and computes its denominators. The state holds each loan's
    earliest overdue date and its balance on that date: a late row with an earlier date replaces
    both, and duplicates have no effect. Each batch emits only the updated loans, and branch totals
    are adjusted by the delta from their previous values in ``<output>/overdue_loans``.
    """
    output = output or new_scratch_path(spark, "monitor")
    require_unchanged_settings(spark, output, settings)
    cohort_table = VersionedTable(spark, f"{output}/cohort")
    metrics_table = VersionedTable(spark, f"{output}/branch_figures")
    if not cohort_table.note():
        loans = performing_loans(LoanBook.from_folder(spark, source), settings)
        cohort_table.write(loans.select(*LOAN_KEY, "opening_balance"))
    if not metrics_table.note():
        zero_cols = alias_columns(
            overdue_loans="0L", valued_loans="0L", numerator="0BD"
        )
        cohort_cols = alias_columns(cohort_loans="1L", denominator="opening_balance")
        metrics_table.write(
            _aggregate_by_branch(
                cohort_table.read().select("branch_id", *cohort_cols, *zero_cols)
            )
        )
    overdue_loans = _stream_overdue_loans(
        cohort_table, open_streaming_book(spark, source, files_per_batch), settings
    )
    overdue_table = LoanRevisions(
        spark, f"{output}/overdue_loans", overdue_loans.schema
    )

    def update_branch_metrics(batch: DataFrame) -> None:
        with computed_once(batch) as updated_loans:
            if updated_loans.isEmpty():
                return
            # Each metrics commit records the revision it includes, so replays do not double-count.
            applied_version = metrics_table.note().get("includes")
            metadata = (
                {}
                if applied_version is None
                else overdue_table.log.note(applied_version)
            )
            retractions = _compute_signed_contributions(
                overdue_table.read(metadata, updated_loans), "-"
            )
            contributions = union_by_name(
                metrics_table.read(),
                retractions,
                _compute_signed_contributions(updated_loans, "+"),
            )
            metrics_table.write(
                _aggregate_by_branch(contributions),
                includes=overdue_table.revise(metadata, updated_loans, updated_loans),
            )

    run_stream(overdue_loans, update_branch_metrics, output, mode="update", every=every)
    return metrics_table.read().drop("valued_loans")
