"""Publish both month-end reports from the same settings, along with a manifest of the output."""

import logging
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import side_by_side
from rollbook.functions.columns import alias_columns
from rollbook.functions.headings import REPORT_HEADINGS
from rollbook.functions.money import sum_money_or_zero
from rollbook.operators.history import union_by_name
from rollbook.plans.cure.report import cure_report
from rollbook.plans.inflow.report import inflow_report
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.arrivals import arrivals
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.schemas import REPORT_TABLES
from rollbook.sources.versioned import UncommittedVersionError, VersionedTable

_log = logging.getLogger(__name__)

# Each report's job and the expression summed into its control total, which recipients use to
# reconcile their copy.
REPORTS = {
    "cure": (cure_report, "p1_balance + p2_balance"),
    "inflow": (inflow_report, "if(sort_order = 1, event_balance, NULL)"),
}


def report_month(settings: Settings) -> date:
    """Return the first day of the reporting month, which must be the same for both reports."""
    cure_month, inflow_month = (
        end.replace(day=1) for end in (settings.periods.end, settings.window.end)
    )
    if cure_month != inflow_month:
        raise ValueError(
            f"Inconsistent settings: cure ends in {cure_month:%Y-%m}, but inflow in {inflow_month:%Y-%m}"
        )
    return cure_month


def _get_report_table(
    spark: SparkSession, output: str, name: str, month: date
) -> VersionedTable:
    return VersionedTable(spark, f"{output}/{name}/report_month={month}")


def read_published(
    spark: SparkSession, output: str, name: str, month: date
) -> DataFrame:
    """Read a month's ``cure``, ``inflow`` or ``manifest`` table from the last completed run.

    Raises ``UncommittedVersionError`` if no run has completed.
    """
    manifest_metadata = _get_report_table(spark, output, "manifest", month).note()
    if not manifest_metadata:
        raise UncommittedVersionError(
            f"Nothing is published for {month:%Y-%m} in {output}"
        )
    versions = {
        "manifest": manifest_metadata["version"],
        **manifest_metadata["reports"],
    }
    return _get_report_table(spark, output, name, month).read(versions[name])


def _build_manifest_row(name: str, month: date, report_df: DataFrame) -> DataFrame:
    _, control_amount = REPORTS[name]
    return report_df.select(
        *alias_columns(
            report=F.lit(name),
            report_month=F.lit(month),
            row_count="count(*)",
            control_total=sum_money_or_zero(control_amount),
        )
    )


def restore_column_names(
    report_df: DataFrame, headings: Mapping[str, str]
) -> DataFrame:
    """Rename a published report's display headings back to the internal column names."""
    heading_to_column = {heading: column for column, heading in headings.items()}
    return report_df.toDF(
        *(heading_to_column.get(name, name) for name in report_df.columns)
    )


def _compute_input_fingerprint(
    spark: SparkSession, source: Source, book: LoanBook
) -> str:
    """Return a fingerprint that matches only for the same input files.

    A ``LoanBook`` source may wrap arbitrary queries, so it gets a random fingerprint.
    """
    if isinstance(source, LoanBook):
        return uuid.uuid4().hex
    files = side_by_side(
        spark, lambda name: arrivals(book.table(name)).files, REPORT_TABLES
    )
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(files)).hex


def publish_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    headings: bool = False,
) -> DataFrame:
    """Write both reports and their manifest for one month, and return the manifest.

    Each is written to ``<output>/<name>/report_month=<month>/version=<n>``. The manifest is written
    last and publishes both reports atomically, replacing the month's previous versions for callers
    of :func:`read_published`; other months are unaffected. An interrupted run resumes without
    recomputing completed reports, provided that its settings and input files are unchanged. With
    ``headings``, columns are renamed to their Russian display headings.
    """
    month = report_month(settings)
    book = open_book(spark, source, verify=True)
    output = output or new_scratch_path(spark, "reports")
    manifest = _get_report_table(spark, output, "manifest", month)
    report_tables = {
        name: _get_report_table(spark, output, name, month) for name in REPORTS
    }
    renames = {
        name: REPORT_HEADINGS[f"{name}_report"](settings) if headings else {}
        for name in REPORTS
    }
    run_signature = {
        "replaces": manifest.note().get("version"),
        "settings": repr(settings),
        "headings": headings,
        "input": _compute_input_fingerprint(spark, source, book),
    }

    def write_report(name: str) -> int:
        (job, _), last_commit = REPORTS[name], report_tables[name].note()
        if last_commit.get("run") == run_signature:
            _log.info("Keeping the %s report that the stopped run had finished", name)
            return last_commit["version"]
        report_df = job(spark, book, settings).withColumnsRenamed(renames[name])
        return report_tables[name].write(report_df, run=run_signature)

    versions = dict(zip(REPORTS, side_by_side(spark, write_report, REPORTS)))
    report_dfs = {
        name: restore_column_names(report_tables[name].read(), renames[name])
        for name in REPORTS
    }
    manifest_rows = (
        _build_manifest_row(name, month, df) for name, df in report_dfs.items()
    )
    manifest.write(union_by_name(*manifest_rows), reports=versions)
    return manifest.read()
