"""Checks on the cure report: false cures and the impact of DPD corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import dpd_bucket
from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.functions.labels import transition_status
from rollbook.operators.corrections import latest_valid_corrections
from rollbook.operators.entries import worst_entries
from rollbook.operators.history import (
    LAST_DAY,
    merge_runs,
    union_by_name,
    full_history_window,
)
from rollbook.operators.panel import (
    build_cure_panel,
    panel_readings,
    assign_period,
    reconcile_panel,
)
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def false_cure_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each loan reported as cured returned to current and is still current.

    The report marks a loan as cured if it crosses no threshold in the second period, which is also
    true of a loan that entered a bucket late and never paid.
    """
    history_window = full_history_window()
    entered_threshold = (
        "if(period > 0 AND reached > greatest(prev_dpd, 0), reached, NULL)"
    )
    since_entry_df = (
        build_cure_panel(open_book(spark, source), settings)
        .where("dpd IS NOT NULL")
        .withColumn("reached", dpd_bucket("dpd", settings.thresholds))
        .withColumn("entered", F.expr(entered_threshold))
        .withColumns(
            {
                "p1_threshold": F.max("entered").over(history_window),
                "last_period": F.expr("max(nvl2(entered, period, NULL))").over(
                    history_window
                ),
            }
        )
        .where("last_period = 1")
        .withColumn(
            "p1_entry_date",
            F.expr("min(if(entered = p1_threshold, as_of, NULL))").over(history_window),
        )
        .where("as_of >= p1_entry_date")
    )
    verdict = """CASE WHEN repaid_date IS NULL THEN 'never_repaid'
                      WHEN last_dpd >= 1 THEN 'overdue_again'
                      ELSE 'repaid' END"""
    return (
        since_entry_df.groupBy(*LOAN_KEY, "p1_threshold", "p1_entry_date")
        .agg(
            *alias_columns(
                repaid_date="min(if(dpd <= 0, as_of, NULL))",
                last_date=f"max({LAST_DAY})",
                last_dpd="max_by(dpd, as_of)",
            )
        )
        .withColumn("verdict", F.expr(verdict))
    )


def _build_original_and_restated_runs(readings_df: DataFrame) -> DataFrame:
    """Return the original and ``restated`` runs of every loan that has a correction."""
    use_correction = "restated AND kept IS NOT NULL"
    return (
        merge_runs(readings_df)
        .withColumn("corrections", F.count("kept").over(full_history_window()))
        .where("corrections > 0")
        .selectExpr("*", "explode(array(false, true)) AS restated")
        .withColumns(
            {
                "in_fact": F.expr(f"if({use_correction}, kept, in_fact)"),
                "fact_dpd": F.expr(f"if({use_correction}, new_dpd, fact_dpd)"),
            }
        )
    )


def cure_report_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the loans whose cure result is added, removed or changed by DPD corrections.

    The tables are read once, and both versions are computed only for loans with a correction.
    """
    book = open_book(spark, source)
    periods = settings.periods
    in_range = in_date_range(periods.baseline, periods.end)
    corrections_df = latest_valid_corrections(book.overdue_correction.where(in_range))
    readings_df = union_by_name(
        panel_readings(book, settings, periods.baseline, periods.end),
        corrections_df.select(*LOAN_DAY_KEY, "kept", "new_dpd"),
    )
    key_columns = [*LOAN_KEY, "restated"]
    panels_df = reconcile_panel(
        _build_original_and_restated_runs(
            readings_df.withColumn("period", assign_period(periods))
        ),
        key_columns,
    )

    compared_columns = (
        "p1_threshold",
        "p2_threshold",
        "p1_entry_date",
        "p2_entry_date",
    )
    version_exprs = {
        f"{version}_{column}": f"max(if({condition}, {column}, NULL))"
        for column in compared_columns
        for version, condition in (("old", "NOT restated"), ("new", "restated"))
    }
    status_columns = {
        f"{version}_status": transition_status(
            settings.roll_step, f"{version}_p1_threshold", f"{version}_p2_threshold"
        )
        for version in ("old", "new")
    }
    change_type = """CASE WHEN bool_and(restated) THEN 'added'
                          WHEN bool_or(restated) THEN 'changed'
                          ELSE 'removed' END"""
    return (
        worst_entries(panels_df, settings.thresholds, key_columns)
        .groupBy(*LOAN_KEY)
        .agg(*alias_columns(change_type=change_type, **version_exprs))
        .where(
            " OR ".join(
                f"NOT old_{column} <=> new_{column}" for column in compared_columns
            )
        )
        .drop(*(name for name in version_exprs if name.endswith("_date")))
        .withColumns(status_columns)
    )
