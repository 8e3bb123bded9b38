"""New loan vintages, loan exits, and DPD resets caused by restructuring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import BALANCE_TYPE
from rollbook.operators.history import LAST_DAY, date_ordered_window, merge_runs
from rollbook.operators.presence import find_exited_loans
from rollbook.operators.readings import bucket_dpd, build_dpd_runs
from rollbook.operators.timeline import earliest_date, latest_date
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book

_RESTRUCTURED_AMOUNT_COLUMNS = ("revised_principal", "revised_rollover", "rollover")


def new_loan_vintages(
    spark: SparkSession,
    source: Source,
    *,
    ages: Sequence[int] = (30, 45, 60),
    settling_days: int = 7,
) -> DataFrame:
    """Compute the share of each weekly vintage that had been overdue by each loan age, in days.

    A loan is new if it is current when first seen, more than ``settling_days`` after the data
    starts; earlier ones may just be missing from the first snapshots. A loan is only counted at
    the ages it could have reached by the end of the data.
    """
    book = bucket_dpd(open_book(spark, source), [1])
    feed_dfs = (book.loan_snapshot, book.overdue_fact)
    new_loans_df = (
        build_dpd_runs(*feed_dfs)
        .groupBy(*LOAN_KEY)
        .agg(
            *alias_columns(
                start="min(as_of)", first_overdue="min(if(dpd >= 1, as_of, NULL))"
            )
        )
        .where("NOT first_overdue <=> start")
        .where(F.date_sub("start", settling_days) > earliest_date(*feed_dfs))
    )
    return (
        new_loans_df.withColumn("age_days", F.explode(F.lit(list(ages))))
        .where(F.expr("date_add(start, age_days)") <= latest_date(*feed_dfs))
        .groupBy(*alias_columns(start_week="trunc(start, 'WEEK')"), "age_days")
        .agg(
            *alias_columns(
                loans="count(*)",
                overdue_loans="count_if(datediff(first_overdue, start) <= age_days)",
            )
        )
        .selectExpr("*", "overdue_loans / loans AS overdue_share")
    )


def restructuring_resets(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which an overdue loan became current while its restructured principal grew."""
    restructured_amount = " + ".join(
        f"abs(coalesce({column}, 0))" for column in _RESTRUCTURED_AMOUNT_COLUMNS
    )
    readings_df = open_book(spark, source).loan_snapshot.selectExpr(
        *LOAN_DAY_KEY,
        "greatest(dpd, 0) AS dpd",
        f"{restructured_amount} AS restructured",
    )
    lag_inputs = {
        "prev_date": LAST_DAY,
        "prev_dpd": "dpd",
        "prev_restructured": "restructured",
    }
    history_window = date_ordered_window()
    return (
        merge_runs(readings_df)
        .withColumns(
            {
                name: F.expr(f"lag({expr})").over(history_window)
                for name, expr in lag_inputs.items()
            }
        )
        .where("prev_dpd >= 1 AND dpd = 0 AND restructured > prev_restructured")
        .selectExpr(
            *LOAN_DAY_KEY,
            "prev_date",
            "prev_dpd",
            f"cast((restructured - prev_restructured) * 0.01 AS {BALANCE_TYPE}) AS amount_rise",
        )
    )


def loan_exits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each loan that has exited the book as settled, written off or overdue at exit.

    The cure report counts an exited loan as cured, and the migration matrix counts it as absent.
    This job identifies write-offs using the last DPD from either source. A loan has exited if its
    branch kept reporting without it and the fact table no longer reports it as overdue.
    """
    book = open_book(spark, source)
    exit_kind = f"""CASE WHEN last_dpd <= 0 OR last_balance <= 0 THEN 'settled'
                         WHEN last_dpd >= {settings.default_dpd} THEN 'written_off'
                         ELSE 'left_overdue' END"""
    exited_df = find_exited_loans(book.loan_snapshot, book.overdue_fact, settings)
    return exited_df.select("*", *alias_columns(exit_kind=exit_kind))
