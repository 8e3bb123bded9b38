"""Compute loan-day balances under each of the bank's valuation rules."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import booked_balance, legacy_principal, nominal_balance
from rollbook.operators.valuation import (
    revalue_across_cutover,
    revalue_daily,
    revalue_fixed,
    revalue_last_known,
)
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def principal_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the principal of each snapshot row, in the loan's currency and as booked."""
    return open_book(spark, source).loan_snapshot.select(
        *LOAN_DAY_KEY,
        *alias_columns(
            nominal_balance=nominal_balance(), booked_balance=booked_balance()
        ),
    )


def legacy_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the principal of each legacy snapshot row."""
    legacy_df = open_book(spark, source).legacy_snapshot
    return legacy_df.select(*LOAN_DAY_KEY, *alias_columns(balance=legacy_principal()))


def fx_revalue_daily(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalue each snapshot row at that day's exchange rate, as in the cure report."""
    book = open_book(spark, source)
    revalued_df = revalue_daily(
        book.loan_snapshot, book.fx_rate, settings.local_currency
    )
    return revalued_df.select(*LOAN_DAY_KEY, "currency_id", "basis", "balance")


def fx_revalue_fixed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalue each snapshot row at the opening date's exchange rate, as in the inflow report."""
    book = open_book(spark, source)
    opening_date = f"DATE'{settings.window.opening_date}'"
    revalued_df = revalue_fixed(book.loan_snapshot, book.fx_rate, opening_date)
    return revalued_df.select(*LOAN_DAY_KEY, "currency_id", "basis", "balance")


def fx_revalue_last_known(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalue each foreign-currency loan-day at the last known valid rate, regardless of age.

    This forward-fills rates over weekends and gaps, where the reports fall back to booked amounts.
    """
    book = open_book(spark, source)
    foreign_currency_df = book.loan_snapshot.where(
        f"currency_id != {settings.local_currency}"
    )
    revalued_df = revalue_last_known(foreign_currency_df, book.fx_rate)
    return revalued_df.select(
        *LOAN_DAY_KEY, "currency_id", "rate_date", "balance"
    ).distinct()


def cutover_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one balance per snapshot loan-day across the cutover from the legacy system.

    Before the cutover, only legacy data is used: the balance is null if there is no legacy row.
    """
    book = open_book(spark, source)
    revalued_df = revalue_across_cutover(
        book.loan_snapshot,
        book.legacy_snapshot,
        book.fx_rate,
        settings,
        ["true AS in_snapshot"],
    )
    agg_exprs = {
        column: f"max({column})" for column in ("in_snapshot", "revalued", "balance")
    }
    loan_days_df = (
        revalued_df.groupBy(*LOAN_DAY_KEY)
        .agg(*alias_columns(**agg_exprs))
        .where("in_snapshot")
    )
    basis = "CASE revalued WHEN true THEN 'revalued' WHEN false THEN 'booked' ELSE 'legacy' END"
    return loan_days_df.select(*LOAN_DAY_KEY, *alias_columns(basis=basis), "balance")
