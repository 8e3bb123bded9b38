"""Valuation of snapshot rows in local currency.

The reports intentionally use different FX rates. Cure uses each day's rate. Inflow applies one
day's rate to both sides of its ratio, so that FX movements are not mistaken for credit risk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import (
    to_major_units,
    legacy_principal,
    nominal_or_booked_minor,
    to_local_currency,
)
from rollbook.operators.history import union_by_name
from rollbook.settings import Settings


def with_fx_rate(
    df: DataFrame, fx_rate: DataFrame, rate_date: str, currency_col: str = "currency_id"
) -> DataFrame:
    """Add the ``rate`` and ``base`` quoted on exactly ``rate_date``, a column or date literal."""
    quotes = fx_rate.selectExpr(
        "as_of AS quoted_on", "currency_id AS quoted_for", "rate", "base"
    )
    join_condition = F.expr(f"quoted_on = {rate_date} AND quoted_for = {currency_col}")
    return df.join(quotes, join_condition, "left").drop("quoted_on", "quoted_for")


def _with_balance(df_with_rates: DataFrame, use_quote: Column) -> DataFrame:
    """Add ``balance`` and ``basis``: converted nominal amounts if ``use_quote``, else as booked."""
    revalue = F.col("revalue")
    return (
        df_with_rates.withColumn("revalue", use_quote)
        .withColumn("minor", nominal_or_booked_minor("revalue"))
        .withColumns(
            {
                "basis": F.when(revalue, "revalued").otherwise("booked"),
                "balance": F.when(revalue, to_local_currency("minor")).otherwise(
                    to_major_units("minor")
                ),
            }
        )
        .drop("rate", "base", "revalue", "minor")
    )


def revalue_daily(df: DataFrame, fx_rate: DataFrame, local_currency: int) -> DataFrame:
    """Add ``balance`` and its ``basis`` at the rate for each row's ``as_of`` date.

    Local-currency rows, and rows without a rate that day, keep their booked amounts.
    """
    use_quote = F.expr(f"rate IS NOT NULL AND currency_id != {local_currency}")
    return _with_balance(with_fx_rate(df, fx_rate, "as_of"), use_quote)


def revalue_across_cutover(
    df: DataFrame,
    legacy: DataFrame,
    fx_rate: DataFrame,
    settings: Settings,
    extra_exprs: Sequence[str],
) -> DataFrame:
    """Union snapshot rows, including ``extra_exprs``, with the legacy system's rows.

    Once merged by loan-day, they give one ``balance``: the legacy balance before the cut-over, and
    the daily revaluation from then on. Neither is a fallback for the other. Snapshot rows before
    the cut-over are scanned separately, so that their amount columns are pruned.
    """
    before_cutover = f"as_of < DATE'{settings.cutover}'"
    revalued = revalue_daily(
        df.where(f"NOT {before_cutover}"), fx_rate, settings.local_currency
    )
    return union_by_name(
        revalued.selectExpr(
            *LOAN_DAY_KEY, *extra_exprs, "basis = 'revalued' AS revalued", "balance"
        ),
        df.where(before_cutover).selectExpr(*LOAN_DAY_KEY, *extra_exprs),
        legacy.where(before_cutover).select(
            *LOAN_DAY_KEY, *alias_columns(balance=legacy_principal())
        ),
    )


def revalue_fixed(df: DataFrame, fx_rate: DataFrame, rate_date: str) -> DataFrame:
    """Add ``balance`` and its ``basis`` at the rate for ``rate_date``, a column or date literal.

    The local currency is treated like any other. Rows without a rate keep their booked amounts.
    """
    return _with_balance(
        with_fx_rate(df, fx_rate, rate_date), F.expr("rate IS NOT NULL")
    )


def revalue_carried(
    df: DataFrame, fx_rate: DataFrame, rate_date: str, output_col: str, prefix: str = ""
) -> DataFrame:
    """Add the balance as ``output_col`` for rows whose rate date is known only after a shuffle.

    Works like :func:`revalue_fixed`, but instead of all the amount columns it needs only
    ``currency_id``, ``nominal_minor`` and ``booked_balance``, each prefixed with ``prefix``.
    """
    balance = F.when(
        F.expr("rate IS NOT NULL"), to_local_currency(f"{prefix}nominal_minor")
    )
    return (
        with_fx_rate(df, fx_rate, rate_date, f"{prefix}currency_id")
        .withColumn(output_col, balance.otherwise(F.col(f"{prefix}booked_balance")))
        .drop("rate", "base")
    )


def revalue_last_known(df: DataFrame, fx_rate: DataFrame) -> DataFrame:
    """Add ``balance`` and ``rate_date`` from the latest valid quote on or before each row's date.

    This as-of join forward-fills each quote until the day before the next one, and rows dated
    after a currency's final quote use that quote. The loan rows go through only many-to-one
    equi-joins, and are never sorted or grouped by currency.
    """
    valid_quotes = fx_rate.where("rate > 0 AND base > 0")
    final_quotes = valid_quotes.groupBy("currency_id").agg(
        *alias_columns(final_quote="max(as_of)")
    )
    next_quote_date = F.lead("as_of").over(
        Window.partitionBy("currency_id").orderBy("as_of")
    )
    daily_quotes = valid_quotes.withColumn("next_quote", next_quote_date).selectExpr(
        "currency_id",
        "as_of AS rate_date",
        "rate",
        "base",
        "explode(sequence(as_of, coalesce(date_sub(next_quote, 1), as_of))) AS valid_on",
    )
    df_with_rates = (
        df.join(final_quotes, "currency_id", "left")
        .withColumn("valid_on", F.least("as_of", "final_quote"))
        .join(daily_quotes, ["currency_id", "valid_on"], "left")
    )
    return _with_balance(df_with_rates, F.expr("rate_date IS NOT NULL")).drop(
        "final_quote", "valid_on"
    )
