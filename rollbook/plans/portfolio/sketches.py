"""Approximate daily metrics that use sketches to avoid a full sort or exact distinct count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.buckets import dpd_bucket
from rollbook.functions.columns import LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import booked_balance
from rollbook.operators.history import pack_days, union_by_name, unpack_days
from rollbook.operators.quantiles import approx_money_quantiles
from rollbook.operators.scope import filter_eligible_rows
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book

# 2^14 retained hashes: exact up to 16,384 customers, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def approx_balance_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 of eligible booked balances per day and bucket.

    Buckets use the snapshot DPD; ``threshold`` 0 contains the current loans.
    """
    book = open_book(spark, source)
    balances = filter_eligible_rows(
        book.loan_snapshot, book.commercial_type, settings.scope
    ).select(
        *LOAN_DAY_KEY,
        *alias_columns(
            threshold=dpd_bucket("dpd", settings.thresholds), balance=booked_balance()
        ),
    )
    return approx_money_quantiles(
        unpack_days(pack_days(balances)),
        ["as_of", "threshold"],
        "balance",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    ).withColumnRenamed("count", "loans")


def approx_overdue_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate month-to-date distinct customers who reached each threshold on an eligible loan.

    Rows are aggregated into one theta sketch per day and bucket. Each sketch is then merged into
    the lower thresholds and later days of the month, so customer IDs are never shuffled.
    """
    book = open_book(spark, source)
    thresholds = settings.thresholds
    explode_thresholds = (
        f"explode(array({', '.join(map(str, thresholds))})) AS threshold"
    )
    sketches = (
        filter_eligible_rows(book.loan_snapshot, book.commercial_type, settings.scope)
        .where(f"customer_id IS NOT NULL AND dpd >= {thresholds[0]}")
        .groupBy("as_of", *alias_columns(bucket=dpd_bucket("dpd", thresholds)))
        .agg(*alias_columns(sketch=f"theta_sketch_agg(customer_id, {_SKETCH_BITS})"))
        .selectExpr("*", explode_thresholds)
        .where("threshold <= bucket")
    )
    date_spine = (
        book.loan_snapshot.select("as_of")
        .distinct()
        .selectExpr("as_of", explode_thresholds)
    )
    sketch_union = F.expr(f"theta_union_agg(sketch, {_SKETCH_BITS})")
    month_to_date = Window.partitionBy(F.trunc("as_of", "MM"), "threshold").orderBy(
        "as_of"
    )
    return (
        union_by_name(sketches, date_spine)
        .groupBy("as_of", "threshold")
        .agg(sketch_union.alias("sketch"))
        .select(
            "as_of",
            "threshold",
            F.theta_sketch_estimate(sketch_union.over(month_to_date)).alias(
                "customers"
            ),
        )
        .where("customers > 0")
    )
