"""Customer-level risk metrics. Expect skew: one customer may hold a large share of all loans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.money import booked_balance, safe_ratio, sum_money
from rollbook.operators.history import LAST_DAY, expand_runs, pack_days, unpack_days
from rollbook.operators.readings import bucket_dpd, build_eligible_runs
from rollbook.operators.scope import filter_eligible_rows
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def customer_cross_default(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current loan-days where the customer is in default on another loan in any branch.

    Defaults are aggregated per customer and day before the join to avoid loan-to-loan fan-out.
    The join key includes the month, so each run matches at most one month of daily rows.
    """
    runs = build_eligible_runs(
        bucket_dpd(open_book(spark, source), [1], exact_from=settings.default_dpd),
        settings.scope,
        customer_id="customer_id",
        balance=booked_balance(),
    ).where("customer_id IS NOT NULL")
    daily_defaults = (
        expand_runs(runs.where(f"dpd >= {settings.default_dpd}"))
        .groupBy("customer_id", "as_of")
        .agg(*alias_columns(worst_dpd="max(dpd)", defaulted_loans="count(*)"))
        .withColumn("month", F.trunc("as_of", "MM"))
    )
    performing_runs = runs.where("dpd <= 0").selectExpr(
        *LOAN_KEY,
        "customer_id",
        "balance",
        "trunc(as_of, 'MM') AS month",
        "as_of AS first_day",
        f"{LAST_DAY} AS last_day",
    )
    return (
        performing_runs.join(daily_defaults, ["customer_id", "month"])
        .where("as_of >= first_day AND as_of <= last_day")
        .select(*LOAN_DAY_KEY, "customer_id", "worst_dpd", "defaulted_loans", "balance")
    )


def exposure_concentration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the customer concentration of booked principal per branch and day.

    ``top10_share`` is the ten largest customers' share and ``hhi`` is the Herfindahl-Hirschman
    index (sum of squared shares). High values mean one borrower can dominate the branch's
    balance-weighted rates.
    """
    book = open_book(spark, source)
    balances = (
        filter_eligible_rows(book.loan_snapshot, book.commercial_type, settings.scope)
        .where("customer_id IS NOT NULL")
        .select(*LOAN_DAY_KEY, "customer_id", *alias_columns(balance=booked_balance()))
    )
    branch_day_key = ["as_of", "branch_id"]
    exposures = (
        unpack_days(pack_days(balances))
        .groupBy(*branch_day_key, "customer_id")
        .agg(*alias_columns(exposure="sum(if(balance > 0, balance, NULL))"))
        .where("exposure IS NOT NULL")
        .withColumn("size", F.expr("double(exposure)"))
    )
    totals = exposures.groupBy(*branch_day_key).agg(
        *alias_columns(
            customers="count(*)",
            balance=sum_money("exposure"),
            squares="sum(size * size)",
        )
    )
    # Doubles sort much faster than wide decimals, which are only needed as a tiebreaker.
    rank_window = Window.partitionBy(*branch_day_key).orderBy(
        F.desc("size"), F.desc("exposure"), "customer_id"
    )
    top_customers = (
        exposures.withColumn("place", F.row_number().over(rank_window))
        .where("place <= 10")
        .groupBy(*branch_day_key)
        .agg(
            *alias_columns(
                top_customer_id="min_by(customer_id, place)", top10="sum(exposure)"
            )
        )
    )
    return totals.join(top_customers, branch_day_key).select(
        *branch_day_key,
        "customers",
        "balance",
        "top_customer_id",
        *alias_columns(
            top10_share=safe_ratio("top10", "balance"),
            hhi="least(squares / pow(double(balance), 2), 1D)",
        ),
    )
