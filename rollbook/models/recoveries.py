"""Estimate loss given default (LGD) from observed collection recoveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns, sum_columns
from rollbook.functions.money import TOTAL_TYPE
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book

_CASE_KEY = [*LOAN_KEY, "opened_on"]
_DAYS_PER_MONTH = 30
_MINOR_UNITS_TYPE = "decimal(26,0)"
_SCALE_FACTOR = 10**12


def _with_loss_rate(recovery_curve: DataFrame) -> DataFrame:
    """Add ``loss_rate``: 1 minus the running sum of ``recovered / exposure``, clamped to [0, 1].

    Spark would round each quotient of such high-precision decimals to a few decimal places. Long
    division preserves 24, so only the final result is rounded, to six places.
    """

    def running_sum(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY branch_id ORDER BY month_number)"

    with_remainders = (
        recovery_curve.selectExpr(
            "*", f"cast(greatest(exposure, 1) AS {_MINOR_UNITS_TYPE}) AS divisor"
        )
        .selectExpr("*", f"recovered % divisor * {_SCALE_FACTOR} AS first_rest")
        .selectExpr("*", f"first_rest % divisor * {_SCALE_FACTOR} AS second_rest")
    )
    integer_part = running_sum("(recovered - recovered % divisor) / divisor")
    scaled_loss = f"cast(least(greatest(1 - {integer_part}, -1e6BD), 1e6BD) AS decimal(7,0)) * {_SCALE_FACTOR}"
    scaled_loss = (
        f"({scaled_loss} - {running_sum('first_rest div divisor')}) * {_SCALE_FACTOR}"
    )
    # Each month's division may truncate the last digit; add one unit per month so ties round up.
    scaled_loss = (
        f"{scaled_loss} - {running_sum('second_rest div divisor')} + month_number"
    )
    loss_ppm = (
        f"least(greatest(({scaled_loss} + {10**18 // 2}) div {10**18}, 0), {10**6})"
    )
    return with_remainders.withColumn(
        "loss_rate", F.expr(f"cast({loss_ppm} * 0.000001 AS decimal(7,6))")
    )


def loss_given_default(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    months: int = 36,
) -> DataFrame:
    """Compute each branch's unrecovered share of defaulted principal per 30-day collection month.

    A case is one handover of a loan to collections. Each month's recovery rate uses only cases
    observed for that entire month by the end of the inflow window, so open cases are
    right-censored rather than treated as total losses. Postings that contain nulls or predate
    their case are dropped, and reversals are included as signed amounts.
    """
    if months < 1:
        raise ValueError("At least one month is needed")
    cutoff = f"DATE'{settings.window.end}'"
    monthly_case_totals = (
        open_book(spark, source)
        .workout_posting.dropna()
        .where("posting_kind IN ('handover', 'recovery')")
        .where(f"opened_on <= posted_on AND posted_on <= {cutoff}")
        .distinct()
        .groupBy(
            *_CASE_KEY,
            *alias_columns(
                posted_in=f"datediff(posted_on, opened_on) div {_DAYS_PER_MONTH} + 1"
            ),
        )
        .agg(
            *alias_columns(
                exposure="sum(if(posting_kind = 'handover', amount_eq, 0))",
                recovered="sum(if(posting_kind = 'recovery', amount_eq, 0))",
            )
        )
    )
    case_window = Window.partitionBy(*_CASE_KEY)
    observed_months = (
        f"least((datediff({cutoff}, opened_on) + 1) div {_DAYS_PER_MONTH}, {months})"
    )
    subtotals = (
        monthly_case_totals.withColumns(
            {
                "handed_over": F.sum("exposure").over(case_window),
                "cases": (
                    F.col("posted_in") == F.min("posted_in").over(case_window)
                ).cast("long"),
            }
        )
        .where("handed_over > 0")
        .groupBy("branch_id", "posted_in", *alias_columns(observed=observed_months))
        .agg(*sum_columns("cases", "exposure", "recovered"))
    )
    recovery_curve = (
        subtotals.selectExpr("*", f"explode(sequence(1, {months})) AS month_number")
        .selectExpr("*", "month_number <= observed AS counts")
        .groupBy("branch_id", "month_number")
        .agg(
            *alias_columns(
                cases="sum(if(counts, cases, 0))",
                exposure=f"cast(sum(if(counts, exposure, 0)) AS {_MINOR_UNITS_TYPE})",
                recovered=f"""cast(sum(if(counts AND posted_in = month_number, recovered, 0))
                                   AS {_MINOR_UNITS_TYPE})""",
            )
        )
    )
    amount_exprs = (
        f"cast({name} * 0.01 AS {TOTAL_TYPE}) AS {name}"
        for name in ("exposure", "recovered")
    )
    return _with_loss_rate(recovery_curve).selectExpr(
        "branch_id", "month_number", "cases", *amount_exprs, "loss_rate"
    )
