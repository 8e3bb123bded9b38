"""An audit sample of the inflow denominator."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_KEY
from rollbook.operators.cohort import performing_loans
from rollbook.operators.running_total import with_running_total
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def cohort_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    points: int = 200,
) -> DataFrame:
    """Draw a systematic monetary-unit sample of the cohort, weighting loans by balance.

    The cumulative balance, ordered by branch and deal, is split into ``points`` equal intervals.
    The loan at each interval's midpoint is selected; ``hits`` counts its selections.
    """

    def count_points_up_to(position: str) -> str:
        return f"(({position}) * {2 * points} + grand_total) div (2 * grand_total)"

    hits = f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - opening_balance')}"
    cohort = performing_loans(open_book(spark, source), settings).select(
        *LOAN_KEY, "opening_balance"
    )
    return (
        with_running_total(cohort, ["branch_id", "deal_id"], "opening_balance")
        .selectExpr(
            *LOAN_KEY,
            "opening_balance",
            "running_total AS running_balance",
            f"int({hits}) AS hits",
        )
        .where("hits > 0")
    )
