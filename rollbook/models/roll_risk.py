"""Predict which bucket entries will roll into the next delinquency bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.labels import product_group, transition
from rollbook.models.scoring import PRODUCT_FEATURES, score_cases, train_model
from rollbook.operators.entries import worst_entries
from rollbook.operators.history import LAST_DAY, full_history_window
from rollbook.operators.panel import (
    LOAN_MONTH_KEY,
    with_latest_attributes,
    build_overlapping_panels,
    with_holders,
)
from rollbook.settings import DEFAULTS, CurePeriods, Settings
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.tables import materialize

# ``on_course`` means the loan will reach its next bucket by the cut-off if no payment is made. The
# more days remain before it rolls, the more likely a payment is.
FEATURES = {
    "still_in_bucket": "closing_dpd >= p1_threshold",
    "on_course": "on_course",
    "days_left_to_pay": "if(on_course, days_to_roll, 0)",
    "on_course_from_first_bucket": "on_course AND first_bucket",
    "depth": "log(p1_threshold)",
    "jumped_in": "p1_entry_dpd > p1_threshold",
    "has_paid": "payments > 0",
    **PRODUCT_FEATURES,
}


def build_roll_cases(
    book: LoanBook, settings: Settings, cure_periods: Sequence[CurePeriods]
) -> DataFrame:
    """Build first-period features and the ``rolled`` label for each first-period bucket entry."""
    thresholds = settings.thresholds
    history_window = full_history_window(LOAN_MONTH_KEY)
    is_p1_observation = "period = 1 AND dpd IS NOT NULL"
    behaviour_exprs = {
        "closing_dpd": f"last(if({is_p1_observation}, dpd, NULL), true)",
        "last_seen": f"max(if({is_p1_observation}, {LAST_DAY}, NULL))",
        "payments": f"count(if({is_p1_observation} AND dpd < prev_dpd, 1, NULL))",
    }
    panels = (
        build_overlapping_panels(book, settings, cure_periods, customers=True)
        .withColumn(
            "customer_id", F.expr(f"if({is_p1_observation}, customer_id, NULL)")
        )
        .withColumns(
            {
                name: F.expr(sql).over(history_window)
                for name, sql in behaviour_exprs.items()
            }
        )
    )
    group_cols = [*LOAN_MONTH_KEY, "p2_start", "cutoff", "holders", *behaviour_exprs]
    entries = worst_entries(
        with_holders(panels, LOAN_MONTH_KEY), thresholds, group_cols
    )
    projected_dpd = "closing_dpd + (datediff(p2_start, last_seen) - 1L)"
    days_to_roll = (
        f"greatest(p1_threshold + {settings.roll_step}L - ({projected_dpd}), 0)"
    )
    observation_days = "datediff(cutoff, p2_start) + 1"
    return with_latest_attributes(
        entries.where("p1_threshold IS NOT NULL"), book
    ).select(
        *LOAN_MONTH_KEY,
        "p1_threshold",
        "p1_entry_dpd",
        "closing_dpd",
        "payments",
        *alias_columns(
            days_to_roll=days_to_roll,
            on_course=f"{days_to_roll} <= {observation_days} AND p1_threshold < {thresholds[-1]}",
            first_bucket=f"p1_threshold = {thresholds[0]}",
            product_group=product_group(),
            rolled=transition(settings.roll_step) == "rolled",
        ),
    )


def roll_risk_scores(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each first-period entry's roll probability, training on the previous month's report.

    The current second period's outcomes are never used for training; ``rolled`` is for backtesting.
    The model is saved to ``output``. If ``train`` is false, the latest model saved there is used.
    """
    training_periods = settings.months_back(1).periods
    scoring_periods = settings.periods
    if training_periods.end >= scoring_periods.p2_start:
        raise ValueError(
            "Inconsistent settings: the training outcomes would reach into period two"
        )
    cure_periods = [training_periods, scoring_periods] if train else [scoring_periods]
    cases = materialize(
        build_roll_cases(open_book(spark, source), settings, cure_periods), "cases"
    )
    is_scoring_month = F.col("report_month") == scoring_periods.p2_start.replace(day=1)
    model_path = output or new_scratch_path(spark, "roll-model")
    if train:
        train_model(cases.where(~is_scoring_month), FEATURES, "rolled", model_path)
    predictions = score_cases(cases.where(is_scoring_month), FEATURES, model_path)
    return predictions.select(*LOAN_KEY, "p1_threshold", "score", "rolled")
