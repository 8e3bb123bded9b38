"""Predict which current loans will become overdue this month."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.functions.labels import product_group
from rollbook.models.scoring import PRODUCT_FEATURES, score_cases, train_model
from rollbook.operators.cohort import COHORT_KEY, track_cohort, uses_fact_dpd
from rollbook.operators.history import union_by_name
from rollbook.operators.lookups import (
    with_loan_type_name,
    type_name_per_deal,
    with_customer_type,
)
from rollbook.settings import DEFAULTS, InflowWindow, Settings
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.folders import new_scratch_path
from rollbook.sources.tables import materialize

# Use the same lookback for every cohort so features are consistent between training and scoring.
_LOOKBACK_DAYS = 31

FEATURES = {
    "was_overdue": "overdue_days > 0",
    "overdue_days": "log1p(overdue_days)",
    "worst_dpd": "log1p(worst_dpd)",
    "days_since_overdue": "datediff(opening_date, last_overdue_date)",
    "size": "log1p(opening_balance)",
    "fact_branch": "fact_branch",
    **PRODUCT_FEATURES,
}


def _summarize_recent_arrears(
    book: LoanBook, windows: Sequence[InflowWindow]
) -> DataFrame:
    """Aggregate each loan's snapshot and fact arrears over each opening date's lookback period."""
    opening_dates = [window.opening_date for window in windows]
    in_lookback = in_date_range(
        min(opening_dates) - timedelta(days=_LOOKBACK_DAYS), max(opening_dates)
    )
    sources = (book.loan_snapshot, book.overdue_fact)
    return (
        union_by_name(
            *(
                df.where(in_lookback).where("dpd >= 1").select(*LOAN_DAY_KEY, "dpd")
                for df in sources
            )
        )
        .withColumn("opening_date", F.explode(F.lit(opening_dates)))
        .selectExpr("*", "datediff(opening_date, as_of) AS age")
        .where(f"age >= 0 AND age <= {_LOOKBACK_DAYS}")
        .groupBy(*COHORT_KEY)
        .agg(
            *alias_columns(
                overdue_days="bit_count(bit_or(shiftleft(1L, age)))",
                worst_dpd="max(dpd)",
                last_overdue_date="max(as_of)",
            )
        )
    )


def build_inflow_cases(
    book: LoanBook, settings: Settings, windows: Sequence[InflowWindow]
) -> DataFrame:
    """Build each cohort loan's features as of its opening date and its ``fell_overdue`` label."""
    loan_types = type_name_per_deal(
        with_loan_type_name(book.loan_request, book.loan_type)
    )
    arrears = _summarize_recent_arrears(book, windows)
    loans = track_cohort(book, settings, windows).join(arrears, COHORT_KEY, "left")
    return (
        with_customer_type(loans, book.counterparty)
        .join(loan_types, "deal_id", "left")
        .select(
            *COHORT_KEY,
            "opening_balance",
            "overdue_days",
            "worst_dpd",
            "last_overdue_date",
            *alias_columns(
                product_group=product_group(),
                fact_branch=uses_fact_dpd(settings),
                fell_overdue="first_overdue_date IS NOT NULL",
            ),
        )
    )


def inflow_risk_scores(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each cohort loan's delinquency probability, training on the previous month's cohort.

    Rows dated after the opening date never affect a score; ``fell_overdue`` is for backtesting.
    The model is saved to ``output``. If ``train`` is false, the latest model saved there is used.
    """
    training_window = settings.months_back(1).window
    scoring_window = settings.window
    if training_window.end > scoring_window.opening_date:
        raise ValueError(
            "Inconsistent settings: the training window would reach past the opening"
        )
    windows = [training_window, scoring_window] if train else [scoring_window]
    cases = materialize(
        build_inflow_cases(open_book(spark, source), settings, windows), "cases"
    )
    is_scoring_cohort = F.col("opening_date") == scoring_window.opening_date
    model_path = output or new_scratch_path(spark, "inflow-model")
    if train:
        train_model(
            cases.where(~is_scoring_cohort), FEATURES, "fell_overdue", model_path
        )
    predictions = score_cases(cases.where(is_scoring_cohort), FEATURES, model_path)
    return predictions.select(*LOAN_KEY, "score", "fell_overdue")
