"""Model tests, with predictions evaluated on a holdout month."""

from decimal import Decimal
from math import isclose

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from rollbook import DEFAULTS, LoanBook
from rollbook.models import inflow_risk, roll_risk
from rollbook.models.credit_loss import LossAssumptions, expected_credit_loss
from rollbook.models.inflow_risk import build_inflow_cases, inflow_risk_scores
from rollbook.models.markov import bucket_balance_forecast, default_probability_curve
from rollbook.models.nowcast import inflow_rate_nowcast
from rollbook.models.recoveries import loss_given_default
from rollbook.models.roll_risk import roll_risk_scores
from rollbook.models.scoring import score_cases
from rollbook.models.segments import SEGMENT_FEATURES, arrears_behaviour_segments
from rollbook.plain_sql import load_statement
from tests.books import (
    FACT_BRANCH,
    day,
    make_snapshot_history,
    make_posting_row,
    make_snapshot_row,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.stopping import stops_after


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def load_book_as_of(spark, folder, cutoff_day):
    book = LoanBook.from_folder(spark, folder)
    cutoff_filter = F.expr(f"as_of <= DATE'2026-{cutoff_day}'")
    return book.replace(
        loan_snapshot=book.loan_snapshot.where(cutoff_filter),
        overdue_fact=book.overdue_fact.where(cutoff_filter),
    )


@pytest.mark.parametrize(
    ("job", "outcome", "least_area", "most_bias"),
    [
        (inflow_risk_scores, "fell_overdue", 0.60, 0.05),
        (roll_risk_scores, "rolled", 0.75, 0.08),
    ],
)
def test_holdout_scores_meet_auc_and_calibration_thresholds(
    spark, large_sample_book, job, outcome, least_area, most_bias
):
    scored = job(spark, large_sample_book).toPandas()
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored.score, scored[outcome]) >= least_area
    assert abs(scored.score.mean() - scored[outcome].mean()) <= most_bias


@pytest.mark.parametrize(
    ("job", "outcomes"),
    [(inflow_risk_scores, "cohort_outcomes"), (roll_risk_scores, "entry_outcomes")],
)
def test_scores_expected_loans_without_holdout_leakage(spark, odd_book, job, outcomes):
    scored = job(spark, odd_book)
    assert_same_rows(scored.drop("score"), run_sql(odd_book, load_statement(outcomes)))

    def collect_scores_by_loan(df):
        return {(row.deal_id, row.branch_id): row.score for row in df.collect()}

    full_scores = collect_scores_by_loan(scored)
    cutoff_scores = collect_scores_by_loan(
        job(spark, load_book_as_of(spark, odd_book, "04-30"))
    )
    assert len(set(cutoff_scores.values())) > 5
    assert cutoff_scores == pytest.approx(
        {loan: full_scores[loan] for loan in cutoff_scores}, abs=1e-9
    )


@pytest.mark.parametrize("job", [inflow_risk_scores, roll_risk_scores])
@pytest.mark.parametrize(
    "training", [[], [make_snapshot_row(8, "03-31"), make_snapshot_row(9, "03-10", 1)]]
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, book, job, training
):
    loans = make_snapshot_history(
        1, "04-28", [0, 40, 0], owes=5
    ) + make_snapshot_history(2, "04-28", [1, 0, 0])
    first, second = collect_sorted_rows(
        job(spark, book(loan_snapshot=loans + training)), "score"
    )
    assert first == second and 0 < first[0] <= 0.5


def test_saved_model_reproduces_scores_and_rejects_mismatched_features(
    spark, sample_book, output
):
    scored = inflow_risk_scores(spark, sample_book, output=output)
    cases = build_inflow_cases(
        LoanBook.from_folder(spark, sample_book), DEFAULTS, [DEFAULTS.window]
    )
    rescored = score_cases(cases, inflow_risk.FEATURES, output)
    assert_same_rows(rescored.select(scored.columns), scored)
    with pytest.raises(ValueError, match="no finished model"):
        score_cases(cases, roll_risk.FEATURES, output)


@pytest.mark.parametrize("job", [inflow_risk_scores, roll_risk_scores])
def test_interrupted_training_keeps_previous_model_active(
    spark, odd_book, empty_book, output, job
):
    scored = job(spark, odd_book, output=output)
    with stops_after(LogisticRegressionModel, "save"):
        job(spark, empty_book, output=output)
    assert_same_rows(job(spark, odd_book, output=output, train=False), scored)


@pytest.mark.parametrize("source", ["sample_book", "large_sample_book"])
def test_segments_have_low_within_cluster_variance(spark, request, source):
    loans = arrears_behaviour_segments(
        spark, request.getfixturevalue(source)
    ).toPandas()
    points = loans[list(SEGMENT_FEATURES)].to_numpy()
    centroids = loans.groupby("segment")[list(SEGMENT_FEATURES)].mean()
    squared_distances = ((points[:, None, :] - centroids.to_numpy()) ** 2).sum(axis=2)
    within_cluster_sse = squared_distances[np.arange(len(loans)), loans.segment].sum()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == loans.segment).mean() >= 0.95
    assert within_cluster_sse <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("source", ["odd_book", "empty_book"])
def test_segment_features_match_reference_sql(spark, request, source):
    folder = request.getfixturevalue(source)
    features = arrears_behaviour_segments(spark, folder).drop("segment")
    assert_same_rows(features, run_sql(folder, load_statement("arrears_traits")))


def test_identical_loans_share_segment_with_few_distinct_feature_vectors(spark, book):
    folder = book(
        loan_snapshot=[
            make_snapshot_row(n, "04-01", dpd) for n, dpd in enumerate([1, 1, 400])
        ]
    )
    segments = collect_sorted_rows(
        arrears_behaviour_segments(spark, folder), "deal_id", "segment"
    )
    first, second, outlier = (segment for _, segment in segments)
    assert first == second != outlier


def test_nowcast_outperforms_naive_extrapolation(spark, large_sample_book):
    branches = inflow_rate_nowcast(spark, large_sample_book).toPandas()
    abs_error = (branches.predicted_rate_pct - branches.actual_rate_pct).abs()
    for baseline in (branches.observed_rate_pct, branches.observed_rate_pct * 31 / 10):
        assert (
            abs_error.mean() < 0.8 * (baseline - branches.actual_rate_pct).abs().mean()
        )
    assert (abs_error <= 2 * branches.standard_error_pct).mean() >= 0.85
    delinquent_count = run_sql(
        large_sample_book, load_statement("first_delinquency")
    ).num_rows
    assert isclose(branches.predicted_loans.sum(), delinquent_count, rel_tol=0.15)


def test_nowcast_ignores_data_after_cutoff(spark, odd_book):
    cutoff_nowcast = inflow_rate_nowcast(
        spark, load_book_as_of(spark, odd_book, "05-10")
    ).toArrow()
    full_nowcast = inflow_rate_nowcast(spark, odd_book).drop("actual_rate_pct")
    assert cutoff_nowcast["actual_rate_pct"].null_count == cutoff_nowcast.num_rows > 0
    assert_same_rows(cutoff_nowcast.drop_columns("actual_rate_pct"), full_nowcast)


@pytest.mark.parametrize(("days_seen", "predicted"), [(10, None), (31, 100.0)])
def test_nowcast_without_history_predicts_only_for_complete_month(
    spark, book, days_seen, predicted
):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "04-30"), make_snapshot_row(1, "05-31", 1)]
    )
    nowcast = inflow_rate_nowcast(spark, folder, days_seen=days_seen)
    assert collect_sorted_rows(nowcast, "predicted_rate_pct", "actual_rate_pct") == [
        (predicted, 100.0)
    ]


@pytest.fixture
def halving_book(book):
    """Four current loans, of which one defaults and one exits the portfolio within a month."""
    return book(
        loan_snapshot=[make_snapshot_row(n, "03-31") for n in range(4)]
        + [
            make_snapshot_row(n, d, dpd)
            for n, dpd in enumerate([0, 0, 95])
            for d in ("04-30", "05-26")
        ]
    )


def test_default_probabilities_follow_geometric_series(spark, halving_book):
    curve = collect_sorted_rows(default_probability_curve(spark, halving_book))
    assert [p for bucket, _, p in curve if bucket == "current"] == pytest.approx(
        [(1 - 0.5**months) / 2 for months in range(1, 37)]
    )
    assert {p for bucket, _, p in curve if bucket != "current"} == {0}


def test_forecast_preserves_total_principal(spark, halving_book):
    forecast = bucket_balance_forecast(spark, halving_book)
    second_month = collect_sorted_rows(
        forecast.where("months_ahead = 2 AND balance > 0"), "bucket", "balance"
    )
    assert dict(second_month) == {"current": 500, "91-120": 1750, "absent": 750}


def test_forecast_excludes_branch_closed_before_last_month(spark, book):
    rows = [
        make_snapshot_row(1, as_of, branch_id=1)
        for as_of in ("03-31", "04-30", "05-31")
    ]
    folder = book(loan_snapshot=[*rows, make_snapshot_row(1, "03-31", branch_id=2)])
    assert (
        collect_sorted_rows(bucket_balance_forecast(spark, folder), "branch_id")
        == [(1,)] * 12 * 9
    )


def test_provisions_depend_on_stage_and_loss_rate(spark, halving_book):
    assumptions = LossAssumptions(unsecured_loss_rate=0.8)
    provisions = expected_credit_loss(spark, halving_book, assumptions=assumptions)
    twelve_month_ecl = pytest.approx(1000 * 0.8 * (1 - 0.5**12) / 2)
    losses = collect_sorted_rows(provisions, "stage", "expected_loss")
    assert losses == [(1, twelve_month_ecl), (1, twelve_month_ecl), (3, 800)]


def test_provisions_include_loans_with_feed_gaps(spark, book):
    month_ends_only = make_snapshot_row(1, "04-30", 120, branch_id=FACT_BRANCH)
    before_outage = make_snapshot_history(2, "05-01", range(100, 116), branch_id=7)
    reported_daily = make_snapshot_history(3, "05-01", range(100, 131))
    closed = make_snapshot_history(4, "05-01", [100, 101])
    resumed_after_gap = [
        make_snapshot_row(5, "05-02", 100),
        make_snapshot_row(5, "05-30", 128),
    ]
    rows = [
        month_ends_only,
        *before_outage,
        *reported_daily,
        *closed,
        *resumed_after_gap,
    ]
    provisions = expected_credit_loss(spark, book(loan_snapshot=rows))
    assert collect_sorted_rows(
        provisions, "deal_id", "last_seen", "stale", "expected_loss"
    ) == [
        (1, day("04-30"), True, 450),
        (2, day("05-16"), True, 450),
        (3, day("05-26"), False, 450),
        (5, day("05-02"), True, 450),
    ]


def test_lgd_counts_cases_only_for_completed_months(spark, book):
    ledger = [
        (1, "04-02", 0, "handover", 600),
        (1, "04-02", 29, "recovery", 100),
        (1, "04-02", 30, "recovery", 250),
        (1, "04-02", 59, "recovery", -50),
        (2, "04-03", 0, "handover", 400),
        (2, "04-03", 31, "recovery", 400),
        (2, "04-03", -1, "recovery", 7),
        (2, "04-03", 1, "Recovery", 7),
        (3, "01-01", 1, "recovery", 7),
    ]
    rows = [
        make_posting_row(posting_id, *entry) for posting_id, entry in enumerate(ledger)
    ]
    curve = loss_given_default(spark, book(workout_posting=rows * 2), months=3)
    assert collect_sorted_rows(curve.drop("branch_id")) == [
        (1, 2, 1000, 100, Decimal("0.9")),
        (2, 1, 600, 200, Decimal("0.566667")),
        (3, 0, 0, 0, Decimal("0.566667")),
    ]


def test_loss_rate_is_rounded_once_and_clamped(spark, book):
    recoveries_by_day = {0: -1_000_000, 30: -2_000_000, 60: 3_000_009, 90: 10**15}
    rows = [
        make_posting_row(n, 1, "01-01", n, "recovery", amount)
        for n, amount in recoveries_by_day.items()
    ]
    folder = book(
        workout_posting=[
            *rows,
            make_posting_row(1, 1, "01-01", 0, "handover", 6_000_000),
        ]
    )
    rates = collect_sorted_rows(
        loss_given_default(spark, folder, months=4), "month_number", "loss_rate"
    )
    assert rates == [(1, 1), (2, 1), (3, Decimal("0.999999")), (4, 0)]
