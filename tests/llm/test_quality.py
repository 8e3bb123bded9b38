from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.quality import fit_quality, grade_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    collect_column,
)

GRADES = (1, 2, 4, 5)


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate synthetic text, replacing more words with spam at lower grades."""
    rng = Random(seed)
    spam_fraction = {1: 0.9, 2: 0.55, 4: 0.2, 5: 0}[grade]
    words = generate_text(seed, 150).split()
    return " ".join("BUY!!" if rng.random() < spam_fraction else word for word in words)


@pytest.fixture(scope="module")
def model(spark):
    ratings = list(enumerate(GRADES * 60))
    docs = make_corpus(
        spark, [(n, generate_graded_text(n, grade)) for n, grade in ratings] * 2
    )
    edge_cases = [(0, None), (0, 0), (None, 3), (9999, 3)]
    return fit_quality(
        docs, make_corpus(spark, ratings + edge_cases, "doc_id long, grade int"), 200
    )


def test_grades_unseen_texts_and_keeps_those_meeting_min_grade(spark, model):
    grades = np.array(GRADES * 20)
    docs = make_corpus(
        spark,
        [(n, generate_graded_text(1000 + n, grade)) for n, grade in enumerate(grades)],
    )
    predictions = collect_column(docs, grade_quality("text", model, min_grade=4))
    assert np.abs([row.expected_grade for row in predictions] - grades).mean() < 0.3
    assert np.mean([row.keep for row in predictions] == (grades >= 4)) >= 0.95


def test_ordered_thresholds_produce_valid_grade_distribution(model):
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    probabilities = model.probabilities(
        pa.array([text or "" for text in EDGE_CASE_TEXTS])
    )
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)


def test_null_text_is_graded_as_empty_string(spark, model):
    predictions = collect_column(
        make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), grade_quality("text", model, 4)
    )
    assert predictions[0] == predictions[1] and all(
        1 <= row.expected_grade <= 5 for row in predictions
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (0, 0, False)), ([(1, 3)], (3, 1, True))]
)
def test_model_with_fewer_than_two_grades_predicts_constant(spark, ratings, expected):
    docs = make_corpus(spark, [(1, "text")])
    model = fit_quality(docs, make_corpus(spark, ratings, "doc_id long, grade int"))
    assert collect_column(docs, grade_quality("text", model, min_grade=2)) == [expected]
