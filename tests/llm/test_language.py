import numpy as np
import pytest

from rollbook.llm.language import (
    LanguageModel,
    build_codewords,
    fit_languages,
    predict_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus,
    generate_text,
    collect_column,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_cases = [
        (200, None, "ghost"),
        (201, "123", "ghost"),
        (202, "ka", None),
        (None, "ri", "north"),
    ]
    return fit_languages(
        make_corpus(spark, [*rows, *rows[:5], *edge_cases], LABELLED_SCHEMA),
        texts_per_language=20,
    )


def collect_predictions(spark, model, texts):
    return collect_column(
        make_corpus(spark, enumerate(texts)), predict_language("text", model)
    )


def test_predicts_language_of_unseen_short_texts(spark, model):
    langs = list(SYLLABLES) * 20
    predictions = collect_predictions(
        spark, model, [generate_text(1000 + n, 5, lang) for n, lang in enumerate(langs)]
    )
    assert [row.lang_pred for row in predictions] == langs
    assert not any(row.rejected for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    (prediction,) = collect_predictions(
        spark,
        model,
        [f"{generate_text(1, 2000, 'west')} {generate_text(2, 20_000, 'south')}"],
    )
    assert prediction.lang_pred == "south"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(spark, model, EDGE_CASE_TEXTS)
    assert [tuple(row) for row in predictions[:4]] == [("und", 0, False, True)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )


def test_unknown_script_is_ambiguous(spark, model):
    (prediction,) = collect_predictions(spark, model, ["文"])
    assert (
        prediction.ambiguous
        and prediction.rejected
        and prediction.score == pytest.approx(0.25)
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    min_distance = (
        (codewords[:, None] != codewords)
        .sum(axis=2)[np.triu_indices(languages, 1)]
        .min()
    )
    assert min_distance >= 4 and (abs(codewords.sum(axis=0)) < languages).all()
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    probabilities = LanguageModel((), codewords, None, np.ones(codewords.shape)).decode(
        margins
    )
    assert probabilities.argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = build_codewords(3)
    margins = np.array([[2.0, 2.0, 2.0]])
    reliability = np.array([[1, 1, 1], [0.2, 1.4, 1.4], [1, 1, 1]])
    unweighted = LanguageModel((), codewords, None, np.ones(codewords.shape)).decode(
        margins
    )[0]
    assert unweighted[0] == pytest.approx(unweighted[1])
    assert LanguageModel((), codewords, None, reliability).decode(margins).argmax() == 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "ka ri", "north")], "north")]
)
def test_model_with_fewer_than_two_languages_accepts_texts_with_letters(
    spark, rows, expected
):
    predictions = collect_predictions(
        spark, fit_languages(make_corpus(spark, rows, LABELLED_SCHEMA)), ["tol", None]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (expected, False),
        ("und", True),
    ]
