"""Test toxicity scoring. All insults, plain or obfuscated, are synthetic test data."""

from random import Random

import pytest

from rollbook.llm.lexicon import TermMatcher, fold
from rollbook.llm.toxicity import SEED_TERMS, Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    collect_column,
)

LABEL_SCHEMA = "doc_id long, toxic int"
MATCHER = TermMatcher(["idiot*", "loser", "sot", "trash", "shut up"], ["trash can"])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT!! idiots, 1d10t id!ot іdіоt ｉｄｉｏｔ id\u200biot", {"idiot*": 7}),
        ("1oser l0$3r loser$$$ closer losers ioser", {"loser": 3}),
        ("$ot 5ot s07 507", {"sot": 3}),
        ("The trash can is full, you trash. Trash cannot.", {"trash": 2}),
        ("shut\n  up", {"shut up": 1}),
        ("", {}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, expected):
    assert MATCHER.count(fold(text)) == expected


def test_empty_lexicon_produces_no_matches():
    assert TermMatcher([]).count(["word"]) == {}


def test_same_insult_scores_lower_in_longer_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(0, num_words)} idiot" for num_words in (30_000, 300, 3)),
    ]
    predictions = collect_column(
        make_corpus(spark, enumerate(texts)),
        score_toxicity("text", Lexicon(SEED_TERMS)),
    )
    *clean_scores, long_score, medium_score, short_score = [
        row.score for row in predictions
    ]
    assert (
        len(set(clean_scores)) == 1
        and 0 < clean_scores[0] < long_score < medium_score < short_score < 1
        and short_score > 0.5
    )


def test_learns_toxic_terms_and_stems_from_labels(spark):
    def make_text(n):
        rng = Random(n)
        insults = ["grofnik", "blazzard", f"snorvel{rng.choice('abcdefghijklmnop')}"]
        return " ".join([generate_text(n), *rng.sample(insults, 2 * (n % 5 == 0))])

    docs = make_corpus(
        spark,
        [*((n, make_text(n)) for n in range(300)), (0, make_text(0)), (300, None)],
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (5, 0),
        (300, 0),
        (1, None),
        (None, 1),
    ]
    lexicon = fit_lexicon(docs, make_corpus(spark, labels, LABEL_SCHEMA), Lexicon({}))
    assert len(lexicon.weights) == 3

    unseen_texts = [
        *(make_text(n) for n in range(200, 300)),
        f"{generate_text(1)} 6r0fn1k GR0FN1K snorvelzz",
    ]
    predictions = collect_column(
        make_corpus(spark, enumerate(unseen_texts)), score_toxicity("text", lexicon)
    )
    assert [row.score >= 0.5 for row in predictions] == [n % 5 == 0 for n in range(101)]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_falls_back_to_seed_lexicon_when_either_class_is_missing(spark, labels):
    docs = make_corpus(spark, [(1, "text")] if labels else [])
    assert fit_lexicon(docs, make_corpus(spark, labels, LABEL_SCHEMA)) == Lexicon(
        SEED_TERMS
    )
