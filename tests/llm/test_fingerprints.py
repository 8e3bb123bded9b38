import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import fingerprints
from rollbook.llm.fingerprints import merge_sketches_by_group, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    collect_column,
    replace_random_words,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def estimate_similarities(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = make_corpus(spark, rows, "doc_id long, a string, b string")
    df = df.withColumns({"a": sketch("a"), "b": sketch("b")})
    estimates = F.struct(
        fingerprints.estimate_jaccard(df.a, df.b),
        fingerprints.estimate_containment(df.a, df.b),
        fingerprints.estimate_distinct_shingles(df.a),
    )
    return [tuple(row) for row in collect_column(df, estimates)]


def compute_exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_for_short_texts_are_exact(spark):
    pairs = [
        (generate_text(n, 50), replace_random_words(generate_text(n, 70), n, n))
        for n in range(6)
    ] + [("A  b", "a\nB")]
    assert estimate_similarities(spark, pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    pairs = [
        (
            generate_text(n, 2000),
            replace_random_words(generate_text(n, 3000), 10 * n, n),
        )
        for n in range(40)
    ]
    actual = np.array(estimate_similarities(spark, pairs))
    expected = np.array([compute_exact_similarity(*pair) for pair in pairs])
    errors = (actual - expected) / [1, 1, 2000]
    assert (abs(errors.mean(axis=0)) < 0.04).all() and (errors.std(axis=0) < 0.12).all()


def test_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [
        (None, ""),
        (" ", "word"),
        ("word", None),
        ("word", generate_text(0, 50_000)),
    ]
    assert estimate_similarities(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(3, 1000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    chunk_sketches = make_corpus(spark, [*chunks, *chunks[:2], (2, None)]).withColumn(
        "sketch", sketch("text")
    )
    full_docs = make_corpus(spark, [(1, " ".join(words)), (2, "")])
    merged = merge_sketches_by_group(chunk_sketches, ["doc_id"])
    assert collect_column(merged, "sketch") == collect_column(full_docs, sketch("text"))


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, generate_text(0, 500)], []], ids=["odd", "none"]
)
def test_fingerprint_round_trip_preserves_sketch(spark, texts):
    df = make_corpus(spark, enumerate(texts)).withColumn("sketch", sketch("text"))
    decoded = fingerprints.from_fingerprint(fingerprints.to_fingerprint(df.sketch))
    assert collect_column(df, decoded) == collect_column(df, "sketch")
