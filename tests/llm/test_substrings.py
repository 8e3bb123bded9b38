from random import Random

import pytest

from rollbook.llm import substrings
from rollbook.llm.substrings import (
    FAN_OUT,
    buckets_per_pass,
    remove_duplicate_substrings,
    repeated_spans,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


def brute_force_duplicate_spans(rows, k):
    tokenized = [
        (doc_id, (text or "").encode().split())
        for doc_id, text in rows
        if doc_id is not None
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized):
        for start in range(len(words) - k + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + k]), doc_id)
    for doc_id, words in tokenized:
        ngrams = (
            tuple(words[start : start + k]) for start in range(len(words) - k + 1)
        )
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_by_ngram[ngram] < doc_id
        ]
        covered = {pos for start in starts for pos in range(start, start + k)}
        remaining_words = [word for pos, word in enumerate(words) if pos not in covered]
        yield doc_id, b" ".join(remaining_words).decode(), len(words), len(covered)


@pytest.mark.parametrize(
    ("block_bytes", "fan_out"),
    [(700, FAN_OUT), (700, 8), (1 << 20, FAN_OUT)],
    ids=["many blocks", "three passes", "few blocks"],
)
def test_deduplication_matches_brute_force_on_highly_branched_graph(
    spark, block_bytes, fan_out
):
    rng = Random(0)
    texts = [" ".join(rng.choices("abcéA", k=rng.randrange(50))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "z " * 40,
        "y z z z z z y z z\tz\nz z",
        texts[3],
        texts[3].upper(),
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**55), len(texts)), texts))
    rows += [*rows[:10], (rows[0][0], texts[5]), (None, "z " * 6)]
    deduplicated = remove_duplicate_substrings(
        make_corpus(spark, rows), 5, block_bytes, fan_out
    ).drop("removed")
    assert collect_sorted_rows(deduplicated) == [
        (None, "z z z z z z", 6, 0),
        *sorted(brute_force_duplicate_spans(rows, 5)),
    ]


def test_edges_are_compacted_into_non_branching_paths(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 40)
    rows = [(1, f"one {first} ends"), (2, second), (3, f"a b c {first} {second} d")]
    spans = repeated_spans(make_corpus(spark, rows), block_bytes=200)
    assert collect_sorted_rows(spans) == [(3, 3, 1, 1, 300), (3, 303, 2, 0, 40)]


def test_shared_passage_remains_single_span_after_multiple_passes(spark):
    rows = [(n, f"own{n} {generate_text(0, 60)} end{n}") for n in range(40)]
    spans = repeated_spans(make_corpus(spark, rows), block_bytes=200, fan_out=5)
    assert collect_sorted_rows(spans, "doc_id", "start", "words") == [
        (n, 1, 60) for n in range(1, 40)
    ]


def test_adds_pass_only_when_block_count_exceeds_fan_out():
    assert buckets_per_pass(1, FAN_OUT) == [1]
    assert buckets_per_pass(FAN_OUT, FAN_OUT) == [FAN_OUT]
    assert buckets_per_pass(25_000_000, FAN_OUT) == [5000, 25_000_000]


def test_shared_passage_is_kept_only_in_first_document(spark):
    rows = [(n, f"own{n} {generate_text(0, 60)} end{n}") for n in range(300)]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(make_corpus(spark, rows), block_bytes=5000),
        "n_removed",
        "removed",
    )
    assert actual == [(0, []), *[(60, [(1, 61)])] * 299]


def test_span_that_does_not_match_source_text_is_not_removed(spark, monkeypatch):
    # Inject a false-positive span to simulate a hash collision.
    schema = "doc_id long, start long, source_id long, source_start long, words long"
    collision = spark.createDataFrame([(2, 0, 1, 0, 13)], schema)
    monkeypatch.setattr(substrings, "repeated_spans", lambda *_: collision)
    deduplicated = remove_duplicate_substrings(
        make_corpus(spark, [(1, generate_text(1)), (2, generate_text(2))])
    )
    assert collect_sorted_rows(deduplicated, "n_removed") == [(0,), (0,)]


def test_empty_corpus_produces_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_removes_cross_block_duplicate_from_each_text_with_same_id(spark):
    passage = generate_text(1, 20)
    earlier_docs = make_corpus(spark, [(1, passage)])
    later_docs = make_corpus(
        spark, [(2, f"a {passage}"), (2, f"b c {passage}")]
    ).coalesce(1)
    deduplicated = remove_duplicate_substrings(earlier_docs.union(later_docs))
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, passage),
        (2, "a"),
        (2, "b c"),
    ]
