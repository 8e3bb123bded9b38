import re
from random import Random

import pyarrow as pa
import pytest

from rollbook.llm import decontamination, words
from rollbook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    doc_words = split(text)
    covered = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[n : n + size] for n in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                covered.update(range(start, start + size))
                matched_ids.add(item_id)
    span_starts = [pos for pos in sorted(covered) if pos - 1 not in covered]
    return (
        len(doc_words),
        len(covered),
        span_starts,
        sorted(map(str, matched_ids - {None})),
    )


def generate_random_text(rng, num_words):
    separators = rng.choices([" ", ", ", "_\n"], k=num_words)
    return "".join(rng.choice("abcABéÉ7") + sep for sep in separators)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300], ids=["whole", "in parts"])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = Random(0)
    items = [
        (n, generate_random_text(rng, size))
        for n, size in enumerate([0, 2, 3, 3, 4, *[15] * 8])
    ]
    items += [items[6], (6, "x"), (None, "a a a"), (99, None), (100, items[2][1])]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_random_text(rng, rng.randrange(40)) for _ in range(80)),
            ]
        )
    )
    rows += [rows[10], (None, rows[11][1]), (12, rows[13][1])]
    contamination = find_contamination(
        make_corpus(spark, rows),
        make_corpus(spark, items, ITEM_SCHEMA),
        4,
        broadcast_bytes,
    )
    actual = collect_sorted_rows(
        contamination, "doc.doc_id", "n_words", "n_hit", "spans.first_word", "items"
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_hash_collision_is_not_reported_as_match(monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values.astype("uint64") * 0)
    index = decontamination._BenchmarkIndex(["1", "2"], ["a b", "c d"], 2)
    assert decontamination._scan_texts(pa.array(["x y c d", "b a"]), index)[
        "items"
    ] == [["2"], []]


def test_removes_contaminated_spans_or_documents(spark):
    item_text = generate_text(1, 30)
    long_text = generate_text(2, 40_000)
    nine_words = " ".join(item_text.split()[:9])
    texts = [
        f"Été: {item_text}! Mid {item_text}",
        f"{long_text} {item_text}",
        nine_words,
        None,
    ]
    docs = make_corpus(spark, enumerate(texts))
    contamination = find_contamination(
        docs, make_corpus(spark, [(1, item_text)], ITEM_SCHEMA)
    )
    assert (
        drop_contaminated_documents(contamination).columns
        == remove_contaminated_spans(contamination).columns
        == docs.columns
    )
    assert collect_sorted_rows(
        drop_contaminated_documents(contamination), "doc_id"
    ) == [(2,), (3,)]
    expected = ["Été: ! Mid ", f"{long_text} ", nine_words, None]
    assert collect_sorted_rows(
        remove_contaminated_spans(contamination), "doc_id", "text"
    ) == list(enumerate(expected))


def test_empty_inputs_produce_no_matches(spark):
    docs = make_corpus(spark, [(1, "a b")])
    items = make_corpus(spark, [(1, "a b")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        find_contamination(docs, items.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_contamination(docs.limit(0), items).isEmpty()
