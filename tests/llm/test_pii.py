"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.pii import find_personal_data, fit_detector, redact
from rollbook.llm.pii_examples import generate_synthetic_examples
from rollbook.llm.pii_spans import find_strict_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    collect_column,
)


def is_luhn_valid(digits):
    return (
        sum(int("0246813579"[d]) if n % 2 else d for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def find_spans_by_naive_regex(text):
    """Yield strict PII spans using unoptimized reference regexes, which may be slow."""
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 16 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def detector():
    return fit_detector()


TEXT_FRAGMENTS = [
    *"a_@.. -+(\n0٣é",
    "b.c",
    "1.",
    "255.",
    "256",
    "0007.",
    "4111",
    "4111111111111111",
    "+1 ",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1500, deadline=None)
def test_strict_spans_match_naive_regex(text):
    assert find_strict_spans(text) == list(find_spans_by_naive_regex(text))


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "a-", "+1 ", "f:", "AB12"])
def test_scans_long_repetitive_input_in_linear_time(detector, unit):
    start_time = time.process_time()
    detector.spans(unit * 100_000 + " @")
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("sentence", "value"),
    [
        ("Write to {} today", "jane.roe [at] example [dot] org"),
        ("Please call {} after five", "(202) 555-0143"),
        ("Telefon: {}", "030 5550 1234"),
        ("paid with {} last night", "4111 1111 1111 1112"),
        ("ask for {} 4111111111111111 there", "+1 (202) 555-0143"),
        ("ask for +1 (202) 555-0143 {} there", "4111111111111111"),
        ("IBAN {} please", "DE02 1234 5678 0000 0000 42"),
        ("her SSN is {}", "900-12-3456"),
        ("request from {} refused", "2001:db8::8a2e:370"),
        ('token = "{}"', "9f3c1b7a5d2e4f6081726354a9b8c7d6e5f40312"),
        ("login with password={} now", "hunter22x"),
    ],
)
def test_tree_model_detects_pii_missed_by_strict_patterns(detector, sentence, value):
    text = sentence.format(value)
    assert find_strict_spans(text) == []
    assert value in [text[span.start : span.end] for span in detector.spans(text)]


@pytest.mark.parametrize(
    "text",
    [
        "The war lasted 1939-1945 and ended on 1945-05-08 at 23:01:00.",
        "A population of 12 345 678 paid 1.250.000 in all; pi is 3.14159265.",
        "Fixed in commit 9f3c1b7a5d2e4f6081726354a9b8c7d6e5f40312, version 10.0.19045.",
        "Your order number 5204718830261948 and ISBN 978-3-16-148410-0 have shipped.",
        "Note: everything is at https://example.org/docs/2024 (see chapter 3).",
        "Licensed under the Apache License, Version 2.0.",
    ],
)
def test_hard_negatives_are_not_flagged(detector, text):
    assert detector.spans(text) == {}


def test_tree_model_precision_and_recall_on_unseen_sentences(detector):
    unseen_examples = [
        row
        for row in generate_synthetic_examples(1500, seed=9)
        if not find_strict_spans(row[0])
    ]
    outcomes = [
        (bool(detector.spans(text)), bool(spans)) for text, spans in unseen_examples
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives / (true_positives + outcomes.count((True, False))) > 0.96
    assert true_positives / (true_positives + outcomes.count((False, True))) > 0.96


def test_detector_learns_new_format_from_annotations(spark, detector):
    template = "{} is the member, a number of {} digits"
    rows = [
        (n, template.format(70_000_001 + 7919 * n, 8), [(0, 8)]) for n in range(300)
    ]
    schema = "doc_id long, text string, marks array<struct<start: int, end: int>>"
    annotated = make_corpus(spark, [*rows, (None,) * 3], schema).selectExpr(
        "text", "marks AS spans"
    )
    unseen_text = template.format(81_234_567, 8)
    assert not detector.spans(unseen_text) and fit_detector(
        annotated, made_up=1000
    ).spans(unseen_text)


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark, detector):
    texts = [
        "😀 a@b.org, +1 202 555 0143",
        "root@10.0.0.1 ok",
        f"{generate_text(0, 50_000)} 10.0.0.1",
    ]
    docs = make_corpus(spark, enumerate(texts))
    assert collect_column(docs, find_personal_data("text", detector))[:2] == [
        [("email", 2, 9, 1), ("phone", 11, 26, 1)],
        [("email", 0, 13, 1), ("ip", 5, 13, 1)],
    ]
    redacted = collect_column(docs, redact("text", detector))
    assert redacted == [
        "😀 [EMAIL], [PHONE]",
        "[EMAIL] ok",
        texts[2].replace("10.0.0.1", "[IP]"),
    ]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "none"])
def test_clean_and_null_texts_are_unchanged(spark, detector, texts):
    docs = make_corpus(spark, enumerate(texts))
    assert collect_column(docs, redact("text", detector)) == texts
    assert collect_column(docs, find_personal_data("text", detector)) == [[]] * len(
        texts
    )
