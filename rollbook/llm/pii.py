"""Detect and redact personal data (PII) with regex candidates and gradient-boosted trees.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
treated as PII. High-recall patterns add overlapping candidates: obfuscated emails, national phone
numbers, mistyped cards, bank accounts, identity numbers, hosts and credentials. Boosted trees score
each by its format and context, and calibrated thresholds determine which are redacted.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import clean_text, map_texts
from rollbook.llm.boosting import BoostedTrees, fit_trees
from rollbook.llm.fitting import fit_sigmoid, sigmoid
from rollbook.llm.pii_examples import generate_synthetic_examples
from rollbook.llm.pii_spans import (
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
)

_EXAMPLE_SCHEMA = "kind string, features array<double>, is_personal boolean"
_DETECTIONS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with sigmoid calibration and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    bias: float
    thresholds: dict[str, float]

    def spans(self, text: str) -> dict[Span, float]:
        """Return spans with their probabilities: strict matches first, then accepted candidates.

        Both groups are ordered by kind and start. Candidates are evaluated in descending order of
        probability and skipped if already fully covered.
        """
        strict_spans = dict.fromkeys(find_strict_spans(text), 1.0)
        covered = np.zeros(len(text), bool)
        for span in strict_spans:
            covered[span.start : span.end] = True
        candidates = [
            span
            for span in find_candidate_spans(text)
            if not covered[span.start : span.end].all()
        ]
        if not candidates:
            return strict_spans
        margins = self.trees.margins(
            np.array([extract_span_features(text, span) for span in candidates])
        )
        scored = zip(sigmoid(self.slope * margins + self.bias).tolist(), candidates)
        accepted = {}
        for probability, span in sorted(scored, reverse=True):
            meets_threshold = probability >= self.thresholds.get(span.kind, 0.5)
            if meets_threshold and not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                accepted[span] = probability
        return strict_spans | dict(sorted(accepted.items()))


def _overlap_ratio(span: Span, start: int, end: int) -> float:
    intersection = min(end, span.end) - max(start, span.start)
    return intersection / (max(end, span.end) - min(start, span.start))


def _label_candidates(
    text: str, pii_spans: list[tuple[int, int]]
) -> list[tuple[str, list[float], bool]]:
    """Return each candidate's kind, features and label (true if IoU with an annotation > 0.9)."""
    return [
        (
            span.kind,
            [float(feature) for feature in extract_span_features(text, span)],
            any(_overlap_ratio(span, *pii_span) > 0.9 for pii_span in pii_spans),
        )
        for span in find_candidate_spans(text)
    ]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold from 0.5 to 0.99 that meets ``precision``, or 1.0 if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _fit_and_calibrate(examples: Iterable[tuple], precision: float) -> PiiDetector:
    """Fit the trees on 75% of the candidates and calibrate on the held-out 25%."""
    kinds, features, labels = map(np.array, zip(*examples))
    held_out = np.arange(len(labels)) % 4 == 3
    trees = fit_trees(features[~held_out], labels[~held_out])
    kinds, margins, labels = (
        kinds[held_out],
        trees.margins(features[held_out]),
        labels[held_out],
    )
    slope, bias, _ = fit_sigmoid(margins, labels)
    probabilities = sigmoid(slope * margins + bias)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in set(kinds.tolist())
    }
    return PiiDetector(trees, slope, bias, thresholds)


def fit_detector(
    annotated_df: DataFrame | None = None,
    precision: float = 0.95,
    max_examples: int = 20_000,
    made_up: int = 6000,
) -> PiiDetector:
    """Train a detector on ``made_up`` synthetic sentences and optional real annotations.

    ``annotated_df`` has ``text`` and ``spans``, an array of structs with ``start`` and ``end``. At
    most ``max_examples`` of its candidates are used, sampled by hash. Null spans mean no PII.
    """
    examples = [
        row
        for sentence in generate_synthetic_examples(made_up)
        for row in _label_candidates(*sentence)
    ]
    if annotated_df is not None:
        label_udf = F.udf(
            lambda text, spans: _label_candidates(
                text, [(s["start"], s["end"]) for s in spans or []]
            ),
            f"array<struct<{_EXAMPLE_SCHEMA}>>",
        )
        candidates_df = annotated_df.select(
            F.inline(label_udf(clean_text("text"), "spans"))
        )
        examples += (
            candidates_df.orderBy(F.xxhash64(*candidates_df.columns))
            .limit(max_examples)
            .collect()
        )
    if not examples:
        raise ValueError("There is no candidate to learn from")
    return _fit_and_calibrate(examples, precision)


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, with None in place of those that do not match the prefilter."""
    matches = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if is_match else None for row, is_match in enumerate(matches)
    ]


def find_personal_data(text: Column | str, detector: PiiDetector) -> Column:
    """Return an array of ``(kind, start, end, probability)`` PII structs; empty for null text."""

    def detect_batch(texts: pa.Array) -> dict:
        detections = (
            detector.spans(text) if text else {} for text in _prefilter_texts(texts)
        )
        return {
            "spans": [
                [(*span, probability) for span, probability in spans.items()]
                for spans in detections
            ]
        }

    return map_texts(detect_batch, _DETECTIONS_SCHEMA, text)["spans"]


def redact(text: Column | str, detector: PiiDetector) -> Column:
    """Replace PII with placeholders such as ``[EMAIL]``. Nulls and PII-free text are unchanged."""

    def redact_batch(texts: pa.Array) -> dict:
        detections = (
            (text, text and detector.spans(text)) for text in _prefilter_texts(texts)
        )
        return {
            "changed": [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ]
        }

    return F.coalesce(map_texts(redact_batch, "changed string", text)["changed"], text)
