"""Grade texts by ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's latent quality score is the dot product of its hashed features and weights shared by all
grades. Ordered thresholds map it to grades: ``P(grade >= g) = sigmoid(quality - threshold[g])``.
Grade probabilities are therefore always consistent, and one model supports any minimum grade.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rollbook.llm.arrays import find_equal_runs, mix, counts_to_offsets
from rollbook.llm.batches import map_texts
from rollbook.llm.fitting import minimise, sigmoid
from rollbook.llm.frames import sample_labelled_docs
from rollbook.llm.words import Words

NUM_FEATURES = 1 << 15
MAX_GRADES = 100
# Byte classes: lowercase or non-ASCII, uppercase, digits, and a separate class for each symbol.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASSES[[*string.digits.encode()]] = ord("0")


def _extract_token_families(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text index, token) arrays for words, word shapes, bigram repeats and text length."""
    all_text_idx = np.arange(len(words.counts))
    data = np.frombuffer(words.data, np.uint8)
    word_text_idx = np.repeat(all_text_idx, words.counts)
    first_class = _BYTE_CLASSES[data[words.starts]]
    last_class = _BYTE_CLASSES[data[words.ends - 1]]
    shapes = (
        first_class << 16 | last_class << 8 | np.minimum(words.ends - words.starts, 12)
    )
    bigram_text_idx, _, bigram_hashes = words.windows(2)
    bigram_keys = np.sort(
        bigram_text_idx << 40 | (bigram_hashes >> np.uint64(24)).view(np.int64)
    )
    return [
        (word_text_idx, words.hashes),
        (word_text_idx, shapes),
        (bigram_keys >> 40, np.diff(bigram_keys, prepend=-1) == 0),
        (all_text_idx, np.log2(words.counts + 1).astype(int)),
    ]


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a sparse COO matrix as (text index, feature index, value) arrays, sorted by text index.

    Each value is the square root of a token's relative frequency within its family, so each family
    has unit L2 norm.
    """
    entries = []
    for family, (text_idx, tokens) in enumerate(_extract_token_families(Words(texts))):
        feature_idx = mix(
            tokens.astype(np.uint64) ^ np.uint64(family << 60)
        ) % np.uint64(NUM_FEATURES)
        flat_idx = np.sort(text_idx * NUM_FEATURES + feature_idx.view(np.int64))
        run_starts, counts = find_equal_runs(flat_idx)
        row_idx, feature_idx = np.divmod(flat_idx[run_starts], NUM_FEATURES)
        entries.append(
            (row_idx, feature_idx, np.sqrt(counts / np.bincount(text_idx)[row_idx]))
        )
    text_idx, feature_idx, values = (np.concatenate(column) for column in zip(*entries))
    order = np.argsort(text_idx, kind="stable")
    return (
        text_idx[order],
        feature_idx[order].astype(np.int16),
        values[order].astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model; ``thresholds[i]`` separates ``grades[i]`` from the next grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        text_idx, feature_idx, values = extract_hashed_features(texts)
        quality = np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(sigmoid(cutpoints - quality[:, None]), axis=1)


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and the log gaps, which keeps them ordered."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def _fit_ordinal_model(
    batches: list[pa.RecordBatch], grades: np.ndarray, penalty: float
) -> QualityModel:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:NUM_FEATURES]
        raw_thresholds = params[NUM_FEATURES:]
        cutpoints = np.concatenate(
            [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
        )
        loss = penalty * (weights @ weights) / 2
        grad_weights = penalty * weights
        grad_cutpoints = 0
        for batch in batches:
            grade_idx = np.searchsorted(grades, batch["grade"].to_numpy())
            feature_idx, values = (
                batch[name].flatten().to_numpy() for name in ("features", "values")
            )
            sizes = batch["features"].value_lengths().to_numpy()
            quality = np.add.reduceat(
                weights.take(feature_idx) * values, counts_to_offsets(sizes)[:-1]
            )
            cdf_lower = sigmoid(cutpoints[grade_idx] - quality)
            cdf_upper = sigmoid(cutpoints[grade_idx + 1] - quality)
            likelihood = np.maximum(cdf_upper - cdf_lower, 1e-15)
            loss -= np.log(likelihood).sum()
            grad_lower = cdf_lower * (1 - cdf_lower) / likelihood
            grad_upper = cdf_upper * (cdf_upper - 1) / likelihood
            grad_cutpoints += np.bincount(grade_idx, grad_lower, len(cutpoints))
            grad_cutpoints += np.bincount(grade_idx + 1, grad_upper, len(cutpoints))
            grad_entries = np.repeat(grad_lower + grad_upper, sizes) * values
            grad_weights -= np.bincount(feature_idx, grad_entries, NUM_FEATURES)
        grad_raw = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(raw_thresholds[1:])]
        )
        return loss, np.concatenate([grad_weights, grad_raw])

    params, _ = minimise(objective, np.zeros(NUM_FEATURES + len(grades) - 1), steps=60)
    return QualityModel(
        grades, _decode_thresholds(params[NUM_FEATURES:]), params[:NUM_FEATURES]
    )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with a numeric ``grade`` in ``ratings``.

    Null grades are ignored, and the highest grade per document is used. With only one distinct
    grade, the model always predicts it; with none, it always predicts grade 0.
    """

    def featurize_batch(texts: pa.Array) -> dict:
        text_idx, feature_idx, values = extract_hashed_features(texts)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        columns = {"features": feature_idx, "values": values}
        return {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in columns.items()
        }

    features_col = map_texts(
        featurize_batch, "features array<short>, values array<float>", "text"
    )
    labels_df = ratings.selectExpr("doc_id", "double(grade) AS grade")
    sample_df = sample_labelled_docs(docs, labels_df, "grade", max_examples)
    examples = (
        sample_df.select("grade", features_col.alias("row"))
        .select("grade", "row.*")
        .toArrow()
    )
    grades = np.unique(examples["grade"].to_numpy())
    if len(grades) > MAX_GRADES:
        raise ValueError(f"The ratings have more than {MAX_GRADES} different grades")
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.zeros(0), np.zeros(NUM_FEATURES)
        )
    return _fit_ordinal_model(
        [batch for batch in examples.to_batches(500) if len(batch)], grades, penalty
    )


def grade_quality(
    text: Column | str,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> Column:
    """Return a struct of ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and
    ``keep`` (``tail_probability >= min_probability``). Null text is graded as an empty string.
    """

    def grade_batch(texts: pa.Array) -> dict:
        probabilities = model.probabilities(texts)
        tail_probability = np.minimum(probabilities @ (model.grades >= min_grade), 1)
        return {
            "expected_grade": probabilities @ model.grades,
            "tail_probability": tail_probability,
            "keep": tail_probability >= min_probability,
        }

    return map_texts(
        grade_batch,
        "expected_grade double, tail_probability double, keep boolean",
        text,
    )
