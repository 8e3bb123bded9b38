"""Language identification using error-correcting output codes.

Each language is assigned a codeword (Dietterich and Bakiri, 1995). Each bit splits the languages
into two groups, distinguished by a naive Bayes classifier over hashed byte n-grams. A text is
assigned to the codeword with the lowest loss, with each bit weighted by its reliability for that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010). This tolerates a few bit errors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets
from rollbook.llm.batches import clean_text, map_texts, slice_by_bytes
from rollbook.llm.frames import hash_partition_id, in_sample, stored
from rollbook.llm.words import sliding_uint64

UNDETERMINED = "und"
MAX_LANGUAGES = 512
NGRAM_ORDERS = (2, 3, 5)
_BUCKET_BITS = 18
_SMOOTHING = 0.1 / (1 << _BUCKET_BITS)
_TEXTS_PER_GROUP = 1000
# Digits and ASCII punctuation carry little language signal, so they are treated as spaces.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each n-gram order, and the text offsets.

    An n-gram that would run past the end of its text maps to bucket 0, which has no weight.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    padded = [
        b" %b " % b" ".join(text.translate(_NON_LETTER_TO_SPACE).split())
        for text in lowered
    ]
    offsets = counts_to_offsets([len(text) for text in padded])
    windows = sliding_uint64(b"".join(padded)).copy()
    buckets = []
    for order in NGRAM_ORDERS:
        hashed = (windows & np.uint64(256**order - 1)) * GOLDEN_RATIO_64 >> np.uint64(
            64 - _BUCKET_BITS
        )
        for from_end in range(1, order):
            hashed[np.maximum(offsets[1:] - from_end, offsets[:-1])] = 0
        buckets.append(hashed.view(np.int64))
    return buckets, offsets


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: exhaustive for up to six languages, else random."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_code = np.tile(2 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have one row per language; ``weights`` has one row per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute per-bit log-odds for each text, scaled down as n-grams are highly correlated."""
        buckets, offsets = _ngram_buckets(texts)
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            for bucket in buckets:
                sums[:, bit] += np.add.reduceat(weights.take(bucket), offsets[:-1])
        return sums / np.sqrt(len(buckets) * np.diff(offsets))[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Score each language with a softmax over the negative weighted codeword losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)


def _count_ngrams(group: pa.Table) -> pa.Table:
    texts = group["text"].combine_chunks()
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for part in slice_by_bytes(texts):
        counts += np.bincount(
            np.concatenate(_ngram_buckets(texts[part])[0]), minlength=len(counts)
        )
    buckets = np.flatnonzero(counts[1:]) + 1
    language = pa.repeat(group["language"][0], len(buckets))
    return pa.table({"language": language, "bucket": buckets, "n": counts[buckets]})


def _fit_bit_weights(sample: DataFrame, code: np.ndarray, n_groups: int) -> np.ndarray:
    """Compute the log-ratio of mean n-gram frequencies between each bit's +1 and -1 languages."""
    counts = (
        sample.groupBy("language", hash_partition_id(n_groups, "doc_id"))
        .applyInArrow(_count_ngrams, "language int, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n"))
        .toArrow()
    )
    language, bucket, n = (column.to_numpy() for column in counts.columns)
    frequency = np.zeros((len(code), 1 << _BUCKET_BITS), np.float32)
    frequency[language, bucket] = n / np.bincount(language, n)[language]

    def log_mean(mask: np.ndarray) -> np.ndarray:
        return np.log(
            (mask / mask.sum(axis=0)).T.astype(np.float32) @ frequency + _SMOOTHING
        )

    return log_mean(code > 0) - log_mean(code < 0)


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, relative to that language's mean accuracy."""
    predicted = map_texts(
        lambda texts: {"bits": (model.margins(texts) > 0).tolist()},
        "bits array<boolean>",
        "text",
    )
    positive_rates = (
        sample.select("language", predicted["bits"].alias("bits"))
        .select("language", F.posexplode("bits").alias("bit", "is_set"))
        .groupBy("language", "bit")
        .agg((F.count_if("is_set") + 0.5) / (F.count("*") + 1))
    )
    accuracy = np.ones(model.code.shape)
    for language, bit, rate in positive_rates.collect():
        accuracy[language, bit] = rate if model.code[language, bit] > 0 else 1 - rate
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def _lookup_by_language(values: dict[str, float]) -> Column:
    entries = (F.lit(part) for entry in values.items() for part in entry)
    return F.try_element_at(F.create_map(*entries).cast("map<string, double>"), "lang")


def fit_languages(docs: DataFrame, texts_per_language: int = 4000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``texts_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id``. Rows with a null language or no letters are
    ignored; if no rows remain, the model has no languages.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), clean_text("text").alias("text")
    )
    counts = (
        labelled.dropna(subset="lang").groupBy("lang").count().limit(MAX_LANGUAGES + 1)
    )
    fractions = {lang: texts_per_language / count for lang, count in counts.collect()}
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    selected = labelled.where(
        in_sample(_lookup_by_language(fractions)) & F.col("text").rlike(r"\p{L}")
    )
    sample = stored(selected.distinct(), "language-sample")

    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    code = build_codewords(len(languages))
    model = LanguageModel(languages, code, np.zeros((0, 0)), np.ones(code.shape))
    if len(languages) < 2:
        return model
    language_ids = {lang: idx for idx, lang in enumerate(languages)}
    sample = sample.withColumn(
        "language", _lookup_by_language(language_ids).cast("int")
    )
    n_groups = math.ceil(texts_per_language / _TEXTS_PER_GROUP)
    model = replace(model, weights=_fit_bit_weights(sample, code, n_groups))
    return replace(model, reliability=_estimate_bit_reliability(sample, model))


def predict_language(
    text: Column | str, model: LanguageModel, min_gap: float = 0.2
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

    A text is ambiguous if its top two scores differ by less than ``min_gap``. A text that is null
    or has no letters gets ``und`` with score 0. Both cases are rejected. A model with no languages
    predicts ``und`` for every text, but rejects only those without letters.
    """

    def predict(texts: pa.Array) -> dict:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Two leading columns of zeros serve as fallbacks for the best and second-best scores.
        scores = np.zeros((len(texts), 2 + len(model.languages)))
        if model.languages:
            scores[:, 2:] = model.decode(model.margins(texts)) * has_letter[:, None]
        second, best = np.sort(scores, axis=1)[:, -2:].T
        ambiguous = (best > 0) & (best - second < min_gap)
        labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
        return {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": best,
            "ambiguous": ambiguous,
            "rejected": ambiguous | ~has_letter,
        }

    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return map_texts(predict, schema, text)
