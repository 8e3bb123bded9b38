"""Score toxicity with a weighted lexicon learned from labelled documents.

A text's evidence is the total weight of its matched terms, normalized by a power of its length. The
exponent and the sigmoid that maps evidence to a probability are also fitted.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts, cache_per_worker, slice_by_bytes
from rollbook.llm.fitting import fit_sigmoid, sigmoid
from rollbook.llm.frames import sample_labelled_docs, stored
from rollbook.llm.lexicon import TermMatcher, fold

# Common English abusive terms with log-odds weights, used as the lexicon before training.
SEED_TERMS = {
    "asshole*": 5.0,
    "bastard*": 4.0,
    "bitch*": 4.0,
    "dumbass*": 5.0,
    "fuck*": 4.0,
    "idiot*": 4.0,
    "imbecile*": 4.0,
    "kill yourself": 6.0,
    "moron*": 4.0,
    "piece of shit": 6.0,
    "shut up": 2.0,
}
# Allowlist of harmless phrases containing words that are otherwise insults.
EXCEPTION_PHRASES = (
    "bastard sword",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
_TYPICAL_WORD_COUNT = 100
_LENGTH_POWERS = (0.05, 0.15, 0.3, 0.5, 1.0)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases and the parameters that convert matches to a score."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    length_power: float = 0.3
    slope: float = 3.0
    bias: float = -4.0

    def evidence(self, counts: Mapping[str, int], words: int) -> float:
        """Return the log-scaled, length-normalized total weight, using sublinear term frequency."""
        weight = sum(
            self.weights.get(term, 0) * math.sqrt(n) for term, n in counts.items()
        )
        return math.log1p(
            weight / (1 + words / _TYPICAL_WORD_COUNT) ** self.length_power
        )


def score_toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of ``score`` (0 to 1), ``n_words`` and ``terms`` (match count per term).

    Null or empty text gets the same score as any text with no matches.
    """
    get_matcher = cache_per_worker(
        TermMatcher, list(lexicon.weights), list(lexicon.exceptions)
    )

    def score_batch(texts: pa.Array) -> dict:
        matches = [
            (get_matcher().count(words), len(words))
            for words in map(fold, texts.to_pylist())
        ]
        evidence = np.array(
            [lexicon.evidence(*text_matches) for text_matches in matches]
        )
        return {
            "score": sigmoid(lexicon.slope * evidence + lexicon.bias),
            "n_words": [n_words for _, n_words in matches],
            "terms": [sorted(counts.items()) for counts, _ in matches],
        }

    return map_texts(
        score_batch, "score double, n_words long, terms map<string, long>", text
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of each word and stem in toxic and clean texts."""
    for part in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], 8 << 20)
    ):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
            words = {word for word in fold(text) if len(word) <= _MAX_TERM_LENGTH}
            terms = words | {
                f"{w[:n]}*" for n in _STEM_LENGTHS for w in words if len(w) >= n
            }
            doc_freq.update(terms)
            toxic_doc_freq.update(terms if is_toxic else ())
        if doc_freq:
            toxic_counts = np.array([toxic_doc_freq.get(term, 0) for term in doc_freq])
            clean_counts = np.array(list(doc_freq.values())) - toxic_counts
            yield pa.record_batch(
                {"term": list(doc_freq), "toxic": toxic_counts, "clean": clean_counts}
            )


def _rank_candidate_terms(
    sample: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> dict[str, float]:
    """Return log-odds ratios of terms found mainly in toxic texts, most discriminative first."""
    counts = (
        sample.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    weight = F.log(
        (counts.toxic + 0.5)
        / (num_toxic + 1)
        / ((counts.clean + 0.5) / (num_clean + 1))
    )
    margin = counts.toxic - 3 * counts.clean
    candidates = counts.where((counts.toxic >= 3) & (margin >= 0) & (weight > 1))
    ranked = candidates.orderBy(F.desc(margin), F.desc(F.length("term")), "term")
    return dict(ranked.select("term", weight).limit(limit).collect())


def _collect_matches(sample: DataFrame, lexicon: Lexicon) -> list:
    scored = sample.select("toxic", score_toxicity("text", lexicon).alias("found"))
    return scored.select("toxic", "found.terms", "found.n_words").collect()


def _prune_candidate_terms(
    candidates: dict[str, float], toxic_texts: DataFrame
) -> dict[str, float]:
    """Drop candidates that only co-occur with abusive terms or duplicate a higher-ranked term.

    A term is kept if it is the top-ranked match for a word in at least two texts that are not
    already covered by two higher-ranked terms.
    """
    term_ranks = {term: rank for rank, term in enumerate(candidates)}

    def find_best_ranks(texts: pa.Array) -> dict:
        def get_best_rank(word: str) -> int:
            forms = (word, *(f"{word[:n]}*" for n in _STEM_LENGTHS))
            return min(term_ranks.get(form, len(term_ranks)) for form in forms)

        word_sets = [set(fold(text)) for text in texts.to_pylist()]
        word_ranks = {word: get_best_rank(word) for word in set().union(*word_sets)}
        return {
            "ranks": [
                list({word_ranks[word] for word in words} - {len(term_ranks)})
                for words in word_sets
            ]
        }

    texts_by_rank = defaultdict(list)
    coverage = Counter()
    selected = {}
    text_ranks = toxic_texts.select(
        map_texts(find_best_ranks, "ranks array<int>", "text")["ranks"]
    )
    for text_idx, (ranks,) in enumerate(text_ranks.collect()):
        for rank in ranks:
            texts_by_rank[rank].append(text_idx)
    for term, rank in term_ranks.items():
        if sum(coverage[text_idx] < 2 for text_idx in texts_by_rank[rank]) >= 2:
            selected[term] = candidates[term]
            coverage.update(texts_by_rank[rank])
    return selected


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(SEED_TERMS),
    max_examples: int = 20_000,
    max_terms: int = 5000,
) -> Lexicon:
    """Extend ``seed`` by training on at most ``max_examples`` documents with a ``toxic`` label.

    Texts are deduplicated, null labels are ignored, and conflicting labels resolve to toxic.
    Training needs both classes, so ``seed`` is returned unchanged if either is missing.
    """
    toxic_labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    examples = sample_labelled_docs(docs, toxic_labels, "toxic", max_examples)
    sample = stored(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample"
    )
    num_toxic, num_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not num_toxic or not num_clean:
        return seed

    learned_weights = _prune_candidate_terms(
        _rank_candidate_terms(sample, num_toxic, num_clean, max_terms),
        sample.where("toxic"),
    )
    lexicon = replace(seed, weights={**seed.weights, **learned_weights})
    matches = _collect_matches(sample, lexicon)
    if not any(row.terms for row in matches):
        return lexicon
    is_toxic = np.array([row.toxic for row in matches])
    fits = []
    for power in _LENGTH_POWERS:
        candidate = replace(lexicon, length_power=power)
        evidence = np.array(
            [candidate.evidence(row.terms, row.n_words) for row in matches]
        )
        slope, bias, loss = fit_sigmoid(evidence, is_toxic)
        fits.append((loss, replace(candidate, slope=slope, bias=bias)))
    return min(fits, key=lambda fit: fit[0])[1]
