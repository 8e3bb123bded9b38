"""Find and remove benchmark passages in training documents.

Texts are compared by words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The hashes of all benchmark word n-grams are broadcast, each document's n-grams are
looked up in that index, and every match is verified word by word. The corpus is not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import counts_to_offsets
from rollbook.llm.batches import clean_text, map_texts, cache_per_worker, slice_by_bytes
from rollbook.llm.frames import hash_partition_id, estimate_num_partitions, stored
from rollbook.llm.words import Words

# In each Python worker, an index uses about five times as much memory as its texts.
BROADCAST_LIMIT_BYTES = 16 << 20
_WORD_BYTES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_WORD_TO_SPACE = bytes(byte if _WORD_BYTES[byte] else 32 for byte in range(256))
_FILTER_SHIFT = np.uint64(40)
_SPAN_TYPE = (
    "struct<first_word: long, end_word: long, start_byte: long, end_byte: long>"
)
_HITS_SCHEMA = f"n_words long, spans array<{_SPAN_TYPE}>, items array<string>"


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _WORD_BYTES)


class _BenchmarkIndex:
    """An index of benchmark n-grams and their locations in the item texts, sorted by hash."""

    def __init__(self, items: list[str | None], texts: list[str], width: int):
        # Append an empty text (no n-grams) so the arrays exist even for an empty benchmark.
        column = pa.array([*texts, ""])
        data = bytearray()
        chunks = []
        widths = set()
        for part in slice_by_bytes(column):
            words = _words(column[part])
            item, position, hashes = words.windows(width, short=True)
            first = words.offsets[item] + position
            length = np.minimum(words.counts[item], width)
            start = words.starts[first] + len(data)
            end = words.ends[first + length - 1] + len(data)
            chunks.append(
                (hashes, np.stack([item + part.start, start, end], 1).astype(np.int32))
            )
            widths.update(np.unique(length).tolist())
            data += words.data.translate(_NON_WORD_TO_SPACE)
        hashes, locations = (np.concatenate(arrays) for arrays in zip(*chunks))
        order = np.argsort(hashes)
        self._items = items
        self._data = bytes(data)
        self._widths = widths
        self._hashes = hashes[order]
        self._places = locations[order]
        self._filter = np.zeros(1 << 64 - int(_FILTER_SHIFT), bool)
        self._filter[hashes >> _FILTER_SHIFT] = True

    def _items_with(self, ngram: list[bytes], low: int, high: int) -> set[str | None]:
        return {
            self._items[item]
            for item, start, end in self._places[low:high].tolist()
            if self._data[start:end].split() == ngram
        }

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """Yield the text index, first word index, width and item ids of each verified match."""
        verified = {}
        for width in self._widths:
            text_idx, position, hashes = words.windows(width)
            idx = np.flatnonzero(self._filter[hashes >> _FILTER_SHIFT])
            low, high = (
                np.searchsorted(self._hashes, hashes[idx], s) for s in ("left", "right")
            )
            first = words.offsets[text_idx[idx]] + position[idx]
            candidates = np.stack([text_idx[idx], first, low, high], 1)[low < high]
            for row, start, *bounds in candidates.tolist():
                ngram = words.data[words.starts[start] : words.ends[start + width - 1]]
                if ngram not in verified:
                    verified[ngram] = self._items_with(
                        ngram.translate(_NON_WORD_TO_SPACE).split(), *bounds
                    )
                if verified[ngram]:
                    yield row, start, width, verified[ngram]


def _scan_texts(texts: pa.Array, index: _BenchmarkIndex) -> dict:
    words, items = _words(texts), defaultdict(set)
    # One padding slot after each text prevents spans of adjacent texts from merging.
    covered = np.zeros(len(words.starts) + len(texts), bool)
    for text_idx, first, width, matched_items in index.hits(words):
        covered[first + text_idx : first + text_idx + width] = True
        items[text_idx] |= matched_items
    bounds = np.flatnonzero(np.diff(covered, prepend=False))
    text_idx = (
        np.searchsorted(counts_to_offsets(words.counts + 1), bounds[::2], "right") - 1
    )
    first = bounds[::2] - text_idx
    end = bounds[1::2] - text_idx
    word_spans = np.stack([first, end]) - words.offsets[text_idx]
    byte_spans = (
        np.stack([words.starts[first], words.ends[end - 1]])
        - words.text_starts[text_idx]
    )
    spans = [[] for _ in range(len(texts))]
    for row, *span in np.vstack([text_idx, word_spans, byte_spans]).T.tolist():
        spans[row].append(tuple(span))
    return {
        "n_words": words.counts,
        "spans": spans,
        "items": [sorted(items[text_idx] - {None}) for text_idx in range(len(texts))],
    }


def _match_benchmark_items(items: DataFrame, width: int) -> Column:
    table = items.toArrow()
    index = cache_per_worker(
        _BenchmarkIndex, table["item"].to_pylist(), table["text"].to_pylist(), width
    )
    return map_texts(lambda texts: _scan_texts(texts, index()), _HITS_SCHEMA, "text")


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last
        for field in ("end_word", "end_byte"):
            merged = merged.withField(field, F.greatest(last[field], span[field]))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        can_merge = span.first_word <= last.end_word
        return F.when(can_merge, extended).otherwise(F.array_append(acc, span))

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Find the benchmark n-grams in each document.

    Returns each input row as the struct ``doc``, with ``n_words``, the matched ``spans``, their
    total word count ``n_hit``, and the matched ``items`` as a sorted array of string ids.

    An n-gram is ``width`` words of an item's ``text``, or the whole text if it is shorter. A
    benchmark larger than ``broadcast_bytes`` is broadcast in partitions of about that size, one
    per pass over ``docs``.

    Null texts have no words. Duplicate rows each get a result, and each ``item_id`` is listed once.
    Items with a null id still match words, but are not listed.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), clean_text("text").alias("text")
    ).distinct()
    n_parts = estimate_num_partitions(items, broadcast_bytes)
    first, *rest = (
        items.where(hash_partition_id(n_parts, "item", "text") == n)
        for n in range(n_parts)
    )
    df = docs.select(F.struct("*").alias("doc"), "text")
    result = df.select(
        "doc", _match_benchmark_items(first, width).alias("hits")
    ).select("doc", "hits.*")
    if rest:
        join_key = F.sha2(F.concat_ws(" ", "doc.doc_id", "doc.text"), 256).alias("key")
        passes = (
            df.select(join_key, _match_benchmark_items(part, width).alias("hits"))
            for part in rest
        )
        matched = (
            stored(hits.where("size(hits.spans) > 0"), "benchmark-hits")
            for hits in passes
        )
        extra_hits = (
            reduce(DataFrame.union, matched)
            .groupBy("key")
            .agg(F.collect_set("hits").alias("more"))
        )

        def union_across_passes(name: str) -> Column:
            return F.coalesce(F.array_union(name, F.flatten(f"more.{name}")), name)

        result = result.select("*", join_key).join(extra_hits, "key", "left")
        result = result.withColumns(
            {
                "spans": _merge_spans(union_across_passes("spans")),
                "items": F.sort_array(union_across_passes("items")),
            }
        )
    n_hit = "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit"
    return result.selectExpr("doc", "n_words", n_hit, "spans", "items")


def drop_contaminated_documents(contamination: DataFrame) -> DataFrame:
    """Return the documents with no :func:`find_contamination` matches, keeping all columns."""
    return contamination.where("n_hit = 0").select("doc.*")


def remove_contaminated_spans(contamination: DataFrame) -> DataFrame:
    """Return all documents from :func:`find_contamination` with the matched spans removed."""
    encoded = clean_text("doc.text").cast("binary").alias("encoded")
    clean_segments = """zip_with(
        array_prepend(spans.end_byte, 0L), array_append(spans.start_byte, bigint(length(encoded))),
        (start, stop) -> string(substring(encoded, start + 1, stop - start)))"""
    text = F.expr(f"if(n_hit = 0, doc.text, array_join({clean_segments}, ''))")
    cleaned = contamination.select("*", encoded).select(
        F.col("doc").withField("text", text).alias("doc")
    )
    return cleaned.select("doc.*")
