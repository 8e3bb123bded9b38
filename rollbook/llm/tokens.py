"""Tokenize batches of texts, encoding each distinct word only once when the tokenizer allows it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import counts_to_offsets
from rollbook.llm.batches import slice_by_bytes

REMEMBERED_WORDS = 1_000_000
_PROBE_TEXT = " Two  words,\tit's 12 3.5%\n\nÉté (ok) etc., e.g. this... or.com ! "
# Inserted between words encoded in one call, so its token marks the end of each word's ids.
_SEPARATOR = "`"


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Split each text into words.

    A period or comma after a lowercase letter is split off, leaving far fewer distinct words.
    """
    spaced = pc.replace_substring_regex(
        texts.cast(pa.large_string()), "([a-z])([.,])", r"\1 \2"
    )
    return pc.ascii_split_whitespace(spaced)


class CachingTokenizer:
    """A tokenizer that caches token ids per word, built from a ``tokenizers`` JSON definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        (probe_words,), self._separator = _pretokenize(
            pa.array([_PROBE_TEXT])
        ).to_pylist(), self._plain(_SEPARATOR)
        per_word_ids = [token for word in probe_words for token in self._plain(word)]
        self._ignores_spacing = (
            per_word_ids == self._plain(_PROBE_TEXT) and len(self._separator) == 1
        )

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Uses a single tokenizer call where possible, which is far cheaper than one call per word.
        """
        ids = np.array(self._plain(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        per_word_ids = [np.array(self._plain(word), np.uint32) for word in words]
        return np.concatenate(per_word_ids), np.array(
            [len(ids) for ids in per_word_ids]
        )

    def _learn(self, words: pa.Array) -> None:
        encoded = (
            self._encode_words(words[part].to_pylist())
            for part in slice_by_bytes(words, 1 << 14)
        )
        ids, counts = zip((self._ids, np.diff(self._offsets)), *encoded)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), counts_to_offsets(
            np.concatenate(counts)
        )

    def _numbers(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and adding any that are missing."""
        # Looking up the many cached words in a hash table of the few requested ones is several
        # times faster than the reverse.
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_idx

    def _forget(self) -> None:
        """Evict the newest entries to keep the cache within its word count and byte limits.

        The oldest entries are retained because frequent words tend to be seen first.
        """
        cumulative_bytes = np.cumsum(
            pc.binary_length(self._words[:REMEMBERED_WORDS]).to_numpy()
        )
        num_retained = np.searchsorted(cumulative_bytes, 32 * REMEMBERED_WORDS)
        self._words, self._offsets = (
            self._words[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._ignores_spacing:
            return [
                np.array(self._plain(text), np.uint32) for text in texts.to_pylist()
            ]
        word_lists = _pretokenize(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_idx = self._numbers(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self._offsets[cache_idx + 1] - self._offsets[cache_idx]
        starts = counts_to_offsets(counts)
        token_idx = np.repeat(self._offsets[cache_idx] - starts[:-1], counts)
        token_idx += np.arange(len(token_idx))
        ids = self._ids[token_idx]
        self._forget()
        return np.split(ids, starts[word_lists.offsets.to_numpy()[1:-1]])
