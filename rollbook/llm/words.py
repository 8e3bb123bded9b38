"""Vectorized word and n-gram extraction, using offsets and hashes instead of strings."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_run_indices,
    mix,
    counts_to_offsets,
)

# Lookup table marking the bytes that belong to a word: everything except ASCII whitespace.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by a space; return the bytes and text offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([*encoded, b""]), counts_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class Words:
    """Word boundaries and hashes for a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self.data, self.text_starts = concat_utf8(texts)
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = bounds[::2].copy()
        self.ends = bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_run_indices(chunk_counts)
        start = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = self.ends[word_idx] - start
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        chunk_hashes = mix(
            (sliding_uint64(self.data)[start] << unused_bits) ^ mix(remaining_bytes)
        )
        return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])

    def windows(self, width: int, *, short: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, word position and 64-bit hash of each ``width``-word window.

        If ``short`` is true, a text with at least one but fewer than ``width`` words is one window.
        """
        word_text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        padded_hashes = np.zeros(
            len(word_text_idx) + width * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(word_text_idx)) + width * word_text_idx] = (
            self.hashes
        )
        window_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        # Hash in reverse word order so the zero padding after a short text does not affect it.
        for shift in reversed(range(width)):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded_hashes[shift : shift + len(window_hashes)]
        text_idx, position = expand_run_indices(
            np.maximum(self.counts - width + 1, np.minimum(self.counts, short))
        )
        return (
            text_idx,
            position,
            mix(window_hashes[self.offsets[text_idx] + width * text_idx + position]),
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    text_idx, _, hashes = Words(pc.utf8_lower(texts)).windows(width, short=True)
    sets = []
    for start, end in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        ordered = np.sort(hashes[start:end])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets
