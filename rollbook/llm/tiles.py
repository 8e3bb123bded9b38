"""Compute exact Jaccard similarities within a tile: one or two document blocks that fit in a task.

Each row has ``doc_id``, ``text``, ``copies`` (the number of documents it represents) and ``block``.
All rows in a tile share the same ``low`` and ``high`` block ids.
"""

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import find_equal_runs, min_component_labels
from rollbook.llm.batches import slice_by_bytes
from rollbook.llm.words import shingle_sets

PAIRS_SCHEMA = "doc_id long, other_id long, similarity double"
SUMMARY_SCHEMA = "doc_id long, reaches long, links long, blocks long"
_MAX_MATRIX_CELLS = 1 << 22


def _build_shingle_sets(tile: pa.Table, shingle_words: int) -> list[np.ndarray]:
    texts = tile["text"].combine_chunks()
    return [
        hashes
        for part in slice_by_bytes(texts)
        for hashes in shingle_sets(texts[part], shingle_words)
    ]


def _count_shared_shingles(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets by multiplying binary matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    _, doc_freq = find_equal_runs(shingles[order])
    row_idx = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    row_idx = row_idx[order[np.repeat(doc_freq > 1, doc_freq)]]
    num_cols = np.count_nonzero(doc_freq > 1)
    col_idx = np.repeat(np.arange(num_cols), doc_freq[doc_freq > 1])
    overlaps = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, num_cols, chunk_size):
        cells = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        incidence[row_idx[cells], col_idx[cells] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_similar_pairs(
    tile: pa.Table, threshold: float, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices and similarity of each distinct pair that meets the threshold."""
    sets = _build_shingle_sets(tile, shingle_words)
    ids = tile["doc_id"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block_id) for block_id in (low, high)
    )
    sizes = np.array([len(hashes) for hashes in sets])
    overlaps = _count_shared_shingles(sets, left, right)
    similarity = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    is_unique_pair = (ids[left, None] < ids[right]) | (low < high)
    row_idx, col_idx = np.nonzero((similarity >= threshold) & is_unique_pair)
    return left[row_idx], right[col_idx], similarity[row_idx, col_idx]


def pairs(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Return all similar document pairs, with the smaller id first."""
    left, right, similarity = _find_similar_pairs(tile, threshold, shingle_words)
    ids = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table({"doc_id": ids[0], "other_id": ids[1], "similarity": similarity})


def summary(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Summarize the tile's similarity graph for each row that has at least one match.

    ``reaches`` is the smallest id in the row's connected component within this tile, and ``links``
    is the number of documents it matches, counting their copies.
    """
    tile = tile.sort_by("doc_id")
    left, right, _ = _find_similar_pairs(tile, threshold, shingle_words)
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    columns = {
        "doc_id": ids,
        "reaches": ids[min_component_labels(len(ids), left, right)],
        "links": degrees.astype(np.int64),
        "blocks": tile["blocks"],
    }
    return pa.table(columns).filter(degrees > 0)


def clique(block: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Return the ids of rows close enough to a core set to be pairwise similar, even across blocks.

    The core contains the shingles found in a majority of the ``is_probe`` rows. Sets containing
    ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``, so each set can be tested
    independently for its half of the overlap that the threshold requires.
    """
    sets = _build_shingle_sets(block, shingle_words)
    probes = [
        hashes
        for hashes, is_probe in zip(sets, block["is_probe"].to_pylist())
        if is_probe
    ]
    shingles, doc_freq = np.unique(np.concatenate(probes), return_counts=True)
    core = set(shingles[2 * doc_freq > len(probes)].tolist())
    core_overlap = np.array(
        [len(core.intersection(hashes.tolist())) for hashes in sets]
    )
    min_overlap = (
        threshold / (1 + threshold) * np.array([len(hashes) for hashes in sets])
    )
    return block.select(["doc_id"]).filter(
        core_overlap - len(core) / 2 > min_overlap + 1e-6
    )
