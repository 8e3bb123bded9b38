"""Chosen Path candidate search for set similarity joins (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is represented by a signature of 128 MinHashes, each of which matches between two sets with
probability equal to their Jaccard similarity. All sets start in one bucket. A bucket is split by
sampling MinHashes: each sampled value defines a child bucket of the sets that contain it. Similar
sets tend to keep colliding on some path, while others separate quickly. Small buckets are searched
by brute force. Dense buckets, whose sets are too similar for a split to prune, are emitted whole as
candidates. Independent repetitions increase recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    find_equal_runs,
    expand_run_indices,
    min_component_labels,
    mix,
    counts_to_offsets,
)
from rollbook.llm.frames import hash_partition_id, stored

NUM_MINHASHES = 128
# Expected number of child buckets shared by two sets at the similarity threshold. Above 1, their
# probability of colliding on some path does not decay to zero with depth.
_EXPECTED_SHARED_CHILDREN = 1.4
_SMALL_BUCKET_SIZE = 32
_NUM_PROBES = 8
_MULTIPLIERS = (mix(np.arange(NUM_MINHASHES)) >> np.uint64(32)).astype(
    np.uint32
) | np.uint32(1)
_POSITION_PREFIXES = np.arange(NUM_MINHASHES, dtype=np.uint64) << np.uint64(32)


def compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a signature of 32-bit MinHashes for each non-empty set of 64-bit hashes."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.uint32)
    starts = counts_to_offsets([len(hashes) for hashes in sets])[:-1]
    return np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in _MULTIPLIERS], 1
    )


def to_sketches(minhashes: np.ndarray) -> list[bytes]:
    """Reduce each MinHash to one byte, enough to distinguish sets that already share a MinHash."""
    return [row.tobytes() for row in mix(minhashes).astype(np.uint8)]


def _decode_sketches(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, NUM_MINHASHES)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Similarity search that achieves at least ``recall`` at the threshold, and higher above it."""

    threshold: float
    recall: float

    def __post_init__(self):
        if not 0.3 <= self.threshold <= 1 or not 0 < self.recall <= 0.99999:
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall at most 0.99999"
            )

    @property
    def _rate(self) -> float:
        """The probability that a split samples a given MinHash."""
        return _EXPECTED_SHARED_CHILDREN / (self.threshold * NUM_MINHASHES)

    def _shared_tokens(self) -> np.ndarray:
        """Return the binomial distribution of MinHash match counts for a pair at the threshold."""
        p = self.threshold
        match_counts = range(NUM_MINHASHES + 1)
        return np.array(
            [
                math.comb(NUM_MINHASHES, n) * p**n * (1 - p) ** (NUM_MINHASHES - n)
                for n in match_counts
            ]
        )

    def least_shared(self) -> int:
        """Return the minimum MinHash matches for a candidate, using 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._shared_tokens()), (1 - self.recall) / 10)
        )

    def runs(self) -> int:
        """Return the number of repetitions needed to reach the target recall at any recursion depth.

        A pair's shared paths form a branching process; a run misses the pair if it goes extinct.
        """
        match_counts = np.arange(NUM_MINHASHES + 1)
        extinction_probs = np.zeros(NUM_MINHASHES + 1)
        for _ in range(1000):
            extinction_probs = (1 - self._rate * (1 - extinction_probs)) ** match_counts
        candidate_probs = self._shared_tokens() * (match_counts >= self.least_shared())
        for num_runs in range(1, 200):
            if candidate_probs @ (1 - extinction_probs**num_runs) >= self.recall:
                return num_runs
        raise ValueError(f"A recall of {self.recall} is out of reach at this threshold")

    def split(
        self, paths: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each row's path with each sampled MinHash, returning row indices and child paths."""
        rows = [np.zeros(0, int)]
        child_paths = [np.zeros(0, np.uint64)]
        for start in range(0, len(paths), 512):
            chunk = slice(start, start + 512)
            path_hashes = mix(
                mix(paths[chunk])[:, None] ^ (minhashes[chunk] | _POSITION_PREFIXES)
            )
            chunk_rows, positions = np.nonzero(
                path_hashes < np.uint64(self._rate * 2.0**64)
            )
            rows.append(chunk_rows + start)
            child_paths.append(mix(path_hashes[chunk_rows, positions]))
        return np.concatenate(rows), np.concatenate(child_paths).view(np.int64)

    def is_dense(self, probes: np.ndarray) -> bool:
        """Estimate from sampled signatures whether a split would retain most of a bucket's pairs."""
        left, right = np.triu_indices(len(probes), 1)
        return bool(
            (probes[left] == probes[right]).mean() * self._rate * NUM_MINHASHES >= 0.85
        )

    def finish(self, buckets: pa.Table) -> pa.Table:
        """Complete the recursion breadth-first for buckets that fit in a single task.

        Returns edges ``(a, b)``, at most one per set, spanning the candidates' connected components.
        """
        paths = buckets["path"].to_numpy()
        ids = buckets["doc_id"].to_numpy()
        ids, first_rows, members = np.unique(
            ids, return_index=True, return_inverse=True
        )
        minhashes = _decode_sketches(buckets["sketch"].take(first_rows).to_pylist())
        min_matches = self.least_shared()
        labels = np.arange(len(ids))
        while len(paths):
            order = np.lexsort((mix(ids[members] ^ paths), paths))
            paths, members = paths[order], members[order]
            starts, sizes = find_equal_runs(paths)
            bucket_ids, positions = expand_run_indices(sizes)
            should_split = sizes > _SMALL_BUCKET_SIZE
            pairs = [(np.arange(len(ids)), labels)]

            rows = np.flatnonzero(~should_split[bucket_ids])
            for offset in range(1, _SMALL_BUCKET_SIZE):
                rows = rows[positions[rows] + offset < sizes[bucket_ids[rows]]]
                left = members[rows]
                right = members[rows + offset]
                is_candidate = (
                    np.count_nonzero(minhashes[left] == minhashes[right], axis=1)
                    >= min_matches
                )
                pairs.append((left[is_candidate], right[is_candidate]))
            for bucket_id in np.flatnonzero(should_split):
                bucket_members = members[
                    starts[bucket_id] : starts[bucket_id] + sizes[bucket_id]
                ]
                if self.is_dense(minhashes[bucket_members[:_NUM_PROBES]]):
                    should_split[bucket_id] = False
                    pairs.append((bucket_members[1:], bucket_members[:-1]))

            labels = min_component_labels(len(ids), *map(np.concatenate, zip(*pairs)))
            members = members[should_split[bucket_ids]]
            rows, paths = self.split(
                paths[should_split[bucket_ids]], minhashes[members]
            )
            members = members[rows]
        is_non_root = labels != np.arange(len(ids))
        return pa.table({"a": ids[is_non_root], "b": ids[labels[is_non_root]]})


def _split_oversized_buckets(
    buckets: DataFrame, search: ChosenPathSearch
) -> tuple[DataFrame, DataFrame]:
    """Run one recursion step on buckets too large for a task, returning edges and child buckets."""

    @F.arrow_udf("boolean")
    def is_dense(probes: pa.Array) -> pa.Array:
        dense_flags = [
            search.is_dense(_decode_sketches(sketches))
            for sketches in probes.to_pylist()
        ]
        return pa.array(dense_flags, pa.bool_())

    def split_buckets(batches):
        for batch in batches:
            minhashes = _decode_sketches(batch["sketch"].to_pylist())
            rows, paths = search.split(batch["path"].to_numpy(), minhashes)
            yield batch.take(rows).set_column(0, "path", pa.array(paths))

    probes = (
        F.min_by("sketch", F.xxhash64("doc_id", "path", F.lit(n)))
        for n in range(_NUM_PROBES)
    )
    bucket_probes = buckets.groupBy("path").agg(
        F.min("doc_id").alias("b"), F.array(*probes).alias("probes")
    )
    density = stored(
        bucket_probes.select("path", "b", is_dense("probes").alias("dense")), "density"
    )
    with_density = buckets.join(density, "path")
    sparse = with_density.where("NOT dense").select("path", "doc_id", "sketch")
    edges = with_density.where("dense").selectExpr("doc_id AS a", "b")
    return edges, stored(
        sparse.mapInArrow(split_buckets, sparse.schema), "child-buckets"
    )


def find_candidate_edges(
    buckets: DataFrame, search: ChosenPathSearch, rows_per_task: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all candidate pairs, given the buckets from the first split.

    ``buckets`` has ``path``, ``doc_id`` and ``sketch`` columns. Buckets larger than ``rows_per_task``
    are split without gathering their rows in one task. Smaller ones are hash-partitioned into groups
    of about that size, and each group is searched to completion in memory.
    """
    edges = []
    for depth in count():
        sizes = buckets.groupBy("path").count()
        oversized = stored(
            sizes.where(F.col("count") > rows_per_task), f"oversized-{depth}"
        )
        is_last_level = oversized.isEmpty()
        within_limit = (
            buckets if is_last_level else buckets.join(oversized, "path", "left_anti")
        )
        grouped = within_limit.groupBy(
            hash_partition_id(1 + buckets.count() // rows_per_task, "path")
        )
        edges.append(
            grouped.applyInArrow(lambda group: search.finish(group), "a long, b long")
        )
        if is_last_level:
            return reduce(DataFrame.union, edges)
        dense_edges, buckets = _split_oversized_buckets(
            buckets.join(oversized, "path", "left_semi"), search
        )
        edges.append(dense_edges)
