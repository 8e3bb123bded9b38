"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are hash-partitioned by id and text into shards of a few megabytes, which mixes sources
and makes the result independent of the input partitioning. Each shard is tokenized and packed
independently, so the corpus is shuffled once, as text, and a task needs only one shard at a time.
"""

import heapq
import math
import os
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import find_equal_runs
from rollbook.llm.batches import arrow_schema, cache_per_worker, slice_by_bytes
from rollbook.llm.frames import (
    hash_partition_id,
    select_id_and_text,
    estimate_num_partitions,
)
from rollbook.llm.tokens import CachingTokenizer

SHARD_BYTES = 4 << 20
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in the document with index ``doc``."""

    doc: int
    start: int
    length: int


def _merge_packings(first: list, second: list, num_bins: int) -> list:
    """Merge two partial packings, pairing the fullest bins of one with the emptiest of the other.

    Each is a sorted list of non-empty ``(load, items)`` bins. The longer list is modified in place.
    """
    shorter, longer = sorted((first, second), key=len)
    overlap = max(0, len(shorter) + len(longer) - num_bins)
    bin_pairs = zip(longer[:overlap], reversed(shorter[:overlap]))
    merged_bins = [
        (left[0] + right[0], left[1] + right[1]) for left, right in bin_pairs
    ]
    del longer[:overlap]
    for packed_bin in merged_bins + shorter[overlap:]:
        insort(longer, packed_bin)
    return longer


def difference(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Balance items across ``num_bins`` bins and return each non-empty bin's load and item indices.

    Every item starts as its own packing. The two with the greatest imbalance are merged so that
    their imbalances cancel, until one remains (Karmarkar and Karp, 1982).
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = _merge_packings(first, second, num_bins)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2][::-1] if heap else []


def _pack_bins(
    pieces: list[Piece], capacity: int, max_bins: int
) -> list[list[Piece]] | None:
    """Pack pieces, adding bins until none overflows. Return None if ``max_bins`` is exceeded."""
    sizes = [piece.length for piece in pieces]
    num_bins = math.ceil(sum(sizes) / capacity)
    while num_bins <= max_bins:
        bins = difference(sizes, num_bins)
        overflow = sum(max(0, load - capacity) for load, _ in bins)
        if not overflow:
            return [[pieces[item] for item in sorted(items)] for _, items in bins]
        num_bins += math.ceil(overflow / capacity)
    return None


def _split_piece(piece: Piece, max_length: int) -> list[Piece]:
    offsets = range(0, piece.length, max_length)
    return [
        Piece(piece.doc, piece.start + offset, min(max_length, piece.length - offset))
        for offset in offsets
    ]


def plan_sequences(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Return the pieces assigned to each sequence, given the document lengths.

    Long documents fill whole sequences first. Each remainder stays in one piece unless padding
    would exceed ``max_padding``, in which case the maximum piece length is repeatedly halved.
    """
    pieces = [
        part
        for doc, n in enumerate(lengths)
        for part in _split_piece(Piece(doc, 0, n), capacity)
    ]
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    remainders = [piece for piece in pieces if piece.length < capacity]
    min_sequences = sum(lengths) / capacity
    max_bins = max(
        math.ceil(min_sequences), math.floor(min_sequences / (1 - max_padding))
    ) - len(full_sequences)
    max_length = capacity
    while (packed := _pack_bins(remainders, capacity, max_bins)) is None:
        max_length = math.ceil(max_length / 2)
        remainders = [
            part for piece in remainders for part in _split_piece(piece, max_length)
        ]
    return full_sequences + packed


def _get_shard_id(rows: pa.RecordBatch) -> int:
    return rows["shard"][0].as_py()


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, or several if duplicate rows have made the shard oversized."""
    runs = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_equal_runs(batch["shard"].to_numpy()))
    )
    buffer, buffered_bytes = [], 0
    for rows in (
        run[part]
        for run in runs
        for part in slice_by_bytes(run["text"], target_bytes // 8 + 1)
    ):
        if buffer and (
            buffered_bytes >= target_bytes
            or _get_shard_id(rows) != _get_shard_id(buffer[0])
        ):
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(rows)
        buffered_bytes += rows.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_piece_rows(
    sequences: Iterable, doc_ids: list[int], tokens: list[np.ndarray]
) -> Iterator:
    for pieces, sequence_id in sequences:
        offset = 0
        for doc, start, length in pieces:
            ids = tokens[doc][start : start + length].tobytes()
            yield doc_ids[doc], start, length, len(
                tokens[doc]
            ), sequence_id, offset, ids
            offset += length


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split it into pieces and pack them into sequences.

    Returns one row per piece with ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and
    ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and max_padding a share below 1"
        )
    get_tokenizer = cache_per_worker(
        CachingTokenizer, Path(tokenizer_file).read_text("utf-8")
    )
    schema = arrow_schema(_PIECES_SCHEMA)
    end_token = np.array([end_id], "<u4")

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in groupby(
            _iter_shard_batches(batches, 2 * shard_bytes), _get_shard_id
        ):
            sequence_ids = count(shard_id << 32)
            for batch in shard_batches:
                tokens = [
                    np.append(ids, end_token)
                    for ids in get_tokenizer().encode(batch["text"])
                ]
                plan = plan_sequences(
                    [len(ids) for ids in tokens], capacity, max_padding
                )
                rows = _iter_piece_rows(
                    zip(plan, sequence_ids), batch["doc_id"].to_pylist(), tokens
                )
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    texts = select_id_and_text(docs)
    return (
        texts.withColumn(
            "shard",
            hash_partition_id(
                estimate_num_partitions(texts, shard_bytes), "doc_id", "text"
            ),
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_last("doc_id"), "text")
        .mapInArrow(pack_shards, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` before padding and piece ``offsets``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            F.rpad(
                ids,
                (4 * padded_length).cast("int"),
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )
