"""Remove substrings duplicated from earlier documents, using De Bruijn graph compaction.

Each sequence of ``k`` words (a k-mer) is an edge from the node of its first ``k - 1`` words to the
node of its last ``k - 1``, and a document is a walk over these edges. There are three steps:

1. Shuffle edges by hash to find those that also occur in a document with a smaller id, and tag each
   with its source location: that document's id and the word position in it.
2. Join incoming and outgoing edges on their node to compact them into paths. A path ends where the
   document diverges from its source, so one join is enough for paths of any length.
3. Verify that the words at a path's source location match the document's before removing them.

Edges are identified by a 64-bit hash. Step 3 ensures that a collision cannot remove a word; at
worst it hides one duplicate k-mer. Each block of documents deduplicates its k-mers before the
shuffle, so a passage shared by a third of the corpus does not create a hot key. With very many
blocks, the shuffle runs in multiple passes, and each group of blocks deduplicates again in between.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from rollbook.llm.arrays import find_equal_runs
from rollbook.llm.batches import arrow_schema, slice_by_bytes
from rollbook.llm.frames import select_id_and_text, estimate_num_partitions, stored
from rollbook.llm.words import Words

BLOCK_BYTES = 4 << 20
# Splitting a block into more packets than this would make them too small to be worth compressing.
FAN_OUT = 8192
_PACKETS_SCHEMA = "bucket long, sender long, packed binary"
_SPANS_PER_ROW = 20_000
_PATH_COLUMNS = ("doc_id", "start", "source_id", "source_start", "edges")
_SOURCE_SPAN_KEY = ["source_id", "source_start", "words"]
_DIGESTS_SCHEMA = "source_id long, source_start long, words long, digest binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress 64-bit columns to about a third of their size."""
    deltas = np.diff(np.stack(columns), axis=1, prepend=0)
    planes = deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_columns(compressed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        columns, 8, -1
    )
    return planes.transpose(0, 2, 1).copy().view(np.int64)[..., 0].cumsum(axis=1)


def _extract_block_edges(block: pa.RecordBatch, k: int) -> tuple[np.ndarray, ...]:
    """Return each k-mer's hash, document id, position and text id, by document and position.

    The text id identifies a distinct text, which distinguishes rows with the same document id.
    """
    block, edge_chunks = block.sort_by("doc_id"), []
    doc_ids = block["doc_id"].to_numpy()
    text_ids = block["text"].dictionary_encode().indices.to_numpy()
    for part in slice_by_bytes(block["text"]):
        row_idx, position, kmer = Words(block["text"][part]).windows(k)
        edge_chunks.append(
            (
                kmer.view(np.int64),
                doc_ids[part][row_idx],
                position,
                text_ids[part][row_idx],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*edge_chunks))


def _first_occurrence_indices(
    kmer: np.ndarray, doc: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """For each edge, return the index of its k-mer's first occurrence by document and position."""
    source_idx = np.arange(len(kmer))
    order = np.argsort(kmer)
    _, counts = find_equal_runs(kmer[order])
    dup_idx = order[np.repeat(counts > 1, counts)]
    dup_idx = dup_idx[np.lexsort((position[dup_idx], doc[dup_idx], kmer[dup_idx]))]
    run_starts, counts = find_equal_runs(kmer[dup_idx])
    source_idx[dup_idx] = np.repeat(dup_idx[run_starts], counts)
    return source_idx


def _report(edges: Sequence[np.ndarray], sender: int, buckets: int) -> pa.RecordBatch:
    """Partition the first occurrence of each k-mer by hash range, into one packet per bucket.

    Later occurrences already have a source among these edges. They are compacted locally and pass
    through the shuffle under a negative bucket id.
    """
    kmer, doc, position, text_id = edges
    source_idx = _first_occurrence_indices(kmer, doc, position)
    packets = {}
    is_repeat = doc[source_idx] < doc

    first_idx = np.flatnonzero(
        (source_idx == np.arange(len(kmer)))
        | ~is_repeat & (text_id[source_idx] != text_id)
    )
    bucket = (kmer[first_idx] >> 32 & 0xFFFFFFFF) * buckets >> 32
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    for start, count in zip(*find_equal_runs(bucket[order])):
        rows = first_idx[order[start : start + count]]
        packets[int(bucket[order[start]])] = _compress_columns(
            kmer[rows], doc[rows], position[rows]
        )

    repeat_idx = np.flatnonzero(is_repeat)
    if len(repeat_idx):
        offset = np.arange(len(repeat_idx))
        target = (doc[repeat_idx], position[repeat_idx])
        source = (doc[source_idx[repeat_idx]], position[source_idx[repeat_idx]])
        run_starts, lengths = find_equal_runs(
            text_id[repeat_idx],
            target[0],
            target[1] - offset,
            source[0],
            source[1] - offset,
        )
        paths = _compress_columns(
            *(column[run_starts] for column in (*target, *source)), lengths
        )
        packets[-1 - xxh32_intdigest(paths)] = paths
    columns = [list(packets), [sender] * len(packets), list(packets.values())]
    return pa.record_batch(columns, ["bucket", "sender", "packed"])


def _emit_block_packets(
    batches: Iterator[pa.RecordBatch], k: int, buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slice_by_bytes(batch["text"], block_bytes):
            kmer, *_ = edges = _extract_block_edges(batch[part], k)
            if len(kmer):
                yield _report(edges, xxh32_intdigest(kmer), buckets)


def _decompress_packets(packets: pa.Table, columns: int) -> np.ndarray:
    return np.hstack(
        [
            _decompress_columns(packed, columns)
            for packed in packets["packed"].to_pylist()
        ]
    )


def _is_resolved(packets: pa.Table) -> bool:
    return packets["bucket"][0].as_py() < 0


def _merge_and_rebucket(packets: DataFrame, num_groups: int, buckets: int) -> DataFrame:
    """Merge each bucket's senders into ``num_groups`` groups, deduplicate and rebucket them."""

    def rebucket_group(group: pa.Table) -> pa.Table:
        if _is_resolved(group):
            return group
        kmer, doc, position = _decompress_packets(group, 3)
        # A group sees only fragments of each text. Using the position as the text id separates
        # texts that share a doc_id, and defers compaction until the join can build whole paths.
        return pa.table(
            _report(
                (kmer, doc, position, position), group["sender"][0].as_py(), buckets
            )
        )

    grouped = packets.withColumn("sender", F.col("sender") % num_groups).groupBy(
        "bucket", "sender"
    )
    return grouped.applyInArrow(rebucket_group, _PACKETS_SCHEMA)


def _find_bucket_repeats(bucket: pa.Table) -> pa.Table:
    if _is_resolved(bucket):
        return pa.table(
            list(_decompress_packets(bucket, len(_PATH_COLUMNS))), _PATH_COLUMNS
        )
    kmer, doc, position = _decompress_packets(bucket, 3)
    source_idx = _first_occurrence_indices(kmer, doc, position)
    repeat_idx = np.flatnonzero(doc[source_idx] < doc)
    source_idx = source_idx[repeat_idx]
    return pa.table(
        [
            doc[repeat_idx],
            position[repeat_idx],
            doc[source_idx],
            position[source_idx],
            np.ones_like(repeat_idx),
        ],
        _PATH_COLUMNS,
    )


def buckets_per_pass(blocks: int, fan_out: int) -> list[int]:
    """Return the bucket count for each shuffle pass, ending at one bucket per block.

    Counts grow geometrically, by a factor of at most ``fan_out``, in as few passes as possible.
    """
    num_passes = 1
    while fan_out**num_passes < blocks:
        num_passes += 1
    return [math.ceil(blocks ** (i / num_passes)) for i in range(1, num_passes + 1)]


def _find_repeated_edges(
    texts: DataFrame, k: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return the edges that also occur in an earlier document, mostly as single-edge paths."""
    buckets = buckets_per_pass(estimate_num_partitions(texts, block_bytes), fan_out)
    emit_packets = partial(
        _emit_block_packets, k=k, buckets=buckets[0], block_bytes=block_bytes
    )
    packets = texts.mapInArrow(emit_packets, _PACKETS_SCHEMA)
    for prev_buckets, next_buckets in pairwise(buckets):
        packets = _merge_and_rebucket(
            packets, math.ceil(buckets[-1] / prev_buckets), next_buckets
        )
    schema = ", ".join(f"{name} long" for name in _PATH_COLUMNS)
    repeats = (
        packets.drop("sender")
        .groupBy("bucket")
        .applyInArrow(_find_bucket_repeats, schema)
    )
    return stored(repeats, "repeated-edges")


def _compact_paths(repeats: DataFrame) -> DataFrame:
    """Merge single edges into maximal paths that are contiguous in both document and source."""
    single_edges = repeats.where("edges = 1")
    path_key = ["doc_id", "source_id", "shift"]
    outgoing = single_edges.selectExpr(
        *path_key[:2], "source_start - start AS shift", "start AS node"
    )
    incoming = outgoing.withColumn("node", F.col("node") + 1)
    endpoints = (
        outgoing.withColumn("leaves", F.lit(True))
        .join(incoming.withColumn("arrives", F.lit(True)), [*path_key, "node"], "full")
        .where("leaves IS NULL OR arrives IS NULL")
        .distinct()
    )
    end_node = F.lead("node").over(Window.partitionBy(*path_key).orderBy("node"))
    paths = (
        endpoints.withColumn("edges", end_node - F.col("node"))
        .where("leaves")
        .selectExpr(
            "doc_id",
            "node AS start",
            "source_id",
            "node + shift AS source_start",
            "edges",
        )
    )
    return paths.unionByName(repeats.where("edges > 1"))


def repeated_spans(
    docs: DataFrame, k: int = 13, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return candidate duplicate spans, matched by hash but not yet verified.

    In each row, the ``words`` words at position ``start`` of ``doc_id`` have the same hashes as
    those at ``source_start`` of the earlier document ``source_id``.

    A k-mer that recurs within one document may be listed only at its first occurrence. A task holds
    the k-mers of about ``block_bytes`` of text at a time and partitions them into at most
    ``fan_out`` buckets. The defaults need one k-mer shuffle for 32 GiB of text and two for 256 TiB.
    """
    if k < 1 or fan_out < 2:
        raise ValueError(
            "A k-mer needs at least one word, and a pass at least two buckets"
        )
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    paths = _compact_paths(_find_repeated_edges(texts, k, block_bytes, fan_out))
    return stored(
        paths.withColumn("words", F.col("edges") + k - 1).drop("edges"),
        "repeated-spans",
    )


def _digest_words(words: list[bytes], start: int, count: int) -> bytes:
    return blake2b(b" ".join(words[start : start + count]), digest_size=16).digest()


def _digest_sources(sources: pa.RecordBatch) -> Iterator[dict]:
    for source in sources.to_pylist():
        words = source["text"].encode().split()
        for span in source["spans"]:
            if span["source_start"] + span["words"] <= len(words):
                digest = _digest_words(words, span["source_start"], span["words"])
                yield {"source_id": source["source_id"], **span, "digest": digest}


def _verified_ranges(
    words: list[bytes], kmers: np.ndarray, spans: list[dict], k: int
) -> list:
    """Return merged word ranges covering every occurrence of a k-mer from a verified span."""
    verified = [
        s for s in spans if _digest_words(words, s["start"], s["words"]) == s["digest"]
    ]
    if not verified:
        return []
    repeated = np.sort(
        np.concatenate([kmers[s["start"] :][: s["words"] - k + 1] for s in verified])
    )
    starts = np.flatnonzero(
        repeated.take(repeated.searchsorted(kmers), mode="clip") == kmers
    )
    gaps = np.flatnonzero(starts[1:] - starts[:-1] > k).tolist()
    first_starts = starts[[0, *(gap + 1 for gap in gaps)]]
    last_starts = starts[[*gaps, -1]]
    return list(zip(first_starts.tolist(), (last_starts + k).tolist()))


def _remove_verified_spans(docs: pa.RecordBatch, k: int) -> Iterator[dict]:
    row_idx, _, kmers = Words(docs["text"]).windows(k)
    for doc, doc_kmers in zip(
        docs.to_pylist(), np.split(kmers, row_idx.searchsorted(range(1, len(docs))))
    ):
        words = doc["text"].encode().split()
        n_words = len(words)
        removed = _verified_ranges(words, doc_kmers, doc["spans"] or [], k)
        for start, end in reversed(removed):
            del words[start:end]
        yield {
            "doc_id": doc["doc_id"],
            "text": b" ".join(words),
            "n_words": n_words,
            "n_removed": n_words - len(words),
            "removed": removed,
        }


def _map_rows(df: DataFrame, func: Callable, columns: str) -> DataFrame:
    """Apply ``func`` to size-limited slices of each Arrow batch and return the rows it yields."""
    schema = arrow_schema(columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pylist(list(func(batch[part])), schema)

    return df.mapInArrow(map_batches, columns)


def _with_source_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a digest of each span's source words, computed once per distinct source span."""
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy("source_start", "words")
    )
    source_spans = (
        spans.select(*_SOURCE_SPAN_KEY)
        .distinct()
        .withColumn("lot", F.floor(row_number / _SPANS_PER_ROW))
        .groupBy("source_id", "lot")
        .agg(F.collect_list(F.struct("source_start", "words")).alias("spans"))
    )
    sources = texts.join(source_spans, F.col("doc_id") == F.col("source_id")).drop(
        "doc_id", "lot"
    )
    return spans.join(
        _map_rows(sources, _digest_sources, _DIGESTS_SCHEMA), _SOURCE_SPAN_KEY
    )


def remove_duplicate_substrings(
    docs: DataFrame, k: int = 13, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """Remove every ``k``-word sequence that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``text`` (the
    remaining words, joined by single spaces), ``n_words``, ``n_removed`` and ``removed`` ranges.

    Null text is treated as empty. Texts shorter than ``k`` words and repeats within a document are
    kept. Rows with the same id each get a result and are not deduplicated against each other. Rows
    with a null id cannot be ordered, so they keep all their words. Other columns are ignored.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    candidate_spans = (
        _with_source_digests(repeated_spans(docs, k, block_bytes, fan_out), texts)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "words", "digest")).alias("spans"))
    )
    null_id_docs = select_id_and_text(docs).where(F.col("doc_id").isNull())
    docs_with_spans = texts.join(candidate_spans, "doc_id", "left").unionByName(
        null_id_docs, allowMissingColumns=True
    )
    return _map_rows(
        docs_with_spans, partial(_remove_verified_spans, k=k), _RESULT_SCHEMA
    )
