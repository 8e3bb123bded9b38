"""Join documents whose sets of word shingles have a high Jaccard similarity.

1. Documents with identical sets are exact duplicates, represented by the one with the smallest id.
2. The chosen-path search groups the representatives into connected components of candidate pairs.
3. Each component is verified on the full shingle sets, so there are no false positives, and a text
   is shuffled once regardless of how many paths and runs found it. Large components are split into
   tiles of bounded size, which return only counts and a spanning forest.

A large cluster of near-duplicates is proven to be a clique in one linear pass, and its edges are
counted without being enumerated. Only its members near the threshold need to be compared with all
the others, tile by tile.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import alias_columns
from rollbook.llm import tiles
from rollbook.llm.batches import clean_text, map_texts
from rollbook.llm.chosen_path import (
    ChosenPathSearch,
    find_candidate_edges,
    compute_minhashes,
    to_sketches,
)
from rollbook.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    stored,
    with_group_value,
)
from rollbook.llm.words import shingle_sets
from rollbook.operators.components import connected_components
from rollbook.operators.skew import skew_join_aggregate

_SKETCH_SCHEMA = "digest binary, shingles long, sketch binary, paths array<long>"
_SHINGLES_PER_TILE_ROW = 1000
_NUM_PROBES = 9


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, and per-task row limits for a bucket and for each side of a tile."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_rows: int = 50_000
    tile_rows: int = 1024


def _sketch_texts(
    texts: pa.Array, search: ChosenPathSearch, runs: int, words: int
) -> dict:
    sets = shingle_sets(texts, words)
    minhashes = compute_minhashes(
        [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
    )
    row, paths = search.split(
        np.tile(np.arange(runs), len(sets)), np.repeat(minhashes, runs, axis=0)
    )
    offsets = np.searchsorted(row, runs * np.arange(len(sets) + 1))
    return {
        "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
        "shingles": [len(hashes) for hashes in sets],
        "sketch": to_sketches(minhashes),
        "paths": pa.ListArray.from_arrays(offsets, paths),
    }


def _build_sketches(
    texts: DataFrame, search: ChosenPathSearch, shingle_words: int
) -> DataFrame:
    """Compute each id's shingle set digest, sketch, and paths after the first split of each run."""
    sketch_batch = partial(
        _sketch_texts, search=search, runs=search.runs(), words=shingle_words
    )
    row = F.struct(
        "text_hash", map_texts(sketch_batch, _SKETCH_SCHEMA, "text").alias("found")
    )
    sketches = (
        texts.select("doc_id", row.alias("row"))
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.text_hash", "row.found.*")
        # Give each text without words a unique digest so it is never treated as a duplicate.
        .withColumn(
            "digest", F.expr("if(shingles > 0, digest, binary(string(doc_id)))")
        )
    )
    return stored(sketches, "sketches")


class JaccardJoin:
    """A similarity self-join. The constructor finds candidate pairs and the methods verify them.

    Case and whitespace differences are ignored. A text shorter than a shingle counts as one
    shingle, and a null or blank text matches nothing. Rows with the same id are treated as one
    document, whose text is chosen by hash. Rows with a null id are dropped, and other columns are
    ignored.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._settings = settings
        search = ChosenPathSearch(settings.threshold, settings.recall)
        texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
        self._texts = texts.withColumn("text_hash", F.xxhash64("text"))
        sketches = _build_sketches(self._texts, search, settings.shingle_words)
        ids = sketches.select("doc_id", "text_hash", "digest")
        copies = with_group_value(ids, "digest", "doc_id", "copy_of", F.min, "doc_id")
        self._copies = stored(copies.drop("digest"), "copies")
        self._sizes = self._copies.groupBy(*alias_columns(doc_id="copy_of")).agg(
            *alias_columns(copies="count(*)")
        )
        distinct = sketches.where("shingles > 0").join(self._sizes, "doc_id")
        distinct = stored(distinct.drop("digest"), "distinct-sets")

        buckets = distinct.select(F.explode("paths").alias("path"), "doc_id", "sketch")
        edges = stored(
            find_candidate_edges(buckets, search, settings.bucket_rows),
            "candidate-edges",
        )
        members = distinct.join(connected_components(edges), F.expr("doc_id = node"))
        self._members = stored(
            members.drop("node", "sketch", "paths"), "neighbourhoods"
        )

    def _blocks_for(self, condition: str) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        rows_by_length = (
            F.expr(f"sum(if({condition}, shingles, 0))") / _SHINGLES_PER_TILE_ROW
        )
        effective_rows = F.greatest(F.expr(f"count_if({condition})"), rows_by_length)
        return F.ceil(effective_rows / self._settings.tile_rows)

    def _per_tile(self, plan: DataFrame, tile_func: Callable, schema: str) -> DataFrame:
        """Shuffle each member's text to its ``tiles`` and apply ``tile_func`` to each tile."""
        threshold = self._settings.threshold
        shingle_words = self._settings.shingle_words
        plan = stored(plan, "tile-plan")
        keys = broadcast_if_small(plan.select("doc_id", "text_hash"))
        texts = self._texts.join(keys, keys.columns, "left_semi").dropDuplicates(
            ["doc_id"]
        )
        plan_columns = [name for name in plan.columns if name != "tiles"]
        return (
            texts.drop("text_hash")
            .join(plan, "doc_id")
            .select(*plan_columns, "text", F.inline("tiles"))
            .groupBy("component", "low", "high")
            .applyInArrow(
                lambda tile: tile_func(tile, threshold, shingle_words), schema
            )
        )

    def _with_cliques(self) -> DataFrame:
        """Return the members with ``in_clique`` marking a proven clique in each large component."""
        probes = (
            F.min_by("doc_id", F.xxhash64("doc_id", F.lit(n)))
            for n in range(_NUM_PROBES)
        )
        sizes = self._members.groupBy("component").agg(
            *alias_columns(blocks=self._blocks_for("true"), probes=F.array(*probes))
        )
        large_components = stored(sizes.where("blocks > 1"), "large-neighbourhoods")
        if large_components.isEmpty():
            return self._members.withColumn("in_clique", F.lit(False))
        block_ids = "if(is_probe, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
        plan = (
            self._members.join(large_components, "component")
            .withColumn("is_probe", F.expr("array_contains(probes, doc_id)"))
            .withColumn(
                "tiles",
                F.expr(f"transform({block_ids}, n -> struct(n AS low, n AS high))"),
            )
        )
        clique_members = self._per_tile(
            plan.drop("probes"), tiles.clique, "doc_id long"
        ).distinct()
        flagged = self._members.join(
            clique_members.withColumn("in_clique", F.lit(True)), "doc_id", "left"
        )
        return stored(flagged.fillna({"in_clique": False}), "cliques")

    def _tile_plan(self, members: DataFrame) -> DataFrame:
        """Partition each component into blocks and pair them, skipping pairs within the clique."""
        sizes = members.groupBy("component").agg(
            *alias_columns(
                loose=self._blocks_for("NOT in_clique"),
                tight=self._blocks_for("in_clique"),
            )
        )
        block = "if(in_clique, loose, 0) + pmod(xxhash64(doc_id), if(in_clique, tight, loose))"
        paired_blocks = "sequence(0, if(in_clique, loose, blocks) - 1)"
        tile = "struct(least(block, n) AS low, greatest(block, n) AS high)"
        return (
            skew_join_aggregate(members, sizes, ["component"])
            .selectExpr("*", f"{block} AS block", "loose + tight AS blocks")
            .where("loose > 0")
            .withColumn("tiles", F.expr(f"transform({paired_blocks}, n -> {tile})"))
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, the larger ``other_id`` and ``similarity`` for each similar pair.

        Only distinct sets are paired. Exact duplicates are represented by their ``copy_of``
        document in :meth:`classes`.
        """
        plan = self._tile_plan(self._members.withColumn("in_clique", F.lit(False)))
        return self._per_tile(plan, tiles.pairs, tiles.PAIRS_SCHEMA)

    def _verified_links(self) -> DataFrame:
        """Return the edge summaries of all tiles and cliques."""
        members = self._with_cliques()
        cliques = members.where("in_clique")
        totals = cliques.groupBy("component").agg(
            *alias_columns(reaches="min(doc_id)", size="sum(copies)")
        )
        clique_stats = skew_join_aggregate(cliques, totals, ["component"]).selectExpr(
            "doc_id", "reaches", "size - copies AS links", "true AS is_partial"
        )
        tile_stats = self._per_tile(
            self._tile_plan(members), tiles.summary, tiles.SUMMARY_SCHEMA
        )
        tile_stats = tile_stats.selectExpr(
            "doc_id", "reaches", "links", "blocks > 1 AS is_partial"
        )
        return stored(tile_stats.union(clique_stats), "verified-links")

    def classes(self) -> DataFrame:
        """Assign each ``doc_id`` to a near-duplicate cluster.

        ``class_id`` is the smallest id in the cluster, ``n_links`` is the number of other documents
        similar to this one, and ``copy_of`` is the smallest id with the same shingle set.
        ``text_hash`` identifies the text that was compared.
        """
        verified = self._verified_links()
        # Single-tile components are already resolved; only the rest need their forests merged.
        forests = verified.where("is_partial").selectExpr("doc_id AS a", "reaches AS b")
        components = connected_components(forests).withColumnRenamed("node", "doc_id")
        min_ids = with_group_value(
            components, "component", "doc_id", "lowest", F.min, "doc_id"
        )
        edge_stats = verified.groupBy("doc_id").agg(
            *alias_columns(reaches="min(reaches)", links="sum(links)")
        )
        representatives = (
            self._sizes.join(edge_stats, "doc_id", "left")
            .join(min_ids, "doc_id", "left")
            .selectExpr(
                "doc_id AS copy_of",
                "coalesce(lowest, reaches, doc_id) AS class_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        all_docs = skew_join_aggregate(self._copies, representatives, ["copy_of"])
        return all_docs.select("doc_id", "class_id", "n_links", "copy_of", "text_hash")


def deduplicate_by_similarity(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are kept once. Rows that the join could not compare because
    their id is null or shared are also kept.
    """
    keys = ["doc_id", "text_hash"]
    classes = JaccardJoin(docs, settings).classes()
    duplicates = stored(classes.where("doc_id != class_id").select(keys), "surplus")
    text_hash = F.xxhash64(clean_text("text"))
    df = docs.select("doc_id", *alias_columns(text_hash=text_hash, doc=F.struct("*")))
    return df.dropDuplicates(keys).join(duplicates, keys, "left_anti").select("doc.*")
