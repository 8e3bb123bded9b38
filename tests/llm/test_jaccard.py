from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import tiles
from rollbook.llm.chosen_path import ChosenPathSearch, compute_minhashes, to_sketches
from rollbook.llm.jaccard import JaccardJoin, JoinSettings, deduplicate_by_similarity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    replace_random_words,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


@pytest.fixture(scope="module")
def texts():
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 40)
    return [
        *(generate_text(100 + n) for n in range(30)),
        *(
            replace_random_words(generate_text(100 + n), 1 + n % 2, n)
            for n in range(30)
        ),
        *(replace_random_words(generate_text(0, 150), 1 + n % 3, n) for n in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{boilerplate} {generate_text(200 + n)}" for n in range(120)),
        *[generate_text(100), generate_text(100).upper().replace(" ", "\n")] * 40,
        *("a b c d e f g h", "a b c d e f g h i"),
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.fixture(scope="module")
def links(texts):
    sets = [shingles(text) for text in texts]
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    scored = ((a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs)
    return [link for link in scored if link[2] >= 0.8]


@pytest.mark.parametrize(
    "limits",
    [JoinSettings(), JoinSettings(bucket_rows=40, tile_rows=16)],
    ids=["roomy", "tight"],
)
def test_clusters_and_pairs_match_brute_force(spark, texts, links, limits):
    cluster_ids, link_counts, canonical_ids = (
        list(range(len(texts))),
        [0] * len(texts),
        list(range(len(texts))),
    )
    for a, b, similarity in links:
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [low if label == high else label for label in cluster_ids]
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        canonical_ids[b] = min(canonical_ids[b], a if similarity == 1 else b)

    rows = list(enumerate(texts))
    join = JaccardJoin(
        make_corpus(spark, [*rows, *rows[::7], (None, texts[0])]), limits
    )
    clusters = collect_sorted_rows(join.classes().drop("text_hash"))
    assert clusters == list(
        zip(range(len(texts)), cluster_ids, link_counts, canonical_ids)
    )
    expected_pairs = [
        (a, b, score)
        for a, b, score in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_sorted_rows(join.pairs()) == expected_pairs


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_meets_target_recall_for_pairs_exactly_at_threshold(recall):
    search = ChosenPathSearch(0.8, recall)
    rng = np.random.default_rng(0)
    num_pairs = 1500
    common_hashes = rng.integers(2**63, size=30, dtype=np.uint64)
    pair_hashes = rng.integers(2**63, size=(num_pairs, 70), dtype=np.uint64)
    sets = [
        np.concatenate([common_hashes, subset])
        for row in pair_hashes
        for subset in (row[:60], row[10:])
    ]
    minhashes = compute_minhashes(sets)
    num_runs = search.runs()
    row, paths = search.split(
        np.tile(np.arange(num_runs), len(sets)), np.repeat(minhashes, num_runs, axis=0)
    )
    sketches = pa.array(to_sketches(minhashes)).take(row // num_runs)
    edges = search.finish(
        pa.table({"path": paths, "doc_id": row // num_runs, "sketch": sketches})
    )
    assert (edges["a"].to_numpy() // 2 == edges["b"].to_numpy() // 2).all()
    assert len(edges) >= recall * num_pairs


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "summary", None)
    rows = [(n, replace_random_words(generate_text(0, 200), 1, n)) for n in range(300)]
    join = JaccardJoin(
        make_corpus(spark, rows), JoinSettings(bucket_rows=100, tile_rows=50)
    )
    assert (
        collect_sorted_rows(join.classes(), "class_id", "n_links") == [(0, 299)] * 300
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 0)),
        (9, text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = make_corpus(spark, [*rows, (None, "no id")])
    deduplicated = deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "no id"),
        rows[1],
        rows[3],
        rows[5],
    ]


def test_empty_corpus_produces_no_clusters(spark):
    assert JaccardJoin(make_corpus(spark, [])).classes().isEmpty()
