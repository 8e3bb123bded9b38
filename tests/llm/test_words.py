import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.arrays import min_component_labels
from rollbook.llm.batches import slice_by_bytes
from rollbook.llm.fitting import fit_sigmoid, sigmoid
from rollbook.llm.frames import sample_labelled_docs, with_group_value
from rollbook.llm.words import Words

WORDS = st.sampled_from(
    ["a", "a\0", "\0", "é", "abcdefgh", "abcdefghi", "iabcdefgh", "\xa0"]
)
TEXTS = st.lists(WORDS | st.sampled_from(" \t\n\v\f\r"), max_size=25).map("".join)


@given(st.lists(TEXTS, max_size=6), st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = [text.encode().split() for text in texts]
    expected = [
        (text_index, start, tuple(words[start : start + width]))
        for text_index, words in enumerate(tokenized)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    column = pa.array(["not in the slice", *texts])[1:]
    text_indices, positions, hashes = Words(column).windows(width, short=True)
    assert list(zip(text_indices, positions)) == [window[:2] for window in expected]
    ngrams = [window[2] for window in expected]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 500, "", "b" * 5000, "c", "d"])
    assert slice_by_bytes(texts, 1000) == [slice(0, 3), slice(3, 5)]
    assert slice_by_bytes(texts[:0]) == []


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
@settings(deadline=None)
def test_labels_each_node_with_min_id_of_connected_component(edges):
    expected = list(range(20))
    for _ in edges:
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert (
        min_component_labels(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    slope, bias, _ = fit_sigmoid(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    )
    assert abs(slope - 2) < 0.1 and abs(bias + 1) < 0.1


def test_skewed_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    hot_key_df = with_group_value(df, "key", "id", "last", F.max, "id").where(
        "key = -1"
    )
    rows = hot_key_df.select("last", F.spark_partition_id().alias("task")).collect()
    assert {row.last for row in rows} == {2997} and len({row.task for row in rows}) >= 4


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS label"
    )
    sample, repartitioned_sample = (
        sorted(sample_labelled_docs(df, df.union(df), "label", 40).collect())
        for df in (docs, docs.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 40
