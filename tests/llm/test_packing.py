import math
import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import packing, tokens
from rollbook.llm.packing import (
    assemble_sequences,
    difference,
    pack_sequences,
    plan_sequences,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

EDGE_CASE_FRAGMENTS = [*" \t\n\x1c\x85\xa0'sΣİe\u0301\u0323가क़Å7!`.,", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer_json = vocabulary.with_name(name).read_text("utf-8")
    caching_tokenizer = tokens.CachingTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    @settings(max_examples=300, deadline=None)
    def assert_same_token_ids(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in caching_tokenizer.encode(pa.array(texts))
        ] == expected

    assert_same_token_ids()


def test_differencing_matches_textbook_examples():
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_plan_adds_sequences_before_splitting_documents():
    plan = plan_sequences([6, 6, 6], capacity=10, max_padding=0.5)
    assert [[piece.length for piece in pieces] for pieces in plan] == [[6], [6], [6]]
    assert len(plan_sequences([6, 6, 6], capacity=10, max_padding=0.1)) == 2


@given(st.lists(st.integers(1, 150), max_size=40), st.sampled_from([0, 0.02, 0.3]))
@settings(deadline=None)
def test_plan_assigns_every_token_once_within_padding_limit(lengths, max_padding):
    plan = plan_sequences(lengths, 64, max_padding)
    assigned = [
        (doc, start + n)
        for pieces in plan
        for doc, start, size in pieces
        for n in range(size)
    ]
    assert sorted(assigned) == [
        (doc, n) for doc, size in enumerate(lengths) for n in range(size)
    ]
    assert all(0 < sum(piece.length for piece in pieces) <= 64 for pieces in plan)
    assert len(plan) <= math.ceil(sum(lengths) / 64 / (1 - max_padding))


def test_packing_round_trip_preserves_every_document(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, Random(n).randrange(120)) for n in range(300)),
    ]
    docs = make_corpus(spark, enumerate(texts))
    pieces = pack_sequences(
        docs, vocabulary, end_id=2, capacity=256, shard_bytes=100_000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 49407, capacity=256).collect()
    }
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    piece_rows = pieces.collect()
    for piece in sorted(piece_rows):
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += sequence[
            piece.offset : piece.offset + piece.length
        ].tolist()
        sequence_lengths[piece.sequence_id] += piece.length

    reference_tokenizer = Tokenizer.from_file(str(vocabulary))
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    for sequence_id, size in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[size:].tolist()
        assert padding == [49407] * (0 if size.bit_count() == 1 else 256 - size)
    assert sum(sequence_lengths.values()) >= 0.98 * 256 * len(sequence_lengths)
    repartitioned = pack_sequences(
        docs.repartition(5), vocabulary, 2, capacity=256, shard_bytes=100_000
    )
    assert sorted(repartitioned.collect()) == sorted(piece_rows)


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    pieces = pack_sequences(
        make_corpus(spark, [(1, None), (1, None), (None, "a")]), vocabulary, end_id=2
    )
    assert collect_sorted_rows(pieces, "doc_id", "length", "offset") == [
        (None, 2, 2),
        (1, 1, 0),
        (1, 1, 1),
    ]
    assert [len(row.ids) for row in assemble_sequences(pieces, pad_id=0).collect()] == [
        4 * 4
    ]


def test_heavily_duplicated_row_is_packed_in_bounded_batches(
    spark, vocabulary, monkeypatch
):
    def plan_with_size_limit(lengths, *args):
        if len(lengths) > 200:
            raise MemoryError(len(lengths))
        return plan_sequences(lengths, *args)

    monkeypatch.setattr(packing, "plan_sequences", plan_with_size_limit)
    pieces = pack_sequences(
        make_corpus(spark, [(1, "a")] * 2000),
        vocabulary,
        2,
        capacity=16,
        shard_bytes=1000,
    )
    assert len(set(collect_sorted_rows(pieces, "sequence_id", "offset"))) == 2000


def test_empty_corpus_produces_no_pieces(spark, vocabulary):
    assert pack_sequences(make_corpus(spark, []), vocabulary, end_id=2).isEmpty()
