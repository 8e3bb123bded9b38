"""Test the jobs and the pipeline on the sample corpus and on a corpus with injected test cases."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from rollbook.llm import jobs
from rollbook.plain_sql import load_statement
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_corpus, generate_text, replace_random_words
from tests.llm.test_pii import find_spans_by_naive_regex

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.benchmark_contamination])
def test_job_matches_reference_sql(spark, sample_book, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_book}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, sample_book),
            pa.table(connection.sql(load_statement(job.__name__))),
        )


def test_language_id_accuracy_on_held_out_documents(spark, sample_book):
    docs = jobs.table(spark, sample_book, "documents")
    predictions = jobs.language_id(spark, sample_book).join(docs, "doc_id")
    rows = predictions.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_book
):
    labels = jobs.table(spark, large_sample_book, "labels")
    scored = (
        jobs.toxicity_scores(spark, large_sample_book)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_personal_data_job_counts_and_hashes_strict_spans(spark, sample_book):
    texts = dict(
        jobs.table(spark, sample_book, "documents").select("doc_id", "text").collect()
    )
    for row in jobs.personal_data(spark, sample_book).collect():
        spans = list(find_spans_by_naive_regex(texts.pop(row.doc_id)))
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == serialized.count(kind)
    assert not texts


def test_every_page_is_archived(spark, sample_book):
    pages = jobs.table(spark, sample_book, "pages").selectExpr(
        "page_id", "octet_length(html)"
    )
    index = jobs.archive_pages(spark, sample_book)
    assert collect_sorted_rows(
        index, "page_id", "payload_bytes"
    ) == collect_sorted_rows(pages)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = generate_text(900, 20)
    texts = {n: generate_text(n, 150, ("north", "south")[n % 2]) for n in range(20)}
    # The injected test cases, including the email address, are synthetic.
    texts |= {
        20: None,
        21: "1234 !!",
        22: texts[2],
        23: replace_random_words(texts[3], 1, 0),
    }
    texts |= {
        24: f"{generate_text(24)} {benchmark_text}",
        26: f"{generate_text(26)} jane@example.org",
    }
    rows = [
        (n, text, {0: "north", 1: "south"}.get(n % 4), None, 0)
        for n, text in texts.items()
    ]
    docs = make_corpus(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    make_corpus(spark, [(1, benchmark_text)], ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    dropped_ids, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        dropped_ids.append(
            sorted(texts.keys() - {row.doc_id for row in docs.collect()})
        )
    assert dropped_ids == [[20, 21], [20, 21, 22, 23], *[[20, 21, 22, 23, 24]] * 2]
    expected = {n: texts[n] for n in range(20)} | {26: f"{generate_text(26)} [EMAIL]"}
    actual = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    assert actual == [(n, text, len(text)) for n, text in expected.items()]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == expected.keys()
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": ITEM_SCHEMA,
    }.items():
        make_corpus(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
