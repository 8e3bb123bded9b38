"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each job reports on every row. Long texts and
token lists are returned as digests, which can be used to compare runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import packing, warc
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.jaccard import JaccardJoin
from rollbook.llm.language import fit_languages, predict_language
from rollbook.llm.pii import find_personal_data, fit_detector
from rollbook.llm.pii_spans import STRICT_KINDS
from rollbook.llm.substrings import remove_duplicate_substrings
from rollbook.llm.toxicity import fit_lexicon, score_toxicity
from rollbook.sources.folders import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` of training for evaluation."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    prediction = predict_language("text", fit_languages(docs.where(~held_out)))
    df = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("found"))
    return df.select("doc_id", "held_out", "found.*")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document; return word counts and text digests."""
    cleaned = remove_duplicate_substrings(table(spark, folder, "documents"), k=13)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then verify and index them."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), output)
    return warc.build_page_index(warc.read_archives(spark, output))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest of high-confidence ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    pii_spans = find_personal_data("text", fit_detector()).alias("found")
    df = table(spark, folder, "documents").select("doc_id", pii_spans)
    return df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRICT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences; return each chunk with its token ids' CRC-32."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER
    chunks = packing.pack_sequences(
        docs, tokenizer_path, END_OF_DOCUMENT, capacity=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_for_training(table(spark, folder, "documents"), tokenizer_dir).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and list matched terms. A fifth of labels are ``held_out``."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    lexicon = fit_lexicon(docs, table(spark, folder, "labels").where(~held_out))
    toxicity = score_toxicity("text", lexicon)
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "array_join(map_keys(found.terms), ',') AS terms",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, width=10).selectExpr(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents and count their matches at Jaccard similarity 0.8 on five-word shingles."""
    return JaccardJoin(table(spark, folder, "documents")).classes().drop("text_hash")
