"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized in the shared work
directory, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import drop_contaminated_documents, find_contamination
from rollbook.llm.frames import stored
from rollbook.llm.jaccard import deduplicate_by_similarity
from rollbook.llm.jobs import pack_for_training, table
from rollbook.llm.language import fit_languages, predict_language
from rollbook.llm.pii import fit_detector, redact


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or are ambiguous. A null ``lang`` is allowed."""
    return docs.where(~predict_language("text", fit_languages(docs))["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, and all rows with a null id."""
    return deduplicate_by_similarity(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated_documents(
        find_contamination(docs, table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = docs.withColumn("text", redact("text", fit_detector()))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the packed sequences."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
