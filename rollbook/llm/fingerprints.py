"""Bottom-k sketches of a text's word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is an ascending array of the ``k`` smallest distinct 63-bit shingle hashes. It is a uniform
sample of the shingles, drawn consistently across texts, so sketches can be merged and compared. A
sketch with fewer than ``k`` values holds all shingles, and estimates from such sketches are exact.
Sketches must use the same ``k`` to be merged or compared.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts
from rollbook.llm.words import shingle_sets

SKETCH_SIZE = 128
_MAX_HASH = 2**63 - 1


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text, ignoring case and whitespace differences.

    A text shorter than a shingle counts as one shingle. A null or blank text has an empty sketch.
    """

    def take_bottom_k(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_words)
        return {
            "hashes": [(hashes[:k] >> np.uint64(1)).view(np.int64) for hashes in sets]
        }

    return map_texts(take_bottom_k, "hashes array<long>", text)["hashes"]


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` values in each group, such as the pages of a book or an entire source.

    Chunks that overlap by one word less than a shingle give exactly the sketch of the full text.
    Null sketches are treated as empty. Each task emits only its ``k`` smallest hashes per group.
    """
    hashes = df.select(
        F.struct(*by).alias("whole"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("whole").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        hashes.distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .groupBy("whole")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("whole.*", "sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; return 1 if both are empty."""
    sample = merge_sketches(left, right, k)
    shared = F.array_intersect(sample, F.array_intersect(left, right))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.size(shared) / F.size(sample)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``query`` that also occur in ``reference``.

    Only hashes within the range covered by the ``reference`` sketch can be compared. Returns null
    if ``reference`` is so much larger that none are in range, and 1 if ``query`` is empty.
    """
    max_hash = F.coalesce(F.get(reference, k - 1), F.lit(_MAX_HASH))
    n_in_range = F.size(F.filter(query, lambda value: value <= max_hash))
    containment = F.try_divide(F.size(F.array_intersect(query, reference)), n_in_range)
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    return F.coalesce((k - 1) * float(_MAX_HASH) / F.get(hashes, k - 1), F.size(hashes))


def to_fingerprint(hashes: Column) -> Column:
    """Encode a sketch as a base64 string, using eight bytes per hash."""
    digits = F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.replace(F.base64(F.unhex(digits)), F.lit("\r\n"))


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a sketch encoded by :func:`to_fingerprint`."""
    digits = F.regexp_extract_all(F.hex(F.unbase64(fingerprint)), F.lit(".{16}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("long"))
