"""Delinquency buckets, each identified by its threshold (inclusive lower DPD bound)."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel thresholds for loans that are not overdue and loans missing from the loan book.
CURRENT = 0
ABSENT = -1


def bucket_names(thresholds: Sequence[int]) -> dict[int, str]:
    """Map thresholds to bucket labels: ``current``, ``1-30``, ... ``180+``, ``absent``."""
    bounded_labels = {low: f"{low}-{high - 1}" for low, high in pairwise(thresholds)}
    max_threshold = thresholds[-1]
    return {
        CURRENT: "current",
        **bounded_labels,
        max_threshold: f"{max_threshold - 1}+",
        ABSENT: "absent",
    }


def dpd_bucket(dpd: str, thresholds: Sequence[int], unknown: int = CURRENT) -> Column:
    """Return the highest threshold ``dpd`` has reached: ``CURRENT`` if none, ``unknown`` if null."""
    bounds = pairwise((CURRENT, *thresholds))
    cases = " ".join(f"WHEN {dpd} < {high} THEN {low}" for low, high in bounds)
    return F.expr(
        f"CASE WHEN {dpd} IS NULL THEN {unknown} {cases} ELSE {thresholds[-1]} END"
    )


def bucket_label(threshold: str, thresholds: Sequence[int]) -> Column:
    """Return the bucket label for a threshold, or null if it matches no bucket."""
    cases = " ".join(
        f"WHEN {low} THEN '{name}'" for low, name in bucket_names(thresholds).items()
    )
    return F.expr(f"CASE {threshold} {cases} END")
