"""Change history of the attributes that determine a loan's scope and owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.operators.history import (
    date_ordered_window,
    merge_runs,
    cumulative_window,
)
from rollbook.sources.book import Source, open_book

TRACKED_COLUMNS = (
    "deal_type_id",
    "office_id",
    "commercial_type_id",
    "customer_id",
    "currency_id",
)


def loan_attribute_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of the tracked attributes from the daily snapshots.

    ``valid_to`` is the next version's ``valid_from``, or null. Missing days do not end a version.
    """
    runs = merge_runs(
        open_book(spark, source).loan_snapshot.select(*LOAN_DAY_KEY, *TRACKED_COLUMNS)
    )
    attributes = F.struct(*TRACKED_COLUMNS)
    next_valid_from = (
        "lead(valid_from) OVER (PARTITION BY deal_id, branch_id ORDER BY valid_from)"
    )
    return (
        runs.withColumn(
            "changed",
            ~attributes.eqNullSafe(F.lag(attributes).over(date_ordered_window())),
        )
        .withColumn("version", F.count_if("changed").over(cumulative_window()))
        .groupBy(*LOAN_KEY, "version", *TRACKED_COLUMNS)
        .agg(*alias_columns(valid_from="min(as_of)", observed_days="sum(days)"))
        .select(
            *LOAN_KEY,
            "valid_from",
            *alias_columns(valid_to=next_valid_from),
            *TRACKED_COLUMNS,
            "observed_days"
        )
    )
