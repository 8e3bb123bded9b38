"""Alerts for branch-level delinquency spikes and loans about to roll to the next bucket."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.buckets import bucket_label
from rollbook.functions.columns import alias_columns
from rollbook.functions.money import safe_ratio
from rollbook.operators.history import date_ordered_window, totals_by_day
from rollbook.operators.panel import build_cure_panel, get_state_at_cutoff
from rollbook.operators.readings import bucket_dpd
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


def branch_entry_spikes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_entries: int = 5,
    deviations: float = 4.0,
) -> DataFrame:
    """Count loans current on the previous day and how many became overdue, per branch and day.

    ``expected`` uses the other branches' rate for the same day, so a bank-wide due date does not
    trigger an alert. A ``spike`` exceeds it by more than ``deviations`` Poisson standard deviations.
    """
    is_contiguous = F.expr("lag(date_add(as_of, days))").over(
        date_ordered_window()
    ) == F.col("as_of")
    # A run's first day is at risk if the previous day was current; the rest, if the run is current.
    at_risk_df = (
        build_cure_panel(bucket_dpd(open_book(spark, source), [1]), settings)
        .withColumn("follows_on", is_contiguous)
        .where("dpd IS NOT NULL")
        .selectExpr(
            "branch_id",
            "dpd",
            """stack(2,
                     follows_on AND prev_dpd <= 0, as_of, 1,
                     days > 1 AND dpd <= 0, date_add(as_of, 1), days - 1
               ) AS (was_current, as_of, days)""",
        )
        .where("was_current")
    )
    counts_df = totals_by_day(
        at_risk_df, ["branch_id"], at_risk="count(*)", entries="count_if(dpd >= 1)"
    )

    def sum_other_branches(column: str) -> str:
        return f"(sum({column}) OVER (PARTITION BY as_of) - {column})"

    expected = safe_ratio(
        f"double(at_risk) * {sum_other_branches('entries')}",
        sum_other_branches("at_risk"),
    )
    is_spike = f"entries >= {min_entries} AND entries > expected + {deviations}D * sqrt(expected)"
    return counts_df.select(
        "branch_id", "as_of", "at_risk", "entries", *alias_columns(expected=expected)
    ).selectExpr("*", f"({is_spike}) IS true AS spike")


def collection_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    within_days: int = 10,
    places: int = 20,
) -> DataFrame:
    """Rank each branch's largest overdue loans that will soon roll to a higher bucket if unpaid.

    ``roll_date`` is projected from the last DPD known at the cutoff. Loans missing from recent
    feeds are kept and flagged ``stale``; their roll date may already have passed.
    """
    book = open_book(spark, source)
    panel_df = build_cure_panel(book, settings, balances=True)
    higher_thresholds = F.filter(
        F.lit(list(settings.thresholds)), lambda threshold: threshold > F.col("dpd")
    )
    rank_window = Window.partitionBy("branch_id").orderBy(F.desc("balance"), "deal_id")
    return (
        get_state_at_cutoff(panel_df, book, settings)
        .where("dpd >= 1 AND balance > 0")
        .withColumn("next_threshold", F.array_min(higher_thresholds))
        .selectExpr(
            "*", "date_add(dpd_date, next_threshold - greatest(dpd, 1)) AS roll_date"
        )
        .where(f"datediff(roll_date, DATE'{settings.periods.end}') <= {within_days}")
        .select(
            "branch_id",
            *alias_columns(place=F.row_number().over(rank_window)),
            "deal_id",
            "dpd",
            *alias_columns(
                next_bucket=bucket_label("next_threshold", settings.thresholds)
            ),
            "roll_date",
            "balance",
            "last_seen",
            "stale",
        )
        .where(f"place <= {places}")
    )
