"""Stream bucket-entry events from the two DPD feeds, revising them when late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY
from rollbook.operators.entries import crossings
from rollbook.operators.history import merge_runs, union_by_name
from rollbook.operators.panel import panel_readings, assign_period, reconcile_panel
from rollbook.settings import DEFAULTS, CurePeriods, Settings
from rollbook.sources.folders import new_scratch_path
from rollbook.streaming.feeds import (
    computed_once,
    require_unchanged_settings,
    run_stream,
    open_streaming_book,
)
from rollbook.streaming.revisions import LoanRevisions

# Most readings have zero DPD. The state stores these in bitmaps, with one bit per day and feed.
_COMMON_READINGS = {
    "snapshot_zero": "struct(0 AS snapshot_dpd, boolean(NULL) AS in_fact, int(NULL) AS fact_dpd)",
    "fact_zero": "struct(int(NULL) AS snapshot_dpd, true AS in_fact, 0 AS fact_dpd)",
}
_DAYS_PER_WORD = 64
_EVENT_SCHEMA = (
    "deal_id long, branch_id long, as_of date, threshold int, prev_dpd int, dpd int"
)


def _encode_histories(readings: DataFrame, periods: CurePeriods) -> DataFrame:
    """Aggregate to one row per loan: ``worst_dpd`` plus its distinct readings as bitmaps and a set."""
    word_indices = range((periods.end - periods.baseline).days // _DAYS_PER_WORD + 1)
    day, reading = F.col("day"), F.col("reading")

    def build_day_bitmap(reading_sql: str) -> Column:
        bit = F.when(
            reading == F.expr(reading_sql),
            F.expr(f"shiftleft(1L, day % {_DAYS_PER_WORD})"),
        )
        return F.array(
            [
                F.bit_or(F.when(F.floor(day / _DAYS_PER_WORD) == i, bit))
                for i in word_indices
            ]
        )

    uncommon_reading = F.when(
        ~reading.isin(*map(F.expr, _COMMON_READINGS.values())), F.struct(day, reading)
    )
    return (
        readings.withColumn("day", F.datediff("as_of", F.lit(periods.baseline)))
        .withColumn("reading", F.struct("snapshot_dpd", "in_fact", "fact_dpd"))
        .groupBy(*LOAN_KEY)
        .agg(
            F.max(F.greatest("snapshot_dpd", "fact_dpd")).alias("worst_dpd"),
            *(
                build_day_bitmap(reading_sql).alias(name)
                for name, reading_sql in _COMMON_READINGS.items()
            ),
            F.collect_set(uncommon_reading).alias("others"),
        )
    )


def _decode_histories(histories: DataFrame, periods: CurePeriods) -> DataFrame:
    """Expand the output of :func:`_encode_histories` into one row per distinct reading."""
    max_day_offset = (periods.end - periods.baseline).days
    loan_days = histories.selectExpr(
        "*", f"explode(sequence(0, {max_day_offset})) AS day"
    )
    common_readings = (
        loan_days.where(
            f"getbit({name}[day div {_DAYS_PER_WORD}], day % {_DAYS_PER_WORD}) = 1"
        ).selectExpr(*LOAN_KEY, "day", f"{reading_sql} AS reading")
        for name, reading_sql in _COMMON_READINGS.items()
    )
    return union_by_name(
        histories.selectExpr(*LOAN_KEY, "inline(others)"), *common_readings
    ).select(
        *LOAN_KEY,
        F.date_add(F.lit(periods.baseline), "day").alias("as_of"),
        "reading.*",
    )


def _detect_crossing_events(histories: DataFrame, settings: Settings) -> DataFrame:
    readings = _decode_histories(histories, settings.periods).withColumn(
        "period", assign_period(settings.periods)
    )
    panel = reconcile_panel(merge_runs(readings))
    return crossings(panel, settings.thresholds).select(
        *LOAN_DAY_KEY, "threshold", "prev_dpd", "dpd"
    )


def _get_event_table(spark: SparkSession, output: str) -> LoanRevisions:
    return LoanRevisions(spark, f"{output}/events", StructType.fromDDL(_EVENT_SCHEMA))


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Read events as of the last committed batch. Safe to call while the stream is running."""
    event_table = _get_event_table(spark, output)
    return event_table.read(event_table.log.note())


def stream_threshold_crossings(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the threshold crossings for all rows received so far in ``<output>/events``.

    The state holds each loan's distinct readings within the periods: at most two per day, and only
    a few 64-bit words for a loan that stays current. Each batch emits the updated loans, and events
    are recomputed for those that were ever overdue, which also retracts events invalidated by late
    data. Events for other loans are not rewritten; see :func:`read_events`.
    """
    output = output or new_scratch_path(spark, "crossings")
    periods = settings.periods
    require_unchanged_settings(spark, output, settings)
    book = open_streaming_book(spark, source, files_per_batch)
    readings = panel_readings(book, settings, periods.baseline, periods.end)
    histories = _encode_histories(readings, periods).where(
        F.col("worst_dpd") >= settings.thresholds[0]
    )
    event_table = _get_event_table(spark, output)

    def update_events(batch: DataFrame) -> None:
        with computed_once(batch) as updated_loans:
            if not updated_loans.isEmpty():
                event_table.revise(
                    event_table.log.note(),
                    updated_loans,
                    _detect_crossing_events(updated_loans, settings),
                )

    run_stream(histories, update_events, output, mode="update", every=every)
    return read_events(spark, output)
