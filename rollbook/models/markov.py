"""Markov chain default probabilities and balance forecasts based on monthly roll rates.

The book is first aggregated to transition counts between buckets. Each branch's transition matrix
is then stored in a single row, with one cell per bucket pair, and multiplied within that row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.buckets import ABSENT, bucket_label, bucket_names
from rollbook.functions.columns import alias_columns, sum_columns
from rollbook.plans.portfolio.migration import compute_bucket_transitions
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book
from rollbook.sources.tables import materialize


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sum_where(measure: str, predicate: Callable[[Column], Column]) -> Column:
    """Sum ``measure`` over the matrix ``cells`` that match ``predicate``."""
    return _array_sum(F.filter("cells", predicate)[measure])


def _transition_probability(origin: Column, target: Column) -> Column:
    """Return P(origin -> target). A bucket with no observed transitions is treated as absorbing."""
    origin_count = _sum_where("loans", lambda cell: cell.from_threshold == origin)
    transition_count = _sum_where(
        "loans",
        lambda cell: (cell.from_threshold == origin) & (cell.to_threshold == target),
    )
    return F.coalesce(
        F.try_divide(transition_count, origin_count), (origin == target).cast("double")
    )


def _aggregate_transitions(
    transitions: DataFrame, group_cols: Sequence[str], *measures: str
) -> DataFrame:
    """Aggregate to one row per group, with a ``cells`` array of summed measures per bucket pair."""
    bucket_cols = ("from_threshold", "to_threshold")
    cells = transitions.groupBy(*group_cols, *bucket_cols).agg(*sum_columns(*measures))
    return cells.groupBy(*group_cols).agg(
        F.collect_list(F.struct(*bucket_cols, *measures)).alias("cells")
    )


def _iterate_markov_chain(
    matrices: DataFrame,
    thresholds: Sequence[int],
    initial_value: Callable[[Column], Column],
    weight: Callable[[Column, Column], Column],
    months: int,
) -> DataFrame:
    """Compute the ``value`` per bucket ``threshold`` for each month from 1 to ``months``.

    Bucket *b* is initialized to ``initial_value(b)``. Each monthly step sets it to the sum, over
    all buckets *c*, of ``weight(b, c)`` times the previous value of *c*.
    """
    buckets = F.lit(list(bucket_names(thresholds)))

    def append_next_state(states: Column, _: Column) -> Column:
        def dot_product(row: Column) -> Column:
            return _array_sum(
                F.zip_with(row, F.element_at(states, -1), lambda w, x: w * x)
            )

        return F.array_append(states, F.transform("weights", dot_product))

    weights = F.transform(
        buckets, lambda b: F.transform(buckets, lambda c: weight(b, c))
    )
    steps = F.sequence(F.lit(1), F.lit(months))
    states = F.aggregate(
        steps, F.array(F.transform(buckets, initial_value)), append_next_state
    )
    return (
        matrices.withColumn("weights", weights)
        .select("*", F.posexplode(states).alias("months", "values"))
        .where("months > 0")
        .select(
            "*", F.inline(F.arrays_zip(buckets, "values")).alias("threshold", "value")
        )
    )


def default_probabilities(
    transitions: DataFrame, settings: Settings, months: int
) -> DataFrame:
    """Compute cumulative default probability per non-default ``threshold`` and ``horizon_months``.

    Default and exit from the book are absorbing states, so transitions out of them are ignored.
    """
    if settings.default_dpd not in settings.thresholds:
        raise ValueError(
            "Inconsistent settings: the DPD of default must be one of the thresholds"
        )

    def is_transient(threshold_col: str) -> str:
        return (
            f"{threshold_col} != {ABSENT} AND {threshold_col} < {settings.default_dpd}"
        )

    def has_defaulted(bucket: Column) -> Column:
        return (bucket >= settings.default_dpd).cast("double")

    bank_matrix = _aggregate_transitions(
        transitions.where(is_transient("from_threshold")), [], "loans"
    )
    return (
        _iterate_markov_chain(
            bank_matrix,
            settings.thresholds,
            has_defaulted,
            _transition_probability,
            months,
        )
        .where(is_transient("threshold"))
        .withColumn("default_probability", F.expr("least(value, 1D)"))
        .selectExpr("threshold", "months AS horizon_months", "default_probability")
    )


def default_probability_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    months: int = 36,
) -> DataFrame:
    """Return each non-default bucket's probability of default within 1 to ``months`` months."""
    transitions = compute_bucket_transitions(open_book(spark, source), settings)
    pd_curve = default_probabilities(transitions, settings, months)
    bucket = bucket_label("threshold", settings.thresholds)
    return pd_curve.select(
        *alias_columns(bucket=bucket), "horizon_months", "default_probability"
    )


def bucket_balance_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    months: int = 12,
) -> DataFrame:
    """Project each branch's latest month-end principal forward using its own roll rates.

    Assumes no new originations. Principal that leaves the book accumulates in ``absent``, so a
    branch's total is constant across months.
    """
    transitions = materialize(
        compute_bucket_transitions(open_book(spark, source), settings), "moves"
    )
    is_latest = F.col("month_end") == transitions.agg(F.max("month_end")).scalar()
    forecast_inputs = transitions.withColumns(
        {
            "loans": F.expr(f"if(from_threshold = {ABSENT}, 0, loans)"),
            "held": F.when(is_latest, F.col("closing_balance")).otherwise(0),
        }
    )
    branch_matrices = _aggregate_transitions(
        forecast_inputs, ["branch_id"], "loans", "held"
    ).join(transitions.where(is_latest), "branch_id", "left_semi")

    def get_balance(bucket: Column) -> Column:
        return _sum_where("held", lambda cell: cell.to_threshold == bucket)

    def get_inbound_rate(bucket: Column, origin: Column) -> Column:
        return _transition_probability(origin, bucket)

    return _iterate_markov_chain(
        branch_matrices, settings.thresholds, get_balance, get_inbound_rate, months
    ).select(
        "branch_id",
        *alias_columns(
            months_ahead="months",
            bucket=bucket_label("threshold", settings.thresholds),
            balance="value",
        ),
    )


def migration_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month's bucket transitions with those predicted from all prior months.

    The default curve, the forecast and the provisions assume that roll rates are stable. A
    ``z_score`` far from zero shows where that assumption did not hold.
    """
    buckets = F.lit(list(bucket_names(settings.thresholds)))
    prior_window = (
        Window.partitionBy("from_threshold", "target")
        .orderBy("month_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        compute_bucket_transitions(open_book(spark, source), settings)
        .where(f"from_threshold != {ABSENT}")
        .withColumn("target", F.explode(buckets))
        .groupBy("month_end", "from_threshold", "target")
        .agg(
            *alias_columns(
                opening_loans="sum(loans)",
                moved="sum(if(to_threshold = target, loans, 0))",
            )
        )
        .withColumn(
            "share",
            F.sum("moved").over(prior_window)
            / F.sum("opening_loans").over(prior_window),
        )
        .where("share IS NOT NULL")
        .select(
            "month_end",
            *alias_columns(
                from_bucket=bucket_label("from_threshold", settings.thresholds),
                to_bucket=bucket_label("target", settings.thresholds),
            ),
            "opening_loans",
            "moved",
            *alias_columns(
                expected="opening_loans * share",
                z_score="try_divide(moved - expected, sqrt(expected * (1 - share)))",
            ),
        )
    )
