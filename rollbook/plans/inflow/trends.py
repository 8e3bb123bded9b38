"""Inflow rate time series: monthly, daily cumulative, rolling and point-in-time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import utc_date
from rollbook.functions.money import (
    booked_balance,
    nominal_minor,
    percent,
    sum_money,
    sum_money_or_zero,
)
from rollbook.operators.cohort import (
    EVENT_AMOUNT,
    EVENT_ROWS,
    COHORT_KEY,
    OPENING_AMOUNT,
    eligible_positions,
    track_cohort,
    carry_forward_opening_value,
    overdue_days,
    rate_columns,
    uses_fact_dpd,
    observation_rows,
    with_requests,
)
from rollbook.operators.history import (
    LAST_DAY,
    preceding_window,
    merge_runs,
    split_runs,
    union_by_name,
    totals_by_day,
)
from rollbook.operators.scope import is_covered_deal_type, filter_eligible_rows
from rollbook.operators.timeline import (
    intervals_to_runs,
    build_calendar,
    find_complete_months,
    collect_distinct_dates,
    dates_to_df,
)
from rollbook.operators.valuation import revalue_carried, revalue_fixed
from rollbook.settings import DEFAULTS, ONE_DAY, InflowWindow, Settings, month_end
from rollbook.sources.book import LoanBook, Source, open_book
from rollbook.sources.schemas import FEEDS


def inflow_rate_backfill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the inflow rate in one pass for every month with opening and closing snapshots."""
    book = open_book(spark, source)
    windows = [
        InflowWindow.of_month(month)
        for month in find_complete_months(book.loan_snapshot)
    ]
    opening_dates = dates_to_df(
        spark, [window.opening_date for window in windows], "opening_date"
    )
    tracked_cohorts = with_requests(
        track_cohort(book, settings, windows), book.loan_request
    )
    return (
        union_by_name(tracked_cohorts, opening_dates)
        .groupBy(*alias_columns(report_month="date_add(opening_date, 1)"))
        .agg(
            *alias_columns(
                cohort_rows="coalesce(sum(cohort_rows), 0)",
                overdue_rows=f"coalesce(sum({EVENT_ROWS}), 0)",
            ),
            *rate_columns(),
        )
    )


def inflow_daily_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's newly overdue balance, its running total and the cumulative inflow rate."""
    book = open_book(spark, source)
    window = settings.window
    event_date_totals = (
        with_requests(track_cohort(book, settings), book.loan_request)
        .groupBy("first_overdue_date")
        .agg(
            *alias_columns(
                loans="count(*)",
                opening=sum_money(OPENING_AMOUNT),
                fell=sum_money(EVENT_AMOUNT),
            )
        )
    )
    calendar = build_calendar(spark, window.start, window.end)
    explode_dates = (
        f"explode(sequence(DATE'{window.start}', DATE'{window.end}')) AS as_of"
    )
    return (
        union_by_name(event_date_totals.selectExpr("*", explode_dates), calendar)
        .groupBy("as_of")
        .agg(
            *alias_columns(
                new_loans="sum(if(first_overdue_date = as_of, loans, 0))",
                new_balance=sum_money_or_zero(
                    "if(first_overdue_date = as_of, fell, NULL)"
                ),
                total_balance=sum_money_or_zero(
                    "if(first_overdue_date <= as_of, fell, NULL)"
                ),
                denominator="sum(opening)",
            )
        )
        .withColumn("inflow_rate_pct", percent("total_balance", "denominator"))
        .drop("denominator")
    )


def _build_performing_runs(
    book: LoanBook, settings: Settings, last_opening_date: date | None
) -> DataFrame:
    """Build runs of opening dates on which a loan is in the cohort, with its next overdue date.

    Event amounts are left unconverted because the FX rate depends on the opening date.
    """
    uses_fact = uses_fact_dpd(settings)
    snapshot = book.loan_snapshot
    is_candidate = (F.col("as_of") <= last_opening_date) & (
        uses_fact | F.expr("coalesce(dpd, 0) = 0")
    )
    candidates = filter_eligible_rows(
        snapshot.where(is_candidate), book.commercial_type, settings.scope
    )
    overdue_snapshots = snapshot.where(
        ~uses_fact & is_covered_deal_type(settings.scope)
    ).where("dpd >= 1")
    event_amounts = {
        "event_currency_id": "currency_id",
        "event_nominal_minor": nominal_minor(),
        "event_booked_balance": booked_balance(),
    }
    # A loan-day has a row with a non-null ``overdue`` flag only if its DPD is nonzero.
    nonzero_dpd_facts = book.overdue_fact.where(uses_fact).where("dpd != 0")
    loan_days = union_by_name(
        revalue_fixed(candidates, book.fx_rate, "as_of").select(
            *LOAN_DAY_KEY, "balance"
        ),
        overdue_snapshots.select(
            *LOAN_DAY_KEY, *alias_columns(overdue="true", **event_amounts)
        ),
        nonzero_dpd_facts.select(*LOAN_DAY_KEY, *alias_columns(overdue="dpd >= 1")),
    )
    # Sort descending so the next overdue date is a running value rather than a forward search.
    lookahead_window = (
        Window.partitionBy(*LOAN_KEY)
        .orderBy(F.desc("as_of"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event = F.when(
        F.col("overdue"),
        F.struct(F.col("as_of").alias("first_overdue_date"), *event_amounts),
    )
    return (
        merge_runs(loan_days)
        .withColumn("event", F.last(event, ignorenulls=True).over(lookahead_window))
        .where("overdue IS NULL AND balance > 0")
        .selectExpr(
            "branch_id", "as_of", "days", "balance AS opening_balance", "event.*"
        )
    )


def inflow_rolling_rate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    horizon_days: int = 30,
) -> DataFrame:
    """Compute the inflow rate over ``horizon_days`` per opening date, counting each loan once.

    The windows overlap, but rows are not duplicated per window: one pass over a loan's history
    finds the next overdue date for each performing run. Only runs that end within the horizon of
    that date are expanded into daily rows.
    """
    book = open_book(spark, source)
    dates = collect_distinct_dates(book.loan_snapshot)
    opening_dates = [day for day in dates if (dates[-1] - day).days >= horizon_days]

    def is_overdue_in_horizon(opening_date: str) -> str:
        return f"datediff(first_overdue_date, {opening_date}) <= {horizon_days}"

    runs = _build_performing_runs(book, settings, max(opening_dates, default=None))
    cohorts = split_runs(runs, is_overdue_in_horizon(LAST_DAY))
    revalued = revalue_carried(
        cohorts, book.fx_rate, "as_of", "event_balance", prefix="event_"
    )
    tracked_cohorts = revalued.select(
        "branch_id",
        "as_of",
        "days",
        "opening_balance",
        "first_overdue_date",
        "event_balance",
    )
    daily_totals = totals_by_day(
        carry_forward_opening_value(tracked_cohorts, settings),
        [],
        cohort_loans="count(*)",
        overdue_loans=f"count_if({is_overdue_in_horizon('as_of')})",
        denominator=sum_money("opening_balance"),
        numerator=sum_money(
            f"if({is_overdue_in_horizon('as_of')}, event_balance, NULL)"
        ),
    )
    return (
        dates_to_df(spark, opening_dates, "as_of")
        .join(daily_totals, "as_of", "left")
        .fillna(0, ["cohort_loans", "overdue_loans"])
        .withColumnRenamed("as_of", "opening_date")
        .withColumn("inflow_rate_pct", percent("numerator", "denominator"))
    )


def _build_point_in_time_memberships(book: LoanBook, settings: Settings) -> DataFrame:
    """Build the load-date intervals during which each loan is in the cohort, with row counts.

    In branches that use fact DPD, a loan counts as current until its opening-date fact row is
    loaded. That row then either excludes the loan or weights it by the row's duplicate count.
    """
    positions = eligible_positions(book, settings).where("opening_balance > 0")
    with_load_dates = positions.withColumns(
        {"row_known": utc_date("loaded_at"), "fact_known": utc_date("fact_loaded_at")}
    )
    intervals = with_load_dates.selectExpr(
        *COHORT_KEY,
        "opening_balance",
        """stack(2,
                 fact_copies > 0, row_known, fact_known, copies,
                 routed_dpd = 0, greatest(row_known, fact_known), NULL, cohort_rows
           ) AS (counts, member_from, member_until, cohort_rows)""",
    )
    return with_requests(intervals.where("counts"), book.loan_request)


def _build_point_in_time_events(book: LoanBook, settings: Settings) -> DataFrame:
    """Build the load-date intervals during which an overdue date was the loan's earliest known."""
    return (
        overdue_days(observation_rows(book, settings))
        .withColumn("event_from", utc_date("loaded_at"))
        .withColumn(
            "event_until", F.min("event_from").over(preceding_window(COHORT_KEY))
        )
        .where("event_until IS NULL OR event_from < event_until")
        .selectExpr(
            *COHORT_KEY,
            "event_from",
            "event_until",
            "as_of AS first_overdue_date",
            "balance AS event_balance",
            "copies AS event_copies",
        )
    )


def inflow_rate_as_known(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the point-in-time inflow rate on each day of the next month, as late data arrives.

    The rate is not recomputed per day. Each loan's contribution is constant between the loads that
    change it, so it is aggregated over its validity interval. A null ``loaded_at`` fails the job
    because the row's arrival date cannot be determined.
    """
    book = open_book(spark, source)
    checked_loaded_at = F.expr(
        "coalesce(loaded_at, raise_error('A row has no loaded_at'))"
    )
    book = book.replace(
        **{
            feed: book.table(feed).withColumn("loaded_at", checked_loaded_at)
            for feed in FEEDS
        }
    )
    start_date = settings.window.end + ONE_DAY
    end_date = month_end(start_date)
    members = _build_point_in_time_memberships(book, settings)
    events = carry_forward_opening_value(
        members.join(_build_point_in_time_events(book, settings), COHORT_KEY), settings
    )
    contributions = union_by_name(
        members.select(
            *alias_columns(
                start="member_from", stop="member_until", opening=OPENING_AMOUNT
            )
        ),
        events.select(
            *alias_columns(
                start="greatest(member_from, event_from)",
                stop="least(member_until, event_until)",
                fell=EVENT_AMOUNT,
            )
        ),
    )
    daily_totals = totals_by_day(
        intervals_to_runs(contributions, "start", "stop", start_date, end_date),
        [],
        denominator=sum_money("opening"),
        numerator=sum_money("fell"),
    )
    return (
        build_calendar(spark, start_date, end_date)
        .join(daily_totals, "as_of", "left")
        .withColumnRenamed("as_of", "known_on")
        .withColumn("inflow_rate_pct", percent("numerator", "denominator"))
    )
