"""The cure panel: each loan's reconciled DPD, balance and attributes over two periods.

The panel is run-length encoded (see :mod:`rollbook.operators.history`). Its ``period`` is 0 on the
baseline day, then 1 or 2. Every operator takes the key columns of one history as ``by``, so
several panels, such as one per report month, can be computed in the same DataFrame.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import in_date_range
from rollbook.operators.history import (
    LAST_DAY,
    date_ordered_window,
    merge_runs,
    cumulative_window,
    union_by_name,
    full_history_window,
)
from rollbook.operators.lookups import type_name_per_deal, with_customer_type
from rollbook.operators.presence import find_exited_loans
from rollbook.operators.readings import (
    PREFERRED_DPD,
    SNAPSHOT_DPD,
    select_fact_readings,
)
from rollbook.operators.scope import filter_eligible_rows
from rollbook.operators.valuation import revalue_across_cutover, revalue_daily
from rollbook.settings import CurePeriods, Settings
from rollbook.sources.book import LoanBook

LOAN_MONTH_KEY = ["report_month", *LOAN_KEY]

# Balances and attributes come only from eligible snapshot rows within the periods.
_IN_PERIOD_SNAPSHOT = "snapshot_dpd IS NOT NULL AND period > 0"


def assign_period(periods: CurePeriods) -> Column:
    """Return the ``period`` of a row dated from the baseline day through the cut-off."""
    starts = (periods.p1_start, periods.p2_start)
    return F.expr(" + ".join(f"int(as_of >= DATE'{start}')" for start in starts))


def panel_readings(
    book: LoanBook,
    settings: Settings,
    start_date: date,
    end_date: date,
    *,
    balances: bool = False,
    customers: bool = False,
) -> DataFrame:
    """Union the daily source rows for a panel from ``start_date`` through ``end_date``.

    Optionally includes the ``balance`` and the snapshot's ``customer_id``. The legacy table is
    not needed if the range lies entirely after the cut-over.
    """
    in_range = in_date_range(start_date, end_date)
    eligible = filter_eligible_rows(
        book.loan_snapshot.where(in_range), book.commercial_type, settings.scope
    )
    extra_exprs = [
        f"{SNAPSHOT_DPD} AS snapshot_dpd",
        *(["customer_id"] if customers else []),
    ]
    if not balances:
        eligible = eligible.selectExpr(*LOAN_DAY_KEY, *extra_exprs)
    elif start_date < settings.cutover:
        legacy = book.legacy_snapshot.where(in_range)
        eligible = revalue_across_cutover(
            eligible, legacy, book.fx_rate, settings, extra_exprs
        )
    else:
        revalued = revalue_daily(eligible, book.fx_rate, settings.local_currency)
        eligible = revalued.selectExpr(*LOAN_DAY_KEY, *extra_exprs, "balance")
    return union_by_name(
        eligible.drop("revalued"),
        select_fact_readings(book.overdue_fact.where(in_range)),
    )


def scope_overdue_feed(runs: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Drop fact-only days unless the loan is eligible on at least one day of the periods.

    The fact table fills in days on which the snapshot is missing or out of scope, but it never
    adds loans or baseline rows. Adds ``first_listed``, the first eligible day.
    """
    first_listed = F.expr(f"min(if({_IN_PERIOD_SNAPSHOT}, as_of, NULL))").over(
        full_history_window(by)
    )
    return runs.select("*", first_listed.alias("first_listed")).where(
        "snapshot_dpd IS NOT NULL OR (in_fact AND period > 0 AND first_listed IS NOT NULL)"
    )


def with_previous_dpd(panel: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Add ``prev_dpd``: the DPD of the loan's previous row, regardless of any date gap."""
    return panel.withColumn("prev_dpd", F.lag("dpd").over(date_ordered_window(by)))


def reconcile_panel(runs: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Build a panel with ``dpd``, ``origin`` and ``prev_dpd`` from merged readings.

    The input must have a ``period``. ``balance`` and ``customer_id``, if present, are set to null
    except on eligible snapshot rows within the periods.
    """
    origin = """CASE WHEN period = 0 THEN 'baseline'
                     WHEN snapshot_dpd IS NULL THEN 'fact'
                     WHEN in_fact THEN 'both'
                     ELSE 'snapshot' END"""
    snapshot_cols = [
        column for column in runs.columns if column in ("balance", "customer_id")
    ]
    column_exprs = {"dpd": PREFERRED_DPD, "origin": origin}
    column_exprs |= {
        column: f"if({_IN_PERIOD_SNAPSHOT}, {column}, NULL)" for column in snapshot_cols
    }
    scoped = scope_overdue_feed(runs, by)
    panel = scoped.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    return with_previous_dpd(panel, by)


def build_cure_panel(
    book: LoanBook,
    settings: Settings,
    *,
    balances: bool = False,
    customers: bool = False,
) -> DataFrame:
    """Build the panel for the configured periods.

    ``balances`` adds gap-filled balances, and ``customers`` adds the customer IDs that
    :func:`with_latest_attributes` resolves. Enable them only when needed: without them, runs are
    longer and fewer columns are read.
    """
    periods = settings.periods
    readings = panel_readings(
        book,
        settings,
        periods.baseline,
        periods.end,
        balances=balances,
        customers=customers,
    )
    panel = reconcile_panel(
        merge_runs(readings.withColumn("period", assign_period(periods)))
    )
    if balances:
        panel = fill_balance_gaps(panel)
    return with_holders(panel) if customers else panel


def build_overlapping_panels(
    book: LoanBook,
    settings: Settings,
    spans: Sequence[CurePeriods],
    *,
    balances: bool = False,
    customers: bool = False,
) -> DataFrame:
    """Build a panel for each of ``spans`` in one pass, with its ``p2_start`` and ``cutoff``.

    Each panel is keyed by ``report_month``, the month in which its second period starts. After the
    shuffle, each run is replicated to every panel that covers it, and the panels are then
    processed independently.
    """
    if not spans:
        options = {"balances": balances, "customers": customers}
        return build_overlapping_panels(
            book, settings, [settings.periods], **options
        ).limit(0)
    period_ends = sorted(
        {day for span in spans for day in (span.baseline, span.p1_end, span.end)}
    )
    readings = panel_readings(
        book,
        settings,
        period_ends[0],
        period_ends[-1],
        balances=balances,
        customers=customers,
    )
    # Make the last day of each period a separate run, so that no run spans two periods.
    period_end_marker = F.when(F.col("as_of").isin(period_ends), F.col("as_of"))
    bounds = [
        F.struct(*map(F.lit, (span.p1_start, span.p2_start, span.end)))
        for span in spans
    ]
    replicated_runs = (
        merge_runs(readings.withColumn("closes", period_end_marker))
        .select("*", F.inline(F.array(bounds)).alias("p1_start", "p2_start", "cutoff"))
        .where("as_of >= date_sub(p1_start, 1) AND as_of <= cutoff")
        .selectExpr(
            "*",
            "trunc(p2_start, 'MM') AS report_month",
            "int(as_of >= p1_start) + int(as_of >= p2_start) AS period",
        )
    )
    panels = reconcile_panel(replicated_runs, LOAN_MONTH_KEY)
    if balances:
        panels = fill_balance_gaps(panels, LOAN_MONTH_KEY)
    return with_holders(panels, LOAN_MONTH_KEY) if customers else panels


def build_monthly_panels(
    book: LoanBook,
    settings: Settings,
    months: Sequence[date],
    *,
    customers: bool = False,
) -> DataFrame:
    """Build a panel with balances covering each full ``report_month`` and the month before it."""
    spans = [settings.for_month(month).periods for month in sorted(set(months))]
    return build_overlapping_panels(
        book, settings, spans, balances=True, customers=customers
    )


def fill_balance_gaps(panel: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Forward-fill null balances, then backward-fill any that remain.

    ``balance_source`` records the value used: ``own``, ``earlier`` or ``later``. When no earlier
    balance exists, the nearest later one is the loan's first. Using that avoids a forward-looking
    window frame, which Spark would recompute for every row.
    """
    candidates = {
        "own": F.col("balance"),
        "earlier": F.last("balance", ignorenulls=True).over(cumulative_window(by)),
        "later": F.first("balance", ignorenulls=True).over(full_history_window(by)),
    }
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in candidates
    )
    filled_cols = {
        "balance": F.coalesce(*candidates),
        "balance_source": F.expr(f"CASE {when_clauses} END"),
    }
    return panel.withColumns(candidates).withColumns(filled_cols).drop(*candidates)


def fill_latest_attributes(panel: DataFrame, book: LoanBook) -> DataFrame:
    """Replace each panel row's customer columns with its loan's latest attributes.

    Only one row per loan is passed to :func:`with_latest_attributes` and joined back. The runs
    keep their partitioning, even when the lookup tables are too large to broadcast.
    """
    runs = panel.drop("customer_id")
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in LOAN_KEY))
    loans = (
        runs.where(has_key).where("as_of = first_listed").select(*LOAN_KEY, "holders")
    )
    # Rebalance so the lookups run in separate tasks and the runs are not reshuffled to match them.
    attributes = with_latest_attributes(loans.hint("rebalance"), book).hint("rebalance")
    return union_by_name(
        runs.where(has_key).drop("holders").join(attributes, LOAN_KEY, "left"),
        # Null join keys never match, so look up the attributes for those runs directly.
        with_latest_attributes(runs.where(~has_key), book),
    )


def with_holders(panel: DataFrame, by: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Add ``holders``: the loan's customer IDs, most recent first; null if it was never eligible.

    The array has at most one entry per day of the periods. It lets a job defer the customer lookup
    until the panel has been filtered to the reported loans.
    """
    latest_first = F.reverse(
        F.collect_list("customer_id").over(full_history_window(by))
    )
    was_eligible = F.expr("first_listed IS NOT NULL")
    return panel.withColumn(
        "holders", F.when(was_eligible, F.array_distinct(latest_first))
    )


def with_latest_attributes(df: DataFrame, book: LoanBook) -> DataFrame:
    """Replace ``holders`` with ``loan_type_name`` and ``customer_type``.

    Input rows must be distinct. The customer type comes from the most recent holder whose type is
    not null.
    """
    passthrough_cols = [column for column in df.columns if column != "holders"]
    exploded = df.selectExpr(
        *passthrough_cols,
        "holders IS NOT NULL AS listed",
        "posexplode_outer(holders) AS (age, customer_id)",
    )
    return (
        with_customer_type(exploded, book.counterparty)
        .groupBy(*passthrough_cols, "listed")
        .agg(
            *alias_columns(
                customer_type="min_by(customer_type, nvl2(customer_type, age, NULL))"
            )
        )
        .join(type_name_per_deal(book.loan_request_dim), "deal_id", "left")
        .selectExpr(
            *passthrough_cols,
            "if(listed, loan_type_name, NULL) AS loan_type_name",
            "customer_type",
        )
    )


def get_state_at_cutoff(
    panel: DataFrame, book: LoanBook, settings: Settings, by: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Return the latest ``balance``, ``dpd`` and ``dpd_date`` of loans on the book at the cut-off.

    A loan is ``stale`` if its ``last_seen`` date in the panel is more than ``gone_after_days``
    before the cut-off.
    """
    cutoff = f"DATE'{settings.periods.end}'"
    since_baseline = F.col("as_of") >= settings.periods.baseline
    exited = find_exited_loans(
        book.loan_snapshot.where(since_baseline),
        book.overdue_fact.where(since_baseline),
        settings,
    )
    return (
        panel.groupBy(*by)
        .agg(
            *alias_columns(
                last_seen=f"max({LAST_DAY})",
                balance="max_by(balance, as_of)",
                dpd="max_by(dpd, nvl2(dpd, as_of, NULL))",
                dpd_date=f"max(nvl2(dpd, {LAST_DAY}, NULL))",
            )
        )
        .join(exited.where(f"last_seen < {cutoff}"), LOAN_KEY, "left_anti")
        .selectExpr(
            "*", f"datediff({cutoff}, last_seen) > {settings.gone_after_days} AS stale"
        )
    )
