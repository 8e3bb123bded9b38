"""Distinguish loans that have exited the book from loans that are only missing from a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import LOAN_KEY, LOAN_DAY_KEY, alias_columns
from rollbook.functions.dates import is_month_end
from rollbook.functions.money import booked_balance
from rollbook.operators.cohort import uses_fact_dpd
from rollbook.operators.history import union_by_name
from rollbook.operators.readings import SNAPSHOT_DPD
from rollbook.operators.skew import skew_join_aggregate
from rollbook.settings import Settings


def _get_branch_activity_cutoffs(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Return each branch's ``recent_from`` date. Loans last seen before it count as exited."""
    report_dates = snapshot.where(~uses_fact_dpd(settings) | is_month_end()).select(
        "branch_id", "as_of"
    )
    by_branch = report_dates.distinct().groupBy("branch_id")
    branch_dates = by_branch.agg(
        *alias_columns(
            days="collect_list(as_of)",
            ago=f"date_sub(max(as_of), {settings.gone_after_days})",
        )
    )
    prior_report_date = F.expr("array_max(filter(days, day -> day <= ago))")
    cutoff = F.when(uses_fact_dpd(settings), F.col("ago")).otherwise(prior_report_date)
    return branch_dates.select("branch_id", cutoff.alias("recent_from"))


def find_exited_loans(
    snapshot: DataFrame, fact: DataFrame, settings: Settings
) -> DataFrame:
    """Return exited loans with ``last_seen`` (in either feed), ``last_dpd`` and ``last_balance``.

    A loan has exited once its branch has reported without it and again ``gone_after_days`` later,
    or on a single month-end if the branch reports only at month-end. A feed outage of any length
    therefore never causes an exit. A loan also stays on the book while the fact table continues
    to report it overdue.
    """
    snapshot_readings = snapshot.select(
        *LOAN_DAY_KEY,
        *alias_columns(dpd=SNAPSHOT_DPD, listed_on="as_of", balance=booked_balance()),
    )
    last_readings = (
        union_by_name(
            snapshot_readings,
            fact.where("dpd IS NOT NULL").select(*LOAN_DAY_KEY, "dpd"),
        )
        .groupBy(*LOAN_KEY)
        .agg(
            *alias_columns(
                last_listed="max(listed_on)",
                last_seen="max(as_of)",
                # The fact table takes precedence when both sources report on the same day.
                last_dpd="max_by(dpd, 2 * unix_date(as_of) + int(listed_on IS NULL))",
                last_balance="max_by(balance, listed_on)",
            )
        )
        .where("last_listed IS NOT NULL")
    )
    return (
        skew_join_aggregate(
            last_readings,
            _get_branch_activity_cutoffs(snapshot, settings),
            ["branch_id"],
        )
        .where("if(last_dpd >= 1, last_seen, last_listed) < recent_from")
        .select(*LOAN_KEY, "last_seen", "last_dpd", "last_balance")
    )
