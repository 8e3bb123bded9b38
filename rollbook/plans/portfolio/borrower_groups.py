"""Groups of connected customers that represent a single credit risk."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.operators.components import connected_components
from rollbook.operators.skew import skew_join_aggregate
from rollbook.sources.book import Source, open_book
from rollbook.sources.tables import materialize

_ACCOUNT_COLUMNS = ("principal_account", "rollover_account", "revised_rollover_account")


def _build_customer_edges(holdings: DataFrame) -> DataFrame:
    """Link customers of a shared loan or account to their lowest ID, avoiding all-pairs edges."""
    link_keys = ["concat('loan ', deal_id, '/', branch_id)"]
    link_keys += [
        f"concat('account ', nullif({account}, ''))" for account in _ACCOUNT_COLUMNS
    ]
    customer_keys = holdings.selectExpr(
        "customer_id AS a", f"explode(array({', '.join(link_keys)})) AS thing"
    )
    shared_keys = (
        customer_keys.groupBy("thing")
        .agg(*alias_columns(b="min(a)", highest="max(a)"))
        .where("b < highest")
    )
    return skew_join_aggregate(customer_keys, shared_keys, ["thing"]).select("a", "b")


def related_borrower_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's group, with the group's size and all-time maximum DPD.

    Customers are linked if a loan was transferred between them or they used the same ledger
    account. Each group is a connected component, identified by its lowest customer ID.
    """
    holdings = materialize(
        open_book(spark, source)
        .loan_snapshot.where("customer_id IS NOT NULL")
        .groupBy("customer_id", *LOAN_KEY, *_ACCOUNT_COLUMNS)
        .agg(*alias_columns(max_dpd="max(coalesce(dpd, 0))")),
        "holdings",
    )
    components = connected_components(
        _build_customer_edges(holdings)
    ).withColumnRenamed("node", "customer_id")
    members = materialize(
        holdings.groupBy("customer_id")
        .agg(*alias_columns(max_dpd="max(max_dpd)"))
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id", "max_dpd", "coalesce(component, customer_id) AS component"
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        *alias_columns(
            group_id="min(customer_id)",
            group_size="count(*)",
            group_max_dpd="max(max_dpd)",
        )
    )
    return skew_join_aggregate(members, groups, ["component"]).select(
        "customer_id", "group_id", "group_size", "group_max_dpd"
    )
