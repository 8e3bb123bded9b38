"""Loan type and customer type lookups, deduplicated by key before they are joined to loans.

These tables grow with the loan book, so they are never given a broadcast hint.
"""

from pyspark.sql import DataFrame

from rollbook.functions.columns import alias_columns


def with_loan_type_name(loan_request: DataFrame, loan_type: DataFrame) -> DataFrame:
    """Look up each request's ``loan_type_name``; null if the code is unknown or has no name."""
    return loan_request.join(loan_type, "loan_type_code", "left").selectExpr(
        "deal_id", "nullif(loan_type_name, '') AS loan_type_name"
    )


def type_name_per_deal(
    requests: DataFrame, output_col: str = "loan_type_name"
) -> DataFrame:
    """Return one non-empty loan type name per deal, taking the maximum if names conflict."""
    return (
        requests.where("loan_type_name != ''")
        .groupBy("deal_id")
        .agg(*alias_columns(**{output_col: "max(loan_type_name)"}))
    )


def with_customer_type(df: DataFrame, counterparty: DataFrame) -> DataFrame:
    """Add the trimmed ``customer_type``; null if the customer or the code is missing.

    The join key can be skewed, since one customer can hold a large share of the book. Both sides
    come directly from a shuffle, which AQE requires to split a skewed partition across tasks.
    """
    customer_types = counterparty.selectExpr(
        "customer_id",
        "branch_id",
        "nullif(trim(customer_type_id), '') AS customer_type",
    )
    return df.join(customer_types, ["customer_id", "branch_id"], "left")
