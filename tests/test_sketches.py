"""Tests of the approximate aggregation jobs against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rollbook import LoanBook
from rollbook.plain_sql import load_statement
from rollbook.plans.portfolio.sketches import (
    approx_balance_quantiles,
    approx_overdue_customers,
)
from tests.books import make_snapshot_row
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def assert_quantiles_within_tolerance(spark, folder):
    groups = run_sql(folder, load_statement("sorted_balances")).to_pylist()
    exact = {
        (group["as_of"], group["threshold"]): group["balances"] for group in groups
    }
    estimates = collect_sorted_rows(approx_balance_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact)
    for as_of, threshold, loan_count, *values in estimates:
        balances = exact[as_of, threshold]
        rank_tolerance = 0.001 * loan_count + 1
        assert loan_count == len(balances) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(balances, value) + 1
            max_rank = bisect_right(balances, value)
            assert min_rank <= max_rank, f"{value} does not occur"
            assert (
                min_rank - rank_tolerance
                <= quantile * loan_count
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("source", ["large_sample_book", "odd_book", "empty_book"])
def test_quantiles_are_within_rank_tolerance(spark, request, source):
    assert_quantiles_within_tolerance(spark, request.getfixturevalue(source))


def test_quantiles_handle_amounts_exceeding_double_precision(spark, book):
    rows = [
        make_snapshot_row(n, "05-01", principal=10**19 + n if n > 20 else n)
        for n in range(200)
    ]
    assert_quantiles_within_tolerance(spark, book(loan_snapshot=rows))


@pytest.mark.parametrize("source", ["sample_book", "odd_book", "empty_book"])
def test_small_customer_counts_are_exact(spark, request, source):
    folder = request.getfixturevalue(source)
    exact = run_sql(folder, load_statement("exact_overdue_customers"))
    assert_same_rows(approx_overdue_customers(spark, folder), exact)


def test_large_customer_counts_are_within_tolerance_and_ignore_duplicates(spark, book):
    loan_book = LoanBook.from_folder(spark, book())
    df = spark.range(400_000).selectExpr(
        "id AS customer_id",
        "date_add(DATE'2026-05-01', int(id % 4)) AS as_of",
        *(
            "5 AS dpd",
            "355 AS deal_type_id",
            "2L AS office_id",
            "1L AS commercial_type_id",
        ),
    )
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            approx_overdue_customers(
                spark, loan_book.replace(loan_snapshot=snapshot_df)
            )
        )
        for snapshot_df in (df, df.union(df).repartition(5))
    )
    assert [row[2] for row in counts] == pytest.approx(
        [100_000, 200_000, 300_000, 400_000], rel=0.03
    )
    assert counts == counts_with_duplicates
