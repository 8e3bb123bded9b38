"""Tests of the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.operators.components import connected_components
from rollbook.operators.history import (
    expand_runs,
    merge_runs,
    pack_days,
    split_runs,
    unpack_days,
)
from rollbook.operators.repeats import repeat_rows
from rollbook.operators.running_total import with_running_total
from tests.comparing import collect_sorted_rows

READINGS_SCHEMA = "deal_id long, branch_id long, as_of date, x int, y int"

# Generate date ranges that can overlap and span a year-end or a leap day.
run_specs_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.dates(date(2027, 12, 1), date(2028, 3, 5)),
        st.integers(1, 70),
        st.sampled_from([None, 0, 1]),
        st.sampled_from([None, 5]),
    ),
    min_size=4,
    max_size=20,
)


def expand_to_daily_rows(run_specs):
    return [
        (deal_id, 1, start_date + timedelta(n), x, y)
        for deal_id, start_date, length, x, y in run_specs
        for n in range(length)
    ]


def brute_force_runs(rows):
    readings_by_key = defaultdict(set)
    for deal_id, branch_id, as_of, *values in rows:
        readings_by_key[deal_id, branch_id, as_of].add(tuple(values))
    runs = []
    for (deal_id, branch_id, as_of), readings in sorted(readings_by_key.items()):
        if (
            as_of.day > 1
            and readings_by_key.get((deal_id, branch_id, as_of - timedelta(1)))
            == readings
        ):
            runs[-1][3] += 1
        else:
            merged = [
                max(set(column) - {None}, default=None) for column in zip(*readings)
            ]
            runs.append([deal_id, branch_id, as_of, 1, *merged])
    return list(map(tuple, runs))


@settings(max_examples=12, deadline=None, derandomize=True)
@given(run_specs_strategy)
def test_merge_runs_matches_brute_force(spark, run_specs):
    rows = expand_to_daily_rows(run_specs)
    assert collect_sorted_rows(
        merge_runs(spark.createDataFrame(rows, READINGS_SCHEMA))
    ) == brute_force_runs(rows)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(run_specs_strategy)
def test_pack_unpack_round_trip_returns_distinct_rows(spark, run_specs):
    df = spark.createDataFrame(expand_to_daily_rows(run_specs), READINGS_SCHEMA)
    assert collect_sorted_rows(
        unpack_days(pack_days(df)), *df.columns
    ) == collect_sorted_rows(df.distinct())


@settings(max_examples=3, deadline=None, derandomize=True)
@given(run_specs_strategy)
def test_split_runs_preserves_daily_rows(spark, run_specs):
    runs_df = merge_runs(
        spark.createDataFrame(expand_to_daily_rows(run_specs), READINGS_SCHEMA)
    )
    split_df = split_runs(runs_df, "x = 1")
    assert split_df.where("x = 1 AND days > 1").isEmpty()
    expected, actual = (
        collect_sorted_rows(expand_runs(df).drop("day_of_run"))
        for df in (runs_df, split_df)
    )
    assert actual == expected


def brute_force_connected_components(edges):
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted(sorted(group) for group in groups if len(group) > 1)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(1500)),
        *((5000, leaf) for leaf in range(4000, 4800)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)),
        *[(2**63 - 1, -(2**63))] * 3,
        (9000, 9000),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == brute_force_connected_components(
        edges
    )


def test_running_total_accumulates_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(7)
    keys = sorted(
        {(rng.choice([1, 1, 2]), rng.getrandbits(63) - 2**62) for _ in range(900)}
    )
    amounts = [Decimal(rng.randrange(10**22)).scaleb(-6) for _ in keys]
    rows = [(*key, amount) for key, amount in zip(keys, amounts)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b long, owed decimal(26,6)")
    totals_df = with_running_total(df, ["a", "b"], "owed")
    assert collect_sorted_rows(totals_df, "a", "b", "running_total", "grand_total") == [
        (*key, running_total, sum(amounts))
        for key, running_total in zip(keys, accumulate(amounts))
    ]


@pytest.mark.parametrize("order_by", [(), ("name",)])
def test_repeat_rows_distributes_copies_across_partitions(spark, order_by):
    repeat_counts = {"c": 1, "b": 80_001, "a": 10_000}
    counts_df = spark.createDataFrame(
        list(repeat_counts.items()), "name string, times long"
    )
    repeated_df = repeat_rows(counts_df, "times", order_by).withColumn(
        "task", F.spark_partition_id()
    )
    names, partition_ids = repeated_df.toArrow().to_pydict().values()
    assert Counter(names) == repeat_counts
    assert max(Counter(partition_ids).values()) <= 30_000
    assert names == sorted(names) or not order_by
