"""Tests for ranking, running totals and key operators, checked against plain Python results."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc

from region_risk.operators.keys import enforce_unique_keys, get_latest_per_key
from region_risk.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    get_top_n,
    get_top_n_per_group,
)
from region_risk.operators.weeks import filter_last_n_weeks
from tests.building import saturday
from tests.comparing import assert_rows_equal


@pytest.fixture
def many_slices(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "9")


def test_running_totals_accumulate_across_partitions(table, many_slices):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(rng.choice(keys), n, rng.randint(-3, 9)) for n in range(600)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), key=lambda r: r[0]
    ):
        group = list(group)
        totals = list(accumulate(amount for *_, amount in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]

    df = table("key string, n int, amount int", rows)
    assert_rows_equal(
        with_running_totals(df, [desc("n")], {"total": col("amount")}, ["key"]),
        expected,
    )


def test_row_numbers_follow_code_point_order(table, many_slices):
    names = ["a", "B", "É", "z", "\uff5e", "🕊", "a b", "ab"]
    numbered_df = with_row_numbers(
        table("name string", [(name,) for name in names]), ["name"], "n"
    )
    assert_rows_equal(
        numbered_df,
        [(name, n, len(names)) for n, name in enumerate(sorted(names), start=1)],
    )


def test_row_numbers_handle_empty_input(table):
    assert with_row_numbers(table("name string", []), ["name"], "n").isEmpty()


def test_top_n_per_group_and_overall(table):
    df = table("key string, n int", [("a", 1), ("a", 3), ("a", 2), ("b", 7)])
    per_group_df = get_top_n_per_group(df, ["key"], [desc("n")], 2)
    assert_rows_equal(per_group_df, [("a", 3, 1), ("a", 2, 2), ("b", 7, 1)])
    assert_rows_equal(get_top_n(df, [-col("n")], 2), [(1, "b", 7), (2, "a", 3)])


def test_latest_per_key_preserves_nulls(table):
    df = table("key string, version int, value int", [("a", 2, None), ("a", 1, 5)])
    assert_rows_equal(get_latest_per_key(df, ["key"], "version"), [("a", 2, None)])


def test_enforce_unique_keys_raises_on_duplicates(table):
    with pytest.raises(SparkRuntimeException, match="more than one row per key: a"):
        enforce_unique_keys(
            table("key string", [("a",), ("a",), ("b",)]), ["key"]
        ).collect()


def test_filter_last_n_weeks_counts_distinct_weeks(table):
    df = table("week date", [(saturday(n),) for n in (0, 5, 9, 9)])
    assert_rows_equal(filter_last_n_weeks(df, 2), [(saturday(n),) for n in (5, 9, 9)])
    assert filter_last_n_weeks(df, 8).count() == 4
