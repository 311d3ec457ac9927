"""Data skew tests: with a third of all rows on one key, results stay exact and that key is split across tasks."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_executed_plan, session_settings, collect_sorted
from tickloom.operators.joins import (
    MAX_GROUP_ROWS_KEY,
    join_copartitioned,
    join_skew_aware,
    join_group_summary,
    large_groups,
    anti_join_existing,
)
from tickloom.operators.ordering import (
    with_group_row_numbers,
    sort_order,
    with_average_ranks,
    with_global_row_number,
)
from tickloom.operators.relational import top_n_distinct_per_key

ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_huge):
    """A DataFrame where a third of the keys are null, half of the values are tied at 0, and some values are null."""
    df = spark.range(0, ROWS, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id % 200) AS key",
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 97 END AS value",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield df


def max_partition_fraction(df) -> float:
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_large_groups_returns_only_skewed_keys(skewed):
    assert collect_sorted(large_groups(skewed, ["key"]).select("key")) == [(None,)]
    assert large_groups(skewed, ["id"]) is None
    assert large_groups(skewed.where("false"), ["key"]) is None


def test_key_above_max_group_rows_is_split_even_with_few_partitions(spark):
    df = spark.range(0, 100_000, 1, 6).selectExpr(
        "if(id % 10 = 0, -1, id % 1000) AS key", "id"
    )
    assert large_groups(df, ["key"]) is None
    with session_settings(
        spark,
        {
            MAX_GROUP_ROWS_KEY: 5000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        hot_key_df = with_group_row_numbers(df, ["key"], "id").where("key = -1")
        assert (
            hot_key_df.where("id = 10 * row_no").count() == 10_000
            and max_partition_fraction(hot_key_df) < 0.3
        )


def test_anti_join_prefilters_existing_rows_by_hash_for_small_batch(spark):
    batch = create_df(
        spark, [(1, -0.0), (1, -0.0), (2, None), (3, 3.0)], "key int, value double"
    )
    new_rows = anti_join_existing(
        batch,
        spark.range(10**6).selectExpr("id AS key", "if(id = 2, NULL, 0D) AS value"),
    )
    assert re.search(
        r"BroadcastHashJoin \[xxhash64.*LeftSemi", get_executed_plan(new_rows)
    )
    assert collect_sorted(new_rows) == [(3, 3)]


def test_group_row_numbers_match_pandas(skewed):
    numbered = with_group_row_numbers(
        skewed.union(skewed.limit(900)),
        ["key"],
        "id",
        {"early": "sum(if(row_no < 5, id, 0))"},
    )
    actual, expected = (
        df.toArrow().to_pandas().sort_values("id") for df in (numbered, skewed)
    )
    groups = expected.groupby("key", dropna=False)["id"]
    assert actual["row_no"].tolist() == groups.cumcount().tolist()
    assert actual["row_count"].tolist() == groups.transform("size").tolist()
    assert (
        actual["early"].tolist()
        == groups.transform(lambda ids: ids.head(5).sum()).tolist()
    )
    assert max_partition_fraction(numbered) < 0.15


def test_average_ranks_match_pandas(skewed):
    ranked = with_average_ranks(
        skewed, "key", "id", {"by_value": "value", "by_id": "id"}
    )
    actual = ranked.toArrow().to_pandas()
    for name in ("value", "id"):
        values = actual.groupby("key", dropna=False)[name]
        pd.testing.assert_series_equal(
            actual[f"by_{name}"], values.rank(), check_names=False
        )
        pd.testing.assert_series_equal(
            actual[f"by_{name}_pct"], values.rank(pct=True), check_names=False
        )
    assert len(actual) == ROWS
    assert max_partition_fraction(ranked) < 0.15


def test_ties_get_average_rank(spark):
    df = create_df(
        spark,
        [(1, *pair) for pair in enumerate([10, 20, 20, 30, None])],
        "day int, member int, value int",
    )
    ranked = with_average_ranks(df, "day", "member", {"rank": "value"})
    assert collect_sorted(ranked.select("rank", "rank_pct")) == [
        (1, 0.25),
        (2.5, 0.625),
        (2.5, 0.625),
        (4, 1),
        (None, None),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(skewed):
    actual = (
        with_global_row_number(
            skewed, sort_order(["value", "id"], descending=["value"])
        )
        .toArrow()
        .to_pandas()
    )
    assert actual.sort_values(["value", "id"], ascending=[False, True])[
        "position"
    ].tolist() == list(range(1, ROWS + 1))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join(spark, skewed, how):
    lookup = spark.range(-1, 150).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS looked_up"
    )
    joined = join_skew_aware(skewed, lookup, ["key"], how, spread_by=["id"])
    expected = skewed.join(
        lookup.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert collect_sorted(joined) == collect_sorted(expected)
    assert max_partition_fraction(joined) < 0.2


def test_group_summary_join_detects_skew_without_recounting(skewed, monkeypatch):
    monkeypatch.delattr("tickloom.operators.joins.large_groups")
    summary = skewed.groupBy("key").agg(
        F.count("*").alias("_rows"), F.min("id").alias("first_id")
    )
    joined = join_group_summary(skewed, summary, ["key"], spread_by=["id"])
    assert collect_sorted(joined) == collect_sorted(
        skewed.selectExpr("*", "min(id) OVER (PARTITION BY key) AS first_id")
    )
    assert max_partition_fraction(joined) < 0.2


def test_anti_join_spreads_heavily_duplicated_rows_across_partitions(spark, skewed):
    new_rows = anti_join_existing(
        skewed.selectExpr("string(key) AS key"), spark.range(7, 8).toDF("key")
    )
    assert collect_sorted(new_rows) == collect_sorted(
        skewed.select("key").where("key IS DISTINCT FROM 7")
    )
    assert max_partition_fraction(new_rows) < 0.2


def test_top_n_limits_rows_before_each_shuffle_and_deduplicates(skewed):
    top_n = top_n_distinct_per_key(skewed.drop("id"), ["key"], sort_order(["value"]), 2)
    assert (
        get_executed_plan(top_n).count("Partial")
        == get_executed_plan(top_n).count("Exchange")
        == 2
    )
    assert [row for row in collect_sorted(top_n) if row[0] is None] == [
        (None, 0, 1),
        (None, 1, 2),
    ]


def test_copartitioned_join_matches_left_join(spark):
    left = create_df(
        spark,
        [("a", 1, 11), ("a", 3, 13), ("a", 4, 14), ("b", 4, 15)],
        "key string, day int, ours int",
    )
    right = create_df(
        spark,
        [("a", 1, 21), ("a", 2, 22), ("a", 4, 24), ("c", 1, 25)],
        "key string, day int, theirs int",
    )
    assert collect_sorted(
        join_copartitioned(left, right, "key", "day")
    ) == collect_sorted(left.join(right, ["key", "day"], "left"))
    with pytest.raises(ValueError, match="Both sides"):
        join_copartitioned(left, left, "key", "day")
