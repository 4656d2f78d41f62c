"""Tests for lookup joins: broadcast threshold and skew handling."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tastegrid.operators import joins
from tastegrid.operators.joins import Lookup, find_hot_keys, join_lookups
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """A third of the rows are exact duplicates with key 7, and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END"
    return spark.range(0, N_ROWS, numPartitions=48).selectExpr(
        "'x' AS note", f"{key_expr} AS user_id"
    )


@pytest.fixture
def names(spark):
    return Lookup(
        spark.range(1000).selectExpr("id AS user_id", "id * 2 AS name"),
        "user_id",
        max_rows=1000,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(no_broadcast, skewed, names, how):
    salted = join_lookups(skewed, [names], how)
    assert "_salt" in physical_plan(salted)
    assert salted.columns[:2] == skewed.columns
    unsalted = skewed.join(names.table, "user_id", how)
    assert_same_rows(
        salted.groupBy(*salted.columns).count(),
        collect_rows(unsalted.groupBy(*salted.columns).count()),
    )


@pytest.mark.parametrize(
    ("own", "listed"), [("int(user_id)", "user_id"), ("unhex(hex(user_id))",) * 2]
)
def test_salting_supports_narrower_and_binary_join_keys(
    no_broadcast, skewed, names, own, listed
):
    df = skewed.selectExpr(f"{own} AS key")
    lookup_df = names.table.selectExpr(f"{listed} AS key", "name")
    salted = join_lookups(df, [Lookup(lookup_df, "key", names.max_rows)])
    assert "_salt" in physical_plan(salted)
    assert_same_rows(
        salted.groupBy("name").count(),
        collect_rows(df.join(lookup_df, "key").groupBy("name").count()),
    )


def test_hot_keys_are_spread_across_partitions(spark, no_broadcast, skewed, names):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        assert find_hot_keys(skewed, "user_id").keys() == {7, None}
        partition_sizes = (
            join_lookups(skewed, [names], "left").groupBy(spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_sizes.collect()) < N_ROWS / 6


@pytest.mark.parametrize(
    ("limit", "fits"),
    [("1m", True), ("48000", True), ("47999b", False), ("10KB", False)],
)
def test_fits_broadcast_compares_estimated_size_to_threshold(spark, names, limit, fits):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert names.fits_broadcast() == fits


def test_small_lookup_is_broadcast_without_shuffle(skewed, names):
    plan = physical_plan(join_lookups(skewed, [names]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "kept", ["true", "user_id != 7"], ids=["hot keys", "no hot key"]
)
def test_shuffle_join_partitions_scale_with_row_count(
    no_broadcast, monkeypatch, skewed, names, kept
):
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 3000)
    df = skewed.filter(kept)
    joined = join_lookups(df, [names], "left")
    assert joined.select(spark_partition_id()).distinct().count() >= df.count() // 4000
    expected = df.join(names.table, "user_id", "left")
    assert_same_rows(
        joined.groupBy(*joined.columns).count(),
        collect_rows(expected.groupBy(*joined.columns).count()),
    )
