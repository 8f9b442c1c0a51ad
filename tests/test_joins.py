"""Tests for lookup joins, upserts and ordering, with and without key skew."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc

from halfstar.operators import frames
from halfstar.operators.frames import repeat_rows, create_small_df
from halfstar.operators.joins import find_hot_keys, lookup
from halfstar.operators.merge import upsert
from halfstar.operators.ordering import add_running_total, top_k
from tests.comparison import max_partition_size, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with 32 shuffle partitions and no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session, hot_key):
    """Return 30,000 rows, a third of which have the key ``hot_key``."""
    return session.range(0, 30_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 2000) AS k"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "-1", "NULL"])
def test_salted_lookup_matches_plain_join(awkward_spark, how, hot):
    skewed_df = make_skewed_df(awkward_spark, hot)
    lookup_df = awkward_spark.range(1000).selectExpr(
        "nullif(id, 0) AS k", "id * 2 AS v"
    )
    renamed_df = lookup_df.withColumnRenamed("k", "other")
    expected_df = skewed_df.join(
        renamed_df, col("k").eqNullSafe(col("other")), how
    ).drop("other")
    assert collect_sorted_rows(
        lookup(skewed_df, lookup_df, ["k"], how, nullable=["k"])
    ) == collect_sorted_rows(expected_df)


def test_lookup_is_null_safe_only_for_nullable_keys(spark):
    df = spark.sql("SELECT int(NULL) AS k")
    lookup_df = spark.sql("SELECT int(NULL) AS k, 1 AS v")
    assert collect_sorted_rows(lookup(df, lookup_df, ["k"])) == [(None, None)]
    assert collect_sorted_rows(lookup(df, lookup_df, ["k"], nullable=["k"])) == [
        (None, 1)
    ]


def test_lookup_distributes_hot_key_across_partitions(cluster_like):
    skewed_df = make_skewed_df(cluster_like, "7")
    lookup_df = cluster_like.range(2000).selectExpr("id AS k", "1 AS v")
    assert max_partition_size(skewed_df.join(lookup_df, "k")) >= 10_000
    assert max_partition_size(lookup(skewed_df, lookup_df, ["k"])) < 3000


def test_lookup_distributes_hot_key_from_single_user_and_input_partition(cluster_like):
    skewed_df = cluster_like.range(0, 30_000, 1, 1).selectExpr(
        "1L AS user_id",
        "map(1, 2) AS extra",
        "if(id % 3 = 0, 7, id) AS k",
        "id AS rated_at",
    )
    assert (
        max_partition_size(lookup(skewed_df, cluster_like.range(2000).toDF("k"), ["k"]))
        < 3000
    )


def test_uniform_distribution_has_no_hot_keys(cluster_like):
    assert find_hot_keys(cluster_like.range(100_000), ["id"]) is None


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(100_000)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, spark.range(10), ["id"]))
    assert "Broadcast" not in get_physical_plan(lookup(df, spark.range(10**9), ["id"]))
    assert "Broadcast" not in get_physical_plan(
        lookup(df, spark.range(6 * 10**6), ["id"], few_keys=True)
    )


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_upsert_keeps_latest_row_and_is_idempotent(request, session):
    spark = request.getfixturevalue(session)
    schema = "k INT, at INT"
    target_df = create_small_df(spark, [(1, 5), (2, None), (3, 5)], schema)
    updates_df = create_small_df(
        spark, [(1, 4), (1, None), (2, 0), (4, 1), (4, 1)], schema
    )
    merged_df = upsert(target_df, updates_df, ["k"], ["at"])
    assert collect_sorted_rows(merged_df) == [(1, 5), (2, 0), (3, 5), (4, 1)]
    assert collect_sorted_rows(
        upsert(merged_df, updates_df, ["k"], ["at"])
    ) == collect_sorted_rows(merged_df)


def test_running_total_accumulates_across_partitions(cluster_like):
    result_df, total = add_running_total(
        cluster_like.range(500), [desc("id")], col("id"), "so_far"
    )
    assert total == sum(range(500))
    assert collect_sorted_rows(result_df) == [
        (n, sum(range(n, 500))) for n in range(500)
    ]
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_repeat_rows_distributes_large_counts_across_tasks(cluster_like, monkeypatch):
    monkeypatch.setattr(frames, "RUN_LENGTH", 10)
    df = create_small_df(cluster_like, [(0,), (1,), (10,), (1001,)], "times BIGINT")
    repeated_df = repeat_rows(df, col("times"), "copy")
    assert collect_sorted_rows(repeated_df) == [
        (n, i + 1) for n in (1, 10, 1001) for i in range(n)
    ]
    assert max_partition_size(repeated_df) < 200
