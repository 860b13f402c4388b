"""Tests for the shared query plan helpers: correctness, and task balance under key skew."""

from __future__ import annotations

import math
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import (
    collect_by_key,
    frame,
    create_graph,
    create_memberships_df,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)
from tiescope import build_directed, edge_profile, edge_significance
from tiescope.operators.triangles import build_forward_adjacency
from tiescope.plans.lookup import (
    SkewSafeJoiner,
    lookup_join,
    sum_and_join_prepartitioned,
)
from tiescope.plans.ordering import add_running_totals, get_top_rows
from tiescope.plans.scratch import store
from tiescope.plans.sizes import (
    BROADCAST_THRESHOLD_KEY,
    can_broadcast,
    estimate_max_size,
)
from tiescope.queries import degrees, weights

NUM_ROWS = 60_000


@pytest.fixture
def fixed_partitions(spark, no_broadcast):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "id AS value"
    )


def largest_task_share(df) -> float:
    partition_sizes = collect_by_key(df.groupBy(spark_partition_id()).count()).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_plain_join(spark, no_broadcast, skewed, how, first_key):
    lookup_df = spark.range(first_key, 4000).selectExpr(
        "id AS key", "explode(array(1, 2)) AS extra"
    )
    salted_df = SkewSafeJoiner(skewed.select("key")).join(skewed, lookup_df, "key", how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert "_salt_key" in get_executed_plan(salted_df)
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == plain_df.selectExpr(*checksum_exprs).first()
    )


def test_hot_key_is_spread_across_partitions_even_with_duplicate_rows(
    spark, fixed_partitions, skewed
):
    lookup_df = spark.range(5000).toDF("key")
    assert largest_task_share(skewed.join(lookup_df, "key")) >= 0.5
    assert (
        largest_task_share(lookup_join(skewed, lookup_df, "key", size=math.inf)) < 0.3
    )
    assert (
        largest_task_share(
            lookup_join(skewed.select("key"), lookup_df, "key", size=math.inf)
        )
        < 0.3
    )


def test_sum_and_join_prepartitioned_matches_aggregate_then_join(
    spark, no_broadcast, skewed
):
    df = skewed.selectExpr("key", "value % 7 AS kind", "value")
    lookup_df = spark.range(4000).selectExpr(
        "id AS key", "-id AS extra", f"if(id = 0, {NUM_ROWS // 2}, 12) AS uses"
    )
    joined_df = sum_and_join_prepartitioned(
        df, "value", lookup_df, "key", "uses", 2 * NUM_ROWS, math.inf
    )
    expected_df = (
        df.groupBy("key", "kind")
        .sum("value")
        .join(lookup_df.drop("uses"), "key", "left")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_hub_vertex_does_not_skew_edge_significance_partitions(spark, fixed_partitions):
    graph = build_directed(
        spark.range(NUM_ROWS),
        spark.range(1, NUM_ROWS).selectExpr("id AS src", f"{NUM_ROWS - 1}L AS dst"),
    )
    assert largest_task_share(graph.edges) < 0.35
    assert largest_task_share(edge_significance(graph)) < 0.35


def test_edge_profile_shuffles_edges_once_per_endpoint(spark, no_broadcast):
    profile_df = edge_profile(
        create_graph(spark, [(1, 2), (2, 3), (3, 1)]),
        create_memberships_df(spark, {1: 7, 2: 7}),
    )
    assert sorted(
        re.findall(
            r"Exchange hashpartitioning\((src|dst)#\d+L, \d+\)",
            get_executed_plan(profile_df),
        )
    ) == ["dst", "src"]


def test_pinned_dataframe_is_not_reshuffled(spark, fixed_partitions, skewed):
    joiner = SkewSafeJoiner(skewed.select("key"))
    with joiner.pinned(skewed, "key") as cached_df:
        joined_df = joiner.join(cached_df, spark.range(5000).toDF("key"), "key")
        assert joined_df.count() == NUM_ROWS
        assert (
            "Exchange"
            not in get_executed_plan(joined_df).partition("InMemoryTableScan")[0]
        )
    assert not cached_df.is_cached


def test_broadcast_requires_known_size_below_threshold(spark):
    labels_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS label")
    assert not can_broadcast(spark, estimate_max_size(labels_df, 100))
    assert 100_000 < store(labels_df).size < 110_000
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "2000"}):
        assert can_broadcast(spark, estimate_max_size(labels_df.select("id"), 100))
        assert not can_broadcast(spark, estimate_max_size(labels_df.select("id"), 200))


def test_star_graph_has_no_forward_wedges(spark):
    star_graph = build_directed(
        spark.range(NUM_ROWS),
        spark.range(1, NUM_ROWS).selectExpr("0L AS src", "id AS dst"),
    )
    assert build_forward_adjacency(star_graph).metrics["wedges"] == 0


def test_running_totals_accumulate_across_range_partitions(spark, fixed_partitions):
    df = spark.range(500).selectExpr("id", "id % 7 AS n")
    totals_df = add_running_totals(df, desc("id"), total="n")
    assert "SinglePartition" not in get_executed_plan(totals_df)
    descending_ids = range(499, -1, -1)
    assert collect_by_key(totals_df.select("id", "total")) == dict(
        zip(descending_ids, accumulate(i % 7 for i in descending_ids))
    )


def test_get_top_rows_uses_per_partition_top_k(spark):
    top_df = get_top_rows(
        frame(spark, [(1, 5), (2, 9), (3, 5)], "id INT, n INT"), 2, desc("n"), "id"
    )
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df) == [(1, 2, 9), (2, 1, 5)]


def test_scans_prune_unused_columns(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    unweighted_plan = get_executed_plan(degrees.degrees(spark, data_dir))
    weighted_plan = get_executed_plan(weights.vertex_diversity(spark, data_dir))
    assert (
        "ReadSchema: struct<src:bigint,dst:bigint>" in unweighted_plan
        and "weight:double" not in unweighted_plan
    )
    assert "label:string" not in unweighted_plan + weighted_plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in weighted_plan
    assert weighted_plan.count("arcs.parquet") == 1
