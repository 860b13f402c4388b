"""Tests for Louvain pre- and post-processing: multilayer vertex ID assignment and per-vertex community labels."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tests import networks
from tests.support import (
    collect_by_key,
    frame,
    create_graph,
    create_memberships_df,
    collect_sorted_rows,
    get_shuffle_file_sizes,
)
from tiescope import louvain, louvain_hierarchy
from tiescope.graph import Graph
from tiescope.operators import build
from tiescope.operators.louvain import _LouvainSearch
from tiescope.operators.timeline import weekly_communities
from tiescope.plans.scratch import materialize

NUM_MEMBERS = 2**15


def shuffle_bytes_since(spark, files_before) -> int:
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in files_before
    )


def create_vertex_pairs_df(spark, *extra_exprs: str):
    endpoint_exprs = ("xxhash64(2 * id) AS src", "xxhash64(2 * id + 1) AS dst")
    return spark.range(0, NUM_MEMBERS // 2, 1, 4).selectExpr(
        *endpoint_exprs, *extra_exprs
    )


def test_vertices_are_not_reshuffled_per_level(spark, no_broadcast, monkeypatch):
    community_sizes = [1, 64, 128, 256, 512, 1024, 2048]
    groupings = [
        (
            spark.range(0, NUM_MEMBERS, prev_size, 4).selectExpr(
                "id", f"id - id % {size} AS community"
            ),
            NUM_MEMBERS // prev_size,
        )
        for prev_size, size in pairwise(community_sizes)
    ]
    monkeypatch.setattr(_LouvainSearch, "groupings", lambda search: groupings)
    files_before = get_shuffle_file_sizes(spark)
    actual = collect_by_key(
        louvain(
            Graph(
                spark.range(0, NUM_MEMBERS, 1, 4),
                create_graph(spark, [(0, 1)]).edges,
                merged=True,
            )
        )
    )
    assert shuffle_bytes_since(spark, files_before) / NUM_MEMBERS < 50
    assert actual == {
        vertex: vertex - vertex % community_sizes[-1] for vertex in range(NUM_MEMBERS)
    }


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_labels_resolve_when_representative_node_changes_community(
    spark, monkeypatch, depth
):
    assignments = [
        {1: 2, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7},
        {1: 1, 2: 2, 3: 3, 4: 5, 5: 4, 7: 4},
        {1: 2, 2: 1, 3: 1, 4: 4, 5: 5},
        {1: 4, 2: 1, 4: 4, 5: 1},
    ]
    expected_labels = [
        [1, 2, 3, 4, 5, 5, 7, 8],
        [1, 2, 3, 4, 5, 5, 5, 8],
        [1, 2, 1, 4, 5, 5, 5, 8],
        [1, 2, 1, 2, 1, 1, 1, 8],
    ]
    groupings = [
        (create_memberships_df(spark, level), len(level))
        for level in assignments[:depth]
    ]
    monkeypatch.setattr(_LouvainSearch, "groupings", lambda search: groupings)
    graph = create_graph(spark, networks.path(range(1, 8)), isolated=[8]).stored()
    assert collect_by_key(louvain(graph)) == dict(
        enumerate(expected_labels[depth - 1], 1)
    )
    assert collect_sorted_rows(louvain_hierarchy(graph)) == [
        (level + 1, vertex, label)
        for level in range(depth)
        for vertex, label in enumerate(expected_labels[level], 1)
    ]


def test_weekly_communities_are_labelled_in_single_pass(
    spark, no_broadcast, monkeypatch
):
    files_before = {}

    def fake_groupings(search):
        grouping_df = materialize(
            search._first.links.selectExpr("id", "greatest(id, nbr) AS community")
        )
        files_before.update(get_shuffle_file_sizes(spark))
        return [(grouping_df, NUM_MEMBERS)]

    monkeypatch.setattr(_LouvainSearch, "groupings", fake_groupings)
    events_df = create_vertex_pairs_df(
        spark, "TIMESTAMP_NTZ '2025-01-07 12:00:00' AS event_time"
    )
    actual = collect_by_key(weekly_communities(events_df).select("id", "community"))
    assert shuffle_bytes_since(spark, files_before) / NUM_MEMBERS < 40
    assert actual == {
        vertex: min(pair)
        for pair in collect_sorted_rows(create_vertex_pairs_df(spark))
        for vertex in pair
    }


@pytest.mark.parametrize("buckets", [1, 16, 2**24])
def test_multilayer_edges_reference_unique_per_layer_vertex_ids(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(build, "_ID_BUCKETS", buckets)
    edges = sorted((src, dst, layer) for src, dst in networks.KARATE for layer in "ab")
    edges_with_nulls = [(None, 1, "a"), (1, None, "a"), (1, 2, None)]
    graph = build.build_multilayer_graph(
        frame(spark, edges + edges_with_nulls, "src BIGINT, dst BIGINT, layer STRING"),
        "layer",
    )
    ids = collect_by_key(graph.vertices.select("member", "layer", "id"), 2)
    assert len(set(ids.values())) == len(ids)
    assert collect_sorted_rows(graph.edges) == sorted(
        (ids[src, layer], ids[dst, layer], layer) for src, dst, layer in edges
    )
