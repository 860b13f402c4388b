from __future__ import annotations

from itertools import combinations

import pytest
from pytest import approx

import tiescope
from tests import naive, networks
from tests.support import (
    collect_by_key,
    frame,
    create_graph,
    session_settings,
    stopping_at,
)
from tiescope.operators import similarity
from tiescope.operators.contacts import compute_pair_metrics
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import store
from tiescope.plans.sizes import BROADCAST_THRESHOLD_KEY

MIXED_GRAPH = networks.mixed_density_graph()
ADJACENCY = naive.neighbors(MIXED_GRAPH)


@pytest.fixture(scope="module")
def assorted(spark):
    return create_graph(spark, MIXED_GRAPH)


def test_metrics_on_triangle_with_tail(spark):
    graph = create_graph(spark, [*networks.TRIANGLE_WITH_TAIL, (6, 7)], isolated=[5])
    assert collect_by_key(tiescope.triangle_counts(graph)) == {
        1: 1,
        2: 1,
        3: 1,
        4: 0,
        5: 0,
        6: 0,
        7: 0,
    }
    assert collect_by_key(tiescope.clustering_coefficient(graph)) == approx(
        {1: 1, 2: 1, 3: 1 / 3, 4: 1, 6: 1, 7: 1}
    )
    assert collect_by_key(tiescope.social_leaders(graph)) == {
        1: True,
        2: True,
        3: True,
        4: False,
        6: True,
        7: True,
    }
    assert collect_by_key(tiescope.edge_overlap(graph), 2) == {
        (1, 2): 1,
        (1, 3): 0.5,
        (2, 3): 0.5,
        (3, 4): 0,
        (6, 7): None,
    }


def test_vertex_profile_on_karate_club(spark):
    profile = {
        row.id: row
        for row in tiescope.vertex_profile(
            create_graph(spark, networks.KARATE)
        ).collect()
    }
    assert sum(row.triangles for row in profile.values()) == 3 * 45
    assert (profile[1].degree, profile[1].triangles, profile[1].clustering) == (
        16,
        18,
        0.15,
    )
    assert (profile[34].degree, profile[34].triangles, profile[34].clustering) == (
        17,
        15,
        approx(0.110294, abs=1e-6),
    )
    assert {vertex for vertex, row in profile.items() if row.is_leader} == {1, 34}
    assert {vertex for vertex, row in profile.items() if row.core == 4} == {
        1,
        2,
        3,
        4,
        8,
        9,
        14,
        31,
        33,
        34,
    }
    assert {vertex: row.core for vertex, row in profile.items()} == naive.core_numbers(
        networks.KARATE
    )


def test_social_leaders_with_out_direction_ignore_in_neighbors(spark):
    graph = create_graph(
        spark,
        [*networks.TRIANGLE_WITH_TAIL, (4, 5), (6, 3), (5, 5)],
        build=tiescope.build_graph,
    )
    assert collect_by_key(tiescope.social_leaders(graph, direction="out")) == {
        1: True,
        2: True,
        3: True,
        4: True,
        6: False,
    }


def test_each_triangle_is_listed_once_despite_self_loops_and_parallel_edges(spark):
    actual = tiescope.triangles(
        create_graph(spark, MIXED_GRAPH, build=tiescope.build_undirected)
    ).collect()
    expected = [
        (a, b, c)
        for a in ADJACENCY
        for b in ADJACENCY[a]
        for c in ADJACENCY[a] & ADJACENCY[b]
        if a < b < c
    ]
    assert sorted(tuple(sorted(row)) for row in actual) == sorted(expected)


def test_common_neighbors_match_brute_force(assorted):
    expected = {
        (a, b): len(ADJACENCY[a] & ADJACENCY[b])
        for a in ADJACENCY
        for b in ADJACENCY[a]
        if a < b
    }
    assert collect_by_key(tiescope.common_neighbors(assorted), 2) == expected


@pytest.mark.parametrize("k", [3, 5])
def test_k_truss_matches_brute_force_when_initial_low_support_edges_exceed_broadcast_threshold(
    spark, assorted, k
):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "8000"}):
        assert collect_by_key(tiescope.k_truss(assorted, k), 2) == naive.truss(
            MIXED_GRAPH, k
        )


def test_4_truss_skips_neighbor_lookup_for_removed_triangles(spark, monkeypatch):
    arcs = networks.random_arcs(5, [-(2**63), 2**63 - 1, *range(-20, 20)], 260)
    with stopping_at(monkeypatch, SkewSafeJoiner, "join_pinned", call=1):
        actual = collect_by_key(tiescope.k_truss(create_graph(spark, arcs), 4), 2)
    assert actual and actual == naive.truss(arcs, 4)


@pytest.mark.parametrize(
    ("min_overlap", "min_common"), [(0.3, 1), (2 / 3, 2), (1.0, 3)]
)
def test_similar_pairs_match_brute_force(assorted, min_overlap, min_common):
    expected = {}
    for a, b in combinations(sorted(ADJACENCY), 2):
        common = len(ADJACENCY[a] & ADJACENCY[b])
        union_size = len((ADJACENCY[a] | ADJACENCY[b]) - {a, b})
        if common >= min_common and common / union_size >= min_overlap:
            expected[a, b] = (common, common / union_size, b in ADJACENCY[a])
    assert (
        collect_by_key(
            tiescope.similar_pairs(assorted, min_overlap, min_common, chunk_size=5), 2
        )
        == expected
    )


def test_similar_pairs_prunes_candidates_with_low_and_high_degree_common_neighbors(
    spark, monkeypatch
):
    arcs = networks.random_arcs(4, range(300), 1500)
    arcs += [
        edge for hub in (-1, -2, -3) for edge in networks.star(hub, range(306))
    ] + [(300, 301)]
    adjacency, expected = naive.neighbors(arcs), {}
    for a, b in combinations(sorted(adjacency), 2):
        common = len(adjacency[a] & adjacency[b])
        union_size = len((adjacency[a] | adjacency[b]) - {a, b})
        if common >= 3 and common / union_size >= 0.5:
            expected[a, b] = (common, common / union_size, b in adjacency[a])
    with stopping_at(monkeypatch, similarity, "_compare_chunks", call=0) as calls:
        assert (
            collect_by_key(tiescope.similar_pairs(create_graph(spark, arcs)), 2)
            == expected
        )
    assert calls[0][1].count() < 5 * len(expected)


def test_pair_metrics_handle_linked_unlinked_and_unknown_vertices(spark):
    pairs_df = store(frame(spark, [(1, 2), (1, 4), (4, 99)], "src BIGINT, dst BIGINT"))
    metrics_df = compute_pair_metrics(
        create_graph(spark, networks.TRIANGLE_WITH_TAIL), pairs_df
    )
    actual = collect_by_key(
        metrics_df.select(
            "src", "dst", "common", "overlap", "allocation", "is_linked", "dst_degree"
        ),
        2,
    )
    assert actual == {
        (1, 2): (1, 1, 1 / 3, True, 2),
        (1, 4): (1, 0.5, 1 / 3, False, 1),
        (4, 99): (0, 0, 0, False, 0),
    }
