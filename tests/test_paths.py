"""Tests comparing influence (PageRank), distances and directed reachability with BFS and a direct linear solve."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests import naive, networks
from tests.odd_tables import write_tables
from tests.support import (
    Stopped,
    collect_by_key,
    create_graph,
    collect_sorted_rows,
    session_settings,
    stopping_at,
)
from tiescope import flow_regions, influence, separation
from tiescope.plans import progress
from tiescope.plans.blocks import PACKING_THRESHOLD_KEY
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.queries import paths


def bfs_distances(source, adjacency) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        unvisited = [
            neighbor
            for neighbor in adjacency.get(vertex, ())
            if neighbor not in distances
        ]
        distances |= dict.fromkeys(unvisited, distances[vertex] + 1)
        queue += unvisited
    return distances


def expected_separation(vertex, adjacency) -> tuple:
    distances = [
        distance for distance in bfs_distances(vertex, adjacency).values() if distance
    ]
    return (
        len(distances),
        np.mean(distances) if distances else None,
        sum(1 / distance for distance in distances),
    )


def expected_regions(arcs, vertices) -> dict[int, tuple]:
    successors = defaultdict(set)
    for src, dst, weight in arcs:
        successors[src] |= {dst} if weight else set()
    reachable = {
        vertex: bfs_distances(vertex, successors).keys() for vertex in vertices
    }
    sccs = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in vertices
    }
    main_root = min(vertices, key=lambda vertex: (-len(sccs[vertex]), vertex))
    region_names = {
        (True, True): "main",
        (True, False): "upstream",
        (False, True): "downstream",
        (False, False): "aside",
    }
    return {
        v: (
            min(sccs[v]),
            len(sccs[v]),
            region_names[main_root in reachable[v], v in reachable[main_root]],
        )
        for v in vertices
    }


def test_influence_matches_exact_pagerank_after_resume(spark, tmp_path, monkeypatch):
    rank_sink_arcs = [(3, 41, 0.5), (41, 42, 1.0), (42, 41, 9.0)]
    arcs = [
        *networks.random_arcs(3, range(40), 70),
        *rank_sink_arcs,
        (5, 5, 2.0),
        (43, 0, 0.0),
    ]
    weights = np.zeros((45, 45))
    for (src, dst), weight in naive.max_arc_weights(arcs).items():
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(45) - 0.85 * weights.T / weights.sum(axis=1), np.full(45, 0.15 / 45)
    )
    graph = create_graph(spark, arcs, isolated=range(45))
    with stopping_at(
        monkeypatch, progress, "store_progress", call=3
    ) as initial_calls, pytest.raises(Stopped):
        influence(graph, resume_in=str(tmp_path))
    with stopping_at(monkeypatch, progress, "store_progress", call=0) as resumed_calls:
        assert collect_by_key(
            influence(graph, resume_in=str(tmp_path))
        ) == pytest.approx(dict(enumerate(expected)), rel=1e-3)
    assert resumed_calls[0][1] == initial_calls[-1][1]


def test_packed_influence_matches_exact_pagerank_with_hub(spark, monkeypatch):
    arcs = [
        *networks.random_arcs(3, range(40), 70),
        *((vertex, 7, 2.0) for vertex in range(60)),
        (60, 0, 0.0),
    ]
    weights = np.zeros((62, 62))
    for (src, dst), weight in naive.max_arc_weights(arcs).items():
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(62) - 0.5 * weights.T / weights.sum(axis=1), np.full(62, 0.5 / 62)
    )
    settings = {PACKING_THRESHOLD_KEY: "0", "spark.sql.shuffle.partitions": "3"}
    with session_settings(spark, settings), stopping_at(
        monkeypatch, SkewSafeJoiner, "pinned", call=1
    ):
        actual = collect_by_key(
            influence(
                create_graph(spark, arcs, isolated=range(62)),
                damping=0.5,
                block_rows=50,
            )
        )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-4)


def test_influence_is_uniform_when_all_weights_are_zero(spark, no_broadcast):
    actual = collect_by_key(
        influence(create_graph(spark, [(1, 2, 0.0)], isolated=[3, 4]))
    )
    assert actual == pytest.approx(dict.fromkeys(range(1, 5), 0.25))


def test_separation_is_exact_for_small_components(spark, tmp_path):
    edges = [*networks.KARATE, *networks.path(range(100, 300)), (400, 401), (402, 402)]
    vertices = {500, *(endpoint for edge in edges for endpoint in edge)}
    adjacency = naive.neighbors(edges)
    rows = {
        "vertices": [(vertex, None) for vertex in vertices],
        "arcs": [(*edge, 0.0) for edge in edges],
    }
    actual = collect_by_key(
        paths.compute_degrees_of_separation(
            spark, str(write_tables(tmp_path, rows)), f"{tmp_path}/out"
        )
    )
    assert actual == {
        vertex: pytest.approx(expected_separation(vertex, adjacency))
        for vertex in vertices
    }
    distances = [
        distance
        for vertex in vertices
        for distance in bfs_distances(vertex, adjacency).values()
        if distance
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        pytest.approx((len(distances) / 2, np.mean(distances)))
    ]


def test_separation_is_within_tolerance_for_large_component(spark):
    edges = [
        *networks.random_arcs(0, range(3000), 7000),
        *networks.star(0, range(1, 3000, 9)),
    ]
    actual = collect_by_key(separation(create_graph(spark, edges)))
    adjacency = naive.neighbors(edges)
    ratios = np.array(
        [
            np.divide(actual[vertex], expected_separation(vertex, adjacency))
            for vertex in sorted(adjacency)[::15]
        ]
    )
    assert (ratios[:, 0] == 1).all() and np.abs(ratios - 1).max() < 0.05


def test_separation_avoids_joining_sketches_to_edges_and_preserves_distances_through_hubs(
    spark, monkeypatch
):
    hub_edges = [
        *networks.star(-1, range(200)),
        *networks.star(-2, range(190, 400)),
        (-1, -2),
    ]
    edges = [*hub_edges, *networks.path(range(399, 408)), (500, 501)]
    graph = create_graph(spark, edges)
    adjacency = naive.neighbors(edges)
    with stopping_at(monkeypatch, SkewSafeJoiner, "join_pinned", call=1):
        default_result = collect_by_key(separation(graph))
        small_block_result = collect_by_key(separation(graph, block_rows=150))
    assert (
        small_block_result
        == default_result
        == {
            vertex: pytest.approx(expected_separation(vertex, adjacency), rel=0.05)
            for vertex in adjacency
        }
    )


def test_flow_regions_match_brute_force_on_sparse_directed_graph(spark):
    arcs = [
        *networks.random_arcs(2, range(120), 190),
        (7, 7, 1.0),
        (200, 201, 1.0),
        (201, 200, 0.0),
    ]
    arcs += [
        (src, dst, 1.0)
        for src, dst in [
            (300, 301),
            (301, 302),
            (302, 300),
            (302, 303),
            (303, 304),
            (304, 303),
        ]
    ]
    vertices = {999, *(endpoint for arc in arcs for endpoint in arc[:2])}
    actual = collect_by_key(flow_regions(create_graph(spark, arcs, isolated=vertices)))
    assert (
        actual == expected_regions(arcs, vertices)
        and len({region for *_, region in actual.values()}) == 4
    )


def test_long_cycle_converges_in_few_iterations(spark, monkeypatch):
    cycle_arcs = [(vertex, (vertex + 1) % 500) for vertex in range(500)]
    with stopping_at(monkeypatch, paths.reach, "store", call=30):
        actual = collect_by_key(
            flow_regions(create_graph(spark, [*cycle_arcs, (-1, 3), (4, 600)]))
        )
    assert actual == dict.fromkeys(range(500), (0, 500, "main")) | {
        -1: (-1, 1, "upstream"),
        600: (600, 1, "downstream"),
    }


def test_main_component_tie_break_uses_smallest_id(spark, no_broadcast):
    actual = collect_by_key(
        flow_regions(create_graph(spark, [(2, 1), (1, 3)], isolated=[4]))
    )
    assert actual == {
        1: (1, 1, "main"),
        2: (2, 1, "upstream"),
        3: (3, 1, "downstream"),
        4: (4, 1, "aside"),
    }
