from __future__ import annotations

import pytest

import tiescope
from tests import naive, networks
from tests.support import (
    Stopped,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    stopping_at,
)
from tiescope.plans.progress import CheckpointStore

MIXED_GRAPH = networks.mixed_density_graph()
EXPECTED_CORES = naive.core_numbers(MIXED_GRAPH)


@pytest.fixture(scope="module")
def assorted(spark):
    return create_graph(spark, MIXED_GRAPH)


def test_core_numbers_match_brute_force(assorted):
    assert (
        collect_by_key(tiescope.core_numbers(assorted, include_isolated=False))
        == EXPECTED_CORES
    )


def test_core_numbers_match_with_multiple_blocks_per_band(spark, no_broadcast):
    result_df = tiescope.core_numbers(
        create_graph(spark, networks.KARATE), block_rows=20
    )
    assert collect_by_key(result_df) == naive.core_numbers(networks.KARATE)


def test_core_numbers_survive_cache_eviction_between_iterations(
    spark, no_broadcast, monkeypatch
):
    original_step = CheckpointStore.step
    evicted_rdds = []

    def evict_cache_then_step(*args):
        evicted_rdds.extend(
            rdd.unpersist(True)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        )
        return original_step(*args)

    monkeypatch.setattr(CheckpointStore, "step", evict_cache_then_step)
    result_df = tiescope.core_numbers(create_graph(spark, networks.TRIANGLE_WITH_TAIL))
    assert evicted_rdds and collect_by_key(result_df) == {1: 2, 2: 2, 3: 2, 4: 1}


def test_paths_and_stars_have_core_one_and_parallel_edges_are_ignored(spark):
    edges = [
        *networks.path(range(2000)),
        *networks.star(-1, [-2, -3, -4]),
        *networks.clique([-5, -6, -7]),
        (-8, -8),
    ]
    graph = create_graph(
        spark,
        networks.add_reverse_arcs(edges),
        isolated=[-9],
        build=tiescope.build_undirected,
    )
    expected = {**dict.fromkeys(range(-4, 2000), 1), -5: 2, -6: 2, -7: 2, -8: 0, -9: 0}
    assert collect_by_key(tiescope.core_numbers(graph)) == expected


def test_graph_without_edges_has_core_zero(spark):
    assert collect_by_key(
        tiescope.core_numbers(create_graph(spark, [], isolated=[1, 2]))
    ) == {1: 0, 2: 0}


def test_exact_upper_bounds_converge_in_one_iteration(spark, assorted, monkeypatch):
    bounds_df = frame(spark, EXPECTED_CORES.items(), "id BIGINT, core BIGINT")
    with stopping_at(monkeypatch, CheckpointStore, "step", call=2):
        assert (
            collect_by_key(
                tiescope.core_numbers(
                    assorted, include_isolated=False, upper_bounds=bounds_df
                )
            )
            == EXPECTED_CORES
        )


def test_interrupted_run_resumes_from_last_checkpoint(assorted, tmp_path, monkeypatch):
    with stopping_at(
        monkeypatch, CheckpointStore, "step", call=2
    ) as initial_calls, pytest.raises(Stopped):
        tiescope.core_numbers(assorted, resume_in=str(tmp_path))
    with stopping_at(monkeypatch, CheckpointStore, "step", call=0) as resumed_calls:
        assert (
            collect_by_key(
                tiescope.core_numbers(
                    assorted, include_isolated=False, resume_in=str(tmp_path)
                )
            )
            == EXPECTED_CORES
        )
    assert resumed_calls[0][1] == initial_calls[-1][1]


@pytest.mark.parametrize("factor", [1.2, 1.5])
def test_approx_core_numbers_are_within_approximation_factor(assorted, factor):
    for vertex, (degree, estimate) in collect_by_key(
        tiescope.approx_core_numbers(assorted, factor)
    ).items():
        exact = EXPECTED_CORES.get(vertex, 0)
        assert exact / factor <= estimate <= min(exact * factor, degree)


def test_k_core_is_subgraph_with_core_number_at_least_k(assorted):
    core = tiescope.k_core(assorted, 4)
    expected_adjacency = naive.neighbors(
        [
            (a, b)
            for a, b, _ in MIXED_GRAPH
            if min(EXPECTED_CORES.get(a, 0), EXPECTED_CORES.get(b, 0)) >= 4
        ]
    )
    assert collect_by_key(core.vertices) == {
        vertex: (str(vertex), len(neighbors))
        for vertex, neighbors in expected_adjacency.items()
    }
    assert naive.neighbors(collect_sorted_rows(core.edges)) == expected_adjacency
    assert collect_sorted_rows(
        tiescope.k_core(core, 4).vertices
    ) == collect_sorted_rows(core.vertices)


def test_strength_core_keeps_vertex_exactly_at_threshold(spark):
    threshold_arcs = [(1, 2, 0.1), (2, 1, 0.2), (1, 3, 0.7), (2, 3, 0.7)]
    pruned_arcs = [(1, 4, 0.1), (1, 5, 0.6), (5, 6, 0.6), (2, 7, 1e-9)]
    graph = create_graph(
        spark, [*threshold_arcs, *pruned_arcs, (8, 9, 1e300), (1, 8, 0.0)]
    )
    actual = collect_by_key(tiescope.strength_core(graph, 1))
    assert actual == {1: (1, 3), 2: (1, 2), 3: (1.4, 2), 8: (1e300, 2), 9: (1e300, 1)}
