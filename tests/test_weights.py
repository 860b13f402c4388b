from __future__ import annotations

import math

import pytest
from pytest import approx

import tiescope
from tests.networks import TRIANGLE_WITH_TAIL, add_reverse_arcs, star
from tests.support import (
    collect_by_key,
    create_graph,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(scope="module")
def graph(spark):
    return create_graph(
        spark,
        [(1, 2, 3.0), (2, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0), (3, 3, 2.0)],
        isolated=[4],
    )


def test_self_loop_counts_twice_in_degrees_and_strengths(graph):
    assert collect_by_key(tiescope.degrees(graph)) == {1: 2, 2: 1, 3: 3}
    assert collect_by_key(tiescope.degrees(graph, include_isolated=True)) == {
        1: 2,
        2: 1,
        3: 3,
        4: 0,
    }
    assert collect_by_key(tiescope.directed_degrees(graph)) == {
        1: (2, 1),
        2: (1, 1),
        3: (2, 3),
    }
    assert collect_by_key(tiescope.strengths(graph)) == {
        1: (4, 1),
        2: (1, 3),
        3: (4, 5),
    }
    assert collect_by_key(tiescope.neighbor_sets(graph)) == {
        1: [2, 3],
        2: [1],
        3: [1, 3],
    }


def test_weight_shares_and_edge_significance(graph):
    assert collect_by_key(tiescope.weight_shares(graph), 2) == {
        (1, 2): (0.75, 1),
        (1, 3): (0.25, 0),
        (3, 3): (0.5, 0.5),
    }
    assert collect_by_key(tiescope.edge_significance(graph), 2) == {
        (1, 2): (0.25, 1),
        (1, 3): (0.75, 1),
        (3, 3): (0.25, 0.25),
    }


def test_entropy_and_diversity_use_base_ten_and_total_degree(graph):
    assert collect_by_key(tiescope.weighted_entropy(graph)) == approx(
        {1: 0.244219, 2: 0, 3: 0.301030}, abs=1e-6
    )
    assert collect_by_key(tiescope.degree_entropy(graph)) == approx(
        {1: math.log10(2), 2: 0, 3: math.log10(3)}
    )
    assert collect_by_key(tiescope.vertex_diversity(graph)) == approx(
        {1: 0.811278, 2: 1, 3: 0.630930}, abs=1e-6
    )


def test_uniform_weights_give_maximum_diversity(spark):
    uniform_graph = create_graph(spark, add_reverse_arcs(TRIANGLE_WITH_TAIL))
    assert collect_by_key(tiescope.vertex_diversity(uniform_graph)) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }
    alphas = collect_by_key(tiescope.edge_significance(uniform_graph), 2)
    vertex_3_alpha = approx(4 / 9)
    assert alphas == {
        (1, 2): (0.5, 0.5),
        (1, 3): (0.5, vertex_3_alpha),
        (2, 3): (0.5, vertex_3_alpha),
        (3, 4): (vertex_3_alpha, 1),
    }


def test_vertex_diversity_edge_cases(spark):
    extreme_weight_arcs = [
        (7, 8, 8e307),
        (7, 9, 8e307),
        (10, 8, 1e-300),
        (10, 9, 1e-300),
    ]
    arcs = [(2, 1, 1.0), (3, 1, 1.0), (4, 5, 0.3), (6, 4, 1.0), *extreme_weight_arcs]
    diversity = collect_by_key(tiescope.vertex_diversity(create_graph(spark, arcs)))
    assert (diversity[1], diversity[4], diversity[5]) == (0, 0, 1)
    assert (diversity[7], diversity[10]) == approx((1, 1))


def test_arc_significance_uses_source_out_degree(spark):
    raw_graph = create_graph(
        spark,
        [(1, 2), (1, 3), (1, 3), (4, 1), (5, 1, 0.0), (5, 2, 0.0)],
        build=tiescope.build_graph,
    )
    assert [
        alpha for *_, alpha in collect_sorted_rows(tiescope.arc_significance(raw_graph))
    ] == approx([4 / 9, 4 / 9, 4 / 9, 1, 1, 1])


def test_backbone_keeps_only_endpoints_of_retained_edges(spark):
    backbone = tiescope.backbone(
        create_graph(spark, [(0, 1, 100.0), *star(0, range(2, 6))])
    )
    assert collect_sorted_rows(backbone.vertices) == [(0, "0"), (1, "1")]
    assert collect_sorted_rows(backbone.edges) == [
        (0, 1, 100.0, 0.0, approx((4 / 104) ** 4), False)
    ]


def test_hub_neighbors_are_paginated_in_sorted_order(spark):
    leaves = list(range(-2000, 2000))
    star_graph = create_graph(spark, star(5000, leaves))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pages = [
            page
            for vertex, _, page in collect_sorted_rows(
                tiescope.neighbor_pages(star_graph, 700)
            )
            if vertex == 5000
        ]
        assert collect_by_key(tiescope.neighbor_sets(star_graph))[5000] == leaves
    assert pages == [leaves[start : start + 700] for start in range(0, 4000, 700)]
