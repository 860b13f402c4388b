from __future__ import annotations

import pytest
from pytest import approx

import tiescope
from tests import naive, networks
from tests.support import (
    collect_by_key,
    create_graph,
    create_memberships_df,
    collect_sorted_rows,
)
from tiescope.operators.communities import contract_communities
from tiescope.operators.schemes import compare_schemes

TRIANGLE_WITH_TAIL_ARCS = networks.add_reverse_arcs(networks.TRIANGLE_WITH_TAIL)
WEIGHTED_ARCS = [(1, 2, 3.0), (2, 1, 1.0), (1, 3, 1.0), (3, 3, 2.0)]
RANDOM_ARCS = networks.random_arcs(1, range(40), 200)


@pytest.mark.parametrize(
    ("arcs", "communities", "weighted", "expected"),
    [
        pytest.param(
            networks.add_reverse_arcs(networks.KARATE),
            networks.KARATE_CLUBS,
            False,
            0.358235,
            id="karate",
        ),
        pytest.param(
            TRIANGLE_WITH_TAIL_ARCS,
            {1: 0, 2: 0, 3: 0, 4: 1},
            False,
            -0.03125,
            id="tail apart",
        ),
        pytest.param(
            TRIANGLE_WITH_TAIL_ARCS,
            {1: 3, 2: 3},
            False,
            -0.15625,
            id="the unassigned stand alone",
        ),
        pytest.param(WEIGHTED_ARCS, {1: 0, 2: 0, 3: 1}, True, 32 / 81, id="weighted"),
        pytest.param(
            WEIGHTED_ARCS,
            {1: 0, 2: 0, 3: 1},
            False,
            0.32,
            id="weights ignored throughout",
        ),
        pytest.param(
            RANDOM_ARCS, dict.fromkeys(range(40), 0), True, 0, id="one community"
        ),
        pytest.param([(1, 2, 0.0)], {1: 0}, True, None, id="no weight"),
        pytest.param([], {1: 0}, False, None, id="no edges"),
    ],
)
def test_modularity(spark, arcs, communities, weighted, expected):
    (row,) = tiescope.modularity(
        create_graph(spark, arcs), create_memberships_df(spark, communities), weighted
    ).collect()
    assert row.modularity == approx(expected, abs=1e-6)


def test_contributions_sum_to_modularity_and_contraction_preserves_it(spark):
    communities = {vertex: vertex % 4 for vertex in range(40)}
    graph = create_graph(spark, RANDOM_ARCS)
    memberships_df = create_memberships_df(spark, communities)
    expected = approx(naive.modularity(naive.max_arc_weights(RANDOM_ARCS), communities))
    assert (
        sum(
            row.contribution
            for row in tiescope.community_stats(graph, memberships_df, True).collect()
        )
        == expected
    )
    contracted = contract_communities(graph, memberships_df)
    assert (
        tiescope.modularity(contracted, create_memberships_df(spark, {}), True)
        .first()
        .modularity
        == expected
    )
    assert collect_by_key(contracted.vertices) == dict.fromkeys(range(4), 10)


def test_best_moves_match_brute_force(spark):
    communities = {vertex: vertex % 5 for vertex in range(36)}
    arc_weights = naive.max_arc_weights(RANDOM_ARCS)
    expected = {}
    baseline = naive.modularity(arc_weights, communities)
    for vertex, neighbors in naive.neighbors(RANDOM_ARCS).items():
        targets = sorted(
            {communities[neighbor] for neighbor in neighbors if neighbor in communities}
        )
        gains = {
            target: naive.modularity(arc_weights, {**communities, vertex: target})
            - baseline
            for target in targets
        }
        if vertex in communities and max(gains.values(), default=0) > 1e-12:
            expected[vertex] = (
                communities[vertex],
                max(gains, key=gains.get),
                approx(max(gains.values())),
            )
    assert (
        collect_by_key(
            tiescope.best_moves(
                create_graph(spark, RANDOM_ARCS),
                create_memberships_df(spark, communities),
            )
        )
        == expected
    )


@pytest.mark.parametrize("weight", [1e200, 1e-200])
def test_modularity_is_invariant_to_weight_scale(spark, weight):
    graph = create_graph(spark, [(1, 2, weight), (3, 4, weight)])
    memberships_df = create_memberships_df(spark, {1: 0, 2: 0, 3: 1, 4: 1})
    assert tiescope.modularity(graph, memberships_df, weighted=True).first()[
        0
    ] == approx(0.5)
    assert [
        row[-1]
        for row in collect_sorted_rows(
            tiescope.community_stats(graph, memberships_df, weighted=True)
        )
    ] == approx([0.25] * 2)
    assert compare_schemes(
        graph, memberships_df.selectExpr("*", "'a' AS scheme")
    ).first()[-1] == approx(0.5)
    misassigned_df = create_memberships_df(spark, {1: 0, 2: 0, 3: 1, 4: 0})
    assert collect_by_key(tiescope.best_moves(graph, misassigned_df))[4] == (
        0,
        1,
        approx(0.5),
    )
