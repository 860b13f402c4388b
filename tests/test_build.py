from __future__ import annotations

import math

import pytest

from tests.networks import TRIANGLE_WITH_TAIL, add_reverse_arcs
from tests.support import (
    create_arcs_df,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
)
from tiescope import (
    build_directed,
    build_graph,
    build_totals,
    build_undirected,
    clean_weights,
    degrees,
    subgraph,
)

# Covers a reciprocal pair with a duplicate, a one-way arc, a self-loop, an undeclared endpoint and a null endpoint.
ARCS = [
    (1, 2, 3.0),
    (2, 1, 1.0),
    (1, 2, 2.0),
    (3, 1, None),
    (3, 3, 2.0),
    (2, 9, 5.0),
    (None, 1, 4.0),
]


@pytest.fixture
def vertices(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, "-1"), (3, "c"), (4, None), (None, "x")]
    return frame(spark, rows, "id LONG, label STRING")


def test_build_directed_keeps_max_weight_per_direction(spark, vertices):
    graph = build_directed(vertices, create_arcs_df(spark, ARCS).repartition(7))
    assert collect_sorted_rows(graph.edges) == [
        (1, 2, 3.0, 1.0),
        (1, 3, 0.0, 1.0),
        (3, 3, 2.0, 2.0),
    ]
    assert collect_by_key(graph.vertices) == {1: "a", 2: "-1", 3: "c", 4: None}


def test_negative_weight_is_preserved_when_reverse_arc_exists(spark):
    assert collect_sorted_rows(
        create_graph(spark, [(1, 2, -3.0), (2, 1, 1.0)]).edges
    ) == [(1, 2, -3.0, 1.0)]


def test_build_totals_sums_weights_and_counts_arcs(spark, vertices):
    edges_df = build_totals(vertices, create_arcs_df(spark, ARCS)).edges
    assert collect_sorted_rows(edges_df) == [
        (1, 2, 5.0, 1.0, 2, 1),
        (1, 3, 0.0, 1.0, 0, 1),
        (3, 3, 2.0, 2.0, 1, 1),
    ]


def test_build_undirected_does_not_reorient_or_deduplicate_edges(spark, vertices):
    edges_df = build_undirected(vertices, create_arcs_df(spark, ARCS)).edges
    assert collect_sorted_rows(edges_df) == [
        (1, 2, 2.0, 2.0),
        (1, 2, 3.0, 3.0),
        (2, 1, 1.0, 1.0),
        (3, 1, 1.0, 1.0),
        (3, 3, 2.0, 2.0),
    ]
    bidirectional_graph = create_graph(
        spark, add_reverse_arcs(TRIANGLE_WITH_TAIL), build=build_undirected
    )
    assert collect_by_key(degrees(bidirectional_graph)) == {1: 4, 2: 4, 3: 6, 4: 2}


def test_build_graph_adds_undeclared_endpoints_as_vertices(spark, vertices):
    graph = build_graph(vertices, create_arcs_df(spark, ARCS))
    assert collect_by_key(graph.vertices) == {1: "a", 2: "-1", 3: "c", 4: None, 9: "-1"}
    assert graph.edges.count() == 6
    assert collect_sorted_rows(graph.ties) == [
        (1, 2, 3.0, 1.0),
        (1, 3, 0.0, 1.0),
        (2, 9, 5.0, 0.0),
    ]


def test_subgraph_keeps_vertices_that_become_isolated(spark):
    vertices_df = frame(
        spark, [(1, 30), (2, 12), (3, 45), (4, None), (5, 50)], "id BIGINT, age INT"
    )
    adults = subgraph(
        build_directed(
            vertices_df, create_arcs_df(spark, [(1, 2), (2, 3), (3, 4), (3, 5)])
        ),
        "age >= 18",
    )
    assert collect_sorted_rows(adults.vertices) == [(1, 30), (3, 45), (5, 50)]
    assert (
        collect_sorted_rows(adults.edges)
        == collect_sorted_rows(subgraph(adults, "age >= 18").edges)
        == [(3, 5, 1.0, 0.0)]
    )


def test_clean_weights_replaces_null_negative_and_non_finite_values(spark):
    weights = [None, -1.0, math.nan, math.inf, -math.inf, 0.0, 2.5]
    cleaned_df = clean_weights(
        create_arcs_df(spark, [(src, 0, weight) for src, weight in enumerate(weights)])
    )
    assert [weight for *_, weight in collect_sorted_rows(cleaned_df)] == [
        1.0,
        0.0,
        0.0,
        0.0,
        0.0,
        0.0,
        2.5,
    ]
