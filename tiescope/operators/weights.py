"""Metrics of each vertex's outgoing weight distribution: shares, significance, entropy and diversity.

Weights must be finite and non-negative; see ``clean_weights``. Outgoing strength is paired with
total degree, so an edge with only incoming weight still counts towards a vertex's degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log10

from tiescope.functions import formulas
from tiescope.graph import Graph
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import store


def weight_shares(graph: Graph) -> DataFrame:
    """Return ``src, dst, p_fwd, p_bwd``: each direction's fraction of its source's total outgoing weight."""
    return _join_source_totals(graph).select(
        "src",
        "dst",
        formulas.share("w_fwd", "src_strength").alias("p_fwd"),
        formulas.share("w_bwd", "dst_strength").alias("p_bwd"),
    )


def edge_significance(graph: Graph, keep_weights: bool = False) -> DataFrame:
    """Return ``src, dst, alpha_fwd, alpha_bwd``: disparity filter p-values per direction; smaller is more significant."""
    return _join_source_totals(graph).select(
        "src",
        "dst",
        *(("w_fwd", "w_bwd") if keep_weights else ()),
        formulas.disparity_p_value("w_fwd", "src_strength", "src_degree").alias(
            "alpha_fwd"
        ),
        formulas.disparity_p_value("w_bwd", "dst_strength", "dst_degree").alias(
            "alpha_bwd"
        ),
    )


def arc_significance(graph: Graph) -> DataFrame:
    """Return ``src, dst, weight, alpha`` for a raw graph: each arc's disparity filter p-value among its source's arcs."""
    arcs = graph.edges.selectExpr("src", "dst", "w_fwd AS weight")
    source_totals = store(
        arcs.groupBy("src").agg(
            expr("count(*) AS sent"), expr("sum(weight) AS strength")
        )
    )
    return lookup_join(
        arcs, source_totals.frame, "src", size=source_totals.size
    ).select(
        "src",
        "dst",
        "weight",
        formulas.disparity_p_value("weight", "strength", "sent").alias("alpha"),
    )


def compute_weight_distribution(graph: Graph) -> DataFrame:
    """Compute ``id, degree, out_strength, entropy, degree_entropy, diversity`` in a single aggregation."""
    totals = graph.half_edges.groupBy("id").agg(
        expr("count(*) AS degree"),
        expr("sum(w_out) AS out_strength"),
        formulas.entropy("w_out").alias("entropy"),
    )
    return totals.withColumns(
        {
            "degree_entropy": log10("degree"),
            "diversity": formulas.normalized_entropy("entropy", "degree"),
        }
    )


def weighted_entropy(graph: Graph) -> DataFrame:
    """Return ``id, entropy``: the base-10 entropy of each vertex's outgoing weights."""
    return compute_weight_distribution(graph).select("id", "entropy")


def degree_entropy(graph: Graph) -> DataFrame:
    """Return ``id, degree_entropy``: the maximum possible entropy for each vertex's degree."""
    return compute_weight_distribution(graph).select("id", "degree_entropy")


def vertex_diversity(graph: Graph) -> DataFrame:
    """Return ``id, diversity``: normalized entropy, from 0 (all weight on one of several neighbours) to 1 (uniform)."""
    return compute_weight_distribution(graph).select("id", "diversity")


def add_weight_metrics(graph: Graph) -> Graph:
    """Return the graph with all weight metrics added, using a single aggregation.

    Vertices gain ``entropy`` and ``diversity``, which are null for isolated vertices. Edges gain
    ``alpha_fwd`` and ``alpha_bwd``, and both endpoints' metrics as ``src_entropy`` and so on.
    """
    graph = graph.stored()
    vertex_metrics = store(compute_weight_distribution(graph).drop("degree_entropy"))
    edges = graph.attach(
        graph.edges, vertex_metrics.frame, "src", "dst", size=vertex_metrics.size
    ).select(
        *graph.edges.columns,
        formulas.disparity_p_value("w_fwd", "src_out_strength", "src_degree").alias(
            "alpha_fwd"
        ),
        formulas.disparity_p_value("w_bwd", "dst_out_strength", "dst_degree").alias(
            "alpha_bwd"
        ),
        *(
            f"{endpoint}_{metric}"
            for metric in ("entropy", "diversity")
            for endpoint in ("src", "dst")
        ),
    )
    vertices = graph.vertices.join(
        vertex_metrics.frame.select("id", "entropy", "diversity"), "id", "left"
    )
    return Graph(vertices, edges, graph.merged, graph.lookup)


def _join_source_totals(graph: Graph) -> DataFrame:
    graph = graph.stored()
    totals = graph.half_edges.groupBy("id").agg(
        expr("count(*) AS degree"), expr("sum(w_out) AS strength")
    )
    return graph.attach(graph.edges, totals, "src", "dst")
