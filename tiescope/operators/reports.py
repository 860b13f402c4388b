"""Summary reports that combine several network metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, least

from tiescope.functions import formulas
from tiescope.graph import Graph
from tiescope.operators.build import build_multilayer_graph
from tiescope.operators.components import connected_components
from tiescope.operators.cores import core_numbers
from tiescope.operators.modularity import vertex_communities
from tiescope.operators.triangles import (
    local_clustering,
    common_neighbors,
    compute_edge_embeddedness,
    local_structure,
)
from tiescope.operators.weights import compute_weight_distribution
from tiescope.plans.ordering import add_running_totals
from tiescope.plans.scratch import materialize, store


def vertex_profile(graph: Graph) -> DataFrame:
    """Return ``id, degree, out_strength, diversity, triangles, clustering, is_leader, core`` for every vertex."""
    graph = graph.stored()
    metrics = (
        compute_weight_distribution(graph)
        .select("id", "degree", "out_strength", "diversity")
        .join(
            local_structure(graph).select("id", "triangles", "clustering", "is_leader"),
            "id",
            "left",
        )
        .join(core_numbers(graph, include_isolated=False), "id", "left")
    )
    return graph.for_all_vertices(
        metrics, degree=0, out_strength=0.0, triangles=0, core=0
    )


def edge_profile(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Return ``src, dst, w_fwd, w_bwd, alpha, overlap, same_community`` for every tie of a merged graph."""
    if not graph.merged:
        raise ValueError(
            "edge_profile needs one edge per pair; use build_directed or build_totals"
        )
    graph = graph.stored()
    # Combine all endpoint attributes per vertex first, so the ties are shuffled only once per endpoint.
    vertex_totals = graph.half_edges.groupBy("id").agg(
        expr("count(*) AS ends"),
        expr("sum(w_out) AS strength"),
        expr("count_if(id <> nbr) AS degree"),
    )
    vertex_attrs = vertex_totals.join(
        vertex_communities(graph, memberships), "id", "left"
    )
    forward_p_value = formulas.disparity_p_value("w_fwd", "src_strength", "src_ends")
    backward_p_value = formulas.disparity_p_value("w_bwd", "dst_strength", "dst_ends")
    return graph.attach(
        common_neighbors(graph, graph.ties), vertex_attrs, "src", "dst"
    ).select(
        *graph.ties.columns,
        least(forward_p_value, backward_p_value).alias("alpha"),
        formulas.neighborhood_overlap("common", "src_degree", "dst_degree").alias(
            "overlap"
        ),
        expr("src_community = dst_community AS same_community"),
    )


def graph_summary(graph: Graph) -> DataFrame:
    """Return one row of summary statistics. A tie is mutual if it has positive weight in both directions."""
    vertices = graph.for_all_vertices(local_clustering(graph), degree=0, triangles=0)
    ties = graph.ties.selectExpr("w_fwd > 0 AND w_bwd > 0 AS mutual")
    return vertices.unionByName(ties, allowMissingColumns=True).selectExpr(
        "count(id) AS vertex_count",
        "count_if(degree = 0) AS isolated",
        "count(mutual) AS edge_count",
        "count_if(mutual) AS mutual_edges",
        "coalesce(max(degree), 0) AS max_degree",
        "coalesce(sum(triangles), 0) DIV 3 AS triangles",
        "avg(clustering) AS mean_clustering",
        "try_divide(sum(triangles), sum(degree * (degree - 1D) / 2)) AS transitivity",
    )


def degree_spectrum(graph: Graph) -> DataFrame:
    """Return ``degree, vertex_count, share_at_least, mean_clustering, mean_neighbor_degree`` per degree."""
    by_degree = store(
        graph.for_all_vertices(local_structure(graph), degree=0)
        .groupBy("degree")
        .agg(
            expr("count(*) AS vertex_count"),
            expr("avg(clustering) AS mean_clustering"),
            expr("avg(mean_neighbor_degree) AS mean_neighbor_degree"),
        ),
        vertices="coalesce(sum(vertex_count), 0)",
    )
    return add_running_totals(
        by_degree.frame, desc("degree"), at_least="vertex_count"
    ).selectExpr(
        "degree",
        "vertex_count",
        f"at_least / {by_degree.metrics['vertices']} AS share_at_least",
        "mean_clustering",
        "mean_neighbor_degree",
    )


def core_shell_profile(graph: Graph) -> DataFrame:
    """Return ``core, shell_size, mean_degree, core_size, core_edges`` for each k-shell and its k-core."""
    cores = core_numbers(graph, include_isolated=False)
    vertices = graph.for_all_vertices(
        cores.join(graph.neighbor_counts, "id"), core=0, degree=0
    )
    ties = graph.attach(graph.ties.select("src", "dst"), cores, "src", "dst")
    shells = (
        vertices.unionByName(
            ties.selectExpr("least(src_core, dst_core) AS core"),
            allowMissingColumns=True,
        )
        .groupBy("core")
        .agg(
            expr("count(id) AS shell_size"),
            expr("avg(degree) AS mean_degree"),
            expr("count_if(id IS NULL) AS ties"),
        )
    )
    return add_running_totals(
        materialize(shells), desc("core"), core_size="shell_size", core_edges="ties"
    ).drop("ties")


def overlap_by_tie_strength(graph: Graph) -> DataFrame:
    """Return ``decile, tie_count, min_weight, max_weight, mean_overlap, bridges`` per exact decile of tie weight.

    Ties of equal weight fall in the same decile. A bridge is a tie whose endpoints have no common neighbour.
    """
    by_weight = (
        compute_edge_embeddedness(graph, graph.tie_weights)
        .groupBy("weight")
        .agg(
            expr("count(*) AS ties"),
            expr("sum(overlap) AS overlap_total"),
            expr("count(overlap) AS overlaps"),
            expr("count_if(common = 0) AS bridges"),
        )
    )
    ranked = add_running_totals(materialize(by_weight), asc("weight"), up_to="ties")
    return ranked.groupBy(
        expr(f"1 + 10 * (up_to - ties) DIV {graph.tie_count} AS decile")
    ).agg(
        expr("sum(ties) AS tie_count"),
        expr("min(weight) AS min_weight"),
        expr("max(weight) AS max_weight"),
        expr("try_divide(sum(overlap_total), sum(overlaps)) AS mean_overlap"),
        expr("sum(bridges) AS bridges"),
    )


def percolation(graph: Graph, thresholds: Sequence[float] = (5, 20, 80)) -> DataFrame:
    """Return ``threshold, kept, tie_count, components, largest`` for the strong-tie and weak-tie subgraphs.

    ``strong`` keeps ties with weight at or above the threshold and ``weak`` keeps the rest. All vertices
    are retained. Each subgraph is a layer of a multilayer graph, so connected components runs only once.
    """
    threshold_type = (
        "bigint"
        if all(isinstance(threshold, int) for threshold in thresholds)
        else "double"
    )
    layer_structs = (
        f"struct({layer} AS layer, {threshold_type}({threshold}) AS threshold, '{tie_class}' AS kept)"
        for layer, (threshold, tie_class) in enumerate(
            product(set(thresholds), ("strong", "weak"))
        )
    )
    layers_sql = f"inline(array({', '.join(layer_structs)}))"
    layer_ties = graph.tie_weights.selectExpr("*", layers_sql).filter(
        "(weight >= threshold) = (kept = 'strong')"
    )
    multilayer_graph = build_multilayer_graph(
        layer_ties.select("src", "dst", "layer"), "layer"
    )
    components = (
        connected_components(multilayer_graph.stored().edges)
        .filter("id = component")
        .join(multilayer_graph.vertices, "id")
    )
    combined = graph.vertices.selectExpr("count(*) AS vertices").selectExpr(
        "vertices", layers_sql
    )
    for df in (
        layer_ties.select("layer", "weight"),
        components.select("layer", "component_size"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return (
        combined.groupBy("layer")
        .agg(
            expr("max(threshold) AS threshold"),
            expr("max(kept) AS kept"),
            expr("count(weight) AS tie_count"),
            expr("max(vertices) - coalesce(sum(component_size - 1), 0) AS components"),
            expr("coalesce(max(component_size), least(max(vertices), 1)) AS largest"),
        )
        .drop("layer")
    )
