"""Network backbone extraction: keep the edges whose weight is significant for at least one endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.functions.formulas import round_p_value
from tiescope.graph import Graph, symmetrize_pairs, edge_endpoints
from tiescope.operators.weights import edge_significance


def score_edges(graph: Graph) -> DataFrame:
    """Return the edges without self-loops, with the smaller p-value as ``alpha`` and the larger as ``other_alpha``."""
    scored = edge_significance(graph, keep_weights=True).filter("src <> dst")
    return scored.selectExpr(
        "* EXCEPT (alpha_fwd, alpha_bwd)",
        "least(alpha_fwd, alpha_bwd) AS alpha",
        "greatest(alpha_fwd, alpha_bwd) AS other_alpha",
    )


def backbone(graph: Graph, level: float = 0.05) -> Graph:
    """Return the subgraph induced by the edges significant at ``level``, adding ``alpha`` and ``both_ends``."""
    significant_edges = score_edges(graph).filter(round_p_value("alpha") < level)
    edges = significant_edges.withColumn(
        "both_ends", round_p_value("other_alpha") < level
    ).drop("other_alpha")
    edges = graph.with_edges(edges).stored().edges
    return Graph(
        graph.vertices.join(edge_endpoints(edges).distinct(), "id"),
        edges,
        graph.merged,
        graph.lookup,
    )


def threshold_sweep(
    graph: Graph, per_mille: Sequence[int] = (1, 10, 50, 100, 200, 500)
) -> DataFrame:
    """Return ``per_mille, edge_count, vertex_count, weight_share`` for the backbone at each significance level.

    All levels are computed in a single aggregation by vertex, which counts each edge at both endpoints.
    """
    ties = score_edges(graph).withColumns(
        {"weight": expr("w_fwd + w_bwd"), "alpha": round_p_value("alpha")}
    )
    vertex_aggs = ["sum(weight) AS weight"]
    summary_exprs = []
    for level in sorted(set(per_mille)):
        predicate = f"alpha < {level}D / 1000"
        vertex_aggs += [
            f"count_if({predicate}) AS ends_{level}",
            f"sum(if({predicate}, weight, 0)) AS kept_{level}",
        ]
        summary_exprs.append(
            f"struct({level}L AS per_mille, coalesce(sum(ends_{level}), 0) DIV 2 AS edge_count,"
            f" count_if(ends_{level} > 0) AS vertex_count, try_divide(sum(kept_{level}), sum(weight)) AS weight_share)"
        )
    totals = symmetrize_pairs(ties).groupBy("id").agg(*map(expr, vertex_aggs))
    return totals.selectExpr(f"inline(array({', '.join(summary_exprs)}))")
