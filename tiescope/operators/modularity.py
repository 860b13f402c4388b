"""Modularity metrics for evaluating community assignments.

Directed modularity (Leicht and Newman, 2008) sums ``I/m - O*N/m^2`` over communities, where ``m`` is
the total weight and ``I``, ``O`` and ``N`` are a community's internal, outgoing and incoming
weight. ``memberships`` has columns ``id`` and ``community``. Duplicate ids resolve to their
smallest community, and unassigned vertices are treated as singletons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tiescope.functions.formulas import unit_scale
from tiescope.graph import Graph
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import materialize, store


def assign_communities(memberships: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate memberships, keeping the smallest ``community`` per ``id`` and ``group_cols``."""
    valid_memberships = memberships.filter("id IS NOT NULL AND community IS NOT NULL")
    return valid_memberships.groupBy("id", *group_cols).agg(
        F.min("community").alias("community")
    )


def vertex_communities(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Materialize ``id, community`` for the graph's vertices that have a community."""
    vertex_ids = graph.vertices.select("id")
    return materialize(
        graph.lookup.join(
            assign_communities(memberships), vertex_ids, "id", "left_semi"
        )
    )


def community_volumes(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate edges with both endpoints' communities into ``community, alone, internal, out_volume, in_volume``.

    An unassigned vertex forms a singleton, with its id as ``community`` and ``alone`` set to true.
    """
    endpoints = edges.selectExpr(
        *group_cols,
        "src = dst OR src_community = dst_community AS inside",
        "stack(2, src, src_community, w_fwd, w_bwd, dst, dst_community, w_bwd, w_fwd) AS (id, given, w_out, w_in)",
    )
    return endpoints.groupBy(
        *group_cols,
        expr("coalesce(given, id) AS community"),
        expr("given IS NULL AS alone"),
    ).agg(
        expr("sum(if(inside, w_out, 0)) AS internal"),
        expr("sum(w_out) AS out_volume"),
        expr("sum(w_in) AS in_volume"),
    )


def modularity_of_volumes() -> Column:
    """Return an aggregate expression for modularity over ``community_volumes`` rows; null if there is no weight.

    The total weight is not known until aggregation finishes, so products are summed at three scales
    and the one that avoids both overflow and underflow is used.
    """
    scaled_down, unscaled, scaled_up = (
        f"try_divide(sum(out_volume * {scale} * (in_volume * {scale})), pow(sum(out_volume) * {scale}, 2))"
        for scale in ("pow(2D, -600)", "1D", "pow(2D, 600)")
    )
    expected_sql = f"CASE WHEN sum(out_volume) > 1e100 THEN {scaled_down} WHEN sum(out_volume) < 1e-100 THEN {scaled_up}"
    return expr(
        f"try_divide(sum(internal), sum(out_volume)) - {expected_sql} ELSE {unscaled} END"
    )


def modularity(
    graph: Graph, memberships: DataFrame, weighted: bool = False
) -> DataFrame:
    """Compute ``modularity`` as a single row. Unless ``weighted``, every positive weight counts as 1."""
    volumes = _compute_volumes(graph, vertex_communities(graph, memberships), weighted)
    return volumes.agg(modularity_of_volumes().alias("modularity"))


def modularity_scores(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Compute one row of ``total_weight, weighted_modularity, modularity`` in a single pass over the edges."""
    edges = graph.attach(
        graph.edges, vertex_communities(graph, memberships), "src", "dst", how="left"
    )
    stacked_edges = edges.selectExpr(
        "* EXCEPT (w_fwd, w_bwd)",
        "stack(2, true, w_fwd, w_bwd, false, double(w_fwd > 0), double(w_bwd > 0)) AS (weighted, w_fwd, w_bwd)",
    )
    agg_exprs = F.sum("out_volume").alias("total"), modularity_of_volumes().alias(
        "score"
    )
    scores = (
        community_volumes(stacked_edges, "weighted").groupBy("weighted").agg(*agg_exprs)
    )
    return scores.selectExpr(
        "coalesce(max(total) FILTER (WHERE weighted), 0) AS total_weight",
        "max(score) FILTER (WHERE weighted) AS weighted_modularity",
        "max(score) FILTER (WHERE NOT weighted) AS modularity",
    )


def community_stats(
    graph: Graph, memberships: DataFrame, weighted: bool = False
) -> DataFrame:
    """Break down modularity as ``community, members, internal, out_volume, in_volume, contribution``."""
    communities = vertex_communities(graph, memberships)
    volumes = store(
        _compute_volumes(graph, communities, weighted), total="sum(out_volume)"
    )
    total = lit(volumes.metrics["total"] or None).cast("double")
    sizes = communities.groupBy("community").agg(expr("count(*) AS members"))
    stats = sizes.join(
        volumes.frame.filter("NOT alone").drop("alone"), "community", "left"
    ).fillna(0.0)
    internal_ratio, out_ratio, in_ratio = (
        col(name) / total for name in ("internal", "out_volume", "in_volume")
    )
    return stats.withColumn("contribution", internal_ratio - out_ratio * in_ratio)


def best_moves(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Return each vertex's best move to a neighbouring community as ``id, community, target, gain``.

    Moves are scored independently by weighted modularity gain. Vertices with no improving move are omitted,
    and ties go to the smallest community label. Unassigned vertices are neither moved nor used as targets.
    """
    communities = vertex_communities(graph, memberships)
    weights = store(
        _weights_by_community(graph, communities), total="coalesce(sum(w_out), 0)"
    )
    scale = unit_scale(weights.metrics["total"])
    scaled_weights = weights.frame.withColumns(
        {name: expr(f"{name} * {scale}") for name in ("pull", "w_out", "w_in")}
    )
    total = f"(double('{weights.metrics['total']}') * {scale})"
    vertex_volumes = (
        scaled_weights.groupBy("id").sum("w_out", "w_in").toDF("id", "sent", "received")
    )
    members = materialize(vertex_volumes.join(communities, "id"))
    volumes = (
        members.groupBy("community")
        .sum("sent", "received")
        .toDF("target", "all_sent", "all_received")
    )

    # The current community is always a candidate, even if the vertex has no edge into it.
    current = members.selectExpr("id", "community AS target", "0D AS pull")
    candidates = (
        scaled_weights.filter("target IS NOT NULL")
        .select(*current.columns)
        .union(current)
    )
    candidates = SkewSafeJoiner(
        candidates.select("target"), graph.lookup.key_count
    ).join(candidates, volumes, "target")
    # Scores are modularity times the squared total; avoiding division keeps tied gains exactly equal.
    expected_sql = "sent * all_received + received * all_sent - if(target = community, 2 * sent * received, 0)"
    scored = graph.lookup.join(candidates, members, "id").selectExpr(
        "*", f"pull * {total} - ({expected_sql}) AS score"
    )
    best_candidates = scored.groupBy("id", "community").agg(
        expr(
            "min(struct(-score AS loss, target)) FILTER (WHERE target <> community) AS best"
        ),
        expr("max(score) FILTER (WHERE target = community) AS staying"),
    )
    return best_candidates.filter("-best.loss > staying").selectExpr(
        "id",
        "community",
        "best.target AS target",
        f"(-best.loss - staying) / {total} / {total} AS gain",
    )


def _weights_by_community(graph: Graph, communities: DataFrame) -> DataFrame:
    """Sum edge weights per vertex and ``target`` community; ``pull`` covers both directions, excluding self-loops."""
    half_edges = graph.attach(graph.half_edges, communities, "nbr", how="left")
    return half_edges.groupBy("id", expr("nbr_community AS target")).agg(
        expr("sum(if(id = nbr, 0, w_out + w_in)) AS pull"),
        expr("sum(w_out) AS w_out"),
        expr("sum(w_in) AS w_in"),
    )


def _compute_volumes(graph: Graph, communities: DataFrame, weighted: bool) -> DataFrame:
    edges = graph.edges
    if not weighted:
        edges = edges.selectExpr(
            "src", "dst", "double(w_fwd > 0) AS w_fwd", "double(w_bwd > 0) AS w_bwd"
        )
    return community_volumes(graph.attach(edges, communities, "src", "dst", how="left"))
