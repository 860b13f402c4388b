"""Network analysis based on given community assignments. See ``modularity`` for how memberships are interpreted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tiescope.functions import formulas
from tiescope.graph import Graph
from tiescope.operators.cores import core_numbers
from tiescope.operators.modularity import vertex_communities
from tiescope.operators.triangles import common_neighbors, local_structure
from tiescope.plans.lookup import lookup_join
from tiescope.plans.ordering import get_top_rows
from tiescope.plans.scratch import store
from tiescope.plans.sizes import estimate_max_size


def contract_communities(graph: Graph, memberships: DataFrame) -> Graph:
    """Contract to one vertex per community, with ``members``, and one edge per linked pair, with ``edge_count``.

    Intra-community weight becomes a self-loop with half the weight in each direction, which preserves
    total weight and modularity. Edges incident to a vertex without a community are dropped.
    """
    communities = vertex_communities(graph, memberships)
    case_template = "CASE WHEN src_community < dst_community THEN {} WHEN src_community > dst_community THEN {} ELSE {} END"
    half_weight = "(w_fwd + w_bwd) / 2"
    community_edges = graph.attach(graph.edges, communities, "src", "dst").selectExpr(
        "least(src_community, dst_community) AS src",
        "greatest(src_community, dst_community) AS dst",
        f"{case_template.format('w_fwd', 'w_bwd', half_weight)} AS w_fwd",
        f"{case_template.format('w_bwd', 'w_fwd', half_weight)} AS w_bwd",
    )
    edges = community_edges.groupBy("src", "dst").agg(
        expr("sum(w_fwd) AS w_fwd"),
        expr("sum(w_bwd) AS w_bwd"),
        expr("count(*) AS edge_count"),
    )
    return Graph(
        communities.groupBy("community").count().toDF("id", "members"),
        edges,
        merged=True,
    )


def community_diversity(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Measure how each vertex's outgoing weight is distributed across communities.

    Returns ``id, communities, diversity, home_share``. Self-loops and targets without a community are
    excluded. ``home_share`` is null for a vertex without a community.
    """
    communities = vertex_communities(graph, memberships)
    out_edges = graph.attach(
        graph.half_edges.filter("w_out > 0 AND id <> nbr"), communities, "nbr"
    )
    totals = out_edges.groupBy("id", "nbr_community").agg(expr("sum(w_out) AS weight"))
    vertex_stats = (
        graph.attach(totals, communities, "id", how="left")
        .groupBy("id")
        .agg(
            expr("count(*) AS communities"),
            formulas.entropy("weight").alias("entropy"),
            expr(
                "sum(weight * int(nbr_community = id_community)) / sum(weight) AS home_share"
            ),
        )
    )
    diversity = formulas.normalized_entropy("entropy", "communities")
    return vertex_stats.select(
        "id", "communities", diversity.alias("diversity"), "home_share"
    )


def community_core_numbers(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Return ``id, community, core, is_innermost``, computing core numbers from intra-community ties only."""
    communities = vertex_communities(graph, memberships)
    internal_edges = graph.attach(graph.edges, communities, "src", "dst").filter(
        "src_community = dst_community"
    )
    cores = core_numbers(graph.with_edges(internal_edges), include_isolated=False)
    members = store(communities.join(cores, "id", "left").fillna({"core": 0}))
    max_cores = members.frame.groupBy("community").agg(expr("max(core) AS deepest"))
    joined = lookup_join(
        members.frame,
        max_cores,
        "community",
        size=estimate_max_size(max_cores, members.rows),
    )
    return joined.selectExpr(
        "id", "community", "core", "core > 0 AND core = deepest AS is_innermost"
    )


def top_leaders(
    graph: Graph, memberships: DataFrame, per_community: int = 3
) -> DataFrame:
    """Return ``community, place, id, triangles, degree`` for each community's top social leaders by triangle count.

    Spark applies the limit within each task before the shuffle, so a very large community does not cause skew.
    """
    leaders = (
        local_structure(graph)
        .filter("is_leader")
        .join(vertex_communities(graph, memberships), "id")
    )
    rank = row_number().over(
        Window.partitionBy("community").orderBy(desc("triangles"), "id")
    )
    top_ranked = leaders.withColumn("place", rank).filter(col("place") <= per_community)
    return top_ranked.selectExpr(
        "community", "bigint(place) AS place", "id", "triangles", "degree"
    )


def bridge_brokers(graph: Graph, memberships: DataFrame, count: int = 100) -> DataFrame:
    """Return ``place, id, bridges, communities_reached`` for the vertices with the most incident bridges.

    A bridge is a tie between two different communities whose endpoints have no common neighbor.
    """
    local_bridges = common_neighbors(graph).filter("common = 0").select("src", "dst")
    with_communities = graph.attach(
        local_bridges, vertex_communities(graph, memberships), "src", "dst"
    )
    endpoints = with_communities.filter("src_community <> dst_community").selectExpr(
        "stack(2, src, dst_community, dst, src_community) AS (id, reached)"
    )
    brokers = (
        endpoints.groupBy("id", "reached")
        .count()
        .groupBy("id")
        .agg(expr("sum(count) AS bridges"), expr("count(*) AS communities_reached"))
    )
    return get_top_rows(brokers, count, desc("bridges"), "id")
