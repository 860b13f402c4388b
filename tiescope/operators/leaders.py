"""Assign vertices to social leaders and count each leader's followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.graph import Graph
from tiescope.operators.components import resolve_pointer_roots
from tiescope.operators.triangles import local_clustering
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import materialize
from tiescope.plans.sizes import estimate_max_size


def assign_leaders(graph: Graph) -> DataFrame:
    """Return ``id, leader, hops, following_size`` for each non-isolated vertex.

    Each non-leader points to its neighbour with the most triangles, using the smallest id as the
    tiebreaker. Triangle counts strictly increase along a pointer chain, so it always ends at a leader.
    """
    triangle_counts = materialize(local_clustering(graph).select("id", "triangles"))
    top_neighbors = (
        graph.attach(graph.neighbors, triangle_counts, "nbr")
        .groupBy("id")
        .agg(expr("min(struct(-nbr_triangles AS rank, nbr)) AS best"))
    )
    pointers = triangle_counts.join(top_neighbors, "id").selectExpr(
        "id", "if(-best.rank > triangles, best.nbr, id) AS target"
    )
    roots = resolve_pointer_roots(pointers)
    followers = roots.frame.selectExpr("id", "target AS leader", "hops")
    follower_counts = followers.groupBy("leader").agg(
        expr("count(*) AS following_size")
    )
    with_counts = lookup_join(
        followers,
        follower_counts,
        "leader",
        size=estimate_max_size(follower_counts, roots.rows),
    )
    return with_counts.select("id", "leader", "hops", "following_size")
