"""The k-truss (Cohen, 2008): the largest subgraph in which every edge belongs to at least ``k - 2`` triangles.

Triangles are counted once and never materialized. Edges with insufficient support are pruned iteratively.
Each iteration finds only the triangles that contained the most recently pruned edges, and decrements the
support of their other edges. Only that iteration's rows are shuffled, not the full edge and support tables.

Each edge stores the XOR of its triangles' opposite vertices in ``corners``, which equals the opposite vertex
once a single triangle remains. This is sufficient up to ``k = 4``. A pruned edge with multiple triangles
looks them up from its lower-degree endpoint, which avoids fetching all the edges of a hub.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.graph import Graph, symmetrize_pairs, canonicalize_pairs
from tiescope.operators.triangles import sort_triangle_vertices, triangles
from tiescope.plans.lookup import lookup_join
from tiescope.plans.overlay import MergeOnReadTable
from tiescope.plans.scratch import scratch_scope, store

_EDGE_KEY = ["src", "dst"]


def k_truss(graph: Graph, k: int) -> DataFrame:
    """Return ``src, dst, support``: the edges of the k-truss and their triangle counts within it."""
    if k < 3:
        raise ValueError("k must be at least 3")
    prune_filter = f"support BETWEEN 1 AND {k - 3}"
    keep_filter = f"support >= {k - 2}"
    needs_search = k > 4
    # Triangle vertices are ordered by degree, so each edge starts at its lower-degree ("near") endpoint.
    support_df = canonicalize_pairs(
        _aggregate_edge_support(triangles(graph)),
        "src < dst AS src_is_near",
        "support",
        "corners",
    )
    stored = store(support_df, weak=f"count_if({prune_filter})")
    updated_edges = stored.frame
    adjacency = symmetrize_pairs(stored.frame.select(*_EDGE_KEY))
    cache_context = (
        graph.lookup.pinned(adjacency, "id") if needs_search else nullcontext()
    )
    with MergeOnReadTable(
        stored.frame, _EDGE_KEY
    ) as support_table, cache_context as cached_adjacency:
        while pruned_count := stored.metrics["weak"]:
            pruned, retained = updated_edges.filter(
                prune_filter
            ), support_table.frame.filter(keep_filter)
            removed_triangles = pruned.filter("support = 1").selectExpr(
                "src AS a", "dst AS b", "corners AS c"
            )
            with scratch_scope() as scope:
                if needs_search:
                    removed_triangles = removed_triangles.union(
                        _filter_closed_wedges(
                            _build_wedges(
                                graph, cached_adjacency, pruned, pruned_count
                            ),
                            pruned,
                            retained,
                        )
                    )
                decrements = _aggregate_edge_support(
                    sort_triangle_vertices(removed_triangles).distinct()
                ).toDF(*_EDGE_KEY, "lost", "lost_corners")
                updates = retained.join(decrements, _EDGE_KEY).selectExpr(
                    *_EDGE_KEY,
                    "src_is_near",
                    "support - lost AS support",
                    "corners ^ lost_corners AS corners",
                )
                metrics = {"weak": f"count_if(_fresh AND {prune_filter})"}
                stored = scope.keep(
                    support_table.update(
                        updates, 2 * (k - 3) * pruned_count, keep_filter, **metrics
                    )
                )
            updated_edges = support_table.fresh
        return support_table.frame.filter(keep_filter).select(*_EDGE_KEY, "support")


def _aggregate_edge_support(triangles_df: DataFrame) -> DataFrame:
    """Return ``src, dst, support, corners``: each edge's triangle count and the XOR of its opposite vertices."""
    triangle_edges = triangles_df.selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (src, dst, corner)"
    )
    return triangle_edges.groupBy(*_EDGE_KEY).agg(
        expr("count(*) AS support"), expr("bit_xor(corner) AS corners")
    )


def _build_wedges(
    graph: Graph, adjacency: DataFrame, pruned: DataFrame, pruned_count: int
) -> DataFrame:
    """Return ``id, far, nbr``: pruned edges with support > 1 and the other neighbours of their lower-degree endpoint ``id``."""
    endpoint_exprs = (
        "if(src_is_near, src, dst) AS id",
        "if(src_is_near, dst, src) AS far",
    )
    probe_edges = pruned.filter("support > 1").selectExpr(*endpoint_exprs)
    return graph.lookup.join_pinned(adjacency, probe_edges, "id", pruned_count).filter(
        "nbr <> far"
    )


def _filter_closed_wedges(
    wedges: DataFrame, pruned: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return ``a, b, c``: the wedges that form a triangle whose other two edges were not pruned in an earlier iteration."""
    candidate_edges = canonicalize_pairs(
        wedges.selectExpr("stack(2, id, far) AS src", "nbr AS dst")
    ).distinct()
    active_edges = store(
        retained.join(candidate_edges, _EDGE_KEY).unionByName(pruned).select(*_EDGE_KEY)
    )
    adjacency = symmetrize_pairs(active_edges.frame)
    closed_wedges = lookup_join(
        wedges,
        adjacency.toDF("far", "nbr"),
        ["far", "nbr"],
        "left_semi",
        size=2 * active_edges.size,
    )
    return closed_wedges.join(adjacency, ["id", "nbr"], "left_semi").selectExpr(
        "id AS a", "far AS b", "nbr AS c"
    )
