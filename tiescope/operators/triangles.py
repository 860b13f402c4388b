"""Triangle enumeration and derived metrics. Self-loops, parallel edges, weights and direction are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiescope.functions import formulas
from tiescope.graph import Graph, symmetrize_pairs, symmetrize_weighted_edges
from tiescope.plans.scratch import MaterializedTable, materialize, store


def build_forward_adjacency(graph: Graph) -> MaterializedTable:
    """Return ``id, degree, fan``, where ``fan`` is the sorted list of neighbours ranked higher by degree and id.

    Every tie is in exactly one list, and a hub's ties are in its neighbours' lists. Each vertex in a
    list of size ``f`` has at least ``f`` neighbours, so no list is longer than ``sqrt(2 * ties)``.
    """
    with_degrees = graph.attach(
        graph.ties.select("src", "dst"), graph.neighbor_counts, "src", "dst"
    )
    oriented_ties = with_degrees.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS id",
        "least(src_degree, dst_degree) AS degree",
        "greatest(src_degree, dst_degree) AS rank",
        "if(src_degree <= dst_degree, dst, src) AS nbr",
    )
    # Repartition first: map-side aggregation does not reduce the shuffle size for collect_list.
    grouped = oriented_ties.repartition("id").groupBy("id")
    adjacency = grouped.agg(
        expr("max(degree) AS degree"),
        expr("sort_array(collect_list((rank, nbr))).nbr AS fan"),
    )
    return store(adjacency, wedges="coalesce(sum(size(fan) * (size(fan) - 1D) / 2), 0)")


def build_wedges(adjacency: MaterializedTable) -> DataFrame:
    """Return ``a, degree, b, rest``: ties from lower-ranked ``a`` to ``b``, with ``a``'s neighbours ranked above ``b``."""
    exploded = adjacency.frame.selectExpr(
        "id AS a", "degree", "fan", "posexplode(fan) AS (position, b)"
    )
    return exploded.filter("position + 1 < size(fan)").selectExpr(
        "a", "degree", "b", "slice(fan, position + 2, size(fan)) AS rest"
    )


def close_wedges(
    graph: Graph, adjacency: MaterializedTable, wedges: DataFrame
) -> DataFrame:
    """Replace ``rest`` with one row per vertex ``c`` in its intersection with the forward adjacency list of ``b``."""
    joined = graph.attach(
        wedges, adjacency.frame.select("id", "fan"), "b", size=adjacency.size
    )
    return joined.selectExpr(
        "* EXCEPT (rest, b_fan)", "explode(array_intersect(rest, b_fan)) AS c"
    )


def triangles(graph: Graph) -> DataFrame:
    """Return one ``a, b, c`` row per triangle, with its vertices in ascending order of degree and id."""
    adjacency = build_forward_adjacency(graph)
    return close_wedges(graph, adjacency, build_wedges(adjacency).drop("degree"))


def count_triangles_per_vertex(triangles_df: DataFrame) -> DataFrame:
    """Return ``id, triangles``: the number of input ``a, b, c`` rows that contain each vertex."""
    return (
        triangles_df.selectExpr("stack(3, a, b, c) AS id")
        .groupBy("id")
        .agg(expr("count(*) AS triangles"))
    )


def sort_triangle_vertices(triangles_df: DataFrame) -> DataFrame:
    """Reorder each triangle's vertices so that ``a < b < c``."""
    median_sql = "greatest(least(a, b), least(greatest(a, b), c))"
    return triangles_df.selectExpr(
        "least(a, b, c) AS a",
        f"{median_sql} AS b",
        "greatest(a, b, c) AS c",
        "* EXCEPT (a, b, c)",
    )


def triangle_edges(triangles_df: DataFrame) -> DataFrame:
    """Return ``src, dst`` for the three edges of each triangle. Expects sorted vertices."""
    return triangles_df.selectExpr("stack(3, a, b, a, c, b, c) AS (src, dst)")


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``id, triangles`` for every vertex, with 0 for vertices in no triangle."""
    return graph.for_all_vertices(
        count_triangles_per_vertex(triangles(graph)), triangles=0
    )


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``id, degree, triangles, clustering`` for every non-isolated vertex."""
    counts = graph.neighbor_counts.join(
        count_triangles_per_vertex(triangles(graph)), "id", "left"
    ).fillna({"triangles": 0})
    return counts.withColumn("clustering", formulas.clustering("triangles", "degree"))


def clustering_coefficient(graph: Graph) -> DataFrame:
    """Return ``id, clustering``: the fraction of a vertex's neighbour pairs that are linked; 1 for a leaf."""
    return local_clustering(graph).select("id", "clustering")


def local_structure(graph: Graph, direction: str = "both") -> DataFrame:
    """Return the columns of ``local_clustering`` plus ``is_leader`` and ``mean_neighbor_degree``.

    With ``direction="out"`` the last two consider only neighbours reached by positive outgoing
    weight, and vertices with no such neighbour are omitted.
    """
    if direction not in ("both", "out"):
        raise ValueError(f"direction must be 'both' or 'out', not {direction!r}")
    vertex_stats = materialize(local_clustering(graph))
    neighbors = (
        graph.neighbors
        if direction == "both"
        else symmetrize_weighted_edges(graph.ties).filter("w_out > 0")
    )
    neighbor_stats = (
        graph.attach(neighbors, vertex_stats.select("id", "degree", "triangles"), "nbr")
        .groupBy("id")
        .agg(
            expr("max(nbr_triangles) AS rival"),
            expr("avg(nbr_degree) AS mean_neighbor_degree"),
        )
    )
    return (
        vertex_stats.join(neighbor_stats, "id")
        .withColumn("is_leader", expr("triangles >= rival"))
        .drop("rival")
    )


def social_leaders(graph: Graph, direction: str = "both") -> DataFrame:
    """Return ``id, is_leader``: true if no neighbour is in more triangles. Neighbours with equal counts can both be leaders."""
    return local_structure(graph, direction).select("id", "is_leader")


def common_neighbors(graph: Graph, ties: DataFrame | None = None) -> DataFrame:
    """Return ``src, dst, common``: the number of neighbours shared by each tie's endpoints.

    If given, ``ties`` must list all the graph's ties; its extra columns are passed through. Ties and
    triangle edges are unioned and aggregated once, which avoids a join.
    """
    ties = graph.ties.select("src", "dst") if ties is None else ties
    passthrough_aggs = [
        F.max(name).alias(name) for name in ties.columns if name not in ("src", "dst")
    ]
    combined = ties.unionByName(
        triangle_edges(sort_triangle_vertices(triangles(graph))),
        allowMissingColumns=True,
    )
    return combined.groupBy("src", "dst").agg(
        *passthrough_aggs, expr("count(*) - 1 AS common")
    )


def weighted_clustering(graph: Graph) -> DataFrame:
    """Return ``id, clustering, weighted_clustering``; the last weights each triangle by the vertex's two incident ties.

    A weighted coefficient above the unweighted one means the vertex's triangles tend to involve its strong
    ties (Barrat et al., 2004). It is 1 for a leaf, and null for any other vertex with zero total weight.
    """
    totals = (
        symmetrize_pairs(common_neighbors(graph, graph.tie_weights))
        .groupBy("id")
        .agg(
            expr("count(*) AS degree"),
            expr("sum(common) DIV 2 AS triangles"),
            expr("try_divide(sum(weight * common), sum(weight)) AS typical_common"),
        )
    )
    weighted_coefficient = expr(
        "if(degree = 1, 1D, typical_common / (degree - 1)) AS weighted_clustering"
    )
    return totals.select(
        "id",
        formulas.clustering("triangles", "degree").alias("clustering"),
        weighted_coefficient,
    )


def compute_edge_embeddedness(graph: Graph, ties: DataFrame | None = None) -> DataFrame:
    """Return the columns of ``common_neighbors`` plus ``src_degree``, ``dst_degree`` and ``overlap``."""
    with_degrees = graph.attach(
        common_neighbors(graph, ties), graph.neighbor_counts, "src", "dst"
    )
    return with_degrees.withColumn(
        "overlap", formulas.neighborhood_overlap("common", "src_degree", "dst_degree")
    )


def edge_overlap(graph: Graph) -> DataFrame:
    """Return ``src, dst, overlap``: the neighbourhood overlap of each tie's endpoints (Onnela et al., 2007)."""
    return compute_edge_embeddedness(graph).select("src", "dst", "overlap")
