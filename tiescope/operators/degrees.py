"""Per-vertex aggregations over incident edges. A self-loop contributes two endpoints to its vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tiescope.graph import Graph, symmetrize_pairs, symmetrize_weighted_edges
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import materialize, store


def degrees(graph: Graph, include_isolated: bool = False) -> DataFrame:
    """Return ``id, degree``: the number of edge endpoints at each vertex."""
    counts = graph.half_edges.groupBy("id").agg(expr("count(*) AS degree"))
    return graph.for_all_vertices(counts, degree=0) if include_isolated else counts


def merged_and_parallel_degrees(totals: Graph) -> DataFrame:
    """Compute ``id, degree, parallel_degree`` in one pass for every vertex of a graph from ``build_totals``.

    ``degree`` counts each connected pair once; ``parallel_degree`` counts each directed edge separately.
    """
    half_edges = symmetrize_pairs(
        totals.edges.selectExpr(
            "src", "dst", "if(src = dst, n_fwd, n_fwd + n_bwd) AS arcs"
        )
    )
    counts = half_edges.groupBy("id").agg(
        expr("count(*) AS degree"), expr("sum(arcs) AS parallel_degree")
    )
    return totals.for_all_vertices(counts, degree=0, parallel_degree=0)


def directed_degrees(graph: Graph) -> DataFrame:
    """Return ``id, out_degree, in_degree``, counting only directions with positive weight."""
    return graph.half_edges.groupBy("id").agg(
        expr("count_if(w_out > 0) AS out_degree"),
        expr("count_if(w_in > 0) AS in_degree"),
    )


def strengths(graph: Graph) -> DataFrame:
    """Return ``id, out_strength, in_strength``: each vertex's total outgoing and incoming weight."""
    return graph.half_edges.groupBy("id").agg(
        expr("sum(w_out) AS out_strength"), expr("sum(w_in) AS in_strength")
    )


def reciprocity(graph: Graph) -> DataFrame:
    """Return per-vertex weighted reciprocity as ``id, ties, mutual_ties, reciprocity``, ignoring self-loops.

    ``reciprocity`` is the fraction of a vertex's tie weight that is matched in the opposite
    direction (Squartini et al., 2013), or null if the total weight is zero.
    """
    ties = graph.edges.filter("src <> dst") if graph.merged else graph.ties
    return (
        symmetrize_weighted_edges(ties)
        .groupBy("id")
        .agg(
            expr("count(*) AS ties"),
            expr("count_if(w_out > 0 AND w_in > 0) AS mutual_ties"),
            expr(
                "try_divide(2 * sum(least(w_out, w_in)), sum(w_out + w_in)) AS reciprocity"
            ),
        )
    )


def neighbor_pages(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Return ``id, page, neighbors``: each vertex's distinct neighbours in ascending order, ``page_size`` per page.

    Pages are numbered from 1, and only a vertex's last page may be partial. A hub's neighbours are range
    partitioned, then sorted and numbered in parallel. Use this when a full list might not fit in one row.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    edges = materialize(
        _range_partition_links(graph.half_edges.select("id", "nbr").distinct(), "range")
    )
    running_count = F.sum("count").over(Window.partitionBy("id").orderBy("range"))
    ranges = (
        edges.groupBy("id", "range")
        .count()
        .select("id", "range", (running_count - col("count")).alias("skipped"))
    )
    # Only a list continued from the previous partition has an offset, so there is at most one per partition.
    offsets = store(ranges.filter("skipped > 0"))
    with_offsets = lookup_join(
        edges, offsets.frame, ["id", "range"], "left", size=offsets.size
    )
    position = (
        zeroifnull("skipped")
        + row_number().over(Window.partitionBy("id", "range").orderBy("nbr"))
        - 1
    )
    by_page = with_offsets.withColumn("position", position).groupBy(
        "id", expr(f"position DIV {page_size} + 1 AS page")
    )
    return by_page.agg(expr("sort_array(collect_list(nbr)) AS neighbors"))


def neighbor_sets(graph: Graph) -> DataFrame:
    """Return ``id, neighbors``: a sorted array of each vertex's distinct neighbours, including itself if it has a self-loop."""
    return _collect_sorted_pages(_page_neighbors_by_range(graph)).selectExpr(
        "id", "flatten(pages.neighbors) AS neighbors"
    )


def neighbor_lists(graph: Graph) -> DataFrame:
    """Return ``id, neighbors, neighbor_count``, with the neighbours as a comma-separated string.

    Sorting and formatting happen per page; the final step only concatenates each vertex's pages.
    """
    ranges = _page_neighbors_by_range(graph)
    pages = ranges.selectExpr(
        "id", "page", "array_join(neighbors, ',') AS text", "size(neighbors) AS n"
    )
    return _collect_sorted_pages(pages).selectExpr(
        "id",
        "array_join(pages.text, ',') AS neighbors",
        "aggregate(pages.n, 0L, (a, b) -> a + b) AS neighbor_count",
    )


def _range_partition_links(edges: DataFrame, partition_col: str) -> DataFrame:
    return edges.repartitionByRange("id", "nbr").withColumn(
        partition_col, spark_partition_id()
    )


def _page_neighbors_by_range(graph: Graph) -> DataFrame:
    """Return ``id, page, neighbors``, paged by range partition. This is cheap, but page sizes depend on the partitioning."""
    edges = graph.half_edges.select("id", "nbr")
    partitioned = _range_partition_links(
        edges if graph.merged else edges.distinct(), "page"
    )
    return partitioned.groupBy("id", "page").agg(
        expr("sort_array(collect_set(nbr)) AS neighbors")
    )


def _collect_sorted_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy("id").agg(
        sort_array(collect_list(struct(*pages.columns[1:]))).alias("pages")
    )
