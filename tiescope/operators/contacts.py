"""Common neighbors of vertex pairs, whether or not the pairs are connected by an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.functions import formulas
from tiescope.graph import Graph, attach, symmetrize_pairs, edge_endpoints
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.scratch import MaterializedTable, materialize, store
from tiescope.plans.sieve import split_by_bloom_filter
from tiescope.plans.sizes import can_broadcast, estimate_max_size

_EDGE_KEY = ["_low", "_high"]


def find_common_neighbors(edges: DataFrame, pairs: MaterializedTable) -> DataFrame:
    """Return one row per pair and common neighbor, with the pair's columns and the neighbor as ``contact``.

    ``pairs`` must contain distinct ``src, dst`` rows. Each additional column ``x`` of ``edges`` is returned as
    ``near_x`` and ``far_x``, for the two edges to the common neighbor. ``edges`` is scanned once; after that,
    the cost per pair is proportional to the smaller endpoint degree, so pairing with a hub is cheap.
    """
    endpoints = edge_endpoints(pairs.frame).distinct()
    adjacency = store(
        _selective_join(
            symmetrize_pairs(edges), endpoints, ["id"], 2 * pairs.rows, "left_semi"
        )
    )
    attribute_cols = adjacency.frame.columns[2:]
    neighbor_counts = adjacency.frame.groupBy("id").count()
    oriented_pairs = attach(
        SkewSafeJoiner(edge_endpoints(pairs.frame), 2 * pairs.rows),
        pairs.frame,
        neighbor_counts,
        "src",
        "dst",
    ).selectExpr(
        "if(src_count <= dst_count, src, dst) AS _near",
        "if(src_count <= dst_count, dst, src) AS _far",
        "* EXCEPT (src_count, dst_count)",
    )
    # Without a broadcast, the closing join reads its input twice. Materialize to avoid recomputing neighbor counts.
    probe_pairs = (
        oriented_pairs
        if can_broadcast(edges.sparkSession, adjacency.size)
        else materialize(oriented_pairs)
    )
    opening_edges = adjacency.frame.toDF(
        "_near", "contact", *(f"near_{name}" for name in attribute_cols)
    )
    closing_edges = adjacency.frame.toDF(
        "_far", "contact", *(f"far_{name}" for name in attribute_cols)
    )
    wedges = lookup_join(
        opening_edges,
        probe_pairs,
        "_near",
        size=estimate_max_size(probe_pairs, pairs.rows),
    )
    return lookup_join(
        wedges, closing_edges, ["_far", "contact"], size=adjacency.size
    ).drop("_near", "_far")


def find_common_neighbors_by_degree(
    edges: DataFrame, pairs: MaterializedTable, degrees: DataFrame
) -> DataFrame:
    """Find common neighbors like ``find_common_neighbors``, using precomputed degrees.

    ``edges`` must satisfy ``src < dst``, and ``degrees`` must contain the ``id, degree`` of each pair's endpoints.
    Scans ``edges`` twice, but avoids materializing the neighbors of each pair's higher-degree endpoint.
    """
    pairs_with_degrees = attach(
        SkewSafeJoiner(edge_endpoints(pairs.frame), 2 * pairs.rows),
        pairs.frame,
        degrees,
        "src",
        "dst",
    )
    probe_pairs = pairs_with_degrees.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS _near",
        "* EXCEPT (src_degree, dst_degree)",
    )
    attribute_cols = edges.columns[2:]
    far_expr = "if(_near = src, dst, src)"
    opening_edges = symmetrize_pairs(edges).toDF(
        "_near", "contact", *(f"near_{name}" for name in attribute_cols)
    )
    candidate_neighbors = _selective_join(
        opening_edges, probe_pairs, ["_near"], pairs.rows
    )
    wedges = store(
        candidate_neighbors.selectExpr(
            "*",
            f"least({far_expr}, contact) AS _low",
            f"greatest({far_expr}, contact) AS _high",
        )
    )
    closing_edges = edges.toDF(*_EDGE_KEY, *(f"far_{name}" for name in attribute_cols))
    matched_edges = store(
        _selective_join(
            closing_edges,
            wedges.frame.select(_EDGE_KEY).distinct(),
            _EDGE_KEY,
            wedges.rows,
            "left_semi",
        )
    )
    return lookup_join(
        wedges.frame, matched_edges.frame, _EDGE_KEY, size=matched_edges.size
    ).drop("_near", *_EDGE_KEY)


def compute_pair_metrics(graph: Graph, pairs: MaterializedTable) -> DataFrame:
    """Compute endpoint degrees, ``common``, ``overlap``, ``allocation`` and ``is_linked`` for each pair.

    Pairs must be distinct and satisfy ``src < dst``. ``allocation`` is the resource allocation index: the sum
    of ``1 / degree`` over common neighbors (Zhou et al., 2009). An id that is not in the graph has degree 0.
    """
    common_neighbors = find_common_neighbors(graph.ties.select("src", "dst"), pairs)
    neighbors_with_degrees = graph.attach(
        common_neighbors.select("src", "dst", "contact"),
        graph.neighbor_counts,
        "contact",
    )
    pair_totals = neighbors_with_degrees.groupBy("src", "dst").agg(
        expr("count(*) AS common"), expr("sum(1 / contact_degree) AS allocation")
    )
    linked_pairs = graph.ties.selectExpr("src", "dst", "true AS is_linked")
    metrics = pairs.frame.join(pair_totals, ["src", "dst"], "left").join(
        linked_pairs, ["src", "dst"], "left"
    )
    filled_metrics = graph.attach(
        metrics, graph.neighbor_counts, "src", "dst", how="left"
    ).fillna(
        {
            "common": 0,
            "allocation": 0.0,
            "is_linked": False,
            "src_degree": 0,
            "dst_degree": 0,
        }
    )
    return filled_metrics.withColumn(
        "overlap",
        formulas.neighborhood_overlap(
            "common", "src_degree", "dst_degree", "is_linked"
        ),
    )


def _selective_join(
    edges: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    count: int,
    how: str = "inner",
) -> DataFrame:
    """Inner- or semi-join ``edges`` to a lookup table of at most ``count`` rows, expecting most edges not to match."""
    lookup_size = estimate_max_size(lookup_df, count)
    return lookup_join(
        split_by_bloom_filter(
            edges, lookup_df.select(on), count, lookup_size
        ).candidates,
        lookup_df,
        on,
        how,
        size=lookup_size,
    )
