"""Deterministic approximations of expensive graph metrics, each with a documented error."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tiescope.functions import formulas
from tiescope.graph import Graph, symmetrize_pairs
from tiescope.operators.triangles import (
    close_wedges,
    build_forward_adjacency,
    build_wedges,
)
from tiescope.plans.scratch import store

# Sampling rates are set so that the error tolerance is at least this many standard deviations.
_Z_SCORE = 4


def daily_contact_sketches(events: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``id, event_date, sketch``: a HyperLogLog sketch of each id's distinct contacts per day.

    A sketch takes at most about ``2 ** precision`` bytes, and its standard error is
    ``1.04 / sqrt(2 ** precision)``.
    """
    contacts = events.filter("src <> dst AND event_time IS NOT NULL")
    half_edges = symmetrize_pairs(
        contacts.selectExpr("src", "dst", "date(event_time) AS event_date")
    )
    return half_edges.groupBy("id", "event_date").agg(
        hll_sketch_agg("nbr", precision).alias("sketch")
    )


def contacts_in_period(
    sketches: DataFrame,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return ``id, contacts``: the approximate distinct contact count over an inclusive date range."""
    if first_day is not None:
        sketches = sketches.filter(col("event_date") >= first_day)
    if last_day is not None:
        sketches = sketches.filter(col("event_date") <= last_day)
    return sketches.groupBy("id").agg(
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("contacts")
    )


def approx_triangle_summary(
    graph: Graph,
    relative_error: float = 0.1,
    absolute_error: float = 500,
    clustering_error: float = 0.02,
) -> DataFrame:
    """Return one row with the exact ``edge_count`` and estimates of ``triangles`` and ``mean_clustering``.

    Triangles are counted on a hash-based sample of ties, using inverse probability weighting. A tie's
    sampling probability grows with its maximum contribution to either metric, which bounds the variance
    on any graph and keeps the sample from growing with graph size. The error tolerance for the triangle
    count is the larger of the relative and the absolute error.
    """
    adjacency = build_forward_adjacency(graph)
    num_connected, num_leaves = graph.neighbor_counts.selectExpr(
        "count(*)", "count_if(degree = 1)"
    ).first()
    # A tie contributes at most 6 / degree of its lower-degree endpoint to the clustering sum.
    ties_per_vertex = 6 / (max(num_connected, 1) * (clustering_error / _Z_SCORE) ** 2)

    def get_sampling_stride(num_triangles: float) -> float:
        """Return the maximum number of wedges one sampled tie may represent, given the graph's triangle count."""
        return (
            max(num_triangles, absolute_error / relative_error)
            * (relative_error / _Z_SCORE) ** 2
        )

    assumed_triangles = adjacency.metrics["wedges"] / 8
    while True:
        probability_sql = f"least(1D, greatest(double({ties_per_vertex}) / degree, size(rest) / double({get_sampling_stride(assumed_triangles)})))"
        sample = (
            build_wedges(adjacency)
            .selectExpr("*", f"{probability_sql} AS chance")
            .filter(f"{_uniform_hash_sql('a, b')} < chance")
        )
        triangle_vertices = close_wedges(graph, adjacency, sample).selectExpr(
            "stack(3, a, b, c) AS id", "1 / chance AS weight"
        )
        counts = (
            triangle_vertices.groupBy("id")
            .agg(expr("sum(weight) AS triangles"))
            .join(graph.neighbor_counts, "id")
        )
        totals = counts.agg(
            F.sum("triangles") / 3, F.sum(formulas.clustering("triangles", "degree"))
        ).first()
        estimated_triangles, clustering_total = (value or 0.0 for value in totals)
        if get_sampling_stride(estimated_triangles) >= get_sampling_stride(
            assumed_triangles
        ):
            break
        assumed_triangles = max(estimated_triangles / 2, assumed_triangles / 64)
    # Round away floating-point differences caused by summation order.
    mean_clustering = (
        round(min(1.0, (clustering_total + num_leaves) / num_connected), 6)
        if num_connected
        else None
    )
    return graph.spark.range(1).select(
        lit(graph.tie_count).cast("bigint").alias("edge_count"),
        lit(round(estimated_triangles)).cast("bigint").alias("triangles"),
        lit(mean_clustering).cast("double").alias("mean_clustering"),
    )


def approx_edge_overlap(graph: Graph, sketch_size: int = 160) -> DataFrame:
    """Estimate ``src, dst, overlap`` for every tie, using sketches of about ``sketch_size`` neighbours per vertex.

    A sketch holds the neighbours whose hash is below ``sketch_size / degree``. The intersection of two
    sketches is therefore exactly the set of common neighbours in the higher-degree endpoint's sketch.
    The result is exact when both endpoints' neighbours fit in their sketches; otherwise the
    standard error is below ``0.6 / sqrt(sketch_size)``.
    """
    edges = graph.attach(graph.neighbors, graph.neighbor_counts, "id")
    sampled_edges = edges.filter(
        f"{_uniform_hash_sql('nbr')} * id_degree < {sketch_size}"
    ).repartition("id")
    sampled_neighbors = sampled_edges.groupBy("id").agg(
        expr("collect_list(nbr) AS sketch")
    )
    sketches = store(graph.neighbor_counts.join(sampled_neighbors, "id", "left"))
    sketch_pairs = graph.attach(
        graph.ties.select("src", "dst"),
        sketches.frame,
        "src",
        "dst",
        size=sketches.size,
    )
    sample_size = "array_size(if(src_degree >= dst_degree, src_sketch, dst_sketch))"
    intersection_size = "array_size(array_intersect(src_sketch, dst_sketch))"
    scaled_count = f"coalesce(try_divide({intersection_size} * greatest(src_degree, dst_degree), {sample_size}), 0)"
    estimates = sketch_pairs.selectExpr(
        "*", f"least({scaled_count}, src_degree - 1, dst_degree - 1) AS common"
    )
    return estimates.select(
        "src",
        "dst",
        formulas.neighborhood_overlap("common", "src_degree", "dst_degree").alias(
            "overlap"
        ),
    )


def measure_quantiles(
    graph: Graph,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``measure, percentile, estimate`` for ``degree``, ``strength`` and ``tie_weight``.

    Each estimate is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """
    half_edges = symmetrize_pairs(graph.tie_weights)
    vertices = half_edges.groupBy("id").agg(
        expr("count(*) AS degree"), expr("sum(weight) AS strength")
    )
    values = vertices.selectExpr(
        "stack(2, 'degree', double(degree), 'strength', strength) AS (measure, value)"
    )
    values = values.union(graph.tie_weights.selectExpr("'tie_weight'", "weight"))
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = values.groupBy("measure").agg(estimates.alias("estimate"))
    labelled = summary.withColumn(
        "percentile", lit(list(percentiles)).cast("array<bigint>")
    )
    return labelled.selectExpr("measure", "inline(arrays_zip(percentile, estimate))")


def _uniform_hash_sql(columns: str) -> str:
    """Return SQL that deterministically hashes the given columns to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({columns}), 11) / pow(2, 53))"
