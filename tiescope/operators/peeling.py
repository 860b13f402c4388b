"""Find dense subgraphs by iteratively removing (peeling) vertices below a degree or strength threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tiescope.graph import Graph, symmetrize_pairs
from tiescope.operators.components import connected_components
from tiescope.plans.lookup import lookup_join
from tiescope.plans.overlay import MergeOnReadTable
from tiescope.plans.scratch import materialize, store

# Check for removal chains after this many passes, and again each time the pass count doubles.
_FIRST_CHAIN_PASS = 8


def k_core(graph: Graph, k: int) -> Graph:
    """Return the largest subgraph in which every vertex has at least ``k`` neighbours.

    Adds a ``core_degree`` column with each vertex's degree within the subgraph.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    core_vertices = _peel(
        graph, graph.neighbors.selectExpr("*", "1L AS amount"), f"{k}L"
    )
    return _induced_subgraph(graph, core_vertices.toDF("id", "core_degree"))


def strength_core(graph: Graph, min_strength: float) -> DataFrame:
    """Return ``id, strength, degree`` for the largest subgraph whose weighted degrees all reach ``min_strength``.

    Peeling subtracts weights, so they are capped at the threshold and converted to fixed-point integers,
    in units of a much smaller power of ten, to keep subtraction exact.
    """
    if not 1e-20 <= min_strength <= 1e20:
        raise ValueError("min_strength must lie between 1e-20 and 1e20")
    scale = min(28, 24 - math.ceil(math.log10(min_strength)))
    threshold = f"double('{min_strength}')"

    def to_fixed_point(weight: str) -> str:
        return f"CAST(CAST({weight} AS DECIMAL(28, {scale})) * {10**scale}BD AS DECIMAL(28, 0))"

    scaled_edges = graph.tie_weights.selectExpr(
        "src", "dst", f"{to_fixed_point(f'least(weight, {threshold})')} AS amount"
    )
    core_vertices = _peel(
        graph, symmetrize_pairs(scaled_edges), to_fixed_point(threshold)
    )
    core_edges = graph.attach(
        graph.tie_weights, core_vertices.select("id"), "src", "dst", how="left_semi"
    )
    return (
        symmetrize_pairs(core_edges)
        .groupBy("id")
        .agg(expr("sum(weight) AS strength"), expr("count(*) AS degree"))
    )


def _peel(graph: Graph, links: DataFrame, threshold: str) -> DataFrame:
    """Return ``id, total`` for vertices whose total link ``amount`` to remaining vertices reaches ``threshold``.

    Each pass shuffles only the links of newly removed vertices and writes only the totals they reduce.
    If convergence is slow, entire removal chains are processed in a single pass.
    """
    below_threshold = f"total < {threshold}"

    def build_removal_metrics(condition: str) -> dict[str, str]:
        return {
            "leaving": f"count_if({condition} AND {below_threshold})",
            "cut": f"sum(if({condition} AND {below_threshold}, degree, 0))",
        }

    initial_totals = links.groupBy("id").agg(
        expr("sum(amount) AS total"), expr("count(*) AS degree")
    )
    written = store(initial_totals, **build_removal_metrics("true"))
    changed = written.frame
    with MergeOnReadTable(written.frame, ["id"]) as totals, graph.lookup.pinned(
        links, "id"
    ) as pinned_links:
        while written.metrics["leaving"]:
            removed_ids, remaining = changed.filter(below_threshold).select(
                "id"
            ), totals.frame.filter(f"NOT {below_threshold}")
            removed_links = graph.lookup.join_pinned(
                pinned_links, removed_ids, "id", written.metrics["leaving"], "left_semi"
            )
            decrements = removed_links.groupBy(expr("nbr AS id")).agg(
                expr("sum(amount) AS lost")
            )
            updates = remaining.join(decrements, "id").selectExpr(
                "id", "degree", "total - lost AS total"
            )
            expected_rows = written.metrics["cut"]
            if totals.updates >= _FIRST_CHAIN_PASS and totals.updates.bit_count() == 1:
                updates, expected_rows = (
                    _propagate_chain_removals(
                        graph, links, remaining, materialize(updates), threshold
                    ),
                    math.inf,
                )
            written = totals.update(
                updates,
                expected_rows,
                f"NOT {below_threshold}",
                **build_removal_metrics("_fresh"),
            )
            changed = totals.fresh
        return totals.frame.filter(f"NOT {below_threshold}").select("id", "total")


def _propagate_chain_removals(
    graph: Graph,
    links: DataFrame,
    remaining: DataFrame,
    updates: DataFrame,
    threshold: str,
) -> DataFrame:
    """Extend ``updates`` with a total of 0 for every vertex that its removals are guaranteed to cascade to.

    A link is critical if both endpoints fall below the threshold without it. Removing one vertex therefore
    removes its entire connected component of critical links, regardless of size.
    """
    links_with_totals = graph.attach(
        links.filter("id < nbr"), remaining.select("id", "total"), "id", "nbr"
    )
    critical_links = links_with_totals.filter(
        f"greatest(id_total, nbr_total) - amount < {threshold}"
    ).selectExpr("id AS src", "nbr AS dst")
    components = materialize(connected_components(materialize(critical_links)))
    removed_components = store(
        components.join(updates.filter(f"total < {threshold}"), "id")
        .select("component")
        .distinct()
    )
    removed_vertices = lookup_join(
        components,
        removed_components.frame,
        "component",
        "left_semi",
        size=removed_components.size,
    )
    zeroed_totals = remaining.join(removed_vertices, "id", "left_semi").withColumn(
        "total", lit(0)
    )
    return (
        updates.unionByName(zeroed_totals)
        .groupBy("id", "degree")
        .agg(F.min("total").alias("total"))
    )


def _induced_subgraph(graph: Graph, vertices: DataFrame) -> Graph:
    edges = graph.attach(
        graph.ties, vertices.select("id"), "src", "dst", how="left_semi"
    )
    return Graph(
        graph.vertices.drop(*vertices.columns[1:]).join(vertices, "id"),
        edges,
        True,
        graph.lookup,
    )
