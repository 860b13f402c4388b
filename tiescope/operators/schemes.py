"""Compare alternative community assignments of the same vertices, given as ``id, scheme, community`` rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiescope.functions.formulas import entropy, unit_scale
from tiescope.graph import Graph
from tiescope.operators.modularity import assign_communities
from tiescope.plans.scratch import MaterializedTable, materialize, store
from tiescope.plans.tiles import tiled_join


def compare_schemes(graph: Graph, scheme_memberships: DataFrame) -> DataFrame:
    """Return ``scheme, assigned, modularity, weighted_modularity`` for all schemes at once.

    A scheme's modularity is the baseline for singleton communities, plus its intra-community weight,
    minus the weight expected under the null model. Unassigned vertices therefore need no rows.
    """
    edges = store(graph.edges, total="sum(w_fwd + w_bwd)")
    scale = unit_scale(edges.metrics["total"])
    graph = graph.with_edges(
        edges.frame.withColumns({w: expr(f"{w} * {scale}") for w in ("w_fwd", "w_bwd")})
    )
    vertex_ids = graph.vertices.select("id")
    assignments = store(
        graph.lookup.join(
            assign_communities(scheme_memberships, "scheme"),
            vertex_ids,
            "id",
            "left_semi",
        )
    )
    half_edges = _expand_weighted_and_unweighted(graph.half_edges, "w_out", "w_in")
    volumes = materialize(
        half_edges.groupBy("id", "weighted").agg(
            expr("sum(w_out) AS sent"),
            expr("sum(w_in) AS received"),
            expr("sum(if(id = nbr, w_out, 0)) AS loop"),
        )
    )
    communities = assignments.frame.join(volumes, "id").groupBy(
        "scheme", "community", "weighted"
    )
    terms = [
        scheme_memberships.filter("scheme IS NOT NULL").select("scheme"),
        assignments.frame.selectExpr("scheme", "1 AS member"),
        _expand_weighted_and_unweighted(
            _intra_community_edges(graph, assignments), "w_fwd", "w_bwd"
        ),
        communities.agg(
            expr("sum(sent) * sum(received) - sum(sent * received) AS products")
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), terms
    )
    singleton_totals = volumes.groupBy("weighted").agg(
        F.sum("sent"), F.sum("loop"), expr("sum(sent * received)")
    )
    baselines = {weighted: sums for weighted, *sums in singleton_totals.collect()}

    def build_modularity_expr(weighted: bool) -> Column:
        total, loops, products = (
            f"double('{value}')" for value in baselines.get(weighted, (0, 0, 0))
        )
        observed_sql = f"{loops} + coalesce(sum(w_fwd + w_bwd) FILTER (WHERE weighted = {weighted}), 0)"
        expected_sql = f"{products} + coalesce(sum(products) FILTER (WHERE weighted = {weighted}), 0)"
        return expr(
            f"try_divide({observed_sql} - try_divide({expected_sql}, {total}), {total})"
        )

    return combined.groupBy("scheme").agg(
        expr("count(member) AS assigned"),
        build_modularity_expr(False).alias("modularity"),
        build_modularity_expr(True).alias("weighted_modularity"),
    )


def scheme_agreement(scheme_memberships: DataFrame) -> DataFrame:
    """Return ``scheme_a, scheme_b, shared, agreement``: normalised mutual information over ids in both schemes.

    Agreement is 1 for schemes that are identical up to relabelling and 0 for independent ones. Memberships
    are first deduplicated by id and scheme, so an id is paired at most once per result row.
    """
    assignments = store(assign_communities(scheme_memberships, "scheme"))
    left = assignments.frame.toDF("id", "scheme_a", "a")
    right = assignments.frame.toDF("id", "scheme_b", "b")
    joined = tiled_join(left, right, ["id"]).filter("scheme_a < scheme_b")
    contingency = joined.groupBy("scheme_a", "scheme_b", "a", "b").count()
    pair_cols = ("scheme_a", "scheme_b")
    grouping_sets = contingency.groupingSets(
        [(*pair_cols, "a", "b"), (*pair_cols, "a"), (*pair_cols, "b")],
        *pair_cols,
        "a",
        "b",
    )
    entropies = (
        grouping_sets.agg(expr("sum(count) AS ids"))
        .groupBy(*pair_cols)
        .agg(
            expr("sum(if(b IS NULL, ids, 0)) AS shared"),
            (entropy("if(b IS NULL, ids, 0)") + entropy("if(a IS NULL, ids, 0)")).alias(
                "apart"
            ),
            entropy("if(a IS NULL OR b IS NULL, 0, ids)").alias("joint"),
        )
    )
    nmi_sql = "if(apart = 0, 1D, greatest(0D, least(1D, 2 * (apart - joint) / apart)))"
    return entropies.selectExpr(*pair_cols, "shared", f"{nmi_sql} AS agreement")


def _intra_community_edges(graph: Graph, assignments: MaterializedTable) -> DataFrame:
    """Return ``scheme, w_fwd, w_bwd`` for each scheme's intra-community edges, excluding self-loops."""
    sources, targets = (
        assignments.frame.withColumnRenamed("id", endpoint)
        for endpoint in ("src", "dst")
    )
    joined = graph.lookup.join(
        graph.edges.filter("src <> dst"), sources, "src", size=assignments.size
    )
    intra_edges = graph.lookup.join(
        joined, targets, ["dst", "scheme", "community"], "left_semi", assignments.size
    )
    return intra_edges.select("scheme", "w_fwd", "w_bwd")


def _expand_weighted_and_unweighted(
    df: DataFrame, first: str, second: str
) -> DataFrame:
    """Emit each row twice: with its original weights (``weighted`` true) and with 0/1 weights (false)."""
    stack_sql = f"stack(2, true, {first}, {second}, false, double({first} > 0), double({second} > 0))"
    return df.selectExpr(
        f"* EXCEPT ({first}, {second})", f"{stack_sql} AS (weighted, {first}, {second})"
    )
