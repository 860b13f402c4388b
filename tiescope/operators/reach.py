"""Directed reachability: strongly connected components (SCCs) and the bow-tie decomposition.

Vertices joined by reciprocal edges are contracted first, which greatly shrinks most contact networks.
Each iteration then finds, for every vertex, the lowest-ranked vertex that reaches it and the one that it
reaches. Where the two are the same, that vertex identifies its component. Arcs whose endpoints differ
in either label cannot lie on a cycle and are dropped (Fleischer, Hendrickson and Pinar, 2000).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tiescope.graph import Graph, attach, edge_endpoints
from tiescope.operators.components import connected_components
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.scratch import MaterializedTable, materialize, scratch_scope, store
from tiescope.plans.sizes import estimate_max_size


def strong_components(graph: Graph) -> DataFrame:
    """Return ``id, component, component_size`` for every vertex, labelling each SCC by its smallest id.

    Two vertices share a component if each is reachable from the other along arcs with positive weight.
    """
    reciprocal_components = connected_components(
        graph.ties.filter("w_fwd > 0 AND w_bwd > 0")
    ).select("id", "component")
    node_mapping = store(
        graph.for_all_vertices(reciprocal_components).selectExpr(
            "id", "coalesce(component, id) AS node"
        )
    )
    arcs = store(_contract_arcs(graph, node_mapping.frame))
    scc_dfs = []
    while (arcs := _trim_sources_and_sinks(arcs)).rows:
        # The hash is one-to-one, so a rank uniquely identifies its vertex.
        ranks = (
            edge_endpoints(arcs.frame)
            .distinct()
            .selectExpr("id", f"xxhash64({len(scc_dfs)}, id) AS label")
        )
        min_labels = _min_reachable_labels(arcs.frame, ranks)
        resolved = min_labels.frame.filter("upstream = downstream")
        scc_dfs.append(
            resolved.selectExpr(
                "id AS node",
                f"struct({len(scc_dfs)} AS search, upstream AS name) AS cycle",
            )
        )
        labeled_arcs = attach(
            SkewSafeJoiner(edge_endpoints(arcs.frame), min_labels.rows),
            arcs.frame,
            min_labels.frame,
            "src",
            "dst",
        )
        unresolved_filter = "src_upstream = dst_upstream AND src_downstream = dst_downstream AND src_upstream <> src_downstream"
        previous = arcs
        arcs = store(labeled_arcs.filter(unresolved_filter).select("src", "dst"))
        previous.discard()
    singleton_sql = "struct(-1 AS search, node AS name)"
    node_sccs = reduce(
        DataFrame.union,
        scc_dfs,
        node_mapping.frame.selectExpr("node", f"{singleton_sql} AS cycle").limit(0),
    )
    joined = lookup_join(
        node_mapping.frame,
        node_sccs,
        "node",
        "left",
        size=estimate_max_size(node_sccs, node_mapping.rows),
    )
    members = materialize(
        joined.selectExpr("id", f"coalesce(cycle, {singleton_sql}) AS cycle")
    )
    components = members.groupBy("cycle").agg(
        expr("min(id) AS component"), expr("count(*) AS component_size")
    )
    return lookup_join(
        members,
        components,
        "cycle",
        size=estimate_max_size(components, node_mapping.rows),
    ).drop("cycle")


def flow_regions(graph: Graph) -> DataFrame:
    """Return ``strong_components`` with each vertex's bow-tie ``region`` (Broder et al., 2000).

    The ``main`` component is the largest, with the smallest component id as the tiebreaker. Other
    vertices are ``upstream`` if they reach it, ``downstream`` if it reaches them, and otherwise ``aside``.
    """
    members = store(
        strong_components(graph),
        main="min(struct(-component_size, component)).component",
    )
    arcs = materialize(
        _contract_arcs(graph, members.frame.selectExpr("id", "component AS node"))
    )
    label = when(col("id") == lit(members.metrics["main"]), 0).otherwise(1)
    min_labels = _min_reachable_labels(
        arcs, members.frame.filter("id = component").select("id", label.alias("label"))
    )
    reachability = min_labels.frame.selectExpr(
        "id AS component", "upstream = 0 AS reached", "downstream = 0 AS reaches"
    )
    region_sql = "if(reaches, if(reached, 'main', 'upstream'), if(reached, 'downstream', 'aside'))"
    joined = lookup_join(members.frame, reachability, "component", size=min_labels.size)
    return joined.selectExpr(
        "id", "component", "component_size", f"{region_sql} AS region"
    )


def _contract_arcs(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Map each vertex to its ``node`` and return distinct positive-weight ``src, dst`` arcs, excluding self-loops."""
    inter_node_ties = graph.attach(graph.ties, nodes, "src", "dst").filter(
        "src_node <> dst_node"
    )
    arcs = inter_node_ties.selectExpr(
        "stack(2, src_node, dst_node, w_fwd, dst_node, src_node, w_bwd) AS (src, dst, weight)"
    )
    return arcs.filter("weight > 0").select("src", "dst").distinct()


def _trim_sources_and_sinks(arcs: MaterializedTable) -> MaterializedTable:
    """Keep arcs whose endpoints each have both incoming and outgoing arcs. The input table is discarded."""
    roles = arcs.frame.selectExpr("stack(2, src, 1, dst, 2) AS (id, role)").groupBy(
        "id"
    )
    internal_vertices = (
        roles.agg(expr("bit_or(role) = 3 AS both_roles"))
        .filter("both_roles")
        .select("id")
    )
    trimmed = store(
        attach(
            SkewSafeJoiner(edge_endpoints(arcs.frame), arcs.rows),
            arcs.frame,
            internal_vertices,
            "src",
            "dst",
            how="left_semi",
        )
    )
    arcs.discard()
    return trimmed


def _min_reachable_labels(arcs: DataFrame, labels: DataFrame) -> MaterializedTable:
    """Return ``id, upstream, downstream``: each vertex's minimum ancestor and descendant ``label``, including its own."""
    forward_sql = "struct(src AS id, true AS way), struct(dst AS id, true AS way)"
    backward_sql = "struct(dst AS id, false AS way), struct(src AS id, false AS way)"
    directed_labels = labels.selectExpr(
        "explode(array(struct(id, true AS way), struct(id, false AS way))) AS node",
        "label",
    )
    with scratch_scope() as scope:
        propagated = _propagate_min_labels(
            arcs.selectExpr(f"stack(2, {forward_sql}, {backward_sql}) AS (node, next)"),
            directed_labels,
        )
        min_labels = propagated.groupBy("node.id").agg(
            expr("min(label) FILTER (WHERE node.way) AS upstream"),
            expr("min(label) FILTER (WHERE NOT node.way) AS downstream"),
        )
        return scope.keep(store(min_labels))


def _propagate_min_labels(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate minimum labels along ``node, next`` steps until convergence.

    Uses pointer jumping: each node also reads the label of its ``via`` ancestor, whose distance doubles
    every iteration. A long chain or cycle therefore converges in a logarithmic number of iterations.
    """
    pointers = steps.selectExpr("next AS node", "node AS via")
    grouped = labels.unionByName(pointers, allowMissingColumns=True).groupBy("node")
    initial_state = grouped.agg(
        expr("min(label) AS label"), expr("min(via) AS via"), expr("true AS fresh")
    )
    state = store(initial_state, changed="count(*)")
    joiner = SkewSafeJoiner(steps.select("node"), 2 * state.rows)
    with joiner.pinned(steps, "node") as pinned:
        while state.metrics["changed"]:
            messages = joiner.join(
                pinned, state.frame.filter("fresh").select("node", "label"), "node"
            )
            ancestors = state.frame.selectExpr("node AS via", "label", "via AS further")
            pointer_jumps = lookup_join(
                state.frame.select("node", "via").dropna(),
                ancestors,
                "via",
                size=state.size,
            )
            candidates = [
                state.frame.selectExpr("node", "label", "label AS old", "NULL AS via"),
                pointer_jumps.selectExpr("node", "label", "NULL", "further"),
                messages.selectExpr("next", "label", "NULL", "NULL"),
            ]
            by_node = reduce(DataFrame.union, candidates).groupBy("node")
            next_state = by_node.agg(
                expr("min(label) AS label"),
                expr("min(via) AS via"),
                expr("min(label) < min(old) AS fresh"),
            )
            previous, state = state, store(next_state, changed="count_if(fresh)")
            previous.discard()
    return state.frame
