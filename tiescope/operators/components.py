"""Connected components and root finding by pointer jumping."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.functions.kernels import local_roots
from tiescope.graph import attach, edge_endpoints, canonicalize_pairs
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.scratch import MaterializedTable, store
from tiescope.plans.sizes import estimate_max_size

# Number of edges that a task contracts at a time.
BLOCK_ROWS = 2_000_000


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return ``id, component, component_size`` for the endpoints of ``edges``, labeling components by minimum id.

    Each iteration merges every vertex into the lowest-ranked vertex reachable within some block of
    edges. Ranks are hashes reseeded per iteration, so even a long path loses a constant fraction of
    its vertices each time (Bögeholz, Brand and Todor, 2020). ``edges`` is read twice.
    """
    edges = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").dropna()
    merges: list[MaterializedTable] = []
    remaining = None
    while remaining is None or remaining.rows:
        candidate_roots = edges.mapInArrow(
            partial(local_roots, seed=len(merges), block_rows=block_rows),
            "id long, root long, rank long",
        )
        roots = store(
            candidate_roots.groupBy("id").agg(expr("min_by(root, rank) AS root"))
        )
        merges.append(roots)
        with_roots = attach(
            SkewSafeJoiner(edge_endpoints(edges), roots.rows),
            edges,
            roots.frame,
            "src",
            "dst",
        )
        contracted = canonicalize_pairs(
            with_roots.selectExpr("src_root AS src", "dst_root AS dst")
        ).distinct()
        previous, remaining = remaining, store(contracted)
        edges = remaining.frame
        if previous:
            previous.discard()
    return _label_components(_compose_merges(merges))


def resolve_pointer_roots(pointers: DataFrame) -> MaterializedTable:
    """Follow each chain of ``id, target`` pointers to its root and return ``id, target, hops``.

    A root is a vertex that points to itself, and there must be no other cycles. Each iteration of
    pointer jumping doubles the distance covered.
    """
    initial = pointers.selectExpr(
        "id", "target", "if(id = target, 0L, 1L) AS hops", "id = target AS arrived"
    )
    chains = store(initial, travelling="count_if(NOT arrived)")
    while chains.metrics["travelling"]:
        successors = chains.frame.toDF(
            "target", "next_target", "next_hops", "next_arrived"
        )
        joined = lookup_join(
            chains.frame.filter("NOT arrived"), successors, "target", size=chains.size
        )
        advanced = joined.selectExpr(
            "id", "next_target", "hops + next_hops", "next_arrived"
        )
        updated = chains.frame.filter("arrived").union(advanced)
        previous = chains
        chains = store(updated, travelling="count_if(NOT arrived)")
        previous.discard()
    return chains


def _compose_merges(merges: list[MaterializedTable]) -> MaterializedTable:
    """Map each vertex to its final root by composing the merges, starting from the last and smallest."""
    composed = merges[-1]
    for earlier in reversed(merges[:-1]):
        joined = lookup_join(
            earlier.frame,
            composed.frame.toDF("root", "later"),
            "root",
            "left",
            size=composed.size,
        )
        later = composed
        composed = store(joined.selectExpr("id", "coalesce(later, root) AS root"))
        later.discard()
        earlier.discard()
    return composed


def _label_components(roots: MaterializedTable) -> DataFrame:
    components = roots.frame.groupBy("root").agg(
        expr("min(id) AS component"), expr("count(*) AS component_size")
    )
    return lookup_join(
        roots.frame, components, "root", size=estimate_max_size(components, roots.rows)
    ).drop("root")
