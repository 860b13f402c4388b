"""Network-wide influence, computed as weighted PageRank (Page, Brin, Motwani and Winograd, 1999).

Rank from dangling vertices (no outgoing weight) is redistributed uniformly, which only scales the result.
The iteration therefore omits it, avoiding a global sum between steps, and normalises at the end.
Small graphs are iterated with joins. Large graphs are packed into blocks and propagate only score deltas.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tiescope.functions.formulas import unit_scale
from tiescope.functions.parcels import pass_on
from tiescope.graph import Graph
from tiescope.plans.blocks import (
    BLOCK_ROWS,
    get_block_count,
    block_id_sql,
    packed,
    should_pack,
)
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import MaterializedTable, store

logger = logging.getLogger(__name__)

# Power iteration steps run as a single Spark job between checkpoints.
_STEPS_PER_PASS = 6
_METRICS = {
    "total": "sum(score)",
    "change": "coalesce(max(abs(score - before) / least(score, before)), 0)",
}


def influence(
    graph: Graph,
    damping: float = 0.85,
    error: float = 0.001,
    resume_in: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``id, influence``: each vertex's PageRank, its stationary probability under a random walk.

    With probability ``damping`` the walk follows an outgoing edge chosen by weight. Otherwise, or if there
    is none, it teleports to a random vertex. Every value, however small, has relative error at most ``error``.
    If ``resume_in`` names a checkpoint directory, a rerun resumes from the last completed pass.
    """
    if not 0 < damping < 1 or error <= 0:
        raise ValueError("damping must be between 0 and 1, and error positive")
    transitions = store(
        _transition_probabilities(graph.stored()), vertices="count_if(share IS NULL)"
    )
    tolerance = _convergence_threshold(transitions.metrics["vertices"], damping, error)
    checkpoints = CheckpointStore.of(
        resume_in, transitions.frame.drop("share"), "influence", damping
    )
    if should_pack(graph.spark, transitions.rows):
        checkpoints = checkpoints.within(f"packed-{error}-{block_rows}")
        scores = _pagerank_by_blocks(
            graph, transitions, damping, tolerance, checkpoints, block_rows
        )
    else:
        scores = _pagerank_by_joins(graph, transitions, damping, tolerance, checkpoints)
    transitions.discard()
    return scores.frame.select(
        "id", (col("score") / lit(scores.metrics["total"])).alias("influence")
    )


def _pagerank_by_joins(
    graph: Graph,
    transitions: MaterializedTable,
    damping: float,
    enough: float,
    checkpoints: CheckpointStore,
) -> MaterializedTable:
    """Compute ``id, score`` and the ``total`` metric by power iteration."""
    num_passes = int(checkpoints.latest() or 0)
    scores = checkpoints.step(
        f"{num_passes:05d}",
        graph.vertices.selectExpr("id", "1D AS score", "2D AS before"),
        **_METRICS,
    )
    with graph.lookup.pinned(transitions.frame.drop("weight"), "id") as arcs:
        while scores.metrics["change"] > enough:
            next_scores, num_passes = scores.frame, num_passes + 1
            for _ in range(_STEPS_PER_PASS):
                contributions = graph.lookup.join(
                    arcs, next_scores.select("id", "score"), "id"
                )
                next_scores = contributions.groupBy(col("nbr").alias("id")).agg(
                    expr(
                        f"1 - {damping}D + {damping}D * coalesce(sum(share * score), 0) AS score"
                    ),
                    expr("max(score) FILTER (WHERE share IS NULL) AS before"),
                )
            previous, scores = scores, checkpoints.step(
                f"{num_passes:05d}", next_scores, **_METRICS
            )
            previous.discard()
            logger.info(
                "Pass %d: no score changed by more than %.1e of itself",
                num_passes,
                scores.metrics["change"],
            )
    return scores


def _pagerank_by_blocks(
    graph: Graph,
    transitions: MaterializedTable,
    damping: float,
    enough: float,
    checkpoints: CheckpointStore,
    block_rows: int,
) -> MaterializedTable:
    """Compute ``id, score`` and the ``total`` metric, propagating deltas until no relative residual exceeds ``enough``.

    A hub's incoming edges would exceed the block size, so they are routed to a mirror vertex in each sender's
    block, which forwards its partial sum. The hub and its mirrors may each retain a residual of ``enough / 2``.
    """
    num_blocks = get_block_count(graph.spark, transitions.rows, block_rows)
    block_sql = block_id_sql("id", num_blocks)
    sender_block_sql = block_id_sql("nbr", num_blocks)
    in_edges = transitions.frame.filter("share IS NOT NULL").selectExpr(
        "nbr AS id", "id AS nbr", "share"
    )
    hubs = store(
        in_edges.groupBy("id")
        .count()
        .filter(f"count > {block_rows}")
        .selectExpr("id", "true AS is_hub")
    )
    mirrors = hubs.frame.selectExpr(
        "id", f"explode(sequence(0, {num_blocks - 1})) AS post"
    ).filter(f"post <> {block_sql}")
    nodes = graph.vertices.selectExpr(
        f"{block_sql} AS block", "id", f"1 - {damping}D AS start"
    )
    edges = graph.lookup.join(in_edges, hubs.frame, "id", "left", hubs.size).selectExpr(
        f"if(is_hub, {sender_block_sql}, {block_sql}) AS block",
        "id",
        f"{sender_block_sql} AS origin",
        "nbr",
        f"{damping}D * share AS weight",
    )
    nodes = nodes.union(mirrors.selectExpr("post", "id", "0D"))
    edges = edges.union(mirrors.selectExpr(block_sql, "id", "post", "id AS nbr", "1D"))
    with packed(nodes, edges, num_blocks) as blocks:
        *_, state = blocks.passes(partial(pass_on, enough=enough / 2), checkpoints)
    scores = blocks.rows(
        state, id=pa.int64(), start=pa.float64(), score=pa.float64(), due=pa.float64()
    )
    return store(
        scores.filter("start > 0").selectExpr("id", "score + due AS score"),
        total="sum(score)",
    )


def _transition_probabilities(graph: Graph) -> DataFrame:
    """Return ``id, nbr, weight, share`` for each direction with positive weight, plus a null-``share`` self-loop per vertex."""
    # Use the square root of the unit scale so large weights cannot overflow when summed and small ones do not underflow.
    scale = unit_scale(graph.edges.agg(F.max(greatest("w_fwd", "w_bwd"))).first()[0])
    arcs = graph.half_edges.selectExpr(
        "id", "nbr", f"w_out * sqrt({scale}) AS weight"
    ).filter("weight > 0")
    with_totals = graph.attach(
        arcs, arcs.groupBy("id").agg(expr("sum(weight) AS sent")), "id"
    )
    self_loops = graph.vertices.selectExpr(
        "id", "id AS nbr", "0D AS weight", "double(NULL) AS share"
    )
    return with_totals.selectExpr(
        "id", "nbr", "weight", "weight / id_sent AS share"
    ).union(self_loops)


def _convergence_threshold(num_vertices: int, damping: float, error: float) -> float:
    """Return the per-step relative change below which all scores are within ``error``.

    A score is a sum over the walks ending at its vertex, so its error is at most that change times their
    mean length. Walks longer than ``horizon`` add less than one step to that mean, even summed over the
    whole graph. Half of the error budget is reserved for normalisation.
    """
    horizon = math.log((num_vertices + 1) / (1 - damping) ** 2) / -math.log(damping)
    return error / 2 / (horizon + 2)
