"""Louvain community detection (Blondel et al., 2008) for directed, weighted modularity.

Each level starts from singleton communities. In its *opening* step, all nodes join their best neighbour at
once. Sweeps then move individual nodes and rescore only those affected by a move. On convergence,
communities are contracted into the nodes of the next level. An opening step or level that does not improve
modularity is retried with fewer moves. Every level runs on Spark: small levels use DataFrame joins and large
levels use packed blocks, and both make the same moves.

Weights are scaled to integers so that sums are order-independent, which makes reruns and
task retries deterministic.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from itertools import pairwise

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
)

from tiescope.functions.offers import MoveSampling
from tiescope.graph import (
    Graph,
    symmetrize_pairs,
    edge_endpoints,
    symmetrize_weighted_edges,
)
from tiescope.operators.moves import MOVE_METRICS, Level
from tiescope.operators.packed_moves import PackedLevel
from tiescope.plans.blocks import should_pack
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.overlay import MergeOnReadTable
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import MaterializedTable, compute_metrics, store
from tiescope.plans.sizes import can_broadcast

logger = logging.getLogger(__name__)

# The scaled weights sum to about 2 ** _TOTAL_BITS.
_TOTAL_BITS = 54
# Fraction of positive-gain nodes moved per sweep. It then decays towards a single move, so every level terminates.
_SHARES = (0.9, 0.9, 0.8, 0.8, 0.7, 0.6)
_FADING = 0.97
# Sampling fractions the opening step tries until modularity improves, and their multiplier for high-volume targets.
_OPENING_SHARES = (1, 0.5, 0.2, 0)
_HEAVY_CAUTION = 0.7
_Metrics = Mapping[str, int]
_Level = Level | PackedLevel


@dataclass(frozen=True)
class LouvainSettings:
    """Resolution and convergence settings for Louvain.

    ``resolution`` above 1 favours smaller communities. A level applies its final moves once all candidate
    moves together would improve modularity by no more than the relative ``tolerance``. The search ends with
    the first level that meets this condition at its start. There is no iteration limit or graph size cutoff.
    """

    resolution: float = 1.0
    tolerance: float = 0.02


def louvain(
    graph: Graph,
    settings: LouvainSettings | None = None,
    resume_in: str | None = None,
    *,
    columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``id, community`` for every vertex, labelling each community with its smallest id.

    Pass ``columns`` to return other vertex columns instead of ``id``; the last one supplies the community labels.

    If ``resume_in`` is set to a checkpoint directory, a rerun with the same graph and settings resumes
    from the last completed sweep. Earlier sweeps are not retained.
    """
    assignments = _compute_level_assignments(
        graph, settings or LouvainSettings(), resume_in
    )
    labelled = _labels_by_vertex(graph, columns, assignments, every_level=False)
    return _relabel_communities(labelled.toDF(*columns, "_label"), columns[-1])


def louvain_hierarchy(
    graph: Graph, settings: LouvainSettings | None = None, resume_in: str | None = None
) -> DataFrame:
    """Return nested communities as ``level, id, community``, with modularity increasing from level 1 up."""
    assignments = _compute_level_assignments(
        graph, settings or LouvainSettings(), resume_in
    )
    levels = _labels_by_vertex(graph, ["id"], assignments, every_level=True)
    exploded = levels.select(
        "id", posexplode(array(*levels.columns[1:])).alias("position", "_label")
    )
    return _relabel_communities(
        exploded.selectExpr("position + 1L AS level", "id", "_label"), "id", "level"
    )


def _compute_level_assignments(
    graph: Graph, settings: LouvainSettings, resume_in: str | None
) -> list[tuple[DataFrame, int]]:
    """Run Louvain and return the community assignments and node count of each level."""
    edges = store(graph.edges.filter("w_fwd + w_bwd > 0"), total="sum(w_fwd + w_bwd)")
    with ExitStack() as exit_stack:
        assignments = (
            list(
                _LouvainSearch(
                    graph, edges, settings, resume_in, exit_stack
                ).groupings()
            )
            if edges.rows
            else []
        )
    edges.discard()
    return assignments


def _labels_by_vertex(
    graph: Graph,
    columns: Sequence[str],
    assignments: list[tuple[DataFrame, int]],
    every_level: bool,
) -> DataFrame:
    """Return each vertex's ``columns`` and its top-level or per-level labels (at least one, even if nothing merged).

    The upper levels are joined together first, top down, so the vertices need at most two joins regardless of
    the number of levels. Nodes labelled with their own id are filtered out of the lookup tables.
    """
    level_cols = [f"_level_{i}" for i in range(len(assignments) + 1)]
    level_dfs = [graph.vertices.select(*columns, col("id").alias(level_cols[0]))]
    level_dfs += [
        df.toDF(*col_pair)
        for (df, _), col_pair in zip(assignments, pairwise(level_cols))
    ]

    def join_parent_labels(df: DataFrame, level: int) -> DataFrame:
        join_key, labels, (_, node_count) = (
            level_cols[level],
            level_dfs[level + 1],
            assignments[level],
        )
        parent_cols = labels.drop(join_key).columns
        moved = labels.filter(
            " OR ".join(f"{name} <> {join_key}" for name in parent_cols)
        )
        joined = SkewSafeJoiner(level_dfs[level].select(join_key), node_count).join(
            df, moved, join_key, "left"
        )
        return joined.withColumns(
            {name: coalesce(name, join_key) for name in parent_cols}
        )

    for level in reversed(range(2, len(assignments))):
        upper_labels = join_parent_labels(level_dfs[level], level)
        level_dfs[level:] = [
            upper_labels if every_level else upper_labels.drop(level_cols[level])
        ]
    labelled = level_dfs[0]
    for level in range(len(level_dfs) - 1):
        labelled = join_parent_labels(labelled, level)
    return labelled.select(
        *columns, *(level_cols[1:-1] if every_level else []), level_cols[-1]
    )


def _relabel_communities(
    labelled: DataFrame, id_col: str, *group_cols: str
) -> DataFrame:
    """Replace ``_label`` with ``community``, the minimum ``id_col`` value for that label within each group."""
    key_cols = [*group_cols, "_label"]
    # Sort by label to improve compression on write and shuffle.
    labels = store(labelled.sortWithinPartitions(*key_cols))
    community_ids = labels.frame.groupBy(key_cols).agg(F.min(id_col).alias("community"))
    return lookup_join(labels.frame, community_ids, key_cols, size=labels.size).select(
        *labelled.drop("_label").columns, "community"
    )


class _LouvainSearch:
    """A single Louvain run. Steps are numbered so a resumed run loads completed ones and makes the same decisions.

    Each level's links are pinned once and reused by all its steps until ``exit_stack`` is closed.
    """

    def __init__(
        self,
        graph: Graph,
        edges: MaterializedTable,
        settings: LouvainSettings,
        resume_in: str | None,
        exit_stack: ExitStack,
    ):
        exponent = _TOTAL_BITS - round(
            math.log2(min(edges.metrics["total"], sys.float_info.max))
        )
        scale = f"pow(2, {exponent // 2}) * pow(2, {exponent - exponent // 2})"
        scaled_edges = edges.frame.selectExpr(
            "src", "dst", *(f"ceil({w} * {scale}) AS {w}" for w in ("w_fwd", "w_bwd"))
        )
        self._settings = settings
        self._cache = exit_stack
        self._progress = CheckpointStore.of(
            resume_in, scaled_edges, "louvain", settings
        )
        self._steps = 0
        self._graph_tables: list[MaterializedTable] = []
        half_edges = symmetrize_weighted_edges(scaled_edges).toDF(
            "id", "nbr", "sent", "received"
        )
        if should_pack(graph.spark, 2 * edges.rows):
            self._total = compute_metrics(half_edges, total="sum(sent)")["total"]
            self._first = self._packed(
                half_edges.selectExpr(
                    "*", "if(id = nbr, 0, sent + received) AS weight"
                ),
                edges.rows,
            )
            return
        volumes = (
            half_edges.groupBy("id")
            .sum("sent", "received")
            .toDF("id", "sent", "received")
        )
        vertices = store(volumes, total="sum(sent)")
        self._total = vertices.metrics["total"]
        self._graph_tables.append(vertices)
        pairs = scaled_edges.selectExpr(
            "src", "dst", "if(src = dst, 0, w_fwd + w_bwd) AS weight"
        )
        if not graph.merged:
            self._graph_tables.append(store(_sum_by_pair(pairs)))
            pairs = self._graph_tables[-1].frame
        self._first = self._level(vertices.frame, pairs, edges.rows, graph.lookup)

    def groupings(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield the ``id, community`` assignments and node count of each level."""
        level = self._first
        initial_state = self._scored(level, level.first_offers())
        while initial_state.metrics["on_offer"] and (
            opening_state := self._open(level, initial_state)
        ):
            if self._converged(initial_state.metrics):
                yield level.labels(
                    level.grouping(opening_state.frame)
                ), initial_state.metrics["nodes"]
                break
            for assignments in self._improved(level, opening_state):
                next_level, next_state = self._contract(level, assignments)
                if _get_quality(next_state) >= _get_quality(opening_state):
                    break
            yield level.labels(assignments), initial_state.metrics["nodes"]
            level, initial_state = next_level, next_state
        for table in self._graph_tables:
            table.discard()

    def _open(
        self, level: _Level, initial_state: MaterializedTable
    ) -> MaterializedTable | None:
        """Return the state after the opening step, or None if even the single best move gives no improvement."""
        # Each community's quality term is truncated to an integer, so smaller differences are rounding noise.
        rounding_tolerance = 2 * initial_state.metrics["nodes"] + 1024
        for fraction in _OPENING_SHARES:
            sampling = MoveSampling(
                f"step {self._steps}",
                initial_state.metrics["keenest"],
                fraction,
                fraction * _HEAVY_CAUTION,
            )
            if isinstance(level, PackedLevel):
                opening_state = self._scored(
                    level, level.opened(initial_state.frame, sampling)
                )
            else:
                unscored_state = store(
                    level.opened(initial_state.frame, _should_move_sql(sampling))
                )
                opening_state = self._scored(level, level.scored(unscored_state.frame))
                unscored_state.discard()
            if (
                _get_quality(opening_state)
                > _get_quality(initial_state) + rounding_tolerance
            ):
                return opening_state
        return None

    def _improved(
        self, level: _Level, opening_state: MaterializedTable
    ) -> Iterable[DataFrame | RDD]:
        """Sweep until the level converges. Return its assignments, followed by fallbacks with fewer moves.

        Each sweep updates the state twice: once to apply moves and once to rescore the affected nodes.
        """
        checkpoint_name = f"{self._steps:05d}-sweeps"
        if isinstance(level, PackedLevel):
            return self._improved_in_blocks(level, opening_state, checkpoint_name)
        with MergeOnReadTable(
            opening_state.frame, ["id"], self._progress.within(checkpoint_name)
        ) as state:
            metrics = (
                compute_metrics(state.frame, **level.metrics)
                if state.updates
                else opening_state.metrics
            )
            while state.updates % 2 or not self._converged(metrics):
                move_condition = _should_move_sql(
                    _sample_sweep_moves(checkpoint_name, state.updates // 2, metrics)
                )
                metrics = self._advance(
                    level, state, metrics, move_condition, opening_state
                )
            final_community = expr(
                f"if({_should_move_sql(_sample_sweep_moves(checkpoint_name, state.updates // 2, metrics))}, target, community)"
            )
            return [
                state.frame.withColumn("community", final_community),
                state.frame,
                opening_state.frame,
            ]

    def _improved_in_blocks(
        self, level: PackedLevel, opening_state: MaterializedTable, checkpoint_name: str
    ) -> Iterator[RDD]:
        """Sweep a packed level as in ``_improved``, writing the state once per sweep and keeping only the latest."""
        checkpoints = self._progress.within(checkpoint_name + level.suffix)
        sweep_count = int(checkpoints.latest() or 0)
        state = checkpoints.find(f"{sweep_count:08d}", **level.metrics) or opening_state
        while not self._converged(state.metrics):
            updated_df = level.swept(
                state.frame,
                _sample_sweep_moves(checkpoint_name, sweep_count, state.metrics),
            )
            sweep_count += 1
            previous_state = state
            state = checkpoints.step(f"{sweep_count:08d}", updated_df, **level.metrics)
            logger.info(
                "Modularity about %.5f after sweep %d",
                self._modularity(state.metrics),
                sweep_count,
            )
            if previous_state is not opening_state:
                previous_state.discard()
        yield level.grouping(
            state.frame,
            _sample_sweep_moves(checkpoint_name, sweep_count, state.metrics),
        )
        yield level.grouping(state.frame)
        yield level.grouping(opening_state.frame)

    def _advance(
        self,
        level: Level,
        state: MergeOnReadTable,
        metrics: _Metrics,
        move_condition: str,
        opening_state: MaterializedTable,
    ) -> _Metrics:
        """Apply the next state update, as a full rewrite if the state is small or most of it changes."""
        is_rescoring = state.updates % 2
        active_count = metrics["active"]
        expected_rows = active_count if is_rescoring else metrics["reach"]
        full_rewrite = (
            not state.updates
            or expected_rows > opening_state.rows
            or can_broadcast(level.links.sparkSession, opening_state.size)
        )
        candidates = state.frame if full_rewrite else state.fresh.filter("gain > 0")
        if is_rescoring:
            logger.info(
                "Modularity about %.5f; scoring %d nodes again",
                self._modularity(metrics),
                active_count,
            )
            updates = level.rescored(state.frame, candidates, active_count)
        else:
            updates = level.moved(
                state.frame,
                level.differences(candidates, active_count, move_condition),
                move_condition,
                full_rewrite,
            )
        metric_exprs = {**MOVE_METRICS, "rise": "coalesce(sum(if(_fresh, rise, 0)), 0)"}
        written = (
            state.replace(updates, **metric_exprs)
            if full_rewrite
            else state.update(updates, expected_rows, **metric_exprs)
        )
        return {
            **written.metrics,
            "quality": metrics["quality"] + written.metrics["rise"],
        }

    def _converged(self, metrics: _Metrics) -> bool:
        return (
            metrics["on_offer"]
            <= self._settings.tolerance
            * max(self._modularity(metrics), 0)
            * self._total
        )

    def _modularity(self, metrics: _Metrics) -> float:
        return metrics["quality"] / 2 / self._total

    def _contract(
        self, level: _Level, assignments: DataFrame | RDD
    ) -> tuple[_Level, MaterializedTable]:
        """Contract communities into nodes and return the next level with its initial scored state."""
        cut_edges = level.between(assignments)
        members = level.members(assignments)
        volumes = members.selectExpr(
            "community AS src", "community AS dst", "0L AS weight", "sent", "received"
        )
        table = self._step(
            _sum_by_pair(cut_edges.unionByName(volumes, allowMissingColumns=True)),
            nodes="count(sent)",
        )
        pairs = table.frame.select("src", "dst", "weight")
        nodes = table.frame.filter("sent IS NOT NULL").selectExpr(
            "src AS id", "sent", "received"
        )
        if should_pack(pairs.sparkSession, 2 * table.rows):
            links = symmetrize_pairs(pairs.filter("src <> dst")).selectExpr(
                "*", "0L AS sent", "0L AS received"
            )
            next_level = self._packed(
                links.unionByName(nodes.selectExpr("*", "id AS nbr", "0L AS weight")),
                table.rows,
            )
        else:
            next_level = self._level(
                nodes,
                pairs,
                table.rows,
                SkewSafeJoiner(edge_endpoints(pairs), table.metrics["nodes"]),
            )
        # A resumable run keeps its checkpoints, since it could still be interrupted while writing its result.
        self._graph_tables += [] if self._progress.resumable else [table]
        return next_level, self._scored(next_level, next_level.first_offers())

    def _level(
        self,
        nodes: DataFrame,
        pairs: DataFrame,
        pair_count: int,
        joiner: SkewSafeJoiner,
    ) -> Level:
        links = self._cache.enter_context(joiner.pinned(symmetrize_pairs(pairs), "id"))
        return Level(
            nodes, links, pair_count, joiner, self._total, self._settings.resolution
        )

    def _packed(self, links: DataFrame, pair_count: int) -> PackedLevel:
        level = PackedLevel(
            links, 2 * pair_count, self._total, self._settings.resolution
        )
        return self._cache.enter_context(closing(level))

    def _scored(self, level: _Level, state: DataFrame) -> MaterializedTable:
        scored = self._step(state, level.suffix, **level.metrics)
        logger.info(
            "%d nodes: modularity %.5f",
            scored.metrics["nodes"],
            self._modularity(scored.metrics),
        )
        return scored

    def _step(
        self, df: DataFrame, suffix: str = "", **metric_exprs: str
    ) -> MaterializedTable:
        self._steps += 1
        return self._progress.step(f"{self._steps:05d}{suffix}", df, **metric_exprs)


def _get_quality(state: MaterializedTable) -> int:
    return state.metrics["quality"]


def _should_move_sql(sampling: MoveSampling) -> str:
    """Build a SQL predicate selecting the highest-gain node and a hash-based sample of other positive-gain nodes."""
    fraction = (
        sampling.share
        if sampling.heavy_share is None
        else f"if(light, {sampling.share}, {sampling.heavy_share})"
    )
    is_sampled = (
        f"pmod(xxhash64(id, '{sampling.seed}'), 1000000) + 1 <= 1e6 * {fraction}"
    )
    return f"gain > 0 AND ({is_sampled} OR id = bigint('{sampling.keenest}'))"


def _sample_sweep_moves(
    seed_prefix: str, sweep: int, metrics: _Metrics
) -> MoveSampling:
    """Return the sampling parameters that select which nodes move in the given sweep."""
    fraction = _SHARES[min(sweep, len(_SHARES) - 1)] * _FADING ** max(
        sweep - len(_SHARES), 0
    )
    return MoveSampling(f"{seed_prefix} {sweep}", metrics["keenest"], fraction)


def _sum_by_pair(pairs: DataFrame) -> DataFrame:
    """Group by unordered ``src, dst`` pair and sum the remaining columns."""
    grouped = pairs.groupBy(least("src", "dst"), greatest("src", "dst"))
    return grouped.sum(*pairs.columns[2:]).toDF(*pairs.columns)
