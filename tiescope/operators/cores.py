"""K-core decomposition. A vertex's core number is the largest ``c`` for which it is in a subgraph of minimum degree ``c``.

Each vertex's upper bound is initialised to its degree, then repeatedly lowered to the h-index of its
neighbours' bounds until it converges to the core number (Montresor, De Pellegrini and Miorandi,
2013). Long update chains occur between vertices with similar bounds, so vertices are bucketed into
bands by bound, bands are partitioned into size-limited blocks, and each block converges locally within
one task. Each iteration shuffles only the part of the graph affected by the previous one, and writes
only the bounds that decreased.

In a large graph a band spans many blocks, so nearly every hop of a chain would need its own iteration.
While many vertices are active, the graph is therefore packed into blocks, and all bounds are updated
together in supersteps that shuffle less than one byte per edge.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, nullif

from tiescope.functions.kernels import lower_core_bounds
from tiescope.functions.parcels import lower_bounds
from tiescope.graph import Graph
from tiescope.plans.blocks import (
    BLOCK_ROWS,
    get_block_count,
    block_id_sql,
    packed,
    should_pack,
)
from tiescope.plans.overlay import COMPACTION_RATIO, MergeOnReadTable
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import materialize, scratch_scope, store
from tiescope.plans.sizes import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_max_size,
)

logger = logging.getLogger(__name__)

# After this many supersteps, and each time the count doubles, check whether every affected band fits in one block.
_FIRST_CHAIN_PASS = 16


def core_numbers(
    graph: Graph,
    include_isolated: bool = True,
    upper_bounds: DataFrame | None = None,
    resume_in: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return core numbers as ``id, core``, ignoring self-loops and parallel edges. Isolated vertices have core 0.

    ``upper_bounds`` (``id, core``) speeds up convergence; no value may be below the true core number. Its
    optional ``supported`` column flags vertices that can skip the initial check because they have ``core``
    neighbours with bounds at least as high. If ``resume_in`` names a checkpoint directory, a rerun on
    the same graph resumes from the last completed iteration.
    """
    start = graph.neighbor_counts.selectExpr(
        "id", "degree", "degree AS core", "degree AS was"
    )
    if upper_bounds is not None:
        bounds = graph.neighbor_counts.join(upper_bounds, "id", "left").withColumn(
            "core", least("degree", "core")
        )
        previous_bound_sql = (
            "if(supported, NULL, core)" if "supported" in bounds.columns else "core"
        )
        start = materialize(
            bounds.selectExpr("id", "degree", "core", f"{previous_bound_sql} AS was")
        )
    checkpoints = CheckpointStore.of(
        resume_in, graph.ties.select("src", "dst"), "cores"
    )
    cores = _refine_until_converged(graph, start, checkpoints, block_rows).select(
        "id", "core"
    )
    return graph.for_all_vertices(cores, core=0) if include_isolated else cores


def approx_core_numbers(
    graph: Graph, factor: float = 1.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``id, degree, core_estimate`` for every vertex, within a multiplicative ``factor`` of the core number.

    Refinement starts from ``degree / factor ** 2`` and converges to a value between ``core / factor ** 2``
    and ``core``. With ``factor ** 2 > 2``, a vertex's bound decreases only after most of its neighbours'
    bounds have, so the number of iterations is logarithmic on any graph.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    start = graph.neighbor_counts.selectExpr(
        "id", "degree", f"ceil(degree / double({factor * factor})) AS core"
    )
    bounds = _refine_until_converged(
        graph,
        start.selectExpr("*", "core AS was"),
        CheckpointStore(graph.spark),
        block_rows,
    )
    estimates = bounds.selectExpr(
        "id", "degree", f"least(degree, double({factor}) * core) AS core_estimate"
    )
    return graph.for_all_vertices(estimates, degree=0, core_estimate=0.0)


@dataclass(frozen=True)
class _PassPlan:
    """One iteration's ``blocks`` per affected band, count of just-lowered (``fallen``) vertices and maximum ``active`` count.

    ``links`` is an upper bound on the edges from just-lowered non-hub vertices into the affected bands.
    """

    blocks: dict[int, int]
    fallen: int
    active: int
    links: int


def _refine_until_converged(
    graph: Graph, start: DataFrame, checkpoints: CheckpointStore, block_rows: int
) -> DataFrame:
    """Lower ``core`` in ``id, degree, core, was`` rows until convergence, starting from rows with non-null ``was``.

    After an update, ``was`` holds the vertex's previous bound and ``fell_in`` the iteration that lowered it.
    """
    state = MergeOnReadTable(start.withColumn("fell_in", lit(0)), ["id"], checkpoints)
    graph.lookup.prepare()
    with state, ExitStack() as stack:
        previous_blocks, pinned, first_pin_iteration = {}, None, 0
        while True:
            bounds = state.frame.selectExpr(
                "id",
                "degree",
                "core",
                f"if(fell_in = {state.updates}, was, NULL) AS was",
            )
            plan, iteration = (
                _plan_pass(bounds, previous_blocks, block_rows),
                state.updates + 1,
            )
            if not plan.blocks:
                return bounds
            logger.info(
                "Pass %d: up to %d vertices in %d blocks",
                iteration,
                plan.active,
                sum(plan.blocks.values()),
            )
            if should_pack(graph.spark, plan.links):
                with scratch_scope() as scope:
                    scope.keep(
                        state.replace(
                            _refine_distributed(
                                graph, bounds, iteration, checkpoints, block_rows
                            )
                        )
                    )
                # Hubs usually converge in two iterations, too few to justify pinning the edges.
                previous_blocks, first_pin_iteration = {}, iteration + 3
                continue
            if pinned is None and iteration >= first_pin_iteration:
                pinned = stack.enter_context(graph.lookup.pinned(graph.neighbors, "id"))
            with scratch_scope() as scope:
                assigned, neighbors = (
                    _assign_blocks(bounds, plan),
                    pinned or graph.neighbors,
                )
                updates = _settle(
                    graph,
                    neighbors,
                    assigned,
                    _select_active_vertices(
                        graph, neighbors, assigned, plan, iteration
                    ),
                    plan,
                )
                scope.keep(
                    state.update(
                        updates.withColumn("fell_in", lit(iteration)),
                        min(plan.active, plan.fallen),
                    )
                )
            previous_blocks = plan.blocks


def _refine_distributed(
    graph: Graph,
    bounds: DataFrame,
    number: int,
    checkpoints: CheckpointStore,
    block_rows: int,
) -> DataFrame:
    """Run supersteps until the bounds converge or each affected band fits in one task, and return the full state.

    Hubs, whose edges exceed the block size, keep their bounds here and are flagged for the next iteration.
    """
    num_blocks = get_block_count(graph.spark, 2 * graph.tie_count, block_rows)
    block_sql = f"{block_id_sql('id', num_blocks)} AS block"
    is_hub = f"degree > {block_rows}"
    hubs = bounds.filter(is_hub).select("id")
    edges = graph.lookup.join(
        graph.neighbors, hubs, "id", "left_anti", estimate_max_size(hubs, num_blocks)
    )
    edges = edges.selectExpr(
        block_sql, "id", f"{block_id_sql('nbr', num_blocks)} AS origin", "nbr"
    )
    with packed(
        bounds.selectExpr(block_sql, "id", "degree", "core AS start"), edges, num_blocks
    ) as blocks:
        for superstep, state in enumerate(
            blocks.passes(lower_bounds, checkpoints.within(f"packed-{number}")), 1
        ):
            refined = blocks.rows(state, **dict.fromkeys(bounds.columns, pa.int64()))
            refined = refined.withColumn("was", nullif("was", "core"))
            if superstep >= _FIRST_CHAIN_PASS and superstep.bit_count() == 1:
                if set(_plan_pass(refined, {}, block_rows).blocks.values()) == {1}:
                    break
    logger.info(
        "Pass %d: lowered all bounds in %d packed passes over %d blocks",
        number,
        superstep,
        num_blocks,
    )
    return refined.withColumns(
        {"was": expr(f"if({is_hub}, core, was)"), "fell_in": lit(number)}
    )


def _band_sql(bound: str) -> str:
    """Return SQL for a bound's band. Two bands per doubling gives at most 128, limiting the summary collected to the driver."""
    return f"int(2 * log2({bound}))"


def _plan_pass(
    bounds: DataFrame, previous_blocks: dict[int, int], block_rows: int
) -> _PassPlan:
    """Plan an iteration over the bands that a decreasing bound left, crossed or entered.

    A band processed as a single block has already accounted for the decreases that originated in it.
    """
    transitions = bounds.groupBy(expr(_band_sql("core")), expr(_band_sql("was"))).agg(
        F.count("*"),
        F.sum("degree"),
        expr(f"sum(if(degree > {block_rows}, 0, degree))"),
    )
    vertex_counts = Counter()
    degree_sums = Counter()
    affected_bands = set()
    num_changed = changed_degree_sum = num_edges = 0
    for (
        band,
        previous_band,
        count,
        degree_sum,
        non_hub_degree_sum,
    ) in transitions.collect():
        vertex_counts[band] += count
        degree_sums[band] += degree_sum
        if previous_band is not None:
            num_changed = num_changed + count
            changed_degree_sum = changed_degree_sum + degree_sum
            num_edges = num_edges + non_hub_degree_sum
            affected_bands.update(
                range(
                    band,
                    (
                        previous_band
                        if previous_blocks.get(previous_band) == 1
                        else previous_band + 1
                    ),
                )
            )
    blocks = {
        band: math.ceil(degree_sums[band] / block_rows)
        for band in affected_bands
        if degree_sums[band]
    }
    single_block_vertices = sum(
        vertex_counts[band] for band, count in blocks.items() if count == 1
    )
    max_active = min(
        single_block_vertices + changed_degree_sum,
        sum(vertex_counts[band] for band in blocks),
    )
    return _PassPlan(
        blocks,
        num_changed,
        max_active,
        min(num_edges, sum(degree_sums[band] for band in blocks)),
    )


def _assign_blocks(bounds: DataFrame, plan: _PassPlan) -> DataFrame:
    """Add each vertex's ``block`` (null in unaffected bands) and its band's block count, ``blocks``."""
    block_counts = [plan.blocks.get(band, 0) for band in range(max(plan.blocks) + 1)]
    by_band = {
        "blocks": block_counts,
        "first_block": accumulate(block_counts, initial=0),
    }
    columns = (
        f"get(array({', '.join(map(str, values))}), {_band_sql('core')}) AS {name}"
        for name, values in by_band.items()
    )
    return bounds.selectExpr("*", *columns).selectExpr(
        "*", "first_block + pmod(hash(id), nullif(blocks, 0)) AS block"
    )


def _select_active_vertices(
    graph: Graph,
    neighbors: DataFrame,
    assigned: DataFrame,
    plan: _PassPlan,
    number: int,
) -> DataFrame:
    """Select all vertices in single-block bands and, in larger bands, those that may lack a supporting neighbour."""
    candidates = assigned.filter("block IS NOT NULL")
    if number == 1 or max(plan.blocks.values()) == 1:
        return candidates.filter("blocks = 1 OR was IS NOT NULL")
    changed = assigned.filter("was > core").select("id", "core", "was")
    edges = graph.lookup.join_pinned(neighbors, changed, "id", plan.fallen)
    affected = (
        edges.groupBy("nbr")
        .agg(F.min("core"), F.max("was"))
        .toDF("id", "lowest", "highest")
    )
    needs_check = "was = core OR (lowest < core AND core <= highest)"
    return candidates.join(affected, "id", "left").filter(
        f"blocks = 1 OR {needs_check}"
    )


def _settle(
    graph: Graph,
    neighbors: DataFrame,
    assigned: DataFrame,
    active: DataFrame,
    plan: _PassPlan,
) -> DataFrame:
    """Run each block to local convergence and return ``id, core, was`` for vertices whose bound decreased.

    Neighbours outside a vertex's block are pre-aggregated by bound before the shuffle, so hubs add few
    rows. When few vertices are active, only their own edges and their neighbours' bounds are fetched.
    """
    active = active.select("id", "core", "block")
    neighbor_bounds = assigned.select("id", "core", "block")
    num_vertices = graph.lookup.key_count
    if plan.active < COMPACTION_RATIO * num_vertices and not can_broadcast(
        graph.spark, estimate_max_size(neighbor_bounds, num_vertices)
    ):
        active_table = store(active)
        edges = materialize(
            graph.lookup.join_pinned(
                neighbors, active_table.frame, "id", active_table.rows
            )
        )
        neighbor_bounds = neighbor_bounds.join(
            edges.selectExpr("nbr AS id").distinct(), "id"
        )
    else:
        edges = graph.lookup.join(
            neighbors, active, "id", size=estimate_max_size(active, plan.active)
        )
    rows = graph.attach(edges, neighbor_bounds, "nbr").selectExpr(
        *active.columns,
        "if(block = nbr_block, nbr, NULL) AS peer",
        "least(core, nbr_core) AS level",
    )
    num_partitions = min(sum(plan.blocks.values()), get_shuffle_partitions(graph.spark))
    partitioned = (
        rows.groupBy(*rows.columns).count().repartitionById(num_partitions, "block")
    )
    updates = partitioned.groupBy("block").applyInArrow(
        lower_core_bounds, "id long, lowered long, was long"
    )
    return updates.withColumnRenamed("lowered", "core")
