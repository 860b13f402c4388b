"""Shortest-path distance metrics for each vertex.

In large components, each vertex keeps a bitmap sketch of the vertices within a given distance, and extends
it one hop by ORing its neighbours' sketches (Palmer, Gibbons and Faloutsos, 2002). Edges are packed
into blocks, and only changed sketches are sent, compressed and once per block. Small components are
hash partitioned across tasks and computed exactly, so an isolated path does not cost a superstep per edge.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tiescope.functions.kernels import distance_sums
from tiescope.functions.parcels import widen_sketches
from tiescope.graph import Graph, symmetrize_pairs
from tiescope.operators.components import connected_components
from tiescope.plans.blocks import get_block_count, block_id_sql, packed
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import MaterializedTable, store
from tiescope.plans.sizes import get_shuffle_partitions, estimate_max_size

logger = logging.getLogger(__name__)

MAX_EXACT_COMPONENT_SIZE = 256
# Edges held by one task at a time. Each may carry a sketch of a few hundred bytes.
BLOCK_ROWS = 500_000
# 64-bit words per sketch layer. Each layer samples half as many vertices as the previous one.
_LAYER_WORDS = 4
_LAYER_BITS = 64 * _LAYER_WORDS
# Aggregates over vertices more than one hop away: count, sum of distances, and sum of inverse distances.
_SUM_COLUMNS = ("further", "steps", "closeness")


def separation(
    graph: Graph,
    exact_size: int = MAX_EXACT_COMPONENT_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``id, reachable, mean_distance, closeness`` for every vertex, ignoring weights and directions.

    ``reachable`` counts the other vertices in the component, ``mean_distance`` is the mean hop count to
    them, and ``closeness`` is the sum of inverse distances. Isolated vertices get 0, null and 0.
    All three are exact in components of up to ``exact_size`` vertices. In larger ones the last two
    are estimates with a standard error of a few percent, and take one shuffle per hop of the diameter.
    """
    components = store(
        connected_components(graph.ties).join(graph.neighbor_counts, "id"),
        largest="coalesce(max(component_size), 0)",
        small=f"count_if(component_size <= {exact_size})",
        small_links=f"coalesce(sum(if(component_size <= {exact_size}, degree, 0)), 0)",
    )
    small_components = components.frame.filter(
        f"component_size <= {exact_size}"
    ).selectExpr("id AS src", "component")
    ties = graph.ties.select("src", "dst")
    size = estimate_max_size(small_components, components.metrics["small"])
    sums = _exact_distance_sums(
        symmetrize_pairs(graph.lookup.join(ties, small_components, "src", size=size)),
        components,
        block_rows,
    )
    if components.metrics["largest"] > exact_size:
        large_components = components.frame.filter(f"component_size > {exact_size}")
        edges = symmetrize_pairs(
            graph.lookup.join(ties, small_components, "src", "left_anti", size)
        )
        sums = sums.unionByName(
            _approx_distance_sums(
                graph, large_components, edges, components, block_rows
            )
        )
    distances = sums.join(components.frame, "id").selectExpr(
        "id",
        "component_size - 1D AS reachable",
        "steps / (component_size - 1) AS mean_distance",
        "closeness",
    )
    return graph.for_all_vertices(distances, reachable=0.0, closeness=0.0)


def mean_separation(distances: DataFrame) -> DataFrame:
    """Aggregate the output of ``separation`` into one ``pairs, mean_distance`` row over all reachable pairs."""
    return distances.selectExpr(
        "coalesce(sum(reachable) / 2, 0) AS pairs",
        "try_divide(sum(reachable * mean_distance), sum(reachable)) AS mean_distance",
    )


def _exact_distance_sums(
    edges: DataFrame, components: MaterializedTable, block_rows: int
) -> DataFrame:
    num_buckets = max(
        get_shuffle_partitions(edges.sparkSession),
        components.metrics["small_links"] // block_rows + 1,
    )
    bucketed = edges.withColumn("group", pmod(F.hash("component"), num_buckets))
    return bucketed.groupBy("group").applyInArrow(
        distance_sums, "id BIGINT, steps DOUBLE, closeness DOUBLE"
    )


def _approx_distance_sums(
    graph: Graph,
    large_components: DataFrame,
    edges: DataFrame,
    components: MaterializedTable,
    block_rows: int,
) -> DataFrame:
    """Estimate ``id, steps, closeness``. Degrees and component sizes are exact, so sketches only estimate distances beyond one hop.

    A hub's incoming edges would exceed the block size, so they are routed to a mirror vertex in each
    sender's block, which forwards one merged sketch to the hub.
    """
    num_layers = (components.metrics["largest"] // _LAYER_BITS).bit_length() + 1
    num_blocks = get_block_count(
        graph.spark, 2 * graph.tie_count - components.metrics["small_links"], block_rows
    )
    block_sql = block_id_sql("id", num_blocks)
    sender_block_sql = block_id_sql("nbr", num_blocks)
    hubs = large_components.filter(f"degree > {block_rows}").selectExpr(
        "id", "true AS is_hub"
    )
    mirrors = hubs.selectExpr(
        "id", f"explode(sequence(0, {num_blocks - 1})) AS post"
    ).filter(f"post <> {block_sql}")
    nodes = large_components.selectExpr(
        f"{block_sql} AS block", "id", f"{_sketch_bit_sql(num_layers)} AS start"
    )
    edges = graph.lookup.join(
        edges, hubs, "id", "left", estimate_max_size(hubs, num_blocks)
    ).selectExpr(
        f"if(is_hub, {sender_block_sql}, {block_sql}) AS block",
        "id",
        f"{sender_block_sql} AS origin",
        "nbr",
    )
    nodes = nodes.union(mirrors.selectExpr("post", "id", "-1"))
    edges = edges.union(mirrors.selectExpr(block_sql, "id", "post", "id AS nbr"))
    with packed(nodes, edges, num_blocks) as blocks:
        states = list(
            blocks.passes(
                partial(widen_sketches, sizes=_estimate_cardinalities(num_layers)),
                CheckpointStore(graph.spark),
            )
        )
    logger.info(
        "The sketches stopped growing after %d passes over %d blocks",
        len(states),
        num_blocks,
    )
    sums = blocks.rows(
        states[-1],
        id=pa.int64(),
        start=pa.int32(),
        **dict.fromkeys(_SUM_COLUMNS, pa.float64()),
    )
    non_neighbor_count = "(component_size - 1 - degree)"
    return (
        sums.filter("start >= 0")
        .join(large_components, "id")
        .selectExpr(
            "id",
            f"degree + {non_neighbor_count} * coalesce(try_divide(steps, further), 2) AS steps",
            f"degree + {non_neighbor_count} * coalesce(try_divide(closeness, further), 0.5D) AS closeness",
        )
    )


def _sketch_bit_sql(num_layers: int) -> str:
    """Return SQL that hashes ``id`` to a sketch bit. The last layer holds all ids not assigned to earlier layers."""
    trailing_zeros = (
        "bit_count(~xxhash64(id) & ((xxhash64(id) | shiftleft(1L, 62)) - 1))"
    )
    return f"least({trailing_zeros}, {num_layers - 1}) * {_LAYER_BITS} + pmod(hash(id), {_LAYER_BITS})"


def _estimate_cardinalities(num_layers: int) -> np.ndarray:
    """Build a lookup table from a sketch's number of set bits to its estimated cardinality."""
    probabilities = (
        0.5 ** np.minimum(np.arange(1, num_layers + 1), num_layers - 1) / _LAYER_BITS
    )
    cardinalities = np.geomspace(1, 8 / probabilities[-1], 4000)
    expected_bits = -_LAYER_BITS * np.expm1(
        np.outer(cardinalities, np.log1p(-probabilities))
    ).sum(axis=1)
    return np.interp(
        np.arange(num_layers * _LAYER_BITS + 1), expected_bits, cardinalities
    ).round(2)
