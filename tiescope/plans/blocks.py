"""Iterative message passing over a block-partitioned graph.

A join would shuffle an id with each value, and plan several jobs per superstep. Instead, vertices are
partitioned into cached blocks once, together with their incoming edges. A superstep is one shuffle of
compressed values without ids, in an order known to both blocks. A vertex sends its value once per
destination block, regardless of how many edges lead there. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tiescope.functions import parcels
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import materialize
from tiescope.plans.sizes import get_shuffle_partitions

PACKING_THRESHOLD_KEY = "spark.tiescope.packedLinks"
DEFAULT_PACKING_THRESHOLD = 1_000_000
# Target number of edges that one task holds in memory.
BLOCK_ROWS = 2_000_000
# Number of supersteps that run as one Spark job between checkpoints.
STEPS_PER_PASS = 8

_PAYLOAD_SCHEMA = from_arrow_schema(parcels.ARRAY_MESSAGE_SCHEMA)
_METRICS = {"busy": "coalesce(sum(busy), 0)"}


def should_pack(spark: SparkSession, links: int) -> bool:
    """Return whether the edge count is high enough to justify packing the graph into blocks."""
    return links > int(
        spark.conf.get(PACKING_THRESHOLD_KEY, str(DEFAULT_PACKING_THRESHOLD))
    )


def get_block_count(spark: SparkSession, links: int, block_rows: int) -> int:
    """Return the block count for about ``block_rows`` edges per block, with a minimum parallelism for small graphs."""
    return max(math.ceil(links / block_rows), min(get_shuffle_partitions(spark), 8))


def block_id_sql(vertex_expr: str, count: int) -> str:
    """Return a SQL expression that hashes a vertex to its block id."""
    return f"int(pmod(xxhash64({vertex_expr}), {count}))"


@dataclass(frozen=True)
class PackedGraph:
    """A block-partitioned graph: the ``arrays`` of its ``count`` blocks, and the cached ``layout`` of their edges."""

    arrays: DataFrame
    layout: DataFrame
    count: int

    def passes(
        self,
        rule: Callable[[parcels.Block], parcels.StepResult],
        checkpoints: CheckpointStore,
    ) -> Iterator[DataFrame]:
        """Yield the state after each pass of ``rule`` until no vertex is active. Only the latest state is retained."""
        checkpoints = checkpoints.within(f"blocks-{self.count}")
        pass_number = int(checkpoints.latest() or 0)
        state = checkpoints.find(f"{pass_number:08d}", **_METRICS)
        if state:
            yield state.frame
        while state is None or state.metrics["busy"]:
            messages = state.frame if state else _filter_by_name(self.arrays, "start")
            for _ in range(STEPS_PER_PASS):
                cogrouped = self.layout.groupBy("block").cogroup(
                    messages.repartitionById(self.count, "block").groupBy("block")
                )
                messages = cogrouped.applyInArrow(
                    lambda layout, incoming: parcels.run_superstep(
                        layout, incoming, rule
                    ),
                    _PAYLOAD_SCHEMA,
                )
            pass_number += 1
            previous_state = state
            state = checkpoints.step(f"{pass_number:08d}", messages, **_METRICS)
            if previous_state:
                previous_state.discard()
            yield state.frame

    def rows(self, state: DataFrame, **columns: pa.DataType) -> DataFrame:
        """Unpack the given columns of the packed nodes and ``state`` into one row per vertex."""
        schema = pa.schema(columns)
        partitioned = _filter_by_name(
            self.arrays.union(state), *columns
        ).repartitionById(self.count, "block")
        return partitioned.groupBy("block").applyInArrow(
            lambda block_table: parcels.unpack_vertex_rows(block_table, schema),
            from_arrow_schema(schema),
        )


@contextmanager
def packed(nodes: DataFrame, links: DataFrame, count: int) -> Iterator[PackedGraph]:
    """Pack ``nodes`` (``block, id, start`` and other numeric columns) and ``links`` (``block, id, origin, nbr``).

    Each edge goes from node ``nbr`` in block ``origin`` to node ``id`` in ``block``, and may have a ``weight``.
    Edges are partitioned by destination, so the caller must split or exclude a hub's incoming edges.
    The layout is cached: partitions lost with an executor are recomputed from a materialized table.
    """
    nodes, links = (
        df.repartitionById(count, "block").groupBy("block") for df in (nodes, links)
    )
    arrays = materialize(
        nodes.cogroup(links).applyInArrow(parcels.pack, _PAYLOAD_SCHEMA)
    )
    requests = (
        _filter_by_name(arrays, "id", "wanted")
        .repartitionById(count, "block")
        .groupBy("block")
    )
    layout = _filter_by_name(arrays, "targets", "copies", "weights").union(
        requests.applyInArrow(parcels.route, _PAYLOAD_SCHEMA)
    )
    layout = (
        layout.repartitionById(count, "block").sortWithinPartitions("block").persist()
    )
    try:
        layout.count()
        yield PackedGraph(arrays, layout.toDF(*layout.columns), count)
    finally:
        layout.unpersist()


def _filter_by_name(df: DataFrame, *names: str) -> DataFrame:
    return df.where(col("name").isin(*names))
