"""Incremental upserts of arc batches into a persisted edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiescope.graph import attach, edge_endpoints
from tiescope.operators.build import (
    clean_weights,
    deduplicate_vertices,
    aggregate_unordered_pairs,
    fill_missing_weights,
)
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import store
from tiescope.sources.upserts import TableSpec, TableStore, Upsert, make_combiner

_EDGES_TABLE = TableSpec(
    "edges",
    "src BIGINT, dst BIGINT, w_fwd DOUBLE, w_bwd DOUBLE, status STRING, base_fwd DOUBLE, base_bwd DOUBLE",
    ["src", "dst"],
)


class MergedEdges:
    """A table at ``output/edges`` of the edges between ``vertices``, with the maximum cleaned weight per direction.

    Each batch is committed atomically. Taking the maximum is idempotent, so a batch can safely be
    replayed after a failure; the batch name is only used to skip work that is already committed.
    """

    def __init__(self, spark: SparkSession, output: str, vertices: DataFrame):
        self._declared = store(deduplicate_vertices(vertices.select("id")))
        self._stored = TableStore(spark, output, [_EDGES_TABLE])

    def create(self, arcs: DataFrame) -> None:
        """Write the initial edges if they have not been committed yet."""
        if not self._stored.has("start"):
            edges = self._edges(arcs).selectExpr(
                "*", "w_fwd AS base_fwd", "w_bwd AS base_bwd"
            )
            self._stored.commit(
                Upsert(_EDGES_TABLE, edges, _aggregate_max_weights), batch="start"
            )

    def merge(self, arcs: DataFrame, batch_name: str | None = None) -> None:
        """Upsert a batch unless ``batch_name`` is already committed. Only the affected buckets are rewritten."""
        batch_id = f"arcs {batch_name}" if batch_name else ""
        if not (batch_id and self._stored.has(batch_id)):
            self._stored.commit(
                Upsert(_EDGES_TABLE, self._edges(arcs), _aggregate_max_weights),
                batch=batch_id,
            )

    def read(self) -> DataFrame:
        """Return ``src, dst, w_fwd, w_bwd, status``: inserted, updated or unchanged since the initial load."""
        return self._stored.read(_EDGES_TABLE).drop("base_fwd", "base_bwd")

    def _edges(self, arcs: DataFrame) -> DataFrame:
        pairs = fill_missing_weights(
            aggregate_unordered_pairs(clean_weights(arcs), w="max(weight)")
        )
        joiner = SkewSafeJoiner(edge_endpoints(arcs), self._declared.rows)
        return attach(
            joiner, pairs, self._declared.frame, "src", "dst", how="left_semi"
        )


def _aggregate_max_weights(edges: DataFrame) -> DataFrame:
    status_expr = """CASE WHEN base_fwd IS NULL THEN 'inserted'
                     WHEN w_fwd > base_fwd OR w_bwd > base_bwd THEN 'updated' ELSE 'unchanged' END"""
    return make_combiner(_EDGES_TABLE, **dict.fromkeys(_EDGES_TABLE.columns, "max"))(
        edges
    ).withColumn("status", expr(status_expr))
