"""A merged edge table, updated incrementally from edge files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tiescope.graph import attach, edge_endpoints
from tiescope.operators.build import (
    deduplicate_vertices,
    aggregate_unordered_pairs,
    fill_missing_weights,
)
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import store
from tiescope.sources.text import ParsedFiles, add_line_locations
from tiescope.sources.upserts import TableSpec, Upsert, make_combiner
from tiescope.streaming.job import StreamJob

_EDGES_TABLE = TableSpec(
    "edges",
    "src BIGINT, dst BIGINT, w_fwd DOUBLE, w_bwd DOUBLE, line_count BIGINT, n_fwd BIGINT, n_bwd BIGINT",
    ["src", "dst"],
)
_QUARANTINE_TABLE = TableSpec(
    "quarantine",
    "file_name STRING, line_no BIGINT, line STRING, reason STRING, batch BIGINT",
    ["file_name", "line_no"],
    "batch",
)


class EdgeFiles(StreamJob):
    """Track edges between ``vertices`` with the maximum weight per direction: ``src, dst, w_fwd, w_bwd, line_count``.

    The table also counts lines per direction, so a negative weight can replace the default 0 of an unseen direction.
    """

    tables = (_EDGES_TABLE, _QUARANTINE_TABLE)
    stateful = False

    def __init__(self, spark: SparkSession, folder: str, vertices: DataFrame):
        super().__init__(spark, folder)
        self._declared = store(deduplicate_vertices(vertices.select("id")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return add_line_locations(stream)

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        parsed = ParsedFiles.parse({"arc": batch_df})
        pairs = aggregate_unordered_pairs(parsed.arcs, w="max(weight)", n="count(*)")
        pairs = pairs.selectExpr(
            "*", "if(src = dst, n_fwd, n_fwd + n_bwd) AS line_count"
        )
        joiner = SkewSafeJoiner(edge_endpoints(parsed.arcs), self._declared.rows)
        return [
            Upsert(
                _EDGES_TABLE,
                attach(
                    joiner, pairs, self._declared.frame, "src", "dst", how="left_semi"
                ),
                _merge_edges,
            ),
            Upsert(
                _QUARANTINE_TABLE, parsed.rejected.withColumn("batch", lit(batch_id))
            ),
        ]

    def result(self) -> DataFrame:
        return super().result().drop("n_fwd", "n_bwd")

    def quarantine(self) -> DataFrame:
        """Return ``file_name, line_no, line, reason`` for each malformed line seen so far."""
        return self.stored.read(_QUARANTINE_TABLE).drop("batch")


def _merge_edges(edges: DataFrame) -> DataFrame:
    observed_weights = edges.withColumns(
        {
            f"w_{direction}": expr(f"if(n_{direction} > 0, w_{direction}, NULL)")
            for direction in ("fwd", "bwd")
        }
    )
    return fill_missing_weights(
        make_combiner(_EDGES_TABLE, w_fwd="max", w_bwd="max")(observed_weights)
    )
