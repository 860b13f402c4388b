"""Persisted per-vertex metrics that are updated incrementally as the graph changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from tiescope.graph import Graph, attach, edge_endpoints
from tiescope.operators.build import build_directed
from tiescope.operators.contacts import find_common_neighbors
from tiescope.operators.cores import core_numbers
from tiescope.operators.triangles import (
    count_triangles_per_vertex,
    sort_triangle_vertices,
    triangle_counts,
)
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import MaterializedTable, materialize, store
from tiescope.sources.upserts import TableSpec, TableStore, Upsert

_ADDED_EDGES_TABLE = TableSpec(
    "triangles_added_ties", "src BIGINT, dst BIGINT", ["src", "dst"]
)


class _IncrementalMetric:
    """A per-vertex metric table, stored in ``folder`` alongside a table of the edges it was computed from.

    Updates are atomic across both tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measure: str, *others: TableSpec
    ):
        self._values = TableSpec(measure, f"id BIGINT, {measure} BIGINT", ["id"])
        self._ties = TableSpec(
            f"{measure}_ties", "src BIGINT, dst BIGINT", ["src", "dst"]
        )
        self._stored = TableStore(spark, folder, [self._values, self._ties, *others])

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._stored.has("start")

    def read(self) -> DataFrame:
        """Return the current metric value for every vertex."""
        return self._stored.read(self._values)

    def _create(self, values: DataFrame, edges: DataFrame) -> None:
        self._stored.commit(
            Upsert(self._values, values), Upsert(self._ties, edges), batch="start"
        )

    def _known_ties(self) -> DataFrame:
        return self._stored.read(self._ties)

    def _new_ties(self, vertices: DataFrame, arcs: DataFrame) -> MaterializedTable:
        edges = build_directed(vertices.select("id"), arcs.select("src", "dst")).edges
        # Filter after materialising so that both joins get the same non-null input and reuse one scan and shuffle.
        candidates = materialize(edges.select("src", "dst")).filter("src <> dst")
        existing = self._known_ties().join(candidates, ["src", "dst"], "left_semi")
        return store(candidates.join(existing, ["src", "dst"], "left_anti"))


class StoredTriangleCounts(_IncrementalMetric):
    """An ``id, triangles`` table, updated by counting only the triangles that contain a new edge.

    Edges are never deleted, so new ones go in a separate table and the initial edges are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "triangles", _ADDED_EDGES_TABLE)

    def create(self, graph: Graph) -> None:
        """Compute and write the graph's triangle counts if the table does not exist."""
        if not self.exists:
            self._create(triangle_counts(graph), graph.ties)

    def add_contacts(self, arcs: DataFrame) -> DataFrame:
        """Add ``arcs`` between existing vertices and return ``id, old_triangles, new_triangles`` for changed counts."""
        self._stored.recover()
        counts = self.read()
        added_edges = self._new_ties(counts, arcs)
        common_neighbors = find_common_neighbors(
            self._known_ties().union(added_edges.frame), added_edges
        )
        deltas = count_triangles_per_vertex(
            sort_triangle_vertices(
                common_neighbors.selectExpr("src AS a", "dst AS b", "contact AS c")
            ).distinct()
        )
        joined = counts.toDF("id", "old_triangles").join(deltas, "id")
        changes = materialize(
            joined.selectExpr(
                "id", "old_triangles", "old_triangles + triangles AS new_triangles"
            )
        )
        if added_edges.rows:
            updated_counts = changes.selectExpr("id", "new_triangles AS triangles")
            self._stored.commit(
                Upsert(self._values, updated_counts),
                Upsert(_ADDED_EDGES_TABLE, added_edges.frame),
            )
        return changes

    def _known_ties(self) -> DataFrame:
        return super()._known_ties().union(self._stored.read(_ADDED_EDGES_TABLE))


class StoredCoreNumbers(_IncrementalMetric):
    """An ``id, core`` table, updated by warm-starting the k-core decomposition from the stored values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "core")

    def create(self, graph: Graph) -> None:
        """Compute and write the graph's core numbers if the table does not exist."""
        if not self.exists:
            self._create(core_numbers(graph), graph.ties)

    def apply_changes(self, arcs: DataFrame, deleted_vertices: DataFrame) -> DataFrame:
        """Add ``arcs`` between existing vertices, and remove each ``id`` in ``deleted_vertices`` with its edges.

        Returns ``id, old_core, new_core`` for the vertices that changed; ``new_core`` is null for deleted ones.
        """
        self._stored.recover()
        delete_flags = (
            deleted_vertices.select("id").distinct().selectExpr("id", "true AS leaving")
        )
        old_vertices = store(
            self.read().join(delete_flags, "id", "left"), dropped="count(leaving)"
        )
        retained_vertices = old_vertices.frame.filter("leaving IS NULL").drop("leaving")
        added_edges = self._new_ties(retained_vertices, arcs)
        if not added_edges.rows and not old_vertices.metrics["dropped"]:
            return retained_vertices.selectExpr(
                "id", "core AS old_core", "core AS new_core"
            ).limit(0)

        old_edges = self._stored.read(self._ties)
        joiner = SkewSafeJoiner(
            edge_endpoints(old_edges.union(added_edges.frame)), old_vertices.rows
        )
        retained_edges = attach(
            joiner,
            old_edges,
            retained_vertices.select("id"),
            "src",
            "dst",
            how="left_semi",
        )
        new_graph = Graph(
            retained_vertices,
            retained_edges.union(added_edges.frame).selectExpr(
                "*", "1D AS w_fwd", "1D AS w_bwd"
            ),
            True,
            joiner,
        )
        deleted_edges = attach(
            joiner, old_edges, old_vertices.frame.select("id", "leaving"), "src", "dst"
        )
        deleted_edges = materialize(
            deleted_edges.filter("src_leaving OR dst_leaving")
            .select("src", "dst")
            .distinct()
        )

        cores = core_numbers(
            new_graph,
            upper_bounds=_core_upper_bounds(
                new_graph, added_edges.frame, deleted_edges
            ),
        )
        compared = old_vertices.frame.selectExpr("id", "core AS old_core").join(
            cores.toDF("id", "new_core"), "id", "left"
        )
        changes = materialize(compared.filter("old_core IS DISTINCT FROM new_core"))
        updated_cores = changes.selectExpr("id", "new_core AS core")
        self._stored.commit(
            Upsert(
                self._values,
                updated_cores.dropna(),
                delete=updated_cores.filter("core IS NULL"),
            ),
            Upsert(self._ties, added_edges.frame, delete=deleted_edges),
        )
        return changes


def _core_upper_bounds(
    graph: Graph, added_edges: DataFrame, deleted_edges: DataFrame
) -> DataFrame:
    """Return ``id, core, supported``: upper bounds on the new core numbers, from the old ones in ``graph.vertices``.

    A core number cannot exceed the vertex's degree, or increase by more than the maximum number of edges
    added to any one vertex. A k-core can only grow by gaining an edge, so a vertex can only move up to a
    level that some added edge can newly reach. One range of such levels is collected per old core number.
    Vertices whose bound is unchanged and that lost no edge keep their supporting neighbours.
    """
    max_added_degree = (
        edge_endpoints(added_edges).groupBy("id").count().agg(F.max("count")).first()[0]
        or 0
    )
    with_degrees = graph.vertices.join(graph.neighbor_counts, "id")
    ceilings = materialize(
        with_degrees.selectExpr(
            "id", "core", f"least(degree, core + {max_added_degree}) AS ceiling"
        )
    )
    by_level = graph.attach(added_edges, ceilings, "src", "dst").groupBy(
        least("src_core", "dst_core")
    )
    level_ranges = by_level.agg(expr("max(least(src_ceiling, dst_ceiling))")).collect()
    bound_exprs = "".join(
        f", if(ceiling > {level}, least(ceiling, {max_level}), 0)"
        for level, max_level in level_ranges
        if max_level > level
    )
    deleted_edge_endpoints = (
        edge_endpoints(deleted_edges).distinct().withColumn("bereft", lit(True))
    )
    bounds = ceilings.join(deleted_edge_endpoints, "id", "left").withColumn(
        "bound", expr(f"greatest(core, 0{bound_exprs})")
    )
    return bounds.selectExpr(
        "id", "bound AS core", "bound = core AND bereft IS NULL AS supported"
    )
