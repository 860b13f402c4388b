"""The graph type used by every operator: vertex and edge DataFrames, and the views derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import MaterializedTable, materialize, store


class Graph:
    """A weighted graph.

    ``vertices`` has one row per bigint ``id``, plus any other columns, usually ``label``. ``edges``
    has ``src``, ``dst``, the weight ``w_fwd`` from src to dst and the reverse weight ``w_bwd``; both
    endpoints must be in ``vertices``. ``merged`` declares that there is one edge per unordered pair, with
    ``src <= dst``. The builders in :mod:`tiescope.operators.build` create graphs from raw input.

    A graph is immutable. It caches its ties (deduplicated edges without self-loops) and neighbour
    counts, so metrics computed on the same instance reuse them.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        merged: bool = False,
        lookup: SkewSafeJoiner | None = None,
    ):
        self.vertices = vertices
        self.edges = edges
        self.merged = merged
        self._lookup = lookup
        self._stored: Graph | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the graph belongs to."""
        return self.edges.sparkSession

    @cached_property
    def lookup(self) -> SkewSafeJoiner:
        """The joiner that adds per-vertex tables to edge endpoints, splitting hub keys to avoid skew."""
        return self._lookup or SkewSafeJoiner(
            edge_endpoints(self.edges), self.vertices.count
        )

    @property
    def half_edges(self) -> DataFrame:
        """Every edge in both directions: ``id, nbr, w_out, w_in``. A self-loop appears twice at its vertex."""
        return symmetrize_weighted_edges(self.edges)

    @property
    def ties(self) -> DataFrame:
        """One edge per pair of distinct adjacent vertices, with ``src < dst`` and each direction's maximum weight."""
        return self._ties.frame

    @property
    def tie_weights(self) -> DataFrame:
        """``src, dst, weight``: each tie with its forward and backward weights summed."""
        return self.ties.selectExpr("src", "dst", "w_fwd + w_bwd AS weight")

    @property
    def tie_count(self) -> int:
        """The number of ties."""
        return self._ties.rows

    @property
    def neighbors(self) -> DataFrame:
        """Every tie in both directions: ``id, nbr``."""
        return symmetrize_pairs(self.ties.select("src", "dst"))

    @cached_property
    def neighbor_counts(self) -> DataFrame:
        """``id, degree`` for the vertices with at least one tie, ignoring self-loops and parallel edges."""
        return materialize(
            edge_endpoints(self.ties).groupBy("id").agg(expr("count(*) AS degree"))
        )

    def with_edges(self, edges: DataFrame, merged: bool | None = None) -> Graph:
        """Return a graph with the same vertices and ``edges``, which may filter the current edges or add columns."""
        return Graph(
            self.vertices, edges, self.merged if merged is None else merged, self.lookup
        )

    def stored(self) -> Graph:
        """Return this graph with its edges materialized, for operations that read them several times."""
        if self._stored is None:
            self._stored = self.with_edges(materialize(self.edges))
            self._stored._stored = self._stored
        return self._stored

    def attach(
        self,
        df: DataFrame,
        vertex_df: DataFrame,
        *join_keys: str,
        how: str = "inner",
        size: float | None = None,
    ) -> DataFrame:
        """Join ``vertex_df``, which has at most one row per vertex, to ``df`` on each of the ``join_keys``."""
        return attach(self.lookup, df, vertex_df, *join_keys, how=how, size=size)

    def for_all_vertices(self, vertex_df: DataFrame, **defaults: object) -> DataFrame:
        """Left-join a per-vertex table to all vertices, filling nulls from ``defaults`` where given."""
        joined_df = self.vertices.select("id").join(vertex_df, "id", "left")
        return joined_df.fillna(defaults) if defaults else joined_df

    @cached_property
    def _ties(self) -> MaterializedTable:
        non_loop_edges = self.edges.filter("src <> dst").select(
            "src", "dst", "w_fwd", "w_bwd"
        )
        if self.merged:
            return store(non_loop_edges)
        canonical_edges = non_loop_edges.selectExpr(
            "least(src, dst) AS low",
            "greatest(src, dst) AS high",
            "if(src < dst, w_fwd, w_bwd) AS up",
            "if(src < dst, w_bwd, w_fwd) AS down",
        )
        return store(
            canonical_edges.groupBy("low", "high")
            .max("up", "down")
            .toDF("src", "dst", "w_fwd", "w_bwd")
        )


def attach(
    lookup: SkewSafeJoiner,
    df: DataFrame,
    vertex_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    size: float | None = None,
) -> DataFrame:
    """Join ``vertex_df`` by ``id`` on each join key, prefixing its columns: for ``src``, ``x`` becomes ``src_x``."""
    joined_df = df
    for key in join_keys:
        prefixed_df = vertex_df.toDF(
            *(key if name == "id" else f"{key}_{name}" for name in vertex_df.columns)
        )
        joined_df = lookup.join(joined_df, prefixed_df, key, how, size)
    left_columns = [name for name in df.columns if name in joined_df.columns]
    return joined_df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*left_columns, *joined_df.columns]))
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges.selectExpr("stack(2, src, dst) AS id")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``src, dst`` row in both directions as ``id, nbr``, keeping its other columns."""
    return pairs.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, nbr)", "* EXCEPT (src, dst)"
    )


def symmetrize_weighted_edges(edges: DataFrame) -> DataFrame:
    """Return each weighted edge in both directions as ``id, nbr, w_out, w_in``."""
    return edges.selectExpr(
        "stack(2, src, dst, w_fwd, w_bwd, dst, src, w_bwd, w_fwd) AS (id, nbr, w_out, w_in)"
    )


def canonicalize_pairs(arcs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Drop self-loops and orient each arc so that ``src < dst``, also selecting ``extra_exprs``."""
    return arcs.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", *extra_exprs
    )
