"""Build graphs from vertex and arc tables.

A vertex table has ``id`` and optional columns such as ``label``. An arc table has ``src``, ``dst``
and an optional ``weight``, which defaults to 1. Rows with a null id or endpoint are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tiescope.functions.formulas import DEFAULT_WEIGHT, clean_weight
from tiescope.graph import Graph, attach, edge_endpoints
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import store
from tiescope.plans.sizes import estimate_max_size

# Label for vertices that appear in arcs but not in the vertex table.
UNDECLARED_LABEL = "-1"
# New ids are assigned sequentially within this many hash buckets, which makes them independent of partitioning.
_ID_BUCKETS = 2**24


def clean_weights(arcs: DataFrame) -> DataFrame:
    """Sanitize weights, since the metrics require finite, non-negative values."""
    return arcs.withColumn("weight", clean_weight("weight"))


def deduplicate_vertices(vertices: DataFrame) -> DataFrame:
    """Return one row per id, merging duplicates by taking the minimum non-null value of every other column."""
    valid_vertices = vertices.filter("id IS NOT NULL").withColumn(
        "id", expr("bigint(id)")
    )
    attribute_aggs = [
        F.min(name).alias(name) for name in vertices.columns if name != "id"
    ]
    return (
        valid_vertices.groupBy("id").agg(*attribute_aggs)
        if attribute_aggs
        else valid_vertices.distinct()
    )


def aggregate_unordered_pairs(arcs: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per unordered pair, with ``src <= dst`` and each SQL aggregate computed per direction.

    ``w="max(weight)"`` produces ``w_fwd`` over the arcs from src to dst and ``w_bwd`` over the reverse
    arcs. A self-loop counts in both. Grouping by pair distributes a hub's arcs across all tasks.
    """
    directional_aggs = [
        expr(f"{aggregate} FILTER (WHERE {direction}) AS {name}_{direction}")
        for name, aggregate in aggregates.items()
        for direction in ("fwd", "bwd")
    ]
    canonical_arcs = arcs.filter("src IS NOT NULL AND dst IS NOT NULL").selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "src <= dst AS fwd",
        "src >= dst AS bwd",
        "* EXCEPT (src, dst)",
    )
    return canonical_arcs.groupBy("src", "dst").agg(*directional_aggs)


def fill_missing_weights(edges: DataFrame) -> DataFrame:
    """Set the weight to 0 for any direction that has no arc."""
    return edges.withColumns(
        {name: expr(f"coalesce({name}, 0D)") for name in ("w_fwd", "w_bwd")}
    )


def build_directed(vertices: DataFrame, arcs: DataFrame) -> Graph:
    """Build a graph with one edge per linked pair of declared vertices, using each direction's maximum weight or 0."""
    edges = aggregate_unordered_pairs(_clean_weighted_arcs(arcs), w="max(weight)")
    return _build_on_declared_vertices(
        vertices, arcs, fill_missing_weights(edges), merged=True
    )


def build_totals(vertices: DataFrame, arcs: DataFrame) -> Graph:
    """Build one edge per linked pair of declared vertices, with summed weights and arc counts ``n_fwd, n_bwd``."""
    edges = aggregate_unordered_pairs(
        _clean_weighted_arcs(arcs), w="sum(weight)", n="count(*)"
    )
    return _build_on_declared_vertices(
        vertices, arcs, fill_missing_weights(edges), merged=True
    )


def build_undirected(vertices: DataFrame, arcs: DataFrame) -> Graph:
    """Build a graph with one edge per arc between declared vertices, using the arc's weight in both directions."""
    edges = _clean_weighted_arcs(arcs).selectExpr(
        "src", "dst", "weight AS w_fwd", "weight AS w_bwd"
    )
    return _build_on_declared_vertices(vertices, arcs, edges, merged=False)


def build_graph(
    vertices: DataFrame | None, arcs: DataFrame, default_label: str = UNDECLARED_LABEL
) -> Graph:
    """Build the raw multigraph: every arc is a directed edge, and undeclared endpoints are added as vertices."""
    edges = _clean_weighted_arcs(arcs).selectExpr(
        "src", "dst", "weight AS w_fwd", "0D AS w_bwd"
    )
    endpoints = edge_endpoints(edges).distinct()
    if vertices is None:
        return Graph(endpoints.withColumn("label", lit(default_label)), edges)
    all_vertices = (
        deduplicate_vertices(vertices)
        .withColumn("_declared", lit(True))
        .join(endpoints, "id", "full")
    )
    declared_label = col("label") if "label" in vertices.columns else lit(None)
    label = when(col("_declared"), declared_label).otherwise(default_label)
    return Graph(all_vertices.withColumn("label", label).drop("_declared"), edges)


def subgraph(graph: Graph, condition: Column | str) -> Graph:
    """Return the subgraph induced by the vertices that satisfy ``condition``."""
    vertices = graph.vertices.filter(condition)
    edges = graph.attach(
        graph.edges, vertices.select("id"), "src", "dst", how="left_semi"
    )
    return Graph(vertices, edges, graph.merged, graph.lookup)


def labelled_edges(graph: Graph) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` to the edges. Labels can be any length, so their size is measured first."""
    labels = store(graph.vertices.select("id", "label"))
    return graph.attach(graph.edges, labels.frame, "src", "dst", size=labels.size)


def build_multilayer_graph(edges: DataFrame, layer_col: str) -> Graph:
    """Build the disjoint union of several networks, so that an operator can process them all in one run.

    ``layer_col`` identifies the network each edge belongs to. Each output vertex has a new ``id``,
    its ``layer_col`` value, and its original id as ``member``. ``edges`` is read more than once.
    """
    endpoints = edges.selectExpr("stack(2, src, dst) AS member", layer_col)
    bucketed = endpoints.distinct().selectExpr(
        "*", f"{_id_bucket('member', layer_col)} AS bucket"
    )
    position = f"row_number() OVER (PARTITION BY bucket ORDER BY member, {layer_col})"
    numbered = bucketed.selectExpr(
        f"bucket + {_ID_BUCKETS}L * {position} AS id", layer_col, "member"
    )
    # An endpoint's bucket can be computed directly, so only hash collisions (position > 1) need a lookup.
    is_collision = f"id DIV {_ID_BUCKETS} > 1"
    vertices = store(numbered, later=f"count_if({is_collision})")
    collisions = vertices.frame.filter(is_collision).selectExpr(
        f"id DIV {_ID_BUCKETS} AS _position", layer_col, "member"
    )
    joiner = SkewSafeJoiner(endpoints)
    size = min(estimate_max_size(collisions, vertices.metrics["later"]), vertices.size)
    edges = edges.filter(
        f"src IS NOT NULL AND dst IS NOT NULL AND {layer_col} IS NOT NULL"
    )
    for endpoint in ("src", "dst"):
        joined = joiner.join(
            edges,
            collisions.withColumnRenamed("member", endpoint),
            [endpoint, layer_col],
            "left",
            size,
        )
        new_id = f"{_id_bucket(endpoint, layer_col)} + {_ID_BUCKETS}L * coalesce(_position, 1)"
        edges = joined.selectExpr("* EXCEPT (_position)", f"{new_id} AS {endpoint}_id")
    renumbered = edges.selectExpr(
        "src_id AS src", "dst_id AS dst", "* EXCEPT (src, dst, src_id, dst_id)"
    )
    return Graph(
        vertices.frame,
        renumbered,
        lookup=SkewSafeJoiner(edge_endpoints(renumbered), vertices.rows),
    )


def _id_bucket(member_col: str, layer_col: str) -> str:
    return f"pmod(xxhash64({member_col}, {layer_col}), {_ID_BUCKETS})"


def _clean_weighted_arcs(arcs: DataFrame) -> DataFrame:
    weight_expr = "double(weight)" if "weight" in arcs.columns else "NULL"
    valid_arcs = arcs.filter("src IS NOT NULL AND dst IS NOT NULL")
    return valid_arcs.selectExpr(
        "bigint(src) AS src",
        "bigint(dst) AS dst",
        f"coalesce({weight_expr}, {DEFAULT_WEIGHT}D) AS weight",
    )


def _build_on_declared_vertices(
    vertices: DataFrame, arcs: DataFrame, edges: DataFrame, merged: bool
) -> Graph:
    declared = deduplicate_vertices(vertices)
    joiner = SkewSafeJoiner(
        edge_endpoints(_clean_weighted_arcs(arcs)), vertices.count()
    )
    return Graph(
        declared,
        attach(joiner, edges, declared.select("id"), "src", "dst", how="left_semi"),
        merged,
        joiner,
    )
