"""Reporting queries for graph-level, vertex-level and edge-level metrics."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import reports
from tiescope.operators.components import connected_components
from tiescope.operators.timeline import week_starts, weekly_measures
from tiescope.plans.scratch import new_output_path, scratch_scope
from tiescope.queries import sql
from tiescope.sources.sinks import write_partitions, write_table
from tiescope.sources.tables import TableReader


@scratch_scope()
def vertex_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with the main metrics for each vertex."""
    profile = reports.vertex_profile(TableReader(spark, data_dir).weighted_graph())
    return write_table(
        profile, output or new_output_path(spark, "profile"), "vertex_profile"
    )


VERTEX_PROFILE_SQL = sql.build_statement(
    sql.GRAPH,
    sql.WEIGHT_METRICS,
    sql.COHESION,
    sql.CORES,
    """SELECT id, coalesce(spread.degree, 0) AS degree, coalesce(strength, 0) AS out_strength, diversity,
           coalesce(triangles, 0) AS triangles, clustering, is_leader, coalesce(core, 0) AS core
    FROM declared LEFT JOIN spread USING (id) LEFT JOIN structure USING (id) LEFT JOIN cores USING (id)""",
)


@scratch_scope()
def edge_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with each edge's weights, significance, neighborhood overlap and same-community flag."""
    tables = TableReader(spark, data_dir)
    profile = reports.edge_profile(tables.weighted_graph(), tables["memberships"])
    return write_table(
        profile, output or new_output_path(spark, "profile"), "edge_profile"
    )


EDGE_PROFILE_SQL = sql.build_statement(
    sql.GRAPH,
    sql.WEIGHT_METRICS,
    sql.COHESION,
    sql.MEMBERS,
    """SELECT src, dst, w_fwd, w_bwd, alpha, overlap, a.community = b.community AS same_community
    FROM scored JOIN embedded USING (src, dst) LEFT JOIN members a ON a.id = src LEFT JOIN members b ON b.id = dst""",
)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the graph: size, reciprocity, triangle count and clustering."""
    return reports.graph_summary(TableReader(spark, data_dir).unweighted_graph())


GRAPH_SUMMARY_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    " mutual AS (SELECT src, dst FROM used WHERE src < dst INTERSECT SELECT dst, src FROM used)",
    """SELECT count(*) AS vertex_count, count(*) - count(degree) AS isolated, (SELECT count(*) FROM ties) AS edge_count,
           (SELECT count(*) FROM mutual) AS mutual_edges, coalesce(max(degree), 0) AS max_degree,
           (SELECT count(*) FROM trios) AS triangles, avg(clustering) AS mean_clustering,
           3 * (SELECT count(*) FROM trios) / nullif(sum(degree * (degree - 1) / 2), 0) AS transitivity
    FROM declared LEFT JOIN cohesion USING (id)""",
)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph, excluding isolated vertices."""
    return connected_components(TableReader(spark, data_dir).unweighted_graph().ties)


NETWORK_COMPONENTS_SQL = sql.build_statement(
    sql.GRAPH, sql.components_cte("ties", "found"), "SELECT * FROM found"
)


def degree_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, with mean clustering and mean neighbor degree for each degree."""
    return reports.degree_spectrum(TableReader(spark, data_dir).unweighted_graph())


DEGREE_SPECTRUM_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    """SELECT coalesce(s.degree, 0) AS degree, count(*) AS vertex_count,
           sum(count(*)) OVER (ORDER BY s.degree DESC NULLS LAST) / sum(count(*)) OVER () AS share_at_least,
           avg(clustering) AS mean_clustering, avg(neighbor_degree) AS mean_neighbor_degree
    FROM declared LEFT JOIN structure s USING (id) GROUP BY s.degree""",
)


def core_shell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the k-core decomposition with the size of each k-shell and its corresponding k-core."""
    return reports.core_shell_profile(TableReader(spark, data_dir).unweighted_graph())


CORE_SHELLS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.CORES,
    """ everyone AS (
        SELECT coalesce(core, 0) AS core, coalesce(degree, 0) AS degree
        FROM declared LEFT JOIN cores USING (id) LEFT JOIN link_counts USING (id)),
    depths AS (
        SELECT least(a.core, b.core) AS depth FROM ties JOIN cores a ON a.id = src JOIN cores b ON b.id = dst)""",
    """SELECT core, count(*) AS shell_size, avg(degree) AS mean_degree,
           (SELECT count(*) FROM everyone WHERE core >= shell.core) AS core_size,
           (SELECT count(*) FROM depths WHERE depth >= shell.core) AS core_edges
    FROM everyone shell GROUP BY core""",
)


def overlap_by_tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean overlap per weight decile, to test whether stronger ties have more common neighbors."""
    return reports.overlap_by_tie_strength(
        TableReader(spark, data_dir).weighted_graph()
    )


OVERLAP_BY_DECILE_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    """SELECT decile, count(*) AS tie_count, min(weight) AS min_weight, max(weight) AS max_weight,
           avg(overlap) AS mean_overlap, count(*) FILTER (common = 0) AS bridges
    FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY weight) - 1) // count(*) OVER () AS decile FROM embedded)
    GROUP BY decile""",
)


def weak_tie_percolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the connectivity of the weak-tie and strong-tie subgraphs at each weight threshold."""
    return reports.percolation(TableReader(spark, data_dir).weighted_graph())


_PERCOLATION_CASES = [
    (threshold, *tie_filter)
    for threshold in (5, 20, 80)
    for tie_filter in (("strong", ">="), ("weak", "<"))
]
PERCOLATION_SQL = sql.build_statement(
    sql.GRAPH,
    *(
        sql.components_cte(
            f"(FROM ties WHERE weight {op} {threshold})", f"{tie_type}_{threshold}"
        )
        for threshold, tie_type, op in _PERCOLATION_CASES
    ),
    " UNION ALL ".join(
        f"""SELECT {threshold}::BIGINT AS threshold, '{tie_type}' AS kept,
               (SELECT count(*) FROM ties WHERE weight {op} {threshold}) AS tie_count,
               count(DISTINCT coalesce(component, id)) AS components,
               coalesce(max(coalesce(component_size, 1)), 0) AS largest
        FROM declared LEFT JOIN {tie_type}_{threshold} USING (id)"""
        for threshold, tie_type, op in _PERCOLATION_CASES
    ),
)


@scratch_scope()
def weekly_network_measures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weeks: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Write weekly graph size, clustering and edge retention. If ``weeks`` is set, overwrite only those partitions."""
    metrics = weekly_measures(TableReader(spark, data_dir)["arc_feed"], weeks)
    output = output or new_output_path(spark, "weekly")
    return write_partitions(
        metrics, output, "weekly_measures", "week_start", week_starts(weeks)
    )


WEEKLY_MEASURES_SQL = sql.build_statement(
    """ pairs AS (
        SELECT DISTINCT date_trunc('week', event_time)::DATE AS week_start,
               least(src, dst) AS src, greatest(src, dst) AS dst
        FROM arc_feed WHERE src <> dst AND event_time IS NOT NULL),
    corners AS (
        SELECT ab.week_start, unnest([ab.src, ab.dst, ac.dst]) AS id
        FROM pairs ab JOIN pairs ac USING (week_start, src)
        JOIN pairs bc ON bc.week_start = ab.week_start AND bc.src = ab.dst AND bc.dst = ac.dst),
    per_vertex AS (
        SELECT week_start, d, coalesce(t, 0) AS t
        FROM (SELECT *, count(*) AS d FROM (SELECT week_start, unnest([src, dst]) AS id FROM pairs) GROUP BY ALL)
        LEFT JOIN (SELECT *, count(*) AS t FROM corners GROUP BY ALL) USING (week_start, id)),
    lasting AS (FROM pairs INTERSECT SELECT week_start + 7, src, dst FROM pairs)""",
    """SELECT week_start, count(*) AS vertex_count, (sum(d) // 2)::BIGINT AS edge_count,
           (sum(t) // 3)::BIGINT AS triangles,
           avg(CASE WHEN d = 1 THEN 1 ELSE 2 * t / (d * (d - 1)) END) AS mean_clustering,
           (SELECT count(*) FROM lasting WHERE week_start = v.week_start) AS kept_edges
    FROM per_vertex v GROUP BY week_start""",
)
