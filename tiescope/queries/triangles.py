"""Queries for triangles, common neighbors and social leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.jobs.refresh import StoredTriangleCounts
from tiescope.operators import leaders, triangles
from tiescope.operators.build import build_graph
from tiescope.operators.similarity import similar_pairs
from tiescope.plans.scratch import new_output_path
from tiescope.queries import sql
from tiescope.sources.tables import TableReader


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    return triangles.triangle_counts(TableReader(spark, data_dir).unweighted_graph())


TRIANGLE_COUNTS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    "SELECT id, coalesce(triangles, 0) AS triangles FROM declared LEFT JOIN cohesion USING (id)",
)


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local clustering coefficient of each non-isolated vertex."""
    return triangles.clustering_coefficient(
        TableReader(spark, data_dir).unweighted_graph()
    )


CLUSTERING_SQL = sql.build_statement(
    sql.GRAPH, sql.COHESION, "SELECT id, clustering FROM cohesion"
)


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted (Barrat) and unweighted clustering coefficients of each non-isolated vertex."""
    return triangles.weighted_clustering(TableReader(spark, data_dir).weighted_graph())


WEIGHTED_CLUSTERING_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    """ corner_sides AS (SELECT unnest([a, a, b, b, c, c]) AS id, unnest([b, c, a, c, a, b]) AS nbr FROM trios),
    closed AS (SELECT id, sum(weight) AS closed_weight FROM corner_sides JOIN links USING (id, nbr) GROUP BY id),
    totals AS (SELECT id, sum(weight) AS strength FROM links GROUP BY id)""",
    """SELECT id, clustering,
           CASE WHEN degree = 1 THEN 1
                ELSE coalesce(closed_weight, 0) / nullif(strength * (degree - 1), 0) END AS weighted_clustering
    FROM cohesion JOIN totals USING (id) LEFT JOIN closed USING (id)""",
)


def social_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vertices that are in at least as many triangles as each of their neighbors."""
    return triangles.social_leaders(TableReader(spark, data_dir).unweighted_graph())


SOCIAL_LEADERS_SQL = sql.build_statement(
    sql.GRAPH, sql.COHESION, "SELECT id, is_leader FROM structure"
)


def social_leaders_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source vertices, including undeclared ones, that are in at least as many triangles as each out-neighbor."""
    return triangles.social_leaders(
        build_graph(None, TableReader(spark, data_dir)["arcs"].select("src", "dst")),
        "out",
    )


SENDING_LEADERS_SQL = sql.build_statement(
    " pairs AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM arcs WHERE src <> dst)",
    sql.triangles_cte("pairs", "trios"),
    """SELECT src AS id, bool_and(coalesce(a.triangles, 0) >= coalesce(b.triangles, 0)) AS is_leader
    FROM arcs LEFT JOIN trios_counts a ON a.id = src LEFT JOIN trios_counts b ON b.id = dst
    WHERE src <> dst GROUP BY src""",
)


def leader_followings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vertices to social leaders by following the neighbor with the most triangles, and report group sizes."""
    return leaders.assign_leaders(TableReader(spark, data_dir).unweighted_graph())


LEADER_FOLLOWINGS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.COHESION,
    """ follows AS (
        SELECT l.id, first(nbr ORDER BY other.triangles DESC, nbr) AS target
        FROM links l JOIN structure own USING (id) JOIN cohesion other ON other.id = nbr
        WHERE NOT is_leader GROUP BY l.id),
    chains(id, leader, hops) AS (
        SELECT id, id, 0::BIGINT FROM structure WHERE is_leader
        UNION ALL SELECT f.id, leader, hops + 1 FROM follows f JOIN chains c ON c.id = target)""",
    "SELECT *, count(*) OVER (PARTITION BY leader) AS following_size FROM chains",
)


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each edge's endpoints."""
    return triangles.common_neighbors(TableReader(spark, data_dir).unweighted_graph())


COMMON_NEIGHBORS_SQL = sql.build_statement(
    sql.GRAPH, sql.COHESION, "SELECT src, dst, common FROM embedded"
)


def edge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's neighborhood overlap (Jaccard similarity), excluding the endpoints themselves."""
    return triangles.edge_overlap(TableReader(spark, data_dir).unweighted_graph())


EDGE_OVERLAP_SQL = sql.build_statement(
    sql.GRAPH, sql.COHESION, "SELECT src, dst, overlap FROM embedded"
)


def similar_vertex_pairs(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.5, min_common: int = 3
) -> DataFrame:
    """Find all vertex pairs with high neighborhood overlap, for link prediction or duplicate account detection."""
    return similar_pairs(
        TableReader(spark, data_dir).unweighted_graph(), min_overlap, min_common
    )


SIMILAR_PAIRS_SQL = sql.build_statement(
    sql.GRAPH,
    """ shared AS (
        SELECT a.id AS src, b.id AS dst, count(*) AS common
        FROM links a JOIN links b ON a.nbr = b.nbr AND a.id < b.id GROUP BY ALL HAVING common >= 3)""",
    """SELECT src, dst, common, common / (a.degree + b.degree - common - 2 * (weight IS NOT NULL)::INT) AS overlap,
           weight IS NOT NULL AS is_linked
    FROM shared LEFT JOIN ties USING (src, dst) JOIN link_counts a ON a.id = src JOIN link_counts b ON b.id = dst
    WHERE overlap >= 0.5""",
)


def refresh_triangle_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot's triangle counts, update them incrementally from the feed, and return the changed counts."""
    tables = TableReader(spark, data_dir)
    counts = StoredTriangleCounts(spark, output or new_output_path(spark, "triangles"))
    counts.create(tables.unweighted_graph())
    return counts.add_contacts(tables["arc_feed"])


TRIANGLE_CHANGES_SQL = sql.build_statement(
    sql.GRAPH,
    """ grown AS (
        SELECT src, dst FROM ties
        UNION SELECT least(src, dst), greatest(src, dst) FROM arc_feed
        WHERE src <> dst AND src IN (SELECT id FROM declared) AND dst IN (SELECT id FROM declared))""",
    sql.triangles_cte("ties", "before"),
    sql.triangles_cte("grown", "later"),
    """SELECT id, coalesce(b.triangles, 0) AS old_triangles, l.triangles AS new_triangles
    FROM later_counts l LEFT JOIN before_counts b USING (id) WHERE old_triangles <> new_triangles""",
)
