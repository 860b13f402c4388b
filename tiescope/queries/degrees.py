"""Queries for vertex degrees, strengths, reciprocity and neighbor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import degrees as operators
from tiescope.operators.build import build_totals
from tiescope.plans.scratch import new_output_path
from tiescope.queries import sql
from tiescope.sources.sinks import write_result
from tiescope.sources.tables import TableReader


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degree, both with parallel edges merged and with every arc counted separately."""
    tables = TableReader(spark, data_dir)
    return operators.merged_and_parallel_degrees(
        build_totals(tables["vertices"], tables["arcs"])
    )


DEGREES_SQL = sql.build_statement(
    sql.GRAPH,
    """ merged AS (SELECT id, count(*) AS n FROM ends GROUP BY id),
    every_arc AS (SELECT id, count(*) AS n FROM (SELECT unnest([src, dst]) AS id FROM used) GROUP BY id)""",
    """SELECT id, coalesce(merged.n, 0) AS degree, coalesce(every_arc.n, 0) AS parallel_degree
    FROM declared LEFT JOIN merged USING (id) LEFT JOIN every_arc USING (id)""",
)


def directed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree and in-degree, counting only directions with positive weight."""
    return operators.directed_degrees(TableReader(spark, data_dir).weighted_graph())


DIRECTED_DEGREES_SQL = sql.build_statement(
    sql.GRAPH,
    """SELECT id, count(*) FILTER (w_out > 0) AS out_degree, count(*) FILTER (w_in > 0) AS in_degree
    FROM ends GROUP BY id""",
)


def strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the outgoing and incoming edge weights of each vertex."""
    return operators.strengths(TableReader(spark, data_dir).weighted_graph())


def exported_strengths(
    spark: SparkSession, data_dir: str, output: str | None = None, format: str = "csv"
) -> DataFrame:
    """Export vertex strengths in the given format for external tools and return the written data."""
    path = f"{output or new_output_path(spark, 'export')}/strengths"
    return write_result(strengths(spark, data_dir), path, format, mode="overwrite")


STRENGTHS_SQL = sql.build_statement(
    sql.GRAPH,
    "SELECT id, sum(w_out) AS out_strength, sum(w_in) AS in_strength FROM ends GROUP BY id",
)


def vertex_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's reciprocity, which helps distinguish people from service numbers."""
    return operators.reciprocity(TableReader(spark, data_dir).weighted_graph())


RECIPROCITY_SQL = sql.build_statement(
    sql.GRAPH,
    """SELECT id, count(*) AS ties, count(*) FILTER (least(w_out, w_in) > 0) AS mutual_ties,
           1 - sum(abs(w_out - w_in)) / nullif(sum(w_out + w_in), 0) AS reciprocity
    FROM ends WHERE id <> nbr GROUP BY id""",
)


def neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's distinct neighbors in ascending order."""
    return operators.neighbor_lists(TableReader(spark, data_dir).unweighted_graph())


NEIGHBOR_SETS_SQL = sql.build_statement(
    sql.GRAPH,
    """SELECT id, string_agg(nbr::VARCHAR, ',' ORDER BY nbr) AS neighbors, count(*) AS neighbor_count
    FROM (SELECT DISTINCT id, nbr FROM ends) GROUP BY id""",
)


def neighbor_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return each vertex's distinct neighbors in ascending order, paginated by ``page_size``."""
    pages = operators.neighbor_pages(
        TableReader(spark, data_dir).unweighted_graph(), page_size
    )
    return pages.selectExpr(
        "id",
        "page",
        "array_join(neighbors, ',') AS neighbors",
        "bigint(size(neighbors)) AS neighbor_count",
    )


NEIGHBOR_PAGES_SQL = sql.build_statement(
    sql.GRAPH,
    """ paged AS (
        SELECT *, (row_number() OVER (PARTITION BY id ORDER BY nbr) - 1) // 100 + 1 AS page
        FROM (SELECT DISTINCT id, nbr FROM ends))""",
    """SELECT id, page, string_agg(nbr::VARCHAR, ',' ORDER BY nbr) AS neighbors, count(*) AS neighbor_count
    FROM paged GROUP BY id, page""",
)
