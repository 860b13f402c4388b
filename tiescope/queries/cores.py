"""Queries for dense subgraphs: k-cores, strength cores and k-trusses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.jobs.refresh import StoredCoreNumbers
from tiescope.operators import cores, peeling, truss
from tiescope.operators.components import connected_components
from tiescope.plans.scratch import new_output_path
from tiescope.queries import sql
from tiescope.sources.sinks import write_graph
from tiescope.sources.tables import TableReader


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of every vertex, with 0 for isolated vertices."""
    return cores.core_numbers(TableReader(spark, data_dir).unweighted_graph())


CORE_NUMBERS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.CORES,
    "SELECT id, coalesce(core, 0) AS core FROM declared LEFT JOIN cores USING (id)",
)


def core_numbers_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of every non-isolated vertex."""
    return cores.core_numbers(
        TableReader(spark, data_dir).unweighted_graph(), include_isolated=False
    )


CONNECTED_CORE_NUMBERS_SQL = sql.build_statement(
    sql.GRAPH, sql.CORES, "SELECT * FROM cores"
)


def k_core(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Write the k-core with its vertex labels and return its edges with each endpoint's degree within the core."""
    core = peeling.k_core(TableReader(spark, data_dir).unweighted_graph(), k)
    core = write_graph(core, output or new_output_path(spark, "core"))
    core_degrees = core.vertices.selectExpr("id", "core_degree AS degree")
    return core.attach(core.edges.select("src", "dst"), core_degrees, "src", "dst")


def _core_ties_cte(k: int) -> str:
    return f""" inner_ties AS (
        SELECT src, dst FROM ties JOIN cores a ON a.id = src JOIN cores b ON b.id = dst
        WHERE least(a.core, b.core) >= {k})"""


FIVE_CORE_SQL = sql.build_statement(
    sql.GRAPH,
    sql.CORES,
    _core_ties_cte(5),
    " inside AS (SELECT id, count(*) AS degree FROM (SELECT unnest([src, dst]) AS id FROM inner_ties) GROUP BY id)",
    """SELECT src, dst, a.degree AS src_degree, b.degree AS dst_degree
    FROM inner_ties JOIN inside a ON a.id = src JOIN inside b ON b.id = dst""",
)


def core_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the connected components of the k-core, revealing dense clusters outside the main component."""
    return connected_components(
        peeling.k_core(TableReader(spark, data_dir).unweighted_graph(), k).edges
    )


CORE_COMPONENTS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.CORES,
    _core_ties_cte(3),
    sql.components_cte("inner_ties", "found"),
    "SELECT * FROM found",
)


def strength_core(
    spark: SparkSession, data_dir: str, min_strength: float = 100.0
) -> DataFrame:
    """Return the vertices of the s-core, the maximal subgraph where all strengths are at least ``min_strength``."""
    return peeling.strength_core(
        TableReader(spark, data_dir).weighted_graph(), min_strength
    )


STRENGTH_CORE_SQL = sql.build_statement(
    sql.GRAPH,
    """ steps(step, id, strength, degree) AS (
        SELECT 0, id, sum(weight), count(*) FROM links GROUP BY id
        UNION ALL
        SELECT a.step + 1, l.id, coalesce(sum(weight) FILTER (b.strength >= 100), 0),
               count(*) FILTER (b.strength >= 100)
        FROM links l JOIN steps a ON a.id = l.id JOIN steps b ON b.id = l.nbr
        WHERE a.strength >= 100 AND EXISTS (SELECT 1 FROM steps WHERE strength < 100) GROUP BY 1, 2)""",
    "SELECT id, strength, degree FROM steps WHERE step = (SELECT max(step) FROM steps) AND strength >= 100",
)


def k_truss(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return the edges of the k-truss, the maximal subgraph where each edge is in at least ``k - 2`` triangles."""
    return truss.k_truss(TableReader(spark, data_dir).unweighted_graph(), k)


FOUR_TRUSS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.triangles_cte("ties", "trios"),
    """ steps(step, a, b, c, src, dst, support) AS (
        SELECT 0, *, count(*) OVER (PARTITION BY src, dst)
        FROM (SELECT *, unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM trios)
        UNION ALL
        SELECT step + 1, a, b, c, src, dst, count(*) OVER (PARTITION BY src, dst)
        FROM (SELECT * FROM steps
              QUALIFY min(support) OVER (PARTITION BY a, b, c) >= 2 AND min(support) OVER () < 2))""",
    """SELECT DISTINCT src, dst, support FROM steps
    WHERE step IN (SELECT step FROM steps GROUP BY step HAVING min(support) >= 2)""",
)


def refresh_core_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot's core numbers, add the feed's edges, remove churned vertices, and return the changes."""
    tables = TableReader(spark, data_dir)
    stored_cores = StoredCoreNumbers(spark, output or new_output_path(spark, "cores"))
    stored_cores.create(tables.unweighted_graph())
    return stored_cores.apply_changes(
        tables["arc_feed"], tables["vertex_outcomes"].filter("churned")
    )


CORE_CHANGES_SQL = sql.build_statement(
    sql.GRAPH,
    sql.CORES,
    """ staying AS (SELECT id FROM declared EXCEPT SELECT id FROM vertex_outcomes WHERE churned),
    new_links AS (
        SELECT *
        FROM (SELECT id, nbr FROM links UNION SELECT src, dst FROM arc_feed UNION SELECT dst, src FROM arc_feed)
        WHERE id <> nbr AND id IN (SELECT id FROM staying) AND nbr IN (SELECT id FROM staying))""",
    sql.cores_cte("new_links", "new_cores"),
    """SELECT d.id, coalesce(o.core, 0) AS old_core, CASE WHEN s.id IS NOT NULL THEN coalesce(n.core, 0) END AS new_core
    FROM declared d LEFT JOIN cores o USING (id) LEFT JOIN new_cores n USING (id) LEFT JOIN staying s ON s.id = d.id
    WHERE old_core IS DISTINCT FROM new_core""",
)
