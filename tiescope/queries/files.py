"""Queries that run the text readers and file jobs on input files archived in tables, one row per line.

The lines are restored to files unchanged and then read as normal input. Malformed lines are written to
the ``quarantine`` table in the output directory; with ``strict`` they also fail the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.jobs.from_files import FileJob
from tiescope.operators.build import labelled_edges
from tiescope.plans.scratch import new_output_path
from tiescope.queries import sql
from tiescope.sources import text
from tiescope.sources.tables import TableReader

_UNCLAMPED_GRAPH = f"{sql.file_input_cte()},{sql.MERGED_GRAPH}"
_INPUT = sql.file_input_cte("greatest(weight, 0)")
_GRAPH = f"{_INPUT},{sql.MERGED_GRAPH}"
_MEMBERS = f"""{sql.checked_lines("community")},
members AS (
    SELECT first_id AS id, min(second_id) AS community FROM checked_community WHERE reason IS NULL GROUP BY 1)"""


def read_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the vertex files into typed rows."""
    path = TableReader(spark, data_dir).restored_files("vertex")
    return text.read_vertices(
        spark, path, strict=strict, output=output or new_output_path(spark, "load")
    )


VERTEX_ROWS_SQL = sql.build_statement(
    sql.checked_lines("vertex"),
    "SELECT first_id AS id, fields[2] AS label FROM checked_vertex WHERE reason IS NULL",
)


def read_edges(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read weighted and unweighted edge files into typed rows, one per arc."""
    path = TableReader(spark, data_dir).restored_files("arc")
    return text.read_edges(
        spark, path, strict=strict, output=output or new_output_path(spark, "load")
    )


ARC_ROWS_SQL = sql.build_statement(
    sql.checked_lines("arc"),
    "SELECT first_id AS src, second_id AS dst, weight FROM checked_arc WHERE reason IS NULL",
)


def read_communities(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the community files into typed rows."""
    path = TableReader(spark, data_dir).restored_files("community")
    return text.read_communities(
        spark, path, strict=strict, output=output or new_output_path(spark, "load")
    )


COMMUNITY_ROWS_SQL = sql.build_statement(
    sql.checked_lines("community"),
    "SELECT first_id AS id, second_id AS community FROM checked_community WHERE reason IS NULL",
)


def directed_graph_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write a graph with one bidirectional edge per adjacent pair and return its edges with endpoint labels."""
    return labelled_edges(
        _create_file_job(spark, data_dir, output, strict).directed_graph()
    )


DIRECTED_GRAPH_SQL = sql.build_statement(
    _UNCLAMPED_GRAPH, sql.labelled_edges_query("edges")
)


def undirected_graph_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write a graph with one undirected edge per input line and return its edges with endpoint labels."""
    return labelled_edges(
        _create_file_job(spark, data_dir, output, strict).undirected_graph()
    )


UNDIRECTED_GRAPH_SQL = sql.build_statement(
    _UNCLAMPED_GRAPH,
    sql.labelled_edges_query(
        "(SELECT src, dst, weight AS w_fwd, weight AS w_bwd FROM used)"
    ),
)


def raw_graph_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write a graph of all arcs, adding undeclared endpoints as vertices, and return its arcs with endpoint labels."""
    graph = _create_file_job(spark, data_dir, output, strict).raw_graph()
    return labelled_edges(graph).withColumnRenamed("w_fwd", "weight").drop("w_bwd")


RAW_GRAPH_SQL = sql.build_statement(_UNCLAMPED_GRAPH, sql.labelled_edges_query("given"))


def core_numbers_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each vertex's core number. Rerunning with the same ``output`` resumes an interrupted run."""
    return _create_file_job(spark, data_dir, output, strict).core_numbers()


CORE_NUMBERS_SQL = sql.build_statement(
    _GRAPH,
    sql.CORES,
    "SELECT id, coalesce(core, 0) AS core FROM declared LEFT JOIN cores USING (id)",
)


def social_leaders_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write whether each vertex is a social leader, i.e. in at least as many triangles as each of its neighbors."""
    return _create_file_job(spark, data_dir, output, strict).social_leaders()


SOCIAL_LEADERS_SQL = sql.build_statement(
    _GRAPH, sql.COHESION, "SELECT id, is_leader FROM structure"
)


def clustering_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each vertex's local clustering coefficient."""
    return _create_file_job(spark, data_dir, output, strict).clustering()


CLUSTERING_SQL = sql.build_statement(
    _GRAPH, sql.COHESION, "SELECT id, clustering FROM cohesion"
)


def edge_overlap_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each edge's neighborhood overlap, excluding the endpoints themselves."""
    return _create_file_job(spark, data_dir, output, strict).edge_overlap()


EDGE_OVERLAP_SQL = sql.build_statement(
    _GRAPH, sql.COHESION, "SELECT src, dst, overlap FROM embedded"
)


def edge_significance_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the significance of each edge's weight relative to each endpoint."""
    return _create_file_job(spark, data_dir, output, strict).edge_significance()


EDGE_SIGNIFICANCE_SQL = sql.build_statement(
    _GRAPH, sql.WEIGHT_METRICS, "SELECT src, dst, alpha_fwd, alpha_bwd FROM scored"
)


def undirected_significance_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write edge significance relative to each endpoint, treating every input line as an undirected edge."""
    return _create_file_job(spark, data_dir, output, strict).edge_significance(
        undirected=True
    )


UNDIRECTED_SIGNIFICANCE_SQL = sql.build_statement(
    _INPUT,
    sql.UNDIRECTED_GRAPH,
    sql.WEIGHT_METRICS,
    "SELECT src, dst, alpha_fwd, alpha_bwd FROM scored",
)


def undirected_measures_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each undirected edge's significance per endpoint, and each vertex's entropy and diversity."""
    return _create_file_job(spark, data_dir, output, strict).undirected_measures()


UNDIRECTED_MEASURES_SQL = sql.build_statement(
    _INPUT,
    sql.UNDIRECTED_GRAPH,
    sql.WEIGHT_METRICS,
    """SELECT src, dst, w_fwd AS weight, alpha_fwd, alpha_bwd, a.entropy AS src_entropy, b.entropy AS dst_entropy,
           a.diversity AS src_diversity, b.diversity AS dst_diversity
    FROM scored JOIN spread a ON a.id = src JOIN spread b ON b.id = dst""",
)


def entropy_report_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each vertex's degree, outgoing weight entropy and maximum possible entropy."""
    return _create_file_job(spark, data_dir, output, strict).entropy_report()


ENTROPY_REPORT_SQL = sql.build_statement(
    _GRAPH,
    sql.WEIGHT_METRICS,
    "SELECT id, degree, entropy, log10(degree) AS degree_entropy FROM spread",
)


def vertex_diversity_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write each vertex's diversity: how evenly its outgoing weight is distributed across its neighbors."""
    return _create_file_job(spark, data_dir, output, strict).vertex_diversity()


VERTEX_DIVERSITY_SQL = sql.build_statement(
    _GRAPH, sql.WEIGHT_METRICS, "SELECT id, diversity FROM spread"
)


def modularity_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the unweighted directed modularity of the assignments in the community files."""
    community_path = TableReader(spark, data_dir).restored_files("community")
    return _create_file_job(
        spark, data_dir, output, strict, community_path
    ).modularity()


MODULARITY_SQL = sql.build_statement(
    _GRAPH, _MEMBERS, sql.modularity_query("members", weighted=False)
)


def weighted_modularity_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the weighted directed modularity of the assignments in the community files."""
    community_path = TableReader(spark, data_dir).restored_files("community")
    return _create_file_job(spark, data_dir, output, strict, community_path).modularity(
        weighted=True
    )


WEIGHTED_MODULARITY_SQL = sql.build_statement(
    _GRAPH, _MEMBERS, sql.modularity_query("members", weighted=True)
)


def modularity_scores_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write weighted and unweighted modularity for both the directed and the undirected graph."""
    community_path = TableReader(spark, data_dir).restored_files("community")
    return _create_file_job(
        spark, data_dir, output, strict, community_path
    ).modularity_scores()


MODULARITY_SCORES_SQL = " UNION ALL ".join(
    "({})".format(
        sql.build_statement(
            _INPUT,
            graph_cte,
            _MEMBERS,
            f"""SELECT '{name}' AS graph, (SELECT coalesce(sum(w_out), 0) FROM ends) AS total_weight,
                ({sql.modularity_query("members", weighted=True)}) AS weighted_modularity,
                ({sql.modularity_query("members", weighted=False)}) AS modularity""",
        )
    )
    for name, graph_cte in (
        ("directed", sql.MERGED_GRAPH),
        ("undirected", sql.UNDIRECTED_GRAPH),
    )
)


def louvain_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Detect Louvain communities and write them as community files. Interrupted runs can be resumed."""
    return _create_file_job(spark, data_dir, output, strict).communities()


def _create_file_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    strict: bool,
    community_path: str | None = None,
) -> FileJob:
    vertex_path, edge_path = map(
        TableReader(spark, data_dir).restored_files, ("vertex", "arc")
    )
    return FileJob(
        spark,
        vertex_path,
        edge_path,
        output or new_output_path(spark, "file-job"),
        community_path,
        strict,
    )
