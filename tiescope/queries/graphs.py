"""Queries that validate input and build, write and export graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.jobs.exchange import export_files, validate_lines
from tiescope.jobs.merge_batches import MergedEdges
from tiescope.operators import build
from tiescope.operators.audit import audit_inputs
from tiescope.plans.scratch import new_output_path, scratch_scope
from tiescope.queries import sql
from tiescope.sources.sinks import write_graph, write_table
from tiescope.sources.tables import TableReader, split_by_time


@scratch_scope()
def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that would fail a strict load, with their location and reason, and write per-file counts."""
    tables = TableReader(spark, data_dir)
    lines_by_kind = {
        kind: tables[f"{kind}_lines"] for kind in ("vertex", "arc", "community")
    }
    return validate_lines(lines_by_kind, output or new_output_path(spark, "validation"))


BAD_LINES_SQL = sql.build_statement(
    *map(sql.checked_lines, ("vertex", "arc", "community")),
    """SELECT kind, file_name, line_no, line, reason
    FROM (FROM checked_vertex UNION ALL FROM checked_arc UNION ALL FROM checked_community) WHERE reason IS NOT NULL""",
)


def audit_graph_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input records that graph construction would drop, merge or fill with defaults."""
    tables = TableReader(spark, data_dir)
    return audit_inputs(tables["vertices"], tables["arcs"])


INPUT_FINDINGS_SQL = sql.build_statement(
    sql.GRAPH,
    """ pairs AS (SELECT DISTINCT src, dst FROM used),
    ids AS (
        SELECT count(*) AS copies, count(DISTINCT label) AS labels FROM vertices WHERE id IS NOT NULL GROUP BY id)""",
    """SELECT 'null_id' AS finding, count(*) AS total FROM vertices WHERE id IS NULL
    UNION ALL SELECT 'repeated_id', count(*) FROM ids WHERE copies > 1
    UNION ALL SELECT 'label_conflict', count(*) FROM ids WHERE labels > 1
    UNION ALL SELECT 'default_weight', count(*) FROM arcs WHERE weight IS NULL
    UNION ALL SELECT 'bad_weight', count(*) FROM arcs WHERE weight < 0 OR NOT isfinite(weight)
    UNION ALL SELECT 'null_end', count(*) FROM arcs WHERE src IS NULL OR dst IS NULL
    UNION ALL SELECT 'undeclared_end', (SELECT count(*) FROM given) - count(*) FROM used
    UNION ALL SELECT 'repeated_arc', (SELECT count(*) FROM used) - count(*) FROM pairs
    UNION ALL SELECT 'loop', count(*) FROM pairs WHERE src = dst
    UNION ALL SELECT 'kept', count(*) FROM pairs WHERE src <> dst""",
)


def directed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bidirectional edge per adjacent pair, with endpoint labels and the maximum weight per direction."""
    return build.labelled_edges(TableReader(spark, data_dir).weighted_graph())


DIRECTED_GRAPH_SQL = sql.build_statement(sql.GRAPH, sql.labelled_edges_query("edges"))


def undirected_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every arc between declared vertices as a separate undirected edge with endpoint labels."""
    tables = TableReader(spark, data_dir)
    return build.labelled_edges(
        build.build_undirected(tables["vertices"], build.clean_weights(tables["arcs"]))
    )


UNDIRECTED_GRAPH_SQL = sql.build_statement(
    sql.GRAPH,
    sql.labelled_edges_query(
        "(SELECT src, dst, weight AS w_fwd, weight AS w_bwd FROM used)"
    ),
)


def raw_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every arc as a directed edge with endpoint labels, including arcs with undeclared endpoints."""
    tables = TableReader(spark, data_dir)
    return build.labelled_edges(
        build.build_graph(tables["vertices"], build.clean_weights(tables["arcs"]))
    )


RAW_GRAPH_SQL = sql.build_statement(
    sql.GRAPH,
    sql.labelled_edges_query(
        "(SELECT src, dst, weight AS w_fwd, 0::DOUBLE AS w_bwd FROM given)"
    ),
)


def labelled_subgraph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subgraph induced by vertices with a non-placeholder label and return its edges."""
    subgraph = build.subgraph(
        TableReader(spark, data_dir).weighted_graph(),
        f"label <> '{build.UNDECLARED_LABEL}'",
    )
    return build.labelled_edges(
        write_graph(subgraph, output or new_output_path(spark, "subgraph"))
    )


LABELLED_SUBGRAPH_SQL = sql.build_statement(
    sql.GRAPH,
    sql.labelled_edges_query("edges") + " WHERE a.label <> '-1' AND b.label <> '-1'",
)


def export_graph_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph as vertex and edge text files and return the arcs read back from them."""
    tables = TableReader(spark, data_dir)
    exported = export_files(
        tables["vertices"], tables["arcs"], output or new_output_path(spark, "export")
    )
    return (
        build.labelled_edges(exported)
        .withColumnRenamed("w_fwd", "weight")
        .drop("w_bwd")
    )


EXPORTED_ARCS_SQL = sql.build_statement(
    sql.GRAPH,
    r""" written AS (
        SELECT id,
               CASE WHEN label <> '' AND NOT regexp_matches(label, '[,\n\r]') THEN label ELSE id::VARCHAR END AS label
        FROM declared)""",
    """SELECT src, dst, max(weight) AS weight, a.label AS src_label, b.label AS dst_label
    FROM used JOIN written a ON a.id = src JOIN written b ON b.id = dst GROUP BY ALL""",
)


def interaction_totals_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate interaction events, aggregate them into per-edge totals, and write the edge table."""
    tables = TableReader(spark, data_dir)
    events = (
        build.clean_weights(tables["arc_feed"])
        .select("event_id", "src", "dst", "weight")
        .distinct()
    )
    graph = build.build_totals(tables["vertices"], events)
    return write_table(graph.edges, output or new_output_path(spark, "totals"), "edges")


INTERACTION_TOTALS_SQL = sql.build_statement(
    sql.TABLE_INPUT,
    sql.FEED,
    """SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
           coalesce(sum(weight) FILTER (src <= dst), 0) AS w_fwd, coalesce(sum(weight) FILTER (src >= dst), 0) AS w_bwd,
           count(*) FILTER (src <= dst) AS n_fwd, count(*) FILTER (src >= dst) AS n_bwd
    FROM feed WHERE src IN (SELECT id FROM declared) AND dst IN (SELECT id FROM declared) GROUP BY 1, 2""",
)


@scratch_scope()
def merge_arc_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Write the snapshot's edges, upsert the feed in batches, and return each edge with its merge status."""
    tables = TableReader(spark, data_dir)
    edges = MergedEdges(
        spark, output or new_output_path(spark, "merged-edges"), tables["vertices"]
    )
    edges.create(tables["arcs"])
    for batch in split_by_time(tables["arc_feed"], "logged_at", batches):
        edges.merge(batch)
    return edges.read()


MERGED_EDGES_SQL = sql.build_statement(
    sql.GRAPH,
    sql.FEED,
    """ merged AS (
        SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
               coalesce(max(weight) FILTER (src <= dst), 0) AS w_fwd,
               coalesce(max(weight) FILTER (src >= dst), 0) AS w_bwd
        FROM (FROM given UNION ALL SELECT src, dst, weight FROM feed)
        WHERE src IN (SELECT id FROM declared) AND dst IN (SELECT id FROM declared) GROUP BY 1, 2)""",
    """SELECT m.*, CASE WHEN e.w_fwd IS NULL THEN 'inserted'
                        WHEN m.w_fwd > e.w_fwd OR m.w_bwd > e.w_bwd THEN 'updated' ELSE 'unchanged' END AS status
    FROM merged m LEFT JOIN edges e USING (src, dst)""",
)
