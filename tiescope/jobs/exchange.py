"""Jobs for validating input files and exporting graphs as text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.graph import Graph
from tiescope.operators.build import build_undirected, clean_weights
from tiescope.plans.scratch import materialize
from tiescope.sources.sinks import write_table
from tiescope.sources.text import (
    REJECTED_COLUMNS,
    check_lines,
    load_files,
    write_edge_files,
    write_vertex_files,
)


def validate_lines(lines: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write per-file ``line_counts``, then write and return the ``quarantine`` table of malformed lines.

    ``lines`` maps ``vertex``, ``arc`` or ``community`` to ``file_name, line_no, line`` rows.
    """
    checked = check_lines(lines).withColumn(
        "line", expr("if(reason IS NULL, NULL, line)")
    )
    validation_results = materialize(checked.select(*REJECTED_COLUMNS))
    line_counts = validation_results.groupBy("kind", "file_name").agg(
        expr("count_if(reason IS NULL) AS accepted"), expr("count(reason) AS rejected")
    )
    write_table(line_counts, output, "line_counts")
    return write_table(
        validation_results.filter("reason IS NOT NULL"), output, "quarantine"
    )


def export_files(vertices: DataFrame, arcs: DataFrame, output: str) -> Graph:
    """Write ``vertex_files`` and ``edge_files``, with one line per declared id and per arc between declared ids.

    Duplicate arcs keep their maximum cleaned weight. The files are then read back in strict mode
    and returned as a graph with forward weights only.
    """
    deduplicated_arcs = (
        clean_weights(arcs).groupBy("src", "dst").agg(expr("max(weight) AS weight"))
    )
    graph = build_undirected(vertices, deduplicated_arcs)
    vertex_path = write_vertex_files(graph.vertices, output)
    edge_path = write_edge_files(
        graph.edges.withColumnRenamed("w_fwd", "weight"), output
    )
    files = load_files(vertices.sparkSession, vertex_path, edge_path, strict=True)
    return Graph(
        files.vertices,
        files.arcs.selectExpr("src", "dst", "weight AS w_fwd", "0D AS w_bwd"),
    )
