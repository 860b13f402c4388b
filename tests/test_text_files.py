"""Tests for the line parsers and file readers. All malformed lines are synthetic test data."""

from __future__ import annotations

import gzip

import pytest

from tests.support import collect_by_key, frame, collect_sorted_rows, session_settings
from tiescope import (
    MalformedLineError,
    load_files,
    read_communities,
    read_edges,
    read_vertices,
)
from tiescope.functions.lines import (
    parse_arc_lines,
    parse_community_lines,
    parse_vertex_lines,
)
from tiescope.jobs.exchange import export_files, validate_lines
from tiescope.sources.text import restore_files

ARC_LINES = {
    "1,2": (1, 2, 1.0),
    "1,2,,": (1, 2, 1.0),
    "+007,-0,x,3": (7, 0, 3.0),
    "1,2,,.5,extra,fields": (1, 2, 0.5),
    "1,2,x, -2.25E1 ,,": (1, 2, -22.5),
    "1,2,x,3.": (1, 2, 3.0),
    f"{2**63 - 1},{-(2**63)}": (2**63 - 1, -(2**63), 1.0),
    "0" * 40 + "5,6": (5, 6, 1.0),
    "": "field_count",
    ",,,": "field_count",
    "1;2": "field_count",
    "1,2,5": "field_count",
    "a,b,5,": "field_count",
    "a,2": "bad_integer",
    " 1,2": "bad_integer",
    "1,2 ": "bad_integer",
    "1.0,2": "bad_integer",
    '"1",2': "bad_integer",
    "١,2": "bad_integer",
    "1,2 ": "bad_integer",
    f"{2**63},2": "bad_integer",
    "a,2,x,y": "bad_integer",
    "1,2,x,,5": "bad_weight",
    "1,2,x,NaN": "bad_weight",
    "1,2,x,Infinity": "bad_weight",
    "1,2,x,1e999": "bad_weight",
    "1,2,x,3d": "bad_weight",
    "1,2,x,0x1p3": "bad_weight",
    "1,2,x,\t3": "bad_weight",
    "1,2,x,.": "bad_weight",
}
VERTEX_LINES = {
    "+07,a,b": (7, "a"),
    "7,,x": (7, ""),
    '8, "Zoë" ': (8, ' "Zoë" '),
    "7,": "field_count",
    "id,label": "bad_integer",
}
COMMUNITY_LINES = {
    "1,0,note": (1, 0),
    "1,-4,,": (1, -4),
    "1": "field_count",
    "1,north": "bad_integer",
}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_arc_lines, ARC_LINES),
        (parse_vertex_lines, VERTEX_LINES),
        (parse_community_lines, COMMUNITY_LINES),
    ],
)
def test_parsers_return_values_or_first_error(spark, parse, cases):
    parsed = collect_by_key(
        parse(frame(spark, [(line,) for line in cases], "line STRING"))
    )
    assert {line: values[-1] or values[:-1] for line, values in parsed.items()} == cases


def test_readers_keep_duplicates_and_read_compressed_and_nested_files(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "first.txt").write_bytes(b"1,2\r\n1,2\r\nbad")
    (tmp_path / "inner" / "second.txt.gz").write_bytes(gzip.compress(b"3,4,x,2.5\n"))
    assert collect_sorted_rows(read_edges(spark, str(tmp_path))) == [
        (1, 2, 1.0),
        (1, 2, 1.0),
        (3, 4, 2.5),
    ]
    assert collect_sorted_rows(read_vertices(spark, str(tmp_path))) == [
        (1, "2"),
        (1, "2"),
        (3, "4"),
    ]
    assert collect_sorted_rows(read_communities(spark, str(tmp_path / "*.txt"))) == [
        (1, 2),
        (1, 2),
    ]


def test_read_edges_supports_custom_weight_index(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("1,2,5\n3,4\n")
    assert collect_sorted_rows(
        read_edges(spark, str(tmp_path), weight_index=2, strict=True)
    ) == [(1, 2, 5.0), (3, 4, 1.0)]


def test_strict_mode_reports_first_malformed_line_and_writes_quarantine(
    spark, tmp_path
):
    (tmp_path / "edges.txt").write_text("1,2\n1,2,5\na,2\n")
    with pytest.raises(
        MalformedLineError, match=r"2 malformed lines.*edges\.txt:2 \(field_count\)"
    ):
        read_edges(
            spark,
            str(tmp_path / "edges.txt"),
            strict=True,
            output=str(tmp_path / "out"),
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop(
        "file_name"
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("arc", 2, "1,2,5", "field_count"),
        ("arc", 3, "a,2", "bad_integer"),
    ]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    malformed_line_nos = {1, 2, 377, 1500, 2999, 3000}
    lines = (
        f"broken {line_no}" if line_no in malformed_line_nos else f"{line_no},1"
        for line_no in range(1, 3001)
    )
    (tmp_path / "edges.txt").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rejected_df = load_files(spark, edge_path=str(tmp_path)).rejected
    assert collect_by_key(rejected_df.select("line_no", "line")) == {
        line_no: f"broken {line_no}" for line_no in malformed_line_nos
    }


def test_validation_counts_lines_per_file(spark, tmp_path):
    rows = [("a", 1, "1,2"), ("a", 2, "1,x"), ("b", 1, "3,4")]
    lines_df = frame(spark, rows, "file_name STRING, line_no LONG, line STRING")
    quarantine_df = validate_lines({"arc": lines_df, "vertex": lines_df}, str(tmp_path))
    assert collect_sorted_rows(quarantine_df) == [("arc", "a", 2, "1,x", "bad_integer")]
    counts = collect_by_key(spark.read.parquet(str(tmp_path / "line_counts")), 2)
    assert counts == {
        ("arc", "a"): (1, 1),
        ("arc", "b"): (1, 0),
        ("vertex", "a"): (2, 0),
        ("vertex", "b"): (1, 0),
    }


def test_export_round_trips_and_rerun_overwrites_files(spark, tmp_path):
    labels = [(1, "a,b"), (2, "x\ry"), (3, ""), (4, None), (2**63 - 1, ' "名前" ')]
    vertices_df = frame(spark, labels, "id BIGINT, label STRING")
    arcs = [
        (1, 2, 0.1 + 0.2),
        (2, 1, 5e-324),
        (3, 3, 1.7976931348623157e308),
        (4, 2**63 - 1, 1e21),
    ]
    for exported_arcs in ([(1, 4, 1.0)], arcs):
        graph = export_files(
            vertices_df,
            frame(spark, exported_arcs, "src BIGINT, dst BIGINT, weight DOUBLE"),
            str(tmp_path),
        )
        assert collect_sorted_rows(graph.edges.drop("w_bwd")) == exported_arcs
    assert collect_by_key(graph.vertices) == {
        1: "1",
        2: "2",
        3: "3",
        4: "4",
        2**63 - 1: ' "名前" ',
    }


def test_restored_files_report_original_file_names_and_line_numbers(spark, tmp_path):
    # Synthetic errors: byte-order marks at the start of a file, at the start of a later part and mid-part, plus a header.
    lines = [
        "\ufeff1,2",
        "1,2",
        "3,4",
        "\ufeff5,6",
        "\ufeff7,8",
        "9,10",
        "11,12",
        "src,dst",
    ]
    rows = [
        (name, *numbered_line)
        for name in ("a/b c+é 100%.txt", "_plain")
        for numbered_line in enumerate(lines, 1)
    ]
    archive_df = frame(
        spark, rows, "file_name STRING, line_no BIGINT, line STRING"
    ).repartition(5)
    loaded = load_files(
        spark,
        edge_path=restore_files(archive_df, str(tmp_path / "files"), part_lines=3),
    )
    assert collect_sorted_rows(loaded.rejected) == sorted(
        ("arc", *row, "bad_integer") for row in rows if row[1] in (1, 4, 5, 8)
    )
    assert loaded.arcs.count() == 8
