"""Tests for batch job outputs, recovery after interruption, and reruns."""

from __future__ import annotations

import dataclasses
from math import log10

import pytest

from tests import naive, networks
from tests.odd_tables import write_tables
from tests.support import (
    Stopped,
    create_arcs_df,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    stopping_at,
)
from tiescope import MalformedLineError, read_communities
from tiescope.cli import main
from tiescope.jobs.from_files import FileJob
from tiescope.jobs.merge_batches import MergedEdges
from tiescope.jobs.refresh import StoredCoreNumbers, StoredTriangleCounts
from tiescope.plans.progress import CheckpointStore
from tiescope.queries import files as file_queries
from tiescope.sources.upserts import TableStore


@pytest.fixture
def job(spark, tmp_path):
    (tmp_path / "vertices.txt").write_text("1,a\n2,b\n3,c\n4,-1\n5,alone\n")
    (tmp_path / "edges.txt").write_text(
        "src,dst\n1,2\n2,1,x,3\n1,3\n2,3\n3,4,x,-2\n4,9\n"
    )
    (tmp_path / "communities.txt").write_text("1,0\n2,0\n3,1\n3,2\n")
    paths = (
        tmp_path / name
        for name in ("vertices.txt", "edges.txt", "out", "communities.txt")
    )
    return FileJob(spark, *map(str, paths))


def stored(job: FileJob, table: str):
    return job.spark.read.parquet(f"{job.output}/{table}")


@pytest.mark.parametrize(
    ("run", "row_counts"),
    [
        (FileJob.undirected_graph, {"vertices": 5, "edges": 5}),
        (FileJob.raw_graph, {"vertices": 6, "edges": 6}),
        (FileJob.social_leaders, {"social_leaders": 4}),
        (FileJob.clustering, {"clustering": 4}),
        (FileJob.edge_overlap, {"vertices": 5, "edge_overlap": 4}),
        (FileJob.edge_significance, {"vertices": 5, "edge_significance": 4}),
        (FileJob.entropy_report, {"entropy": 4}),
        (FileJob.vertex_diversity, {"diversity": 4}),
        (FileJob.undirected_measures, {"vertices": 5, "scored_edges": 5}),
        (FileJob.modularity_scores, {"modularity_scores": 2}),
        (FileJob.communities, {"communities": 5}),
    ],
)
def test_file_job_writes_output_tables(job, run, row_counts):
    run(job)
    assert {table: stored(job, table).count() for table in row_counts} == row_counts
    assert collect_sorted_rows(
        stored(job, "quarantine").select("kind", "line_no", "line")
    ) == [("arc", 1, "src,dst")]


def test_rerun_overwrites_stored_graph(job, tmp_path):
    assert collect_sorted_rows(job.directed_graph().edges) == [
        (1, 2, 1, 3),
        (1, 3, 1, 0),
        (2, 3, 1, 0),
        (3, 4, -2, 0),
    ]
    (tmp_path / "vertices.txt").write_text("1,a\n2,b\n")
    job.directed_graph()
    assert (
        collect_sorted_rows(stored(job, "vertices")),
        collect_sorted_rows(stored(job, "edges")),
    ) == ([(1, "a"), (2, "b")], [(1, 2, 1, 3)])


def test_core_numbers_are_published_only_on_completion(job, tmp_path, monkeypatch):
    with pytest.raises(MalformedLineError):
        dataclasses.replace(job, strict=True).core_numbers()
    with stopping_at(monkeypatch, CheckpointStore, "step", call=2), pytest.raises(
        Stopped
    ):
        job.core_numbers()
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "quarantine",
        "_progress",
    }
    assert collect_by_key(job.core_numbers()) == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}
    assert collect_by_key(stored(job, "connected_core_numbers")) == {
        1: 2,
        2: 2,
        3: 2,
        4: 1,
    }


def test_cli_runs_file_job(job):
    path_args = [
        "--vertices",
        job.vertex_path,
        "--edges",
        job.edge_path,
        "--communities",
        job.community_path,
    ]
    main(["files", "modularity", *path_args, "--output", job.output, "--weighted"])
    assert collect_sorted_rows(stored(job, "modularity")) == [
        (pytest.approx(4 / 6 - 6 * 4 / 36),)
    ]


def test_file_queries_with_edges_listed_in_one_direction(spark, tmp_path):
    files = {
        "vertex_lines": [f"{vertex},name" for vertex in range(1, 5)],
        "arc_lines": ["1,2,,9", "2,3,,1", "3,4,,4"],
        "community_lines": ["1,0", "2,0", "3,1", "4,1"],
    }
    rows = {
        table: [("file", *numbered_line) for numbered_line in enumerate(lines, 1)]
        for table, lines in files.items()
    }
    data_dir = str(write_tables(tmp_path, rows))
    expected = [(1, 2, 1, 0.1), (2, 3, 0.9, 0.8), (3, 4, 0.2, 1)]
    assert collect_sorted_rows(
        file_queries.undirected_significance_from_files(spark, data_dir)
    ) == [*map(pytest.approx, expected)]
    expected_modularity = 13 / 14 - (10 * 9 + 4 * 5) / 14**2
    assert collect_sorted_rows(
        file_queries.weighted_modularity_from_files(spark, data_dir)
    ) == [(pytest.approx(expected_modularity),)]
    assert collect_by_key(file_queries.louvain_from_files(spark, data_dir)) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
    }


def test_undirected_measures_count_parallel_edges_and_both_self_loop_endpoints(
    job, tmp_path
):
    (tmp_path / "edges.txt").write_text("1,2,,2\n2,1,,2\n1,1,,2\n3,2,,-1\n")
    log_4 = log10(4)
    log_2 = log10(2)
    normalized_entropy = log10(2) / log10(3)
    expected_edges = [
        (1, 1, 2, 0.75**3, 0.75**3, log_4, log_4, 1, 1),
        (1, 2, 2, 0.75**3, 0.5**2, log_4, log_2, 1, normalized_entropy),
        (2, 1, 2, 0.5**2, 0.75**3, log_2, log_4, normalized_entropy, 1),
        (3, 2, 0, 1, 1, 0, log_2, 1, normalized_entropy),
    ]
    assert collect_sorted_rows(job.undirected_measures()) == [
        *map(pytest.approx, expected_edges)
    ]
    connected_vertices = map(
        pytest.approx,
        [(1, "a", log_4, 1), (2, "b", log_2, normalized_entropy), (3, "c", 0, 1)],
    )
    assert collect_sorted_rows(stored(job, "vertices")) == [
        *connected_vertices,
        (4, "-1", None, None),
        (5, "alone", None, None),
    ]


def test_directed_and_undirected_modularity_scores(job):
    assert collect_by_key(job.modularity_scores()) == {
        "directed": pytest.approx((6, 4 / 6 - 6 * 4 / 36, 2 / 4 - 4 * 2 / 16)),
        "undirected": pytest.approx(
            (12, 8 / 12 - (10**2 + 2**2) / 144, 4 / 8 - (6**2 + 2**2) / 64)
        ),
    }


def test_community_files_round_trip_in_strict_mode(job):
    community_rows = collect_sorted_rows(job.communities())
    assert (
        collect_sorted_rows(
            read_communities(job.spark, f"{job.output}/community_files", strict=True)
        )
        == community_rows
    )
    assert collect_sorted_rows(stored(job, "communities")) == community_rows


def test_cli_runs_query_with_options(spark, tmp_path):
    rows = {
        "vertices": [(i, None) for i in range(5)],
        "arcs": [(*edge, 1.0) for edge in networks.TRIANGLE_WITH_TAIL],
    }
    data_dir = str(write_tables(tmp_path, rows))
    main(
        [
            "tables",
            "k-core",
            "--input",
            data_dir,
            "--output",
            f"{data_dir}/out",
            "--k",
            "2",
            "--format",
            "json",
        ]
    )
    assert collect_sorted_rows(
        spark.read.json(f"{data_dir}/out/result").select("src", "dst")
    ) == [(1, 2), (1, 3), (2, 3)]


def test_batches_merge_exactly_once_across_restart(spark, tmp_path, monkeypatch):
    batches = {
        "monday": [(2, 1, 4.0), (3, 4, None), (1, 9, 7.0)],
        "tuesday/am": [(1, 2, 1.0), (2, 3, 5.0), (4, 4, -1.0)],
    }

    def merge_batches() -> MergedEdges:
        edges = MergedEdges(spark, str(tmp_path), spark.range(5))
        edges.create(create_arcs_df(spark, [(1, 2, 3.0), (2, 3, 5.0)]))
        for batch_name, arcs in batches.items():
            edges.merge(create_arcs_df(spark, arcs), batch_name)
        return edges

    with stopping_at(monkeypatch, TableStore, "_stage", call=3), pytest.raises(Stopped):
        merge_batches()
    with stopping_at(monkeypatch, TableStore, "_stage", call=2):
        edges = merge_batches()
    edges.merge(create_arcs_df(spark, batches["monday"]))
    assert collect_by_key(edges.read(), 2) == {
        (1, 2): (3, 4, "updated"),
        (2, 3): (5, 0, "unchanged"),
        (3, 4): (1, 0, "inserted"),
        (4, 4): (0, 0, "inserted"),
    }


def test_triangle_counts_update_incrementally_with_new_contacts(
    spark, tmp_path, monkeypatch
):
    old_arcs = networks.random_arcs(1, range(25), 80)
    new_arcs = networks.random_arcs(2, range(25), 60)
    before, after = (
        {**dict.fromkeys(range(26), 0), **naive.triangle_counts(arcs)}
        for arcs in (old_arcs, old_arcs + new_arcs)
    )
    stored_counts = StoredTriangleCounts(spark, str(tmp_path))
    stored_counts.create(create_graph(spark, old_arcs, isolated=range(26)))
    with stopping_at(monkeypatch, TableStore, "_stage", call=2), pytest.raises(Stopped):
        stored_counts.add_contacts(
            create_arcs_df(spark, networks.clique(range(20, 26)))
        )
    assert collect_by_key(stored_counts.read()) == before

    contacts_df = create_arcs_df(spark, [*new_arcs, (1, 99), (2, 99), (None, 3)])
    assert collect_by_key(stored_counts.add_contacts(contacts_df)) == {
        v: (before[v], after[v]) for v in after if before[v] != after[v]
    }
    assert collect_by_key(stored_counts.add_contacts(contacts_df)) == {}
    assert collect_by_key(stored_counts.read()) == after


def test_core_numbers_update_with_new_contacts_and_deleted_vertices(spark, tmp_path):
    old_edges = networks.KARATE
    new_edges = [*networks.clique([12, 13, 15, 16, 17, 35]), (1, 99)]
    deleted_ids = {2, 34, 77}
    remaining_ids = set(range(1, 36)) - deleted_ids
    before = {35: 0, **naive.core_numbers(old_edges)}
    after = {
        **dict.fromkeys(remaining_ids, 0),
        **naive.core_numbers(
            [edge for edge in old_edges + new_edges if set(edge) <= remaining_ids]
        ),
    }
    stored_cores = StoredCoreNumbers(spark, str(tmp_path))
    stored_cores.create(create_graph(spark, old_edges, isolated=[35]))
    changes = create_arcs_df(spark, new_edges), frame(
        spark, [(vertex,) for vertex in [*deleted_ids, 2, None]], "id BIGINT"
    )
    expected_diff = {
        vertex: (core, after.get(vertex))
        for vertex, core in before.items()
        if core != after.get(vertex)
    }
    assert collect_by_key(stored_cores.apply_changes(*changes)) == expected_diff
    assert collect_by_key(stored_cores.apply_changes(*changes)) == {}
    assert collect_by_key(stored_cores.read()) == after
