"""Tests that packed-block Louvain matches the join-based implementation while shuffling far less data."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tests import networks
from tests.support import (
    Stopped,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    session_settings,
    get_shuffle_file_sizes,
    stopping_at,
)
from tiescope import build_directed, build_undirected, louvain, louvain_hierarchy
from tiescope.functions import letters
from tiescope.jobs.from_files import FileJob
from tiescope.operators import packed_moves
from tiescope.operators.louvain import _LouvainSearch
from tiescope.operators.timeline import weekly_communities
from tiescope.plans import progress
from tiescope.plans.blocks import PACKING_THRESHOLD_KEY

PACKED_CONF = {PACKING_THRESHOLD_KEY: "0", "spark.sql.shuffle.partitions": "3"}
EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
TWO_CLIQUES = [*networks.clique(range(4)), *networks.clique(range(4, 8)), (3, 4)]


def measure_setup_shuffle_bytes(spark, monkeypatch, job) -> int:
    """Return the shuffle bytes ``job`` writes up to and including initialization of its first Louvain level."""
    existing_files = get_shuffle_file_sizes(spark)
    with session_settings(spark, PACKED_CONF), stopping_at(
        monkeypatch, _LouvainSearch, "_improved", 1
    ), pytest.raises(Stopped):
        job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def test_packed_level_setup_shuffles_few_bytes_per_edge(
    spark, no_broadcast, monkeypatch
):
    num_arcs = 30_000
    endpoint_exprs = (
        f"pmod(xxhash64(id, '{column}'), 2000) AS {column}" for column in ("src", "dst")
    )
    graph = build_directed(
        spark.range(2000),
        spark.range(num_arcs).selectExpr(*endpoint_exprs, "sqrt(id + 1) AS weight"),
    ).stored()
    assert (
        measure_setup_shuffle_bytes(spark, monkeypatch, lambda: louvain(graph))
        / (2 * num_arcs)
        < 35
    )


def test_packed_matches_join_based_with_hubs_self_loops_and_parallel_edges(
    spark, monkeypatch
):
    arcs = [
        *networks.mixed_density_graph(),
        *networks.KARATE,
        *networks.star(-1, range(1, 150)),
        (-1, 3200),
    ]
    graph = create_graph(spark, arcs, isolated=[9999], build=build_undirected).stored()
    join_based_rows = collect_sorted_rows(louvain_hierarchy(graph))
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(packed_moves, "_HUB_SHARE", 10 / packed_moves.BLOCK_ROWS)
    assert {-1, 34, 3200} < set(packed_moves._find_hubs(graph.neighbors))
    with session_settings(spark, PACKED_CONF):
        assert collect_sorted_rows(louvain_hierarchy(graph)) == join_based_rows
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_packed_run_resumes_from_last_sweep(spark, tmp_path, monkeypatch):
    graph = create_graph(spark, networks.add_reverse_arcs(networks.KARATE)).stored()
    with session_settings(spark, {**PACKED_CONF, PACKING_THRESHOLD_KEY: "100"}):
        with stopping_at(
            monkeypatch, progress, "store_progress", call=4
        ) as initial_calls, pytest.raises(Stopped):
            louvain(graph, resume_in=str(tmp_path))
        assert len(list(tmp_path.glob("_progress/*/*-sweeps-blocks-3/*"))) == 1
        with stopping_at(
            monkeypatch, progress, "store_progress", call=0
        ) as resumed_calls:
            actual = collect_by_key(louvain(graph, resume_in=str(tmp_path)))
    assert resumed_calls[0][1] == initial_calls[-1][1] and actual == collect_by_key(
        louvain(graph)
    )


def test_handles_empty_blocks(spark):
    with session_settings(spark, PACKED_CONF):
        assert collect_by_key(
            louvain(create_graph(spark, [(1, 2), (2, 1)], isolated=[3]))
        ) == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize(
    "values",
    [[], EXTREME_IDS, EXTREME_IDS[::-1], EXTREME_IDS * 5, [True, False, True] * 5],
)
def test_array_compression_round_trips(values):
    assert (
        letters.decompress_array(letters.compress_array(np.array(values))).tolist()
        == values
    )


def test_xxhash64_matches_spark_sql(spark):
    ids = np.array(EXTREME_IDS)
    ids_df = frame(spark, [(vertex,) for vertex in EXTREME_IDS], "id BIGINT")
    hashed_df = ids_df.selectExpr(
        "id", "xxhash64(id, ~id)", "xxhash64(id, '00002-sweeps 10')"
    )
    assert collect_sorted_rows(hashed_df) == list(
        zip(
            ids,
            letters.xxhash64(ids, ~ids),
            letters.xxhash64(ids, text="00002-sweeps 10"),
        )
    )


def test_weekly_communities_avoid_edge_joins(spark, monkeypatch):
    mondays = [datetime.datetime(2025, 1, 6), datetime.datetime(2025, 1, 13)]
    contacts = [(*edge, day) for edge in TWO_CLIQUES for day in mondays]
    events_df = frame(
        spark, contacts, "src BIGINT, dst BIGINT, event_time TIMESTAMP_NTZ"
    )
    with session_settings(spark, PACKED_CONF), stopping_at(
        monkeypatch, _LouvainSearch, "_level", call=1
    ):
        actual = collect_by_key(weekly_communities(events_df), 2)
    assert actual == {
        (day.date(), vertex): vertex // 4 * 4 for day in mondays for vertex in range(8)
    }


def test_communities_from_files_avoid_edge_joins(spark, tmp_path, monkeypatch):
    vertex_path = tmp_path / "vertices.txt"
    edge_path = tmp_path / "edges.txt"
    vertex_path.write_text("".join(f"{vertex},{vertex}\n" for vertex in range(9)))
    edge_path.write_text(
        "".join(f"{src},{dst}\n" for src, dst in networks.add_reverse_arcs(TWO_CLIQUES))
    )
    with session_settings(spark, PACKED_CONF), stopping_at(
        monkeypatch, _LouvainSearch, "_level", call=1
    ):
        actual = collect_by_key(
            FileJob(
                spark, str(vertex_path), str(edge_path), str(tmp_path / "output")
            ).communities()
        )
    assert actual == {vertex: vertex // 4 * 4 for vertex in range(9)}
