from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import pytest

from tests import naive, networks
from tests.support import (
    Stopped,
    collect_by_key,
    create_graph,
    run_sql,
    session_settings,
    stopping_at,
)
from tiescope import build_undirected, louvain, louvain_hierarchy
from tiescope.plans import progress
from tiescope.queries import communities, files, sql

CLIQUES = [range(start, start + 6) for start in range(0, 48, 6)]
RING_OF_CLIQUES = [
    edge
    for members in CLIQUES
    for edge in [*networks.clique(members), (members[-1], members.stop % 48)]
]
PLANTED_COMMUNITIES = {member: members[0] for members in CLIQUES for member in members}


def collect_levels(hierarchy_df) -> list[dict[int, int]]:
    levels = defaultdict(dict)
    for (level, vertex), community in collect_by_key(hierarchy_df, 2).items():
        levels[level][vertex] = community
    return [levels[level] for level in range(1, len(levels) + 1)]


def test_detects_planted_cliques_after_resume(spark, tmp_path, monkeypatch):
    graph = create_graph(
        spark, networks.add_reverse_arcs(RING_OF_CLIQUES), isolated=[99]
    )
    with stopping_at(
        monkeypatch, progress, "store_progress", call=3
    ) as initial_calls, pytest.raises(Stopped):
        louvain(graph, resume_in=str(tmp_path))
    with stopping_at(monkeypatch, progress, "store_progress", call=0) as resumed_calls:
        assert collect_by_key(louvain(graph, resume_in=str(tmp_path))) == {
            **PLANTED_COMMUNITIES,
            99: 99,
        }
    assert resumed_calls[0][1] == initial_calls[-1][1]


def test_karate_club_result_has_high_modularity_and_is_independent_of_partitioning(
    spark,
):
    arcs = [(src, dst, 0.1) for src, dst in networks.add_reverse_arcs(networks.KARATE)]
    memberships = collect_by_key(louvain(create_graph(spark, arcs)))
    assert naive.modularity(
        naive.max_arc_weights(arcs), memberships
    ) >= 0.95 * naive.sequential_louvain(naive.max_arc_weights(arcs))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_by_key(louvain(create_graph(spark, arcs[::-1]))) == memberships


@pytest.mark.parametrize("vertices", [40, 1200])
def test_random_graph_modularity_is_close_to_sequential_louvain(spark, vertices):
    arcs = networks.random_arcs(1, range(vertices), 3 * vertices)
    memberships = collect_by_key(louvain(create_graph(spark, arcs)))
    assert naive.modularity(
        naive.max_arc_weights(arcs), memberships
    ) >= 0.95 * naive.sequential_louvain(naive.max_arc_weights(arcs))


def test_grid_modularity_is_close_to_sequential_louvain(spark):
    edges = [(cell, cell + 12) for cell in range(132)] + [
        (cell, cell + 1) for cell in range(144) if cell % 12 < 11
    ]
    arc_weights = naive.max_arc_weights(networks.add_reverse_arcs(edges))
    memberships = collect_by_key(
        louvain(create_graph(spark, networks.add_reverse_arcs(edges)))
    )
    assert naive.modularity(
        arc_weights, memberships
    ) >= 0.95 * naive.sequential_louvain(arc_weights)


def test_resume_mid_sweep_gives_same_result_and_keeps_only_latest_checkpoint(
    spark, tmp_path, monkeypatch
):
    graph = create_graph(spark, networks.add_reverse_arcs(networks.KARATE)).stored()
    for failing_call in (6, 2):
        with stopping_at(
            monkeypatch, progress, "store_progress", failing_call
        ), pytest.raises(Stopped):
            louvain(graph, resume_in=str(tmp_path))
        assert (
            failing_call == 2 or len(list(tmp_path.glob("_progress/*/*-sweeps/*"))) == 1
        )
    assert collect_by_key(louvain(graph, resume_in=str(tmp_path))) == collect_by_key(
        louvain(graph)
    )


def test_louvain_on_sample_files(spark, data_root):
    data_dir = data_root / "sf0.001"
    arcs_table = run_sql(
        sql.build_statement(
            sql.file_input_cte(), sql.MERGED_GRAPH, "SELECT src, dst, weight FROM used"
        ),
        data_dir,
    )
    arc_weights = naive.max_arc_weights(
        [
            (row["src"], row["dst"], max(row["weight"], 0))
            for row in arcs_table.to_pylist()
        ]
    )
    memberships = collect_by_key(files.louvain_from_files(spark, str(data_dir)))
    assert naive.modularity(
        arc_weights, memberships
    ) >= 0.95 * naive.sequential_louvain(arc_weights)


def test_parallel_edge_weights_are_summed(spark):
    square_arcs = [
        (1, 2),
        (2, 1),
        (1, 2),
        (3, 4),
        (3, 4),
        (4, 3),
        (2, 3, 1.5),
        (4, 1, 1.5),
    ]
    assert collect_by_key(
        louvain(create_graph(spark, square_arcs, build=build_undirected))
    ) == {1: 1, 2: 1, 3: 3, 4: 3}


@pytest.mark.parametrize(
    "arcs",
    [[], [(1, 2, 0.0)], [(1, 1, 5.0), (2, 2, 5.0)]],
    ids=["empty", "no weight", "loops"],
)
def test_returns_singletons_when_no_move_improves_modularity(spark, arcs):
    assert collect_levels(
        louvain_hierarchy(create_graph(spark, arcs, isolated=[1, 2]))
    ) == [{1: 1, 2: 2}]


def load_sample_arcs(data_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(
            sql.build_statement(sql.GRAPH, "SELECT * FROM used"), data_dir
        ).to_pylist()
    ]


def test_writes_communities_for_sample_network(spark, data_root, tmp_path):
    arc_weights = naive.max_arc_weights(load_sample_arcs(data_root / "sf0.01"))
    memberships = collect_by_key(
        communities.louvain_communities(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    assert naive.modularity(
        arc_weights, memberships
    ) >= 0.95 * naive.sequential_louvain(arc_weights)
    assert (
        collect_by_key(spark.read.parquet(str(tmp_path / "communities"))) == memberships
    )


def test_louvain_hierarchy_on_sample_network(spark, data_root):
    data_dir = data_root / "sf0.001"
    arcs = load_sample_arcs(data_dir)
    arc_weights = naive.max_arc_weights(arcs)
    components = naive.components(arcs)
    levels = collect_levels(communities.louvain_hierarchy(spark, str(data_dir)))
    scores = [naive.modularity(arc_weights, level) for level in [{}, *levels]]
    assert len(levels) > 1 and all(lower < higher for lower, higher in pairwise(scores))
    assert scores[-1] >= 0.95 * naive.sequential_louvain(arc_weights)
    for finer, coarser in pairwise(levels):
        assert finer.keys() == coarser.keys() and all(
            coarser[vertex] == coarser[finer[vertex]] for vertex in finer
        )
    for level in levels:
        assert all(
            community <= vertex and level[community] == community
            for vertex, community in level.items()
        )
        assert all(
            components.get(vertex, vertex) == components.get(community, community)
            for vertex, community in level.items()
        )
