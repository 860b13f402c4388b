"""Check that iteration and lookup costs scale with the changed rows, even when tables are too large to broadcast."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

import tiescope
from tests import naive, networks
from tests.support import (
    Stopped,
    create_arcs_df,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    session_settings,
    get_shuffle_file_sizes,
    stopping_at,
)
from tiescope.jobs.refresh import StoredCoreNumbers
from tiescope.operators import cores, louvain, similarity
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.overlay import MergeOnReadTable
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.tiles import tiled_join
from tiescope.sources.upserts import TableSpec, TableStore, Upsert

# A large subgraph that is stable from the first iteration: every vertex has four neighbors.
NUM_STABLE_VERTICES = 20_000
RING = [
    (vertex, (vertex + step) % NUM_STABLE_VERTICES)
    for vertex in range(NUM_STABLE_VERTICES)
    for step in (1, 2)
]


@pytest.fixture
def passes(spark, no_broadcast, monkeypatch):
    """Record, for each state update, the rows written and the bytes shuffled since the previous update."""
    seen_files = set()
    metrics = []
    original_update = MergeOnReadTable.update

    def instrumented_update(*args, **kwargs):
        result = original_update(*args, **kwargs)
        file_sizes = get_shuffle_file_sizes(spark)
        metrics.append(
            (
                result.rows,
                sum(
                    size for file, size in file_sizes.items() if file not in seen_files
                ),
            )
        )
        seen_files.update(file_sizes)
        return result

    monkeypatch.setattr(MergeOnReadTable, "update", instrumented_update)
    return metrics


def assert_late_passes_are_small(passes):
    assert len(passes) > 2 and passes[0][0] >= NUM_STABLE_VERTICES
    assert all(
        rows < NUM_STABLE_VERTICES / 100 and shuffle_bytes < NUM_STABLE_VERTICES
        for rows, shuffle_bytes in passes[1:]
    ), passes


def test_core_numbers_iterations_are_incremental(spark, passes):
    triangle_strip = [
        (-vertex, -vertex - step) for vertex in range(1, 12) for step in (1, 2)
    ]
    actual = collect_by_key(
        tiescope.core_numbers(
            create_graph(spark, RING + triangle_strip), block_rows=2000
        )
    )
    assert actual == dict.fromkeys(range(NUM_STABLE_VERTICES), 4) | naive.core_numbers(
        triangle_strip
    )
    assert_late_passes_are_small(passes)


def test_k_core_iterations_are_incremental(spark, passes):
    core = tiescope.k_core(
        create_graph(spark, RING + networks.path(range(0, -5, -1))), 2
    )
    assert collect_by_key(core.vertices.drop("label")) == dict.fromkeys(
        range(NUM_STABLE_VERTICES), 4
    )
    assert_late_passes_are_small(passes)


def test_k_truss_iterations_are_incremental_near_hub(spark, passes):
    # Every path vertex is adjacent to the hub and to one other shared vertex, so the path is peeled from both ends.
    path = range(-8, -2)
    arcs = [
        *RING,
        *networks.path(path),
        *networks.star(-2, path),
        *networks.star(-1, [*path, *range(NUM_STABLE_VERTICES)]),
    ]
    assert collect_by_key(
        tiescope.k_truss(create_graph(spark, arcs), 4), 2
    ) == naive.truss(arcs, 4)
    assert_late_passes_are_small(passes)


def test_louvain_sweeps_are_incremental_near_hub(spark, passes, monkeypatch):
    # The pairs converge during initialization. The hub is in one pair and has low-weight edges to all other vertices.
    stable_edges = [
        (vertex, vertex + 1, 1e6 if vertex == 0 else 10.0)
        for vertex in range(0, NUM_STABLE_VERTICES, 2)
    ]
    unstable_edges = [(-src, -dst, 10.0) for src, dst in networks.KARATE]
    hub_edges = [
        (0, vertex, 0.01) for vertex in (*range(-34, 0), *range(2, NUM_STABLE_VERTICES))
    ]
    graph = create_graph(
        spark,
        [*stable_edges, *unstable_edges, *hub_edges, *((*edge, 0.01) for edge in RING)],
    )
    with stopping_at(
        monkeypatch, louvain._LouvainSearch, "_contract", call=1
    ), pytest.raises(Stopped):
        tiescope.louvain(graph, tiescope.LouvainSettings(tolerance=0))
    assert len(passes) > 2
    assert all(
        rows < NUM_STABLE_VERTICES / 100 and shuffle_bytes < 2 * NUM_STABLE_VERTICES
        for rows, shuffle_bytes in passes[1:]
    ), passes


def test_louvain_level_initialization_shuffles_few_bytes_per_edge(
    spark, no_broadcast, monkeypatch
):
    num_arcs = 30_000
    endpoint_exprs = (
        f"pmod(xxhash64(id, '{endpoint}'), 2000) AS {endpoint}"
        for endpoint in ("src", "dst")
    )
    graph = tiescope.build_directed(
        spark.range(2000),
        spark.range(num_arcs).selectExpr(*endpoint_exprs, "sqrt(id + 1) AS weight"),
    )
    graph = graph.stored()
    files_before = get_shuffle_file_sizes(spark)
    with stopping_at(
        monkeypatch, louvain._LouvainSearch, "_improved", call=1
    ), pytest.raises(Stopped):
        tiescope.louvain(graph)
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in files_before
    )
    assert shuffle_bytes / (2 * num_arcs) < 100


@pytest.mark.parametrize("hub_rows", [0, 100_000])
def test_selective_lookup_scans_small_fraction_of_cached_rows(
    spark, no_broadcast, hub_rows
):
    num_rows = 300_000
    lookup_keys = [-1, 60_000, 77_777, 149_999, 10**12]
    df = spark.range(num_rows).selectExpr(
        f"if(id < {hub_rows}, -1, id DIV 2) AS key", "id AS other"
    )
    joiner = SkewSafeJoiner(df.select("key"))
    keys_df = frame(spark, [(key,) for key in lookup_keys], "key BIGINT")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.inMemoryColumnarStorage.batchSize": "500",
    }
    with session_settings(spark, settings), joiner.pinned(df, "key") as cached:
        counts_df = (
            joiner.join_pinned(cached, keys_df, "key", len(lookup_keys))
            .groupBy("key")
            .count()
        )
        assert collect_by_key(counts_df) == dict.fromkeys(lookup_keys[1:4], 2) | (
            {-1: hub_rows} if hub_rows else {}
        )
        scan = counts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            hub_rows
            < scan.metrics().apply("numOutputRows").value()
            < hub_rows + num_rows / 30
        )


def test_long_path_is_peeled_in_few_iterations(spark, monkeypatch):
    graph = create_graph(
        spark,
        [
            *networks.clique([0, -1, -2]),
            *networks.path(range(999)),
            *networks.clique([-3, -4, -5]),
        ],
    )
    with stopping_at(monkeypatch, MergeOnReadTable, "update", call=12):
        assert collect_by_key(tiescope.strength_core(graph, 2)) == dict.fromkeys(
            range(-5, 1), (2, 2)
        )


def test_incremental_refresh_processes_only_vertices_near_changes(
    spark, tmp_path, monkeypatch
):
    initial_arcs = [
        *RING,
        *networks.star(-1, range(-50, -10)),
        *networks.star(-2, range(-90, -50)),
        (-1, -3),
        (-2, -3),
    ]
    core_store = StoredCoreNumbers(spark, str(tmp_path))
    core_store.create(create_graph(spark, initial_arcs))
    with stopping_at(monkeypatch, cores, "_settle", call=0) as calls:
        changed_df = core_store.apply_changes(
            create_arcs_df(spark, [(-1, -2)]), frame(spark, [(-11,)], "id BIGINT")
        )
    assert collect_by_key(changed_df) == {
        -1: (1, 2),
        -2: (1, 2),
        -3: (1, 2),
        -11: (1, None),
    }
    assert sum(stats.active for *_, stats in calls) < 100


def test_merge_on_read_table_resumes_from_base_and_deltas(spark, tmp_path):
    def open_table():
        return MergeOnReadTable(
            spark.range(100).selectExpr("id", "0L AS n"),
            ["id"],
            CheckpointStore(spark, str(tmp_path)),
        )

    with open_table() as table:
        for changes in ([(1, 5)], [(2, 6), (3, 7)], [(2, 8)]):
            result = table.update(
                frame(spark, changes, "id BIGINT, n BIGINT"), len(changes)
            )
    with open_table() as table:
        assert (table.updates, result.rows, collect_sorted_rows(table.fresh)) == (
            3,
            2,
            [(2, 8)],
        )
        assert collect_by_key(table.frame) == dict.fromkeys(range(100), 0) | {
            1: 5,
            2: 8,
            3: 7,
        }


def test_similar_pairs_avoids_quadratic_join_on_hub_neighbors(spark, monkeypatch):
    hub_degree = 100_000
    arcs_df = spark.range(0, 3 * hub_degree, 3).selectExpr(
        "id AS src", "explode(array(-1, -2, -3, id + 1, id + 2)) AS dst"
    )
    with stopping_at(monkeypatch, similarity, "tiled_join", call=0) as join_calls:
        pairs_df = tiescope.similar_pairs(
            tiescope.build_directed(spark.range(-3, 3 * hub_degree), arcs_df)
        )
    assert collect_sorted_rows(pairs_df) == [
        (*hubs, hub_degree, 1, False) for hubs in combinations([-3, -2, -1], 2)
    ]
    assert tiled_join(*join_calls[0]).count() <= 9 * hub_degree


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(1503).selectExpr("if(id < 1500, 0, 1) AS key", "id")
    joined_df = tiled_join(df, df.toDF("key", "other"), ["key"], tile_rows=100)
    assert tuple(joined_df.selectExpr("count(*)", "sum(id * other)").first()) == (
        1500**2 + 3**2,
        sum(range(1500)) ** 2 + sum(range(1500, 1503)) ** 2,
    )
    assert (
        max(collect_by_key(joined_df.groupBy(spark_partition_id()).count()).values())
        < 1500**2 / 4
    )


def test_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    table = TableSpec("numbers", "id BIGINT, n BIGINT", ["id"])
    table_store = TableStore(spark, str(tmp_path), [table])
    table_store.commit(Upsert(table, spark.range(1000).selectExpr("id", "0L AS n")))
    files_before = set(tmp_path.glob("numbers/*/*.parquet"))
    table_store.commit(Upsert(table, spark.range(7, 8).selectExpr("id", "1L AS n")))
    assert (
        len(files_before) == 8
        and len(
            {
                file.parent
                for file in files_before ^ set(tmp_path.glob("numbers/*/*.parquet"))
            }
        )
        == 1
    )
    assert collect_by_key(table_store.read(table)) == dict.fromkeys(range(1000), 0) | {
        7: 1
    }
