"""Check that incremental jobs avoid unnecessary copies and rewrites of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests import naive, networks
from tests.support import (
    Stopped,
    create_arcs_df,
    collect_by_key,
    frame,
    create_graph,
    get_executed_plan,
    collect_sorted_rows,
    stopping_at,
)
from tiescope.jobs import refresh
from tiescope.jobs.refresh import StoredTriangleCounts
from tiescope.operators.contacts import find_common_neighbors
from tiescope.plans.scratch import store
from tiescope.sources.upserts import TableSpec, TableStore, Upsert, make_combiner

COUNTS_TABLE = TableSpec("counts", "id BIGINT, n BIGINT", ["id"])


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the optimized plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_initial_load_is_staged_in_one_pass(spark, tmp_path, written):
    table_store = TableStore(spark, str(tmp_path), [COUNTS_TABLE])
    table_store.commit(Upsert(COUNTS_TABLE, spark.range(3).selectExpr("id", "1L AS n")))
    assert len(written) == 2 and not any("Join" in plan for plan in written)
    assert collect_by_key(table_store.read(COUNTS_TABLE)) == {0: 1, 1: 1, 2: 1}


@pytest.mark.parametrize(
    ("rows", "summed", "expected"),
    [
        ([], False, []),
        ([(None, 1), (2, None), (2, None)], False, [(2, None), (2, None), (None, 1)]),
        ([(None, 1), (None, 2), (2, 3), (2, 3)], True, [(2, 6), (None, 3)]),
    ],
    ids=["no rows", "nulls and repeats", "combined"],
)
def test_initial_load_handles_empty_input_nulls_and_duplicates(
    spark, tmp_path, rows, summed, expected
):
    table_store = TableStore(spark, str(tmp_path), [COUNTS_TABLE])
    combiner = make_combiner(COUNTS_TABLE) if summed else None
    table_store.commit(
        Upsert(COUNTS_TABLE, frame(spark, rows, COUNTS_TABLE.schema), combiner),
        batch="first",
    )
    assert collect_sorted_rows(table_store.read(COUNTS_TABLE)) == expected
    assert table_store.has("first") and (tmp_path / "counts").exists() == bool(rows)


def test_add_contacts_does_not_rewrite_initial_edge_files(spark, tmp_path, monkeypatch):
    arc_batches = [networks.random_arcs(seed, range(20), 40) for seed in range(3)]
    counts = StoredTriangleCounts(spark, str(tmp_path))
    counts.create(create_graph(spark, arc_batches[0], isolated=range(20)))
    initial_files = set((tmp_path / "triangles_ties").glob("*/*.parquet"))
    with stopping_at(monkeypatch, TableStore, "_publish", call=2), pytest.raises(
        Stopped
    ):
        counts.add_contacts(create_arcs_df(spark, arc_batches[1]))
    counts.add_contacts(
        create_arcs_df(
            spark,
            [
                *arc_batches[1],
                *arc_batches[2],
                *arc_batches[2],
                (None, 3),
                (4, 4),
                (5, 99),
            ],
        )
    )
    assert collect_by_key(counts.add_contacts(create_arcs_df(spark, []))) == {}
    assert collect_by_key(counts.read()) == {
        **dict.fromkeys(range(20), 0),
        **naive.triangle_counts(sum(arc_batches, [])),
    }
    assert set((tmp_path / "triangles_ties").glob("*/*.parquet")) == initial_files


def test_new_edge_detection_shuffles_incoming_pairs_once(
    spark, tmp_path, no_broadcast, monkeypatch
):
    counts = StoredTriangleCounts(spark, str(tmp_path))
    vertices_df = spark.range(4)
    counts._create(
        vertices_df.selectExpr("id", "0L AS triangles"),
        create_arcs_df(spark, [(0, 1), (1, 2)]).drop("weight"),
    )
    arcs_df = create_arcs_df(
        spark, [(1, 0), (2, 0), (0, 2), (0, 2), (3, 3), (None, 3), (3, 99)]
    )
    with stopping_at(monkeypatch, refresh, "store", call=0) as store_calls:
        assert collect_sorted_rows(counts._new_ties(vertices_df, arcs_df).frame) == [
            (0, 2)
        ]
    new_edges_df = store_calls[-1][0]
    new_edges_df.collect()
    assert (
        get_executed_plan(new_edges_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 1
    )


def test_pair_neighbor_counts_are_computed_once(spark, no_broadcast, written):
    edges_df = spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    pairs = store(frame(spark, [(0, 2), (3, 7), (None, 4)], "src BIGINT, dst BIGINT"))
    assert collect_sorted_rows(
        store(
            find_common_neighbors(edges_df, pairs).select("src", "dst", "contact")
        ).frame
    ) == [(0, 2, 1)]
    assert sum("src_count" in plan for plan in written) == 1
