"""Tests for result sinks, upsert tables, scratch storage and checkpoints."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    Stopped,
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    session_settings,
    stopping_at,
)
from tiescope import read_graph, scratch_scope, write_graph, write_result
from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import get_checkpoint_root, store
from tiescope.sources.sinks import write_table
from tiescope.sources.upserts import TableSpec, TableStore, Upsert, make_combiner

COUNTS_SCHEMA = "id BIGINT, n BIGINT"
FIRST, SECOND = (TableSpec(name, COUNTS_SCHEMA, ["id"]) for name in ("first", "second"))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_result_round_trips_in_each_format(spark, tmp_path, file_format):
    rows = [(1, ' a,"b"\nc ', 0.1 + 0.2), (2, "", None), (2**63 - 1, None, 1e-300)]
    result_df = frame(spark, rows, "id BIGINT, label STRING, score DOUBLE")
    assert (
        collect_sorted_rows(
            write_result(result_df, str(tmp_path / "result"), file_format)
        )
        == rows
    )


def test_writes_do_not_overwrite_unrelated_data_by_default(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        write_result(spark.range(1), str(tmp_path))
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert collect_sorted_rows(
        write_table(spark.range(1), str(tmp_path), "numbers")
    ) == [(0,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_graph_round_trips_through_storage(spark, tmp_path):
    write_graph(create_graph(spark, [(2, 1, 3.0)], isolated=[5]), str(tmp_path))
    graph = read_graph(spark, str(tmp_path))
    assert collect_sorted_rows(graph.vertices) == [(1, "1"), (2, "2"), (5, "5")]
    assert collect_sorted_rows(graph.edges) == [(1, 2, 0.0, 3.0)]


def read_raw_parquet_rows(spark, path) -> dict:
    return collect_by_key(spark.read.parquet(str(path)).select("id", "n"))


def test_upserts_update_delete_and_reinsert_rows(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path), [FIRST])
    assert collect_by_key(table_store.read(FIRST)) == {}
    table_store.commit(
        Upsert(FIRST, frame(spark, [(1, 10), (2, 20), (3, 30)], COUNTS_SCHEMA))
    )
    table_store.commit(
        Upsert(
            FIRST,
            frame(spark, [(1, None), (4, 40)], COUNTS_SCHEMA),
            delete=spark.range(2, 4),
        )
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        table_store.commit(
            Upsert(
                FIRST,
                frame(spark, [(3, 31), (4, 1)], COUNTS_SCHEMA),
                make_combiner(FIRST),
            )
        )
    assert (
        collect_by_key(table_store.read(FIRST))
        == read_raw_parquet_rows(spark, tmp_path / "first")
        == {1: None, 3: 31, 4: 41}
    )
    table_store.commit(
        Upsert(FIRST, frame(spark, [], COUNTS_SCHEMA), delete=spark.range(5))
    )
    assert read_raw_parquet_rows(spark, tmp_path / "first") == {} and not list(
        (tmp_path / "_staged").iterdir()
    )


@pytest.mark.parametrize(("step", "expected"), [("_stage", 5), ("_publish", 10)])
def test_interrupted_commit_is_atomic_across_tables(
    spark, tmp_path, monkeypatch, step, expected
):
    table_store = TableStore(spark, str(tmp_path), [FIRST, SECOND])
    upserts = [
        Upsert(table, frame(spark, [(1, 5)], COUNTS_SCHEMA), make_combiner(table))
        for table in (FIRST, SECOND)
    ]
    table_store.commit(*upserts, batch="a/1")
    with stopping_at(monkeypatch, TableStore, step, call=2), pytest.raises(Stopped):
        table_store.commit(*upserts, batch="a/2")
    assert (
        collect_by_key(table_store.read(FIRST))
        == collect_by_key(table_store.read(SECOND))
        == {1: expected}
    )
    assert table_store.has("a/1") and table_store.has("a/2") == (expected == 10)
    assert (
        read_raw_parquet_rows(spark, tmp_path / "first")
        == read_raw_parquet_rows(spark, tmp_path / "second")
        == {1: expected}
    )


def test_scratch_tables_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        stored = store(spark.range(10), total="sum(id)")
        data_file = Path(urlparse(stored.frame.inputFiles()[0]).path)
        assert (stored.rows, stored.metrics["total"]) == (10, 45)
        assert (
            data_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
            and data_file.exists()
        )
    assert not data_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///shared/tiescope"


def test_checkpoints_are_reused_only_for_same_path_input_and_parameters(
    spark, tmp_path
):
    checkpoint_dir = str(tmp_path)
    input_df = spark.range(5)
    CheckpointStore.of(checkpoint_dir, input_df, "a").step("first", spark.range(3))
    assert (
        CheckpointStore.of(checkpoint_dir, input_df.repartition(3), "a")
        .step("first", spark.range(99), top="max(id)")
        .metrics["top"]
        == 2
    )
    assert CheckpointStore.of(checkpoint_dir, spark.range(1, 6), "a").latest() is None
    assert CheckpointStore.of(checkpoint_dir, input_df, "b").latest() is None


def test_checkpoints_are_kept_on_failure_and_deleted_on_success(spark, tmp_path):
    checkpoints = CheckpointStore(spark, str(tmp_path))
    with pytest.raises(Stopped), scratch_scope():
        checkpoints.step("1", spark.range(3))
        raise Stopped
    with scratch_scope():
        checkpoints.find("1").discard()
        checkpoints.step("2", spark.range(3))
        assert checkpoints.latest() == "2"
    assert checkpoints.latest() == "1"
