"""Tests that iterative algorithms on a packed graph are correct and their cost does not scale with iteration count."""

from __future__ import annotations

import pytest

import tiescope
from tests import naive, networks
from tests.support import (
    Stopped,
    create_arcs_df,
    collect_by_key,
    frame,
    create_graph,
    session_settings,
    stopping_at,
)
from tiescope.jobs.refresh import StoredCoreNumbers
from tiescope.operators import cores
from tiescope.plans import progress
from tiescope.plans.blocks import PACKING_THRESHOLD_KEY

MIXED_GRAPH = networks.mixed_density_graph()


@pytest.fixture(autouse=True)
def always_packed(spark):
    with session_settings(
        spark, {PACKING_THRESHOLD_KEY: "0", "spark.sql.shuffle.partitions": "3"}
    ):
        yield


def test_large_refresh_does_not_join_bounds_to_edges(spark, tmp_path, monkeypatch):
    initial_arcs = networks.KARATE
    added_arcs = networks.clique([9, 11, 12, 14, 15, 16])
    core_store = StoredCoreNumbers(spark, str(tmp_path))
    with stopping_at(monkeypatch, cores, "_settle", call=1):
        core_store.create(create_graph(spark, initial_arcs))
        changes_df = core_store.apply_changes(
            create_arcs_df(spark, added_arcs), frame(spark, [(2,)], "id BIGINT")
        )
    before = naive.core_numbers(initial_arcs)
    after = naive.core_numbers(
        [arc for arc in (*initial_arcs, *added_arcs) if 2 not in arc[:2]]
    )
    assert collect_by_key(changes_df) == {
        v: (core, after.get(v)) for v, core in before.items() if core != after.get(v)
    }


def test_packed_core_numbers_resume_from_checkpoint_after_failure(
    spark, tmp_path, monkeypatch
):
    arcs = [*MIXED_GRAPH, *networks.path(range(2**63 - 24, 2**63))]
    graph = create_graph(spark, arcs)
    with stopping_at(
        monkeypatch, progress, "store_progress", call=2
    ) as failed_run_calls, pytest.raises(Stopped):
        tiescope.core_numbers(graph, resume_in=str(tmp_path))
    with stopping_at(
        monkeypatch, progress, "store_progress", call=0
    ) as resumed_run_calls:
        actual = collect_by_key(
            tiescope.core_numbers(
                graph, include_isolated=False, resume_in=str(tmp_path)
            )
        )
    assert actual == naive.core_numbers(arcs)
    assert (
        resumed_run_calls[0][1] == failed_run_calls[-1][1]
        and "packed" in resumed_run_calls[0][1]
    )


def test_edges_into_hubs_are_excluded_from_blocks(spark, monkeypatch):
    arcs = [
        *networks.KARATE,
        *networks.star(-1, range(1, 150)),
        *networks.star(-2, range(20, 170)),
        (-1, -2),
    ]
    with stopping_at(monkeypatch, cores, "packed", call=0) as calls:
        assert collect_by_key(
            tiescope.core_numbers(create_graph(spark, arcs), block_rows=120)
        ) == naive.core_numbers(arcs)
    assert calls[0][1].filter("id < 0").isEmpty()


def test_long_chain_falls_back_to_band_processing(spark, monkeypatch):
    monkeypatch.setattr(cores, "_FIRST_CHAIN_PASS", 1)
    graph = create_graph(spark, networks.path(range(2000)))
    with session_settings(spark, {PACKING_THRESHOLD_KEY: "100"}), stopping_at(
        monkeypatch, progress.CheckpointStore, "step", call=6
    ):
        assert collect_by_key(tiescope.core_numbers(graph)) == dict.fromkeys(
            range(2000), 1
        )


def test_hub_core_number_is_computed_without_broadcast_joins(spark, no_broadcast):
    arcs = [*networks.clique(range(4)), *networks.star(-1, range(2, 40)), (10, 11)]
    assert collect_by_key(
        tiescope.core_numbers(create_graph(spark, arcs), block_rows=30)
    ) == naive.core_numbers(arcs)
