"""Tests for Bloom filter pruning, which joins a batch too large to broadcast without shuffling the full history."""

from __future__ import annotations

import pytest

from tests.support import (
    collect_by_key,
    frame,
    collect_sorted_rows,
    session_settings,
    get_shuffle_file_sizes,
)
from tiescope.operators.contacts import (
    find_common_neighbors,
    find_common_neighbors_by_degree,
)
from tiescope.plans.scratch import materialize, store
from tiescope.plans.sieve import split_by_bloom_filter
from tiescope.plans.sizes import BROADCAST_THRESHOLD_KEY
from tiescope.sources.upserts import TableSpec, TableStore, Upsert, make_combiner

BATCH, HISTORY = 1000, 400_000


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    """Set broadcast thresholds that fit a Bloom filter of a batch's keys, but not the keys themselves."""
    with session_settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: "12000", "spark.sql.autoBroadcastJoinThreshold": "1"},
    ):
        yield


def shuffle_bytes_since(spark, baseline_files) -> int:
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in baseline_files
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-HISTORY // 2, HISTORY // 2).selectExpr(
        "id", "string(id % 7) AS kind"
    )
    keys = store(
        spark.range(-BATCH, BATCH, 2).selectExpr(
            "int(id) AS id", "string(id % 7) AS kind"
        )
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys.frame, keys.rows, keys.size
    )
    candidate_rows = collect_sorted_rows(candidates_df)
    assert (
        set(candidate_rows) >= set(collect_sorted_rows(keys.frame))
        and len(candidate_rows) < BATCH + HISTORY / 300
    )
    assert unmatched_df.count() == HISTORY - len(candidate_rows)


def test_split_preserves_null_keys_and_duplicate_rows(spark):
    df = frame(spark, [(None,), (None,), (1,), (1,), (-5,)], "id BIGINT")
    keys = store(spark.range(BATCH).selectExpr("nullif(id, 0) AS id"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys.frame, keys.rows, keys.size
    )
    assert (
        collect_sorted_rows(candidates_df.union(unmatched_df))
        == collect_sorted_rows(df)
        and collect_sorted_rows(candidates_df).count((1,)) == 2
    )


@pytest.mark.parametrize(
    ("count", "threshold"),
    [(0, "1"), (10, "1"), (10**6, "1"), (0, "-1"), (BATCH, "-1")],
    ids=[
        "no keys",
        "few keys",
        "too many keys",
        "no keys or broadcasts",
        "no broadcasts",
    ],
)
def test_bloom_filter_is_skipped_when_not_beneficial(spark, count, threshold):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        candidates_df, unmatched_df = split_by_bloom_filter(
            spark.range(-9, 0), spark.range(count), count, 16 * count
        )
    assert (candidates_df.count(), unmatched_df.count()) == (9, 0)


@pytest.mark.parametrize("by_degree", [False, True])
def test_common_neighbor_search_does_not_shuffle_unrelated_edges(spark, by_degree):
    edges_df = materialize(
        spark.range(HISTORY).selectExpr("id AS src", "id + 1 AS dst")
    )
    pairs = store(
        spark.range(0, 10 * BATCH, 10).selectExpr("id AS src", "id + 2 AS dst")
    )
    degrees_df = materialize(
        pairs.frame.selectExpr("stack(2, src, dst) AS id", "2L AS degree")
    )
    baseline_files = get_shuffle_file_sizes(spark)
    result_df = (
        find_common_neighbors_by_degree(edges_df, pairs, degrees_df)
        if by_degree
        else find_common_neighbors(edges_df, pairs)
    )
    expected = [(src, src + 2, src + 1) for src in range(0, 10 * BATCH, 10)]
    assert collect_sorted_rows(result_df.select("src", "dst", "contact")) == expected
    assert shuffle_bytes_since(spark, baseline_files) < HISTORY


def test_upsert_joins_only_candidate_stored_rows(spark, tmp_path, monkeypatch):
    table = TableSpec("numbers", "id BIGINT, n BIGINT", ["id"])
    table_store = TableStore(spark, str(tmp_path), [table])
    table_store.commit(Upsert(table, spark.range(HISTORY).selectExpr("id", "1L AS n")))
    baseline_files = get_shuffle_file_sizes(spark)
    staging_shuffle_bytes = []
    original_publish = table_store._publish

    def record_shuffle_and_publish(*args):
        staging_shuffle_bytes.append(shuffle_bytes_since(spark, baseline_files))
        original_publish(*args)

    monkeypatch.setattr(table_store, "_publish", record_shuffle_and_publish)
    updates_df = spark.range(-BATCH, BATCH).selectExpr("id", "2L AS n")
    table_store.commit(
        Upsert(
            table,
            updates_df,
            make_combiner(table),
            delete=spark.range(HISTORY - 10, HISTORY + 10),
        )
    )
    counts_df = spark.read.parquet(f"{tmp_path}/numbers").groupBy("n").count()
    assert collect_by_key(counts_df) == {1: HISTORY - BATCH - 10, 2: BATCH, 3: BATCH}
    assert staging_shuffle_bytes[0] < HISTORY
