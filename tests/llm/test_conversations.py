"""Tests for conversation prefix tries. All chat turns are synthetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, expr, lit

from tests.llm.tries import (
    TURNS_SCHEMA,
    group_ordered_turns,
    random_turns,
    expected_trie_rows,
)
from tests.support import collect_by_key, frame, stopping_at
from tiescope.llm import centroids
from tiescope.llm.conversations import (
    conversation_steps,
    ending_digests,
    prefix_trie,
    with_last_turns,
)
from tiescope.llm.queries import shared_prefixes

ROWS = [
    *random_turns(0, range(-5, 150)),
    (None, 0, "user", "nobody"),
    (900, 0, "user", "long " * 300_000),
]


@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 30), st.integers(-9, 9)),
        min_size=1,
        max_size=60,
    )
)
def test_centroid_decomposition_computes_subtree_sums(nodes):
    parent_offsets, weights, values = map(np.array, zip(*nodes))
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, -1)
    expected = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        weights[parents[node]] += weights[node]
        expected[parents[node]] += expected[node]
    assert (
        centroids._sum_by_centroid_decomposition(parents, weights, values[:, None])
        .ravel()
        .tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_shared_prefixes_match_reference_trie(spark, rows):
    turns_df = frame(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["depth", "block", "node"], lit("clash"))
    )
    assert collect_by_key(
        shared_prefixes(conversation_steps(turns_df).frame), 2
    ) == expected_trie_rows(group_ordered_turns(rows))


def test_trie_matches_reference_with_small_blocks_and_many_levels(spark, no_broadcast):
    rows = [
        *ROWS,
        *((901, None, "user", f"tie {i % 7}") for i in range(30)),
        (901, 3, "user", "last"),
    ]
    steps_df = conversation_steps(frame(spark, rows, TURNS_SCHEMA), block_bits=1).frame
    nodes_df, endings_df = prefix_trie(steps_df, block_bits=1, light_weight=120)
    result_df = nodes_df.join(
        ending_digests(endings_df, block_bits=2), "node", "left"
    ).drop("node", "parent")
    assert collect_by_key(
        result_df.fillna(hashlib.sha256().hexdigest()), 2
    ) == expected_trie_rows(group_ordered_turns(rows))


def test_conversations_round_trip_through_trie(spark):
    turns_df = frame(spark, ROWS, TURNS_SCHEMA)
    steps_df = conversation_steps(turns_df).frame
    nodes_df, endings_df = prefix_trie(steps_df)
    enriched_df = with_last_turns(
        nodes_df.withColumns(dict.fromkeys(["text", "digest", "row"], lit("clash"))),
        steps_df,
        turns_df,
    )
    nodes_by_id = collect_by_key(
        enriched_df.filter("digest = row").select("node", "parent", "role", "text")
    )

    def reconstruct_turns(node):
        parent, *last_turn = nodes_by_id[node]
        assert (parent is None) == (last_turn == [None, None])
        return [*reconstruct_turns(parent), tuple(last_turn)] if parent else []

    assert {
        conv_id: reconstruct_turns(node) for node, conv_id in endings_df.collect()
    } == group_ordered_turns(ROWS)
    assert with_last_turns(nodes_df.limit(0), steps_df, turns_df).isEmpty()


def test_long_conversation_needs_few_decomposition_levels(spark, monkeypatch):
    num_turns = 50_000
    turns_df = spark.range(2 * num_turns).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'a b' AS text"
    )
    with stopping_at(monkeypatch, centroids, "_split", call=7):
        nodes_df = prefix_trie(conversation_steps(turns_df).frame).nodes
    is_correct = f"n_convs = 2 AND n_leaves = 1 AND saved_tokens = 2 * least({num_turns} - depth + 1, {num_turns})"
    assert collect_by_key(
        nodes_df.groupBy(expr(is_correct)).agg(count_distinct("depth"))
    ) == {True: num_turns + 1}
