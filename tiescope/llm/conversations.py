"""Prefix trie over conversations, used to find shared leading turns and the words saved by deduplicating them.

A node's ID is a 128-bit hash of the turns in its prefix. The hash is the XOR of one term per turn, so
long conversations are processed in blocks and never collected into a single row or task. Texts are
reduced to a hash and a word count on the map side. Only texts needed for tie-breaking are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tiescope.llm.centroids import MAX_LOCAL_WEIGHT, subtree_sums
from tiescope.llm.texts import NON_BLANK, apply_text_udf, split_words, whole_text
from tiescope.plans.lookup import lookup_join
from tiescope.plans.ordering import add_running_totals
from tiescope.plans.scratch import MaterializedTable, materialize, store

# A block spans 2 ** BLOCK_BITS turns of a conversation, and a page spans as many consecutive conversation IDs.
BLOCK_BITS = 12
_HASH_LANES = ("one", "other")
_BLOCK_KEYS = ["conv_id", "block"]


class PrefixTrie(NamedTuple):
    """A prefix trie: its ``nodes``, and ``endings``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def conversation_steps(
    turns_df: DataFrame, block_bits: int = BLOCK_BITS
) -> MaterializedTable:
    """Number the ``conv_id, turn, role, text`` rows within each conversation, returning ``conv_id, depth, digest, words``.

    ``depth`` is the 1-based position of the turn, and an extra row at depth 0 marks the conversation's start.
    Turns are ordered by the integer ``turn`` (nulls first), then by role and text. Null roles and texts are
    treated as empty, long texts are not truncated, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped. ``words`` counts tokens delimited by ASCII whitespace. No other columns are read.
    """
    block = coalesce(
        shiftright(col("turn").cast("bigint"), block_bits), lit(-(1 << 63))
    )
    valid_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", block.alias("block"), _content_struct()
    )
    irregular_blocks = store(
        _find_irregular_blocks(valid_df, 2 << block_bits), crowded="count_if(crowded)"
    )
    projected_df = lookup_join(
        valid_df,
        irregular_blocks.frame,
        _BLOCK_KEYS,
        "left",
        size=irregular_blocks.size,
    ).select(
        *_BLOCK_KEYS,
        coalesce("before", lit(0)).alias("before"),
        coalesce("crowded", lit(False)).alias("crowded"),
        struct("turn", when(col("tied"), col("content")).alias("content")).alias(
            "order"
        ),
        _content_digest(),
        apply_text_udf("content.text", _count_words, "BIGINT").alias("words"),
    )
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("order")
    ranked_df = projected_df.filter("NOT crowded").withColumn(
        "rank", row_number().over(block_window)
    )
    if irregular_blocks.metrics["crowded"]:
        ranked_df = ranked_df.unionByName(
            _rank_with_range_partitioning(
                projected_df.filter("crowded"), irregular_blocks.size
            )
        )
    start_expr = "struct(0L AS depth, NULL AS digest, 0L AS words)"
    step_expr = "struct(before + rank AS depth, digest, words)"
    return store(
        ranked_df.selectExpr(
            "conv_id",
            f"inline(if(before + rank = 1, array({start_expr}, {step_expr}), array({step_expr})))",
        )
    )


def prefix_trie(
    steps_df: DataFrame,
    block_bits: int = BLOCK_BITS,
    light_weight: int = MAX_LOCAL_WEIGHT,
) -> PrefixTrie:
    """Build the prefix trie from the output of ``conversation_steps``.

    A node's members are the conversations that start with its prefix. ``nodes`` contains the hashes ``node``
    and ``parent``, ``depth``, ``conv_id`` (the smallest member ID), ``parent_conv_id`` (the parent's smallest
    member ID), and the counts ``n_convs`` and ``n_children``. Two columns are aggregated over the node's
    subtree: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` counts the words saved by prefix sharing,
    which is ``words * (n_convs - 1)`` for each node.

    The root has depth 0 and no parent, and is the terminal node of any conversation without turns. Empty
    input produces no rows, not even a root.
    """
    path_nodes = store(_map_steps_to_nodes(steps_df, block_bits))
    prefixes_df = path_nodes.frame.groupBy("node", "parent", "depth").agg(
        expr(f"{_node_id_expr('0L', '0L')} AS top"),
        expr("min(path) AS path"),
        expr("count(*) AS n_convs"),
        expr("sum(turns_left + 1) AS weight"),
        expr("bigint(max(turns_left) = 0) AS n_leaves"),
        expr("(count(*) - 1) * max(words) AS saved_tokens"),
    )
    node_table = store(prefixes_df)
    subtree_sums_df = subtree_sums(
        node_table, path_nodes, ["n_leaves", "saved_tokens"], light_weight
    )
    parents_df = node_table.frame.filter("n_leaves = 0").selectExpr(
        "node AS parent", "path AS parent_conv_id"
    )
    edges_df = lookup_join(
        node_table.frame.select("node", "parent"),
        parents_df,
        "parent",
        size=node_table.size,
    )
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent_conv_id, 0, parent, NULL, 1) AS (node, parent_conv_id, child)"
    )
    edge_stats_df = endpoints_df.groupBy("node").agg(
        expr("max(parent_conv_id) AS parent_conv_id"), expr("sum(child) AS children")
    )
    nodes_df = subtree_sums_df.join(edge_stats_df, "node", "left").selectExpr(
        "node",
        "parent",
        "path AS conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "coalesce(children, 0) AS n_children",
        "n_leaves",
        "saved_tokens",
    )
    return PrefixTrie(
        nodes_df,
        path_nodes.frame.filter("turns_left = 0").selectExpr("node", "path AS conv_id"),
    )


def with_last_turns(
    nodes_df: DataFrame, steps_df: DataFrame, turns_df: DataFrame
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, using the steps and turns the trie was built from.

    With these columns and the endings, every conversation can be reconstructed while shared prefixes are
    stored once. ``nodes_df`` may be any subset of the nodes, including an empty one. The root gets nulls,
    null roles and texts are returned as empty strings, and long ones are not truncated. Turns are
    deduplicated before their text is shuffled. Existing columns with these names are overwritten.
    """
    keyed_df = nodes_df.drop("role", "text").select(
        struct("*").alias("row"), "conv_id", "depth"
    )
    with_digests_df = keyed_df.join(
        steps_df.select("conv_id", "depth", "digest"), ["conv_id", "depth"]
    )
    contents_df = (
        turns_df.select(_content_struct())
        .distinct()
        .select(_content_digest(), "content.*")
        .select("digest.*", "role", "text")
    )
    node_digests_df = materialize(with_digests_df.select("row", "digest.*"))
    return lookup_join(
        node_digests_df, contents_df, _HASH_LANES, "left", size=math.inf
    ).select("row.*", "role", "text")


def ending_digests(endings_df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return ``node, ends_sha256``: the SHA-256 of the sorted, comma-separated integer IDs that end at each node.

    IDs are sorted and serialized in pages, in parallel across tasks. Only hashing a node's pages is
    sequential, as SHA-256 requires, and it streams one page at a time.
    """
    grouped = endings_df.groupBy(
        "node", shiftright("conv_id", block_bits).alias("page")
    )
    pages_df = grouped.agg(
        expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',') AS ids"
        )
    )
    sorted_df = pages_df.repartition("node").sortWithinPartitions("node", "page")
    return sorted_df.mapInArrow(_hash_pages, "node BINARY, ends_sha256 STRING")


def _content_struct() -> Column:
    return struct(*(whole_text(name).alias(name) for name in ("role", "text"))).alias(
        "content"
    )


def _content_digest() -> Column:
    return struct(
        *(xxhash64(lit(lane), "content").alias(lane) for lane in _HASH_LANES)
    ).alias("digest")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(split_words(texts, NON_BLANK).counts)


def _find_irregular_blocks(df: DataFrame, max_rows: int) -> DataFrame:
    """Find blocks that have preceding turns (``before``) or duplicate turn numbers (``tied``).

    Ties can make a block too large for one task, which is flagged as ``crowded``.
    """
    turn_counts_df = df.groupBy(*_BLOCK_KEYS, "turn").count()
    blocks_df = turn_counts_df.groupBy(_BLOCK_KEYS).agg(
        expr("sum(count) AS n"), expr("max(count) > 1 AS tied")
    )
    offset_expr = "sum(n) OVER (PARTITION BY conv_id ORDER BY block) - n AS before"
    return blocks_df.selectExpr(
        *_BLOCK_KEYS, offset_expr, "tied", f"n > {max_rows} AS crowded"
    ).filter("before > 0 OR tied")


def _rank_with_range_partitioning(df: DataFrame, blocks_size: float) -> DataFrame:
    """Add each row's ``rank`` within its block, using a global sort that spreads even duplicate rows across tasks."""
    with_ids_df = materialize(
        df.withColumns({"copy": monotonically_increasing_id(), "one": lit(1)})
    )
    numbered_df = add_running_totals(
        with_ids_df, struct(*_BLOCK_KEYS, "order", "copy"), place="one"
    )
    block_starts_df = numbered_df.groupBy(_BLOCK_KEYS).agg(expr("min(place) AS first"))
    joined_df = lookup_join(numbered_df, block_starts_df, _BLOCK_KEYS, size=blocks_size)
    return joined_df.selectExpr(*df.columns, "place - first + 1 AS rank")


def _map_steps_to_nodes(steps_df: DataFrame, block_bits: int) -> DataFrame:
    """Map each conversation step to its trie node, returning ``path, depth, node, parent, words, turns_left``."""
    hash_exprs = (
        f"if(depth > 0, xxhash64(bigint(depth), digest.{lane}), 0) AS {lane}"
        for lane in _HASH_LANES
    )
    step_hashes_df = steps_df.selectExpr(
        "conv_id",
        "depth",
        "words",
        f"shiftright(depth, {block_bits}) AS block",
        *hash_exprs,
    )
    blocks_df = step_hashes_df.groupBy(_BLOCK_KEYS).agg(
        F.max("depth").alias("depth"),
        *(bit_xor(lane).alias(lane) for lane in _HASH_LANES),
    )
    block_prefixes_df = blocks_df.selectExpr(
        *_BLOCK_KEYS,
        "max(depth) OVER (PARTITION BY conv_id) AS length",
        *(
            f"bit_xor({lane}) OVER (PARTITION BY conv_id ORDER BY block) ^ {lane} AS {lane}_before"
            for lane in _HASH_LANES
        ),
    )
    running_window = (
        "OVER (PARTITION BY conv_id, block ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    prefix_hashes_df = step_hashes_df.join(block_prefixes_df, _BLOCK_KEYS).selectExpr(
        "*",
        *(
            f"{lane}_before ^ bit_xor({lane}) {running_window} AS {lane}_all"
            for lane in _HASH_LANES
        ),
    )
    return prefix_hashes_df.selectExpr(
        "conv_id AS path",
        "depth",
        f"{_node_id_expr('one_all', 'other_all')} AS node",
        f"if(depth > 0, {_node_id_expr('one_all ^ one', 'other_all ^ other')}, NULL) AS parent",
        "words",
        "length - depth AS turns_left",
    )


def _node_id_expr(*lanes: str) -> str:
    return " || ".join(f"unhex(lpad(hex({lane}), 16, '0'))" for lane in lanes)


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        pages = (
            page
            for batch in batches
            for page in zip(batch["node"].to_pylist(), batch["ids"])
        )
        for node, node_pages in groupby(pages, itemgetter(0)):
            digest = hashlib.sha256(next(node_pages)[1].as_buffer())
            for _, ids in node_pages:
                digest.update(b",")
                digest.update(ids.as_buffer())
            yield node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(zip(*rows)), ["node", "ends_sha256"])
