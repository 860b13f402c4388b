"""Subtree sums over a forest, computed by centroid decomposition.

A component's centroid is its deepest node whose subtree holds more than half of the component's weight.
Removing the centroid leaves subcomponents of at most half that weight. The centroid's subtree is
aggregated once and added to every node on the path from the centroid to the component's root. The
process repeats on each subcomponent, so even a chain of a billion nodes takes only about 30 iterations.

Heavy components are all split together using joins and aggregations. Light components are
hash-partitioned across tasks, which complete the same decomposition locally.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.scratch import MaterializedTable, store
from tiescope.plans.sizes import get_shuffle_partitions

# Maximum weight (and therefore node count) of a component that is processed within a single task.
MAX_LOCAL_WEIGHT = 4096
_ROWS_PER_GROUP = 200_000


def subtree_sums(
    nodes: MaterializedTable,
    paths: MaterializedTable,
    value_cols: Sequence[str],
    light_weight: int = MAX_LOCAL_WEIGHT,
) -> DataFrame:
    """Return ``nodes`` with each bigint column in ``value_cols`` summed over the node and its descendants.

    Each row needs ``node``, ``parent``, ``top`` (the root of its tree), ``depth``, and a ``weight`` greater
    than the sum of its children's weights. ``path`` identifies any downward path from the root through the
    node, and ``paths`` lists the edges of those paths as ``path, parent, node``. ``top`` and ``weight`` are dropped.
    """
    is_heavy = f"node = top AND weight > {max(light_weight, 1)}"
    table, light_dfs = nodes, []
    pending_df = nodes.frame.withColumns(
        {_partial_sum_column(value): expr("0L") for value in value_cols}
    )
    while table.metrics.get("heavy", True):
        centroids = store(_find_centroids(table, is_heavy, light_weight))
        with_centroids_df = lookup_join(
            pending_df, centroids.frame, "top", "left", size=centroids.size
        )
        subcomponents = store(
            _split(with_centroids_df.filter("centroid IS NOT NULL"), centroids, paths),
            heavy=f"count_if({is_heavy})",
        )
        if subcomponents.rows < table.rows:
            light_dfs.append(
                store(
                    with_centroids_df.filter("centroid IS NULL").select(
                        *pending_df.columns
                    )
                ).frame
            )
        if table is not nodes:
            table.discard()
        table = subcomponents
        pending_df = _add_centroid_sums_to_spines(
            subcomponents.frame, centroids, value_cols
        ).select(*pending_df.columns)
    return _sum_small_components(
        reduce(DataFrame.union, light_dfs, pending_df), nodes.rows, value_cols
    )


def _partial_sum_column(value: str) -> str:
    """Return the name of the column that accumulates ``value`` over a node's already detached descendants."""
    return f"_{value}_cut_off"


def _find_centroids(
    table: MaterializedTable, is_heavy: str, light_weight: int
) -> DataFrame:
    """Find the centroid of each heavy component.

    The centroid is the deepest node of the *spine*: the path of nodes with over half of the component's weight.
    """
    roots_df = table.frame.filter(is_heavy).selectExpr("top", "weight AS whole")
    candidates_df = table.frame.filter(f"2 * weight > {light_weight}")
    spines_df = lookup_join(candidates_df, roots_df, "top", size=table.size).filter(
        "2 * weight > whole"
    )
    return spines_df.groupBy("top", "whole").agg(
        expr("max_by(node, depth) AS centroid"),
        expr("max(depth) AS cut_depth"),
        expr("min(weight) AS cut_weight"),
    )


def _split(
    members: DataFrame, centroids: MaterializedTable, paths: MaterializedTable
) -> DataFrame:
    """Split components at their centroids, setting each node's ``top`` to the root of its subcomponent.

    For a descendant of the centroid, the new root is the centroid's child on that node's path.
    """
    edges_df = paths.frame.selectExpr("path", "parent AS centroid", "node AS branch")
    branches_df = lookup_join(
        edges_df,
        centroids.frame.select("centroid"),
        "centroid",
        "left_semi",
        size=centroids.size,
    )
    joined_df = lookup_join(
        members, branches_df, ["path", "centroid"], "left", size=paths.size
    )
    new_root_expr = (
        "CASE WHEN node = centroid THEN node WHEN depth > cut_depth THEN branch END"
    )
    return joined_df.selectExpr(
        "* EXCEPT (top, weight, whole, centroid, cut_depth, cut_weight, branch)",
        "top AS component",
        f"coalesce({new_root_expr}, top) AS top",
        f"{new_root_expr} IS NOT NULL AS cut_off",
        "2 * weight > whole AS on_spine",
        "if(2 * weight > whole, greatest(weight - cut_weight, 1), weight) AS weight",
    )


def _add_centroid_sums_to_spines(
    subcomponents_df: DataFrame, centroids: MaterializedTable, value_cols: Sequence[str]
) -> DataFrame:
    """Add each centroid's subtree sum to the partial sums of the nodes on its spine.

    The centroid belongs to both the subtree and the spine, so its own value is subtracted to avoid double counting.
    """
    sum_exprs = [F.sum(value).alias(f"_{value}_sum") for value in value_cols]
    totals_df = subcomponents_df.filter("cut_off").groupBy("component").agg(*sum_exprs)
    estimated_size = centroids.size + 8 * len(value_cols) * centroids.rows
    joined_df = SkewSafeJoiner(subcomponents_df.select("component")).join(
        subcomponents_df, totals_df, "component", "left", estimated_size
    )
    increments = {
        value: f"if(on_spine, _{value}_sum - if(cut_off, {value}, 0), 0)"
        for value in value_cols
    }
    return joined_df.withColumns(
        {
            _partial_sum_column(value): col(_partial_sum_column(value))
            + expr(increment)
            for value, increment in increments.items()
        }
    )


def _sum_small_components(
    light: DataFrame, rows: int, value_cols: Sequence[str]
) -> DataFrame:
    output_schema = light.drop(
        "top", "weight", *map(_partial_sum_column, value_cols)
    ).schema

    def sum_group(group: pa.Table) -> pa.Table:
        parent_indices = pc.index_in(group["parent"], group["node"])
        parents = pc.if_else(
            pc.equal(group["node"], group["top"]), -1, parent_indices
        ).to_numpy()
        sums = _sum_by_centroid_decomposition(
            parents,
            group["weight"].to_numpy(),
            np.column_stack([group[value] for value in value_cols]),
        )
        totals = {
            value: local_sums + group[_partial_sum_column(value)].to_numpy()
            for value, local_sums in zip(value_cols, sums.T)
        }
        return pa.table(
            {name: totals.get(name, group[name]) for name in output_schema.names}
        )

    num_groups = max(
        get_shuffle_partitions(light.sparkSession), rows // _ROWS_PER_GROUP + 1
    )
    bucketed_df = light.withColumn("_group", pmod(xxhash64("top"), lit(num_groups)))
    return bucketed_df.groupBy("_group").applyInArrow(
        sum_group, output_schema.toNullable()
    )


def _sum_by_centroid_decomposition(
    parents: np.ndarray, weights: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """Compute subtree sums of the per-node values ``own``, one centroid level at a time. Roots have parent -1."""
    sums, rows = own.copy(), np.arange(len(parents))
    while len(rows):
        roots = _find_roots(parents)
        on_spine = 2 * weights > weights[roots]
        is_centroid = on_spine.copy()
        is_centroid[parents[on_spine & (parents >= 0)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, -1, parents))
        ]
        totals = np.zeros_like(own)
        centroid_weights = np.zeros_like(weights)
        np.add.at(totals, roots[in_centroid_subtree], own[in_centroid_subtree])
        centroid_weights[roots[is_centroid]] = weights[is_centroid]
        sums[rows] += on_spine[:, None] * totals[roots] - is_centroid[:, None] * own
        weights = weights - on_spine * centroid_weights[roots]
        parents = np.where(
            (parents < 0) | is_centroid[parents],
            -1,
            np.cumsum(~is_centroid)[parents] - 1,
        )
        parents, weights, own, rows = (
            array[~is_centroid] for array in (parents, weights, own, rows)
        )
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(roots, ancestors := roots[roots]):
        roots = ancestors
    return roots
