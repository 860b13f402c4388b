"""Exact similarity self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node partitions its points by Hamming distance to a vantage point. For two points at most
``reach`` apart, those distances differ by at most ``reach``, so a search only crosses a node's
boundary when it is within ``reach`` of it.

The top levels of the tree are built from a sample, and their leaves are the shards that Spark
distributes across tasks. The sample affects only shard balance, not the result. Each fingerprint is
resident in one home shard and is replicated as a probe to any later shards within ``reach``. Each
task then continues the recursive partitioning within its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tiescope.llm.arrays import element_row_indices, concat_ranges, mix64

SHARD_ROWS = 32_768
# Cap on the sample collected to the driver to build the top of the tree. Beyond it, shards grow instead.
MAX_SAMPLE = 4_000_000
_SAMPLE_PER_SHARD = 64
# Switch to brute force once comparing two sets of points takes at most this many comparisons.
_LEAF_COMPARISONS = 1 << 16


def find_pairs_within_distance(
    fingerprints: DataFrame, reach: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each pair within Hamming distance ``reach`` once, as ``src, dst, distance`` with ``src < dst``.

    The bigint column ``fingerprint`` must be distinct, non-null and cheap to rescan. Distinctness
    bounds the matches per fingerprint by the number of ways to flip up to ``reach`` bits.
    """
    if reach < 0:
        raise ValueError("reach must not be negative")
    points_df = fingerprints.select("fingerprint")
    sample_modulus = max(
        shard_rows // _SAMPLE_PER_SHARD, -(-points_df.count() // MAX_SAMPLE), 1
    )
    sample = points_df.filter(
        pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    ).toArrow()
    tree = _ShardTree(
        np.sort(_to_uint64(sample["fingerprint"])),
        reach,
        min(shard_rows, _SAMPLE_PER_SHARD),
    )
    routed_df = points_df.mapInArrow(
        tree.deal,
        "task BIGINT, resident BOOLEAN, searching BOOLEAN, fingerprint BIGINT",
    )
    find_pairs = partial(_search_shard, reach=reach)
    return routed_df.groupBy("task").applyInArrow(
        lambda shard: find_pairs(shard), "src BIGINT, dst BIGINT, distance INT"
    )


class _ShardTree:
    """The top levels of the vantage-point tree, stored as arrays indexed by node.

    A node's children are ``_inner[node]`` and ``_inner[node] + 1``; leaves have ``_inner[node] == 0``.

    Shards in dense clusters receive many probes. To mitigate this skew, probes are salted across a
    number of tasks estimated from the sample, and the shard's resident points are replicated to each.
    """

    def __init__(self, sample: np.ndarray, reach: int, leaf_size: int):
        self._reach = reach
        node_points, nodes = [sample], []
        for node_id, points in enumerate(node_points):
            node_points[node_id] = None
            if len(points) <= leaf_size:
                nodes.append((0, 0, 0))
                continue
            vantage, radius, distances = _choose_vantage_point(points)
            nodes.append((int(vantage), radius, len(node_points)))
            node_points += [points[distances <= radius], points[distances > radius]]
        vantages, radii, inner = zip(*nodes)
        self._vantages = np.array(vantages, np.uint64)
        self._radii = np.array(radii)
        self._inner = np.array(inner)
        _, shards, is_resident = self._route(sample)
        self._tasks = 1 + np.bincount(shards[~is_resident], minlength=len(nodes)) // (
            4 * leaf_size
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per task that needs a fingerprint. Only a shard's first task self-joins its resident points."""
        task_offsets = np.cumsum(self._tasks) - self._tasks
        for batch in batches:
            points, shards, is_resident = self._route(_to_uint64(batch["fingerprint"]))
            num_replicas = np.where(is_resident, self._tasks[shards], 1)
            salts = concat_ranges(
                np.where(
                    is_resident, 0, mix64(points).view(np.int64) % self._tasks[shards]
                ),
                num_replicas,
            )
            rows = element_row_indices(num_replicas)
            yield pa.record_batch(
                {
                    "task": task_offsets[shards[rows]] + salts,
                    "resident": is_resident[rows],
                    "searching": ~is_resident[rows] | (salts == 0),
                    "fingerprint": points[rows].view(np.int64),
                }
            )

    def _route(self, points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Route points to their home and probe shards, returning parallel arrays of point, shard and resident flag.

        When a boundary separates two close points, only the inner one is replicated across it. That
        probe then descends every branch that the triangle inequality cannot prune.
        """
        frontier, routed = (
            points,
            np.zeros(len(points), np.int64),
            np.ones(len(points), bool),
        ), []
        while not routed or len(frontier[0]):
            at_leaf = self._inner[frontier[1]] == 0
            routed.append([column[at_leaf] for column in frontier])
            points, nodes, is_resident = (column[~at_leaf] for column in frontier)
            margin = (
                np.bitwise_count(points ^ self._vantages[nodes]) - self._radii[nodes]
            )
            to_inner = margin <= np.where(is_resident, 0, self._reach)
            to_outer = margin > -self._reach
            frontier = (
                np.append(points[to_inner], points[to_outer]),
                np.append(
                    self._inner[nodes[to_inner]], self._inner[nodes[to_outer]] + 1
                ),
                np.append(
                    is_resident[to_inner], (is_resident & (margin > 0))[to_outer]
                ),
            )
        return tuple(map(np.concatenate, zip(*routed)))


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _choose_vantage_point(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """Return a vantage point, the most balanced split radius and all distances. Needs two or more distinct points."""
    vantage = points[hash((len(points), int(points[0]))) % len(points)]
    distances = np.bitwise_count(points ^ vantage)
    cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
    return vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin()), distances


def _search_shard(shard: pa.Table, reach: int) -> pa.Table:
    points = _to_uint64(shard["fingerprint"])
    is_resident = shard["resident"].to_numpy()
    is_searching = shard["searching"].to_numpy()
    resident_pairs = _find_pairs_within(points[is_resident & is_searching], reach)
    probe_pairs = _find_pairs_between(points[is_resident], points[~is_resident], reach)
    pairs = np.hstack([np.zeros((2, 0), np.uint64), *resident_pairs, *probe_pairs])
    src, dst = np.sort(pairs.view(np.int64), axis=0)
    return pa.table(
        {
            "src": src,
            "dst": dst,
            "distance": np.bitwise_count(pairs[0] ^ pairs[1]).astype(np.int32),
        }
    )


def _find_pairs_within(points: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Find close pairs in one set by recursing on each side of a split, then joining points near the boundary."""
    if len(points) ** 2 <= _LEAF_COMPARISONS:
        pairs = _brute_force_pairs(points, points, reach)
        yield pairs[:, pairs[0] < pairs[1]]
        return
    _, radius, distances = _choose_vantage_point(points)
    inside = distances <= radius
    near_boundary = (distances > radius - reach) & (distances <= radius + reach)
    yield from _find_pairs_within(points[inside], reach)
    yield from _find_pairs_within(points[~inside], reach)
    yield from _find_pairs_between(
        points[near_boundary & ~inside], points[near_boundary & inside], reach
    )


def _find_pairs_between(
    points: np.ndarray, probes: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """Find close pairs across two sets by splitting the larger one and probing only the sides within ``reach``."""
    if len(points) < len(probes):
        points, probes = probes, points
    if len(points) * len(probes) <= _LEAF_COMPARISONS:
        yield _brute_force_pairs(probes, points, reach)
        return
    vantage, radius, distances = _choose_vantage_point(points)
    probe_distances = np.bitwise_count(probes ^ vantage)
    yield from _find_pairs_between(
        points[distances <= radius], probes[probe_distances <= radius + reach], reach
    )
    yield from _find_pairs_between(
        points[distances > radius], probes[probe_distances > radius - reach], reach
    )


def _brute_force_pairs(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    left_idx, right_idx = np.divmod(
        np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= reach),
        len(right) or 1,
    )
    return np.stack([left[left_idx], right[right_idx]])
