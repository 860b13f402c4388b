"""Vectorized kernels that propagate updates to convergence within a bounded block of edges.

Spark partitions the graph, shuffles the results and iterates. The kernels are only an optimization:
they avoid one Spark job per hop when updates propagate within a block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lower_core_bounds(block: pa.Table) -> pa.Table:
    """Lower each vertex's ``core`` bound to the h-index of its neighbors' bounds until the block converges.

    Each row means that vertex ``id`` has ``count`` neighbors with bound ``level``. If ``peer`` is a
    vertex in this block, its current bound is used instead of ``level``. Returns ``id``, ``lowered``
    (the new bound) and ``was`` (the initial bound) for the vertices whose bound decreased.
    """
    vertex_idx, ids = pd.factorize(block["id"].to_numpy())
    block = block.take(np.argsort(vertex_idx))
    row_counts = np.bincount(vertex_idx)
    row_offsets = np.cumsum(row_counts) - row_counts
    levels = block["level"].to_numpy()
    counts = block["count"].to_numpy()
    peers = pd.Index(ids).get_indexer(block["peer"].fill_null(0).to_numpy())
    peers[block["peer"].is_null().to_numpy()] = -1
    initial_bounds = block["core"].to_numpy()[row_offsets]
    bounds = initial_bounds.copy()
    active = np.arange(len(ids))
    while len(active):
        group_idx = np.repeat(np.arange(len(active)), row_counts[active])
        group_offsets = np.cumsum(row_counts[active]) - row_counts[active]
        row_idx = (
            np.arange(len(group_idx)) + (row_offsets[active] - group_offsets)[group_idx]
        )
        peer_idx = peers[row_idx]
        prev_bounds = bounds[active][group_idx]
        neighbor_bounds = np.minimum(
            np.where(peer_idx >= 0, bounds[peer_idx], levels[row_idx]), prev_bounds
        )
        bounds[active] = new_bounds = _h_indexes(
            neighbor_bounds, counts[row_idx], group_idx, group_offsets
        )
        active = pd.unique(
            peer_idx[
                (peer_idx >= 0)
                & (new_bounds[group_idx] < bounds[peer_idx])
                & (bounds[peer_idx] <= prev_bounds)
            ]
        )
    decreased = bounds < initial_bounds
    return pa.table(
        {
            "id": ids[decreased],
            "lowered": bounds[decreased],
            "was": initial_bounds[decreased],
        }
    )


def _h_indexes(
    values: np.ndarray,
    counts: np.ndarray,
    group_idx: np.ndarray,
    group_offsets: np.ndarray,
) -> np.ndarray:
    """Return each contiguous group's h-index: the largest ``h`` such that ``h`` of its values are at least ``h``."""
    order = np.argsort(group_idx * (values.max() + 1) - values, kind="stable")
    values, counts = values[order], counts[order]
    cumulative_counts = np.cumsum(counts)
    cumulative_counts -= (cumulative_counts - counts)[group_offsets][group_idx]
    return np.maximum.reduceat(np.minimum(values, cumulative_counts), group_offsets)


def local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each endpoint of the ``src, dst`` edges to the lowest-ranked vertex reachable within its block.

    Each block holds about ``block_rows`` consecutive edges, and ``rank`` is a hash of the root and ``seed``.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_rows:
            yield _block_roots(pa.Table.from_batches(buffer), seed)
            buffer, num_rows = [], 0
    if num_rows:
        yield _block_roots(pa.Table.from_batches(buffer), seed)


def _block_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints, ids = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    ranks = pd.util.hash_array(pd.util.hash_array(ids) + np.uint64(seed)).view(np.int64)
    order = np.argsort(ranks)
    ids, ranks = ids[order], ranks[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"id": ids, "root": ids[root], "rank": ranks[root]})


def distance_sums(links: pa.Table) -> pa.Table:
    """Return each vertex's sum of distances and sum of inverse distances as ``id, steps, closeness``.

    ``links`` must hold small components in full, with every edge in both directions as ``id, nbr, component``.
    Each vertex keeps a bitset with one bit per component member, so all breadth-first searches run together.
    """
    sources, ids = pd.factorize(links["id"].to_numpy())
    targets = pd.Index(ids).get_indexer(links["nbr"].to_numpy())
    components = pd.Series(links["component"].to_numpy()).groupby(sources).first()
    bit_positions = components.groupby(components).cumcount().to_numpy()
    visited = np.zeros((len(ids), bit_positions.max() // 64 + 1), np.uint64)
    visited[np.arange(len(ids)), bit_positions // 64] = np.uint64(1) << (
        bit_positions % 64
    ).astype(np.uint64)
    total_distance = np.zeros(len(ids))
    closeness = np.zeros(len(ids))
    distance = 0
    while len(sources):
        frontier = np.unique(targets)
        distance = distance + 1
        prev_visited = visited[frontier]
        num_discovered = np.zeros(len(ids))
        np.bitwise_or.at(visited, targets, visited[sources])
        num_discovered[frontier] = np.bitwise_count(
            visited[frontier] ^ prev_visited
        ).sum(axis=1)
        total_distance = total_distance + num_discovered * distance
        closeness = closeness + num_discovered / distance
        sources, targets = (
            sources[num_discovered[sources] > 0],
            targets[num_discovered[sources] > 0],
        )
    return pa.table({"id": ids, "steps": total_distance, "closeness": closeness})
