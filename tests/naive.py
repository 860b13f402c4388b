"""Brute-force reference implementations of the graph metrics, written directly from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations


def neighbors(arcs) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst, *_ in arcs:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def max_arc_weights(arcs) -> dict[tuple[int, int], float]:
    """Return the maximum weight for each ``(src, dst)`` pair, doubled for self-loops."""
    max_weights = {}
    for src, dst, *weight in arcs:
        max_weights[src, dst] = max(
            max_weights.get((src, dst), 0),
            (weight[0] if weight else 1.0) * (2 if src == dst else 1),
        )
    return max_weights


def triangle_counts(arcs) -> dict[int, int]:
    adjacency = neighbors(arcs)
    return {
        vertex: sum(b in adjacency[a] for a, b in combinations(nbrs, 2))
        for vertex, nbrs in adjacency.items()
    }


def core_numbers(arcs) -> dict[int, int]:
    adjacency, cores, level = neighbors(arcs), {}, 0
    while adjacency:
        vertex = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        level = cores[vertex] = max(level, len(adjacency[vertex]))
        for neighbor in adjacency.pop(vertex):
            adjacency[neighbor].remove(vertex)
    return cores


def truss(arcs, k: int) -> dict[tuple[int, int], int]:
    while True:
        adjacency = neighbors(arcs)
        support = {
            (a, b): len(adjacency[a] & adjacency[b])
            for a in adjacency
            for b in adjacency[a]
            if a < b
        }
        arcs = [edge for edge, count in support.items() if count >= k - 2]
        if len(arcs) == len(support):
            return support


def components(arcs) -> dict[int, int]:
    adjacency, component_ids = neighbors(arcs), {}
    for start in sorted({endpoint for arc in arcs for endpoint in arc[:2]}):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack += adjacency.get(vertex, ())
    return component_ids


def modularity(weights: dict[tuple[int, int], float], communities: dict) -> float:
    out_weight = Counter()
    in_weight = Counter()
    internal_weight = 0.0
    for endpoints, weight in weights.items():
        src_community, dst_community = (
            communities.get(endpoint, ("alone", endpoint)) for endpoint in endpoints
        )
        out_weight[src_community] += weight
        in_weight[dst_community] += weight
        internal_weight += weight * (src_community == dst_community)
    total = sum(weights.values())
    return (
        internal_weight / total
        - sum(out_weight[community] * in_weight[community] for community in out_weight)
        / total**2
    )


def sequential_louvain(weights: dict[tuple[int, int], float]) -> float:
    """Return the modularity reached by sequential Louvain when it visits nodes in ascending ID order."""
    while True:
        communities = _sequential_local_moves(weights)
        if len(set(communities.values())) == len(communities):
            return modularity(weights, communities)
        contracted = Counter()
        for (src, dst), weight in weights.items():
            contracted[communities[src], communities[dst]] += weight
        weights = contracted


def _sequential_local_moves(weights) -> dict[int, int]:
    total = sum(weights.values())
    out_weight = Counter()
    in_weight = Counter()
    adjacency = defaultdict(Counter)
    for (src, dst), weight in weights.items():
        out_weight[src] += weight
        in_weight[dst] += weight
        adjacency[src][dst] += weight * (src != dst)
        adjacency[dst][src] += weight * (src != dst)
    communities = {node: node for node in adjacency}
    community_out = out_weight.copy()
    community_in = in_weight.copy()
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            current = communities[node]
            community_out[current] -= out_weight[node]
            community_in[current] -= in_weight[node]
            scores = Counter({current: 1e-9})
            for neighbor, weight in adjacency[node].items():
                scores[communities[neighbor]] += weight
            for candidate in scores:
                scores[candidate] -= (
                    out_weight[node] * community_in[candidate]
                    + in_weight[node] * community_out[candidate]
                ) / total
            best = communities[node] = max(scores, key=scores.get)
            community_out[best] += out_weight[node]
            community_in[best] += in_weight[node]
            moved |= best != current
    return communities
