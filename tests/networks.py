"""Small test graphs with known properties."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

TRIANGLE_WITH_TAIL = [(1, 2), (1, 3), (2, 3), (3, 4)]

# Zachary's karate club (Journal of Anthropological Research, 1977). Each vertex lists only its higher-ID neighbors.
_KARATE_ADJACENCY = {
    1: (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 18, 20, 22, 32),
    2: (3, 4, 8, 14, 18, 20, 22, 31),
    3: (4, 8, 9, 10, 14, 28, 29, 33),
    4: (8, 13, 14),
    5: (7, 11),
    6: (7, 11, 17),
    7: (17,),
    9: (31, 33, 34),
    10: (34,),
    14: (34,),
    15: (33, 34),
    16: (33, 34),
    19: (33, 34),
    20: (34,),
    21: (33, 34),
    23: (33, 34),
    24: (26, 28, 30, 33, 34),
    25: (26, 28, 32),
    26: (32,),
    27: (30, 34),
    28: (34,),
    29: (32, 34),
    30: (33, 34),
    31: (33, 34),
    32: (33, 34),
    33: (34,),
}
KARATE = [
    (vertex, neighbor)
    for vertex, neighbors in _KARATE_ADJACENCY.items()
    for neighbor in neighbors
]
# Ground-truth communities: the two factions that the club split into.
KARATE_CLUBS = {
    vertex: int(vertex not in (*range(1, 10), *range(11, 15), 17, 18, 20, 22))
    for vertex in range(1, 35)
}


def add_reverse_arcs(edges):
    return [*edges, *((dst, src, *rest) for src, dst, *rest in edges)]


def path(ids):
    return list(pairwise(ids))


def star(hub, leaves):
    return [(hub, leaf) for leaf in leaves]


def clique(ids):
    return list(combinations(ids, 2))


def random_arcs(seed: int, ids, count: int):
    """Generate random weighted arcs, allowing self-loops, duplicates and zero weights."""
    rng = random.Random(seed)
    return [
        (rng.choice(ids), rng.choice(ids), rng.randrange(0, 40) / 4)
        for _ in range(count)
    ]


def mixed_density_graph(seed: int = 0):
    """Generate many disjoint subgraphs, from sparse to dense, so that one Spark run covers many topologies."""
    arcs = []
    for i in range(24):
        size = 4 + i
        arcs += random_arcs(
            seed + i, range(100 * i - 500, 100 * i - 500 + size), size * (1 + i % 6)
        )
    fixed_edges = [
        *path(range(3000, 3030)),
        *path([*range(3100, 3110), 3100]),
        *star(3200, range(3201, 3260)),
        *clique(range(3300, 3308)),
        *clique([-(2**63), 2**63 - 1, 2**53 + 1, 2**53]),
        *((hub, leaf) for hub in (3400, 3401, 3402) for leaf in range(3410, 3420)),
        (3500, 3501),
        (3600, 3600),
    ]
    return arcs + [(src, dst, 1.0) for src, dst in fixed_edges]
