"""Check reports against hand-computed results for a small graph.

Vertices 1 to 4 form a clique, as do 5 to 7. Edge 4-5 bridges the two cliques, 8 is a leaf attached
to 7, and 9 is isolated. Every arc has weight 1, except 1->2 (98), 2->1 (2) and 4->5 (10).
"""

from __future__ import annotations

import math

import pytest
from pytest import approx

from tests import naive
from tests.networks import clique
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows
from tiescope.queries import (
    communities,
    cores,
    degrees,
    graphs,
    reports,
    triangles,
    weights,
)

UNIT_WEIGHT_ARCS = [
    (*edge, 1.0) for edge in [*clique([1, 2, 3, 4]), *clique([5, 6, 7])]
]
HEAVY_ARCS = [(1, 2, 98.0), (2, 1, 2.0), (4, 5, 10.0)]
COMMUNITY_MEMBERSHIPS = {1: 10, 2: 10, 3: 10, 4: 20, 5: 30, 6: 30, 7: 30, 9: 30}
TWO_WAY_MEMBERSHIPS = {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1, 9: 1}


def entropy(*values):
    return -sum(
        value / sum(values) * math.log10(value / sum(values)) for value in values
    )


def expected_modularities(memberships):
    arc_weights = naive.max_arc_weights([*UNIT_WEIGHT_ARCS, *HEAVY_ARCS, (7, 8, 1.0)])
    return naive.modularity(
        dict.fromkeys(arc_weights, 1), memberships
    ), naive.modularity(arc_weights, memberships)


EXPECTED = {
    graphs.audit_graph_inputs: [
        *[
            ("bad_weight", 1),
            ("default_weight", 1),
            ("kept", 12),
            ("label_conflict", 1),
            ("loop", 0),
        ],
        *[
            ("null_end", 1),
            ("null_id", 1),
            ("repeated_arc", 1),
            ("repeated_id", 2),
            ("undeclared_end", 1),
        ],
    ],
    degrees.degrees: list(
        zip(range(1, 10), [3, 3, 3, 4, 3, 2, 3, 1, 0], [5, 5, 3, 4, 3, 2, 3, 1, 0])
    ),
    degrees.vertex_reciprocity: [
        *[(1, 3, 1, 4 / 102), (2, 3, 1, 4 / 102), (3, 3, 0, 0), (4, 4, 0, 0)],
        *[(5, 3, 0, 0), (6, 2, 0, 0), (7, 3, 0, 0), (8, 1, 0, 0)],
    ],
    weights.backbone_threshold_sweep: [
        *[(per_mille, 5, 8, 113 / 119) for per_mille in (1, 10, 50, 100, 200)],
        (500, 7, 8, 115 / 119),
    ],
    weights.backbone_components: list(
        zip(range(1, 9), [1, 1, 3, 3, 3, 6, 6, 6], [2, 2, 3, 3, 3, 3, 3, 3])
    ),
    cores.core_components: [(vertex, 1, 4) for vertex in (1, 2, 3, 4)],
    triangles.leader_followings: [
        *[(1, 1, 0, 1), (2, 2, 0, 1), (3, 3, 0, 1), (4, 4, 0, 2)],
        *[(5, 4, 1, 2), (6, 6, 0, 1), (7, 7, 0, 2), (8, 7, 1, 2)],
    ],
    triangles.weighted_clustering: [
        *[(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1 / 2, 6 / 39)],
        *[(5, 1 / 3, 2 / 24), (6, 1, 1), (7, 1 / 3, 1 / 3), (8, 1, 1)],
    ],
    communities.community_diversity: [
        *[
            (1, 2, entropy(99, 1) / entropy(1, 1), 0.99),
            (2, 2, entropy(3, 1) / entropy(1, 1), 0.75),
        ],
        *[(3, 1, 1, 0), (4, 1, 1, 0), (5, 1, 1, 1), (6, 1, 1, 1)],
    ],
    communities.community_core_numbers: [
        (vertex, community, 0 if vertex in (4, 9) else 2, vertex not in (4, 9))
        for vertex, community in COMMUNITY_MEMBERSHIPS.items()
    ],
    communities.community_top_leaders: [
        *[(10, 1, 1, 3, 3), (10, 2, 2, 3, 3), (10, 3, 3, 3, 3)],
        *[(20, 1, 4, 3, 4), (30, 1, 6, 1, 2), (30, 2, 7, 1, 3)],
    ],
    communities.bridge_brokers: [(1, 4, 1, 1), (2, 5, 1, 1)],
    communities.compare_schemes: [
        ("groups", 8, *expected_modularities(COMMUNITY_MEMBERSHIPS)),
        ("halves", 8, *expected_modularities(TWO_WAY_MEMBERSHIPS)),
    ],
    communities.scheme_agreement: [
        ("groups", "halves", 8, 2 * entropy(4, 4) / (entropy(3, 1, 4) + entropy(4, 4)))
    ],
    reports.edge_profile: [
        (1, 2, 98, 2, 0.02**2, 1, True),
        (1, 3, 1, 0, 0.99**2, 1, True),
        (1, 4, 1, 0, 0.99**2, 2 / 3, False),
        (2, 3, 1, 0, 0.75**2, 1, True),
        (2, 4, 1, 0, 0.75**2, 2 / 3, False),
        (3, 4, 1, 0, 0, 2 / 3, False),
        (4, 5, 10, 0, 0, 0, False),
        (5, 6, 1, 0, 0.5**2, 1 / 2, True),
        (5, 7, 1, 0, 0.5**2, 1 / 3, True),
        (6, 7, 1, 0, 0, 1 / 2, True),
        (7, 8, 1, 0, 0, 0, None),
    ],
    reports.graph_summary: [(9, 1, 11, 1, 4, 5, (5 + 1 / 2 + 2 / 3) / 8, 15 / 22)],
    reports.degree_spectrum: [
        (0, 1, 1, None, None),
        (1, 1, 8 / 9, 1, 3),
        (2, 1, 7 / 9, 1, 3),
        (3, 5, 6 / 9, (3 + 2 / 3) / 5, (10 + 3 + 2) / 5),
        (4, 1, 1 / 9, 1 / 2, 3),
    ],
    reports.core_shell_profile: [
        (0, 1, 0, 9, 11),
        (1, 1, 1, 8, 11),
        (2, 3, 8 / 3, 7, 10),
        (3, 4, 13 / 4, 4, 6),
    ],
    reports.overlap_by_tie_strength: [
        (1, 9, 1, 1, (16 / 3) / 9, 1),
        (9, 1, 10, 10, 0, 1),
        (10, 1, 100, 100, 1, 0),
    ],
    reports.weak_tie_percolation: [
        *[(5, "strong", 2, 7, 2), (5, "weak", 9, 3, 4)],
        *[
            (threshold, *stats)
            for threshold in (20, 80)
            for stats in [("strong", 1, 8, 2), ("weak", 10, 2, 8)]
        ],
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    schemes = {"groups": COMMUNITY_MEMBERSHIPS, "halves": TWO_WAY_MEMBERSHIPS}
    rows_by_table = {
        "vertices": [
            *((vertex, "name") for vertex in range(1, 10)),
            (1, "other"),
            (2, None),
            (None, "nobody"),
        ],
        "arcs": [
            *UNIT_WEIGHT_ARCS,
            *HEAVY_ARCS,
            (7, 8, None),
            (1, 99, -1.0),
            (None, 1, 1.0),
        ],
        "memberships": list(COMMUNITY_MEMBERSHIPS.items()),
        "scheme_memberships": [
            (vertex, scheme, community)
            for scheme in schemes
            for vertex, community in schemes[scheme].items()
        ],
    }
    return str(write_tables(tmp_path_factory.mktemp("small"), rows_by_table))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, folder, query):
    assert collect_sorted_rows(query(spark, folder)) == [
        approx(row) for row in EXPECTED[query]
    ]
