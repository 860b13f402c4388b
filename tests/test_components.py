from __future__ import annotations

import random
from collections import Counter

from tests import naive, networks
from tests.support import create_arcs_df, collect_by_key, frame, session_settings
from tiescope import connected_components
from tiescope.operators.components import resolve_pointer_roots


def test_components_spanning_multiple_blocks_match_brute_force(spark):
    arcs = [*networks.mixed_density_graph(), *networks.path(range(10_000, 11_000))]
    random.Random(0).shuffle(arcs)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = collect_by_key(
            connected_components(
                create_arcs_df(spark, [*arcs, (None, 3000), (77_777, None)]),
                block_rows=100,
            )
        )
    component_ids = naive.components(arcs)
    sizes = Counter(component_ids.values())
    assert actual == {
        vertex: (component_id, sizes[component_id])
        for vertex, component_id in component_ids.items()
    }


def test_pointer_chains_resolve_to_roots(spark):
    pointers = [(node, max(node - 1, 0)) for node in range(12)] + [(50, 50), (60, 3)]
    roots_df = resolve_pointer_roots(
        frame(spark, pointers, "id BIGINT, target BIGINT")
    ).frame.select("id", "target", "hops")
    assert collect_by_key(roots_df) == {
        **{node: (0, node) for node in range(12)},
        50: (50, 0),
        60: (0, 4),
    }
