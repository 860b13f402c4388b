"""Property-based tests comparing the task-local kernels with brute-force results on random graphs."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tiescope.functions.kernels import local_roots, lower_core_bounds

ids = st.one_of(st.integers(-3, 14), st.sampled_from([-(2**63), 2**63 - 1]))
edge_lists = st.lists(st.tuples(ids, ids), min_size=1, max_size=90).filter(
    naive.neighbors
)


@settings(deadline=None)
@given(edge_lists)
def test_single_block_converges_to_core_numbers(edges):
    adjacency = naive.neighbors(edges)
    degrees = {vertex: len(neighbors) for vertex, neighbors in adjacency.items()}
    rows = [
        {
            "id": vertex,
            "core": degrees[vertex],
            "peer": neighbor,
            "level": degrees[neighbor],
            "count": 1,
        }
        for vertex, neighbors in adjacency.items()
        for neighbor in neighbors
    ]
    updated_bounds = lower_core_bounds(pa.Table.from_pylist(rows)).to_pydict()
    assert {
        **degrees,
        **dict(zip(updated_bounds["id"], updated_bounds["lowered"])),
    } == naive.core_numbers(edges)


@settings(deadline=None)
@given(edge_lists, st.integers(0, 50))
def test_local_roots_match_connected_components(edges, seed):
    batch = pa.RecordBatch.from_pylist([{"src": src, "dst": dst} for src, dst in edges])
    (result,) = local_roots(iter([batch]), seed, block_rows=1000)
    roots = dict(zip(result["id"].to_pylist(), result["root"].to_pylist()))
    components = naive.components(edges)
    assert {vertex: components[root] for vertex, root in roots.items()} == components
    assert len(set(roots.values())) == len(set(components.values()))
