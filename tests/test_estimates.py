from __future__ import annotations

import bisect
import datetime
import random

import numpy as np
import pytest
from pytest import approx

from tests import naive, networks
from tests.support import (
    collect_by_key,
    frame,
    create_graph,
    collect_sorted_rows,
    run_sql,
)
from tiescope.operators import estimates
from tiescope.queries import estimates as queries
from tiescope.queries import sql
from tiescope.queries.reports import GRAPH_SUMMARY_SQL


def test_contact_counts_from_stored_sketches(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    exact = run_sql(
        """SELECT id, count(DISTINCT nbr) AS contacts
        FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM arc_feed
              WHERE src <> dst AND event_time IS NOT NULL) GROUP BY id""",
        data_dir,
    )
    expected = {row["id"]: row["contacts"] for row in exact.to_pylist()}
    actual = collect_by_key(
        queries.approx_neighbor_counts(spark, str(data_dir), str(tmp_path))
    )
    assert actual == approx(expected, rel=0.05, abs=1)
    assert (
        spark.read.parquet(str(tmp_path / "contact_sketches"))
        .selectExpr("max(length(sketch))")
        .first()[0]
        < 5000
    )


def test_daily_sketches_count_distinct_contacts_in_date_range(spark):
    days = [datetime.datetime(2025, 1, day) for day in range(1, 5)]
    contacts = [
        (1, 2, days[0]),
        (2, 1, days[1]),
        (1, 3, days[1]),
        (1, 2, days[2]),
        (1, 4, days[3]),
    ]
    events = [*contacts, (1, 1, days[1]), (1, 5, None), (1, None, days[1])]
    sketches_df = estimates.daily_contact_sketches(
        frame(spark, events, "src LONG, dst LONG, event_time TIMESTAMP_NTZ")
    )
    assert collect_by_key(
        estimates.contacts_in_period(sketches_df, days[1].date(), days[2].date())
    ) == {1: 2, 2: 1, 3: 1}


def test_approx_triangle_summary_on_sample_network(spark, data_root):
    data_dir = data_root / "sf0.1"
    (exact,) = run_sql(GRAPH_SUMMARY_SQL, data_dir).to_pylist()
    expected = (
        exact["edge_count"],
        approx(exact["triangles"], rel=0.1),
        approx(exact["mean_clustering"], abs=0.02),
    )
    assert collect_sorted_rows(
        queries.approx_triangle_summary(spark, str(data_dir))
    ) == [expected]


def test_approx_triangle_summary_detects_rare_triangles_among_open_wedges(spark):
    bipartite_edges = [(a, b) for a in range(0, 400, 2) for b in range(1, 400, 2)]
    graph = create_graph(spark, [*bipartite_edges, *networks.clique(range(1000, 1030))])
    expected = 40_435, approx(4060, abs=500), approx(30 / 430, abs=0.02)
    assert collect_sorted_rows(estimates.approx_triangle_summary(graph)) == [expected]


@pytest.mark.parametrize(
    ("arcs", "expected"),
    [([(1, 1)], (0, 0, None)), (networks.path(range(4)), (3, 0, 0.5))],
)
def test_approx_triangle_summary_without_triangles(spark, arcs, expected):
    assert collect_sorted_rows(
        estimates.approx_triangle_summary(create_graph(spark, arcs))
    ) == [expected]


def test_approx_edge_overlap_when_neighbor_lists_exceed_sketch_size(spark):
    rng = random.Random(3)
    dense_edges = [
        edge for edge in networks.clique(range(10_000, 10_400)) if rng.random() < 0.7
    ]
    arcs = [*dense_edges, *networks.mixed_density_graph()]
    adjacency = naive.neighbors(arcs)
    actual = collect_by_key(estimates.approx_edge_overlap(create_graph(spark, arcs)), 2)
    exact = {}
    for a, b in {tuple(sorted(arc[:2])) for arc in arcs if arc[0] != arc[1]}:
        neighbor_union = (adjacency[a] | adjacency[b]) - {a, b}
        exact[a, b] = (
            len(adjacency[a] & adjacency[b]) / len(neighbor_union)
            if neighbor_union
            else None
        )
    errors = np.array([abs(actual.pop(edge) - exact.pop(edge)) for edge in dense_edges])
    assert 0 < errors.mean() <= 0.04 and np.quantile(errors, 0.95) <= 0.15
    assert actual == exact


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.01"
    statements = {
        "tie_weight": "SELECT weight FROM ties",
        "degree": "SELECT degree FROM link_counts",
        "strength": "SELECT sum(weight) FROM links GROUP BY id",
    }
    values = {
        name: sorted(
            run_sql(sql.build_statement(sql.GRAPH, statement), data_dir)[0].to_pylist()
        )
        for name, statement in statements.items()
    }
    actual = collect_by_key(queries.approx_measure_quantiles(spark, str(data_dir)), 2)
    assert actual.keys() == {
        (name, percentile) for name in values for percentile in (25, 50, 75, 90, 99)
    }
    for (name, percentile), estimate in actual.items():
        min_rank = bisect.bisect_left(values[name], estimate) + 1
        max_rank = bisect.bisect_right(values[name], estimate)
        tolerance = 0.001 * len(values[name]) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values[name]) * percentile / 100
            <= max_rank + tolerance
        )
