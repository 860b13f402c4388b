"""Check that each query returns the same rows as its reference SQL."""

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import assert_same_rows, get_executed_plan, run_sql, session_settings
from tiescope.cli import discover_table_queries
from tiescope.plans.sizes import BROADCAST_THRESHOLD_KEY
from tiescope.queries import (
    communities,
    cores,
    degrees,
    files,
    graphs,
    reports,
    streams,
    triangles,
    weights,
)

SQL_BY_QUERY = {
    graphs.quarantine_bad_lines: graphs.BAD_LINES_SQL,
    graphs.audit_graph_inputs: graphs.INPUT_FINDINGS_SQL,
    graphs.raw_graph: graphs.RAW_GRAPH_SQL,
    graphs.undirected_graph: graphs.UNDIRECTED_GRAPH_SQL,
    graphs.directed_graph: graphs.DIRECTED_GRAPH_SQL,
    graphs.labelled_subgraph: graphs.LABELLED_SUBGRAPH_SQL,
    graphs.export_graph_files: graphs.EXPORTED_ARCS_SQL,
    graphs.interaction_totals_graph: graphs.INTERACTION_TOTALS_SQL,
    graphs.merge_arc_batches: graphs.MERGED_EDGES_SQL,
    degrees.degrees: degrees.DEGREES_SQL,
    degrees.neighbor_pages: degrees.NEIGHBOR_PAGES_SQL,
    degrees.directed_degrees: degrees.DIRECTED_DEGREES_SQL,
    degrees.strengths: degrees.STRENGTHS_SQL,
    degrees.exported_strengths: degrees.STRENGTHS_SQL,
    degrees.vertex_reciprocity: degrees.RECIPROCITY_SQL,
    degrees.neighbor_sets: degrees.NEIGHBOR_SETS_SQL,
    weights.weight_shares: weights.WEIGHT_SHARES_SQL,
    weights.weighted_entropy: weights.WEIGHTED_ENTROPY_SQL,
    weights.degree_entropy: weights.DEGREE_ENTROPY_SQL,
    weights.vertex_diversity: weights.VERTEX_DIVERSITY_SQL,
    weights.edge_significance: weights.EDGE_SIGNIFICANCE_SQL,
    weights.arc_significance: weights.ARC_SIGNIFICANCE_SQL,
    weights.significant_backbone: weights.BACKBONE_SQL,
    weights.backbone_components: weights.BACKBONE_COMPONENTS_SQL,
    weights.backbone_threshold_sweep: weights.THRESHOLD_SWEEP_SQL,
    weights.top_co_ordered_parts: weights.TOP_CO_ORDERED_PARTS_SQL,
    triangles.triangle_counts: triangles.TRIANGLE_COUNTS_SQL,
    triangles.clustering_coefficient: triangles.CLUSTERING_SQL,
    triangles.weighted_clustering: triangles.WEIGHTED_CLUSTERING_SQL,
    triangles.social_leaders: triangles.SOCIAL_LEADERS_SQL,
    triangles.social_leaders_out: triangles.SENDING_LEADERS_SQL,
    triangles.leader_followings: triangles.LEADER_FOLLOWINGS_SQL,
    triangles.common_neighbors: triangles.COMMON_NEIGHBORS_SQL,
    triangles.edge_overlap: triangles.EDGE_OVERLAP_SQL,
    triangles.similar_vertex_pairs: triangles.SIMILAR_PAIRS_SQL,
    triangles.refresh_triangle_counts: triangles.TRIANGLE_CHANGES_SQL,
    cores.core_numbers: cores.CORE_NUMBERS_SQL,
    cores.core_numbers_connected: cores.CONNECTED_CORE_NUMBERS_SQL,
    cores.k_core: cores.FIVE_CORE_SQL,
    cores.core_components: cores.CORE_COMPONENTS_SQL,
    cores.strength_core: cores.STRENGTH_CORE_SQL,
    cores.k_truss: cores.FOUR_TRUSS_SQL,
    cores.refresh_core_numbers: cores.CORE_CHANGES_SQL,
    communities.unweighted_modularity: communities.UNWEIGHTED_MODULARITY_SQL,
    communities.weighted_modularity: communities.WEIGHTED_MODULARITY_SQL,
    communities.community_stats: communities.COMMUNITY_STATS_SQL,
    communities.best_community_moves: communities.BEST_MOVES_SQL,
    communities.community_graph: communities.COMMUNITY_FLOWS_SQL,
    communities.community_diversity: communities.COMMUNITY_DIVERSITY_SQL,
    communities.community_top_leaders: communities.TOP_LEADERS_SQL,
    communities.community_core_numbers: communities.COMMUNITY_CORES_SQL,
    communities.bridge_brokers: communities.BRIDGE_BROKERS_SQL,
    communities.compare_schemes: communities.SCHEME_MODULARITY_SQL,
    communities.scheme_agreement: communities.SCHEME_AGREEMENT_SQL,
    reports.vertex_profile: reports.VERTEX_PROFILE_SQL,
    reports.edge_profile: reports.EDGE_PROFILE_SQL,
    reports.graph_summary: reports.GRAPH_SUMMARY_SQL,
    reports.network_components: reports.NETWORK_COMPONENTS_SQL,
    reports.degree_spectrum: reports.DEGREE_SPECTRUM_SQL,
    reports.core_shell_profile: reports.CORE_SHELLS_SQL,
    reports.overlap_by_tie_strength: reports.OVERLAP_BY_DECILE_SQL,
    reports.weak_tie_percolation: reports.PERCOLATION_SQL,
    reports.weekly_network_measures: reports.WEEKLY_MEASURES_SQL,
    files.read_vertices: files.VERTEX_ROWS_SQL,
    files.read_edges: files.ARC_ROWS_SQL,
    files.read_communities: files.COMMUNITY_ROWS_SQL,
    files.directed_graph_from_files: files.DIRECTED_GRAPH_SQL,
    files.undirected_graph_from_files: files.UNDIRECTED_GRAPH_SQL,
    files.raw_graph_from_files: files.RAW_GRAPH_SQL,
    files.core_numbers_from_files: files.CORE_NUMBERS_SQL,
    files.social_leaders_from_files: files.SOCIAL_LEADERS_SQL,
    files.clustering_from_files: files.CLUSTERING_SQL,
    files.edge_overlap_from_files: files.EDGE_OVERLAP_SQL,
    files.edge_significance_from_files: files.EDGE_SIGNIFICANCE_SQL,
    files.entropy_report_from_files: files.ENTROPY_REPORT_SQL,
    files.vertex_diversity_from_files: files.VERTEX_DIVERSITY_SQL,
    files.modularity_from_files: files.MODULARITY_SQL,
    files.weighted_modularity_from_files: files.WEIGHTED_MODULARITY_SQL,
    files.undirected_significance_from_files: files.UNDIRECTED_SIGNIFICANCE_SQL,
    files.modularity_scores_from_files: files.MODULARITY_SCORES_SQL,
    files.undirected_measures_from_files: files.UNDIRECTED_MEASURES_SQL,
    streams.stream_daily_strengths: streams.DAILY_STRENGTHS_SQL,
    streams.stream_daily_modularity: streams.DAILY_MODULARITY_SQL,
    streams.stream_vertex_diversity: streams.VERTEX_DIVERSITY_SQL,
    streams.stream_mutual_ties: streams.MUTUAL_TIES_SQL,
    streams.stream_triangle_closures: streams.TRIANGLE_CLOSURES_SQL,
    streams.stream_edge_files: streams.EDGE_FILES_SQL,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


def assert_query_matches_sql(spark, query, data_dir):
    result_df = query(spark, str(data_dir))
    assert_same_rows(result_df.toArrow(), run_sql(SQL_BY_QUERY[query], data_dir))
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, odd_folder, query):
    assert_query_matches_sql(spark, query, odd_folder)


@pytest.mark.parametrize(
    "query",
    [
        *(
            graphs.audit_graph_inputs,
            graphs.directed_graph,
            degrees.neighbor_pages,
            weights.edge_significance,
        ),
        *(
            weights.backbone_components,
            weights.top_co_ordered_parts,
            triangles.leader_followings,
        ),
        *(
            triangles.similar_vertex_pairs,
            cores.k_truss,
            communities.best_community_moves,
        ),
        *(
            communities.bridge_brokers,
            communities.compare_schemes,
            reports.edge_profile,
        ),
        reports.weekly_network_measures,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_on_edge_case_tables_without_broadcast(
    spark, odd_folder, no_broadcast, query
):
    assert_query_matches_sql(spark, query, odd_folder)


@pytest.mark.parametrize(
    "query",
    [streams.stream_triangle_closures, graphs.merge_arc_batches],
    ids=lambda query: query.__name__,
)
def test_matches_sql_when_batches_exceed_broadcast_threshold(spark, data_root, query):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "4000"}):
        assert_query_matches_sql(spark, query, data_root / "sf0.001")


@pytest.mark.slow
@parametrize_queries
def test_matches_sql_on_sample_tables_without_broadcast(
    spark, data_root, no_broadcast, query
):
    assert_query_matches_sql(spark, query, data_root / "sf0.01")


@pytest.mark.slow
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    assert_query_matches_sql(spark, query, write_tables(tmp_path, {}))


@pytest.mark.slow
@parametrize_queries
def test_matches_sql_on_graph_without_positive_weights(spark, tmp_path, query):
    rows_by_table = {
        "vertices": [(1, "a"), (2, "b"), (3, None), (4, "d")],
        "arcs": [(1, 2, 0.0), (3, 3, -1.0)],
        "memberships": [(1, 0), (2, 1), (4, 2)],
        "scheme_memberships": [(1, "only", 0), (2, "only", 0)],
    }
    assert_query_matches_sql(spark, query, write_tables(tmp_path, rows_by_table))


@pytest.mark.slow
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in discover_table_queries().items()
        if query not in SQL_BY_QUERY
    ],
)
def test_query_without_reference_sql_handles_empty_tables(spark, tmp_path, name):
    rows = discover_table_queries()[name](
        spark, str(write_tables(tmp_path, {}))
    ).collect()
    assert len(rows) == (name == "approx_triangle_summary")
