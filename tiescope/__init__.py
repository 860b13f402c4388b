"""Graph metrics for large weighted networks, implemented as Spark DataFrame operations."""

from tiescope.graph import Graph
from tiescope.operators.backbone import backbone, threshold_sweep
from tiescope.operators.build import (
    build_directed,
    build_graph,
    build_totals,
    build_undirected,
    clean_weights,
    labelled_edges,
    subgraph,
)
from tiescope.operators.components import connected_components
from tiescope.operators.cores import approx_core_numbers, core_numbers
from tiescope.operators.degrees import (
    degrees,
    directed_degrees,
    neighbor_pages,
    neighbor_sets,
    reciprocity,
    strengths,
)
from tiescope.operators.distances import mean_separation, separation
from tiescope.operators.influence import influence
from tiescope.operators.louvain import LouvainSettings, louvain, louvain_hierarchy
from tiescope.operators.modularity import best_moves, community_stats, modularity
from tiescope.operators.peeling import k_core, strength_core
from tiescope.operators.reach import flow_regions, strong_components
from tiescope.operators.reports import edge_profile, graph_summary, vertex_profile
from tiescope.operators.similarity import similar_pairs
from tiescope.operators.triangles import (
    clustering_coefficient,
    common_neighbors,
    edge_overlap,
    social_leaders,
    triangle_counts,
    triangles,
    weighted_clustering,
)
from tiescope.operators.truss import k_truss
from tiescope.operators.weights import (
    arc_significance,
    degree_entropy,
    edge_significance,
    vertex_diversity,
    weight_shares,
    weighted_entropy,
)
from tiescope.plans.scratch import scratch_scope
from tiescope.session import build_session
from tiescope.sources.sinks import read_graph, write_graph, write_result
from tiescope.sources.text import (
    MalformedLineError,
    load_files,
    read_communities,
    read_edges,
    read_vertices,
)

__all__ = [
    "Graph",
    "LouvainSettings",
    "MalformedLineError",
    "approx_core_numbers",
    "arc_significance",
    "backbone",
    "best_moves",
    "build_directed",
    "build_graph",
    "build_session",
    "build_totals",
    "build_undirected",
    "clean_weights",
    "clustering_coefficient",
    "common_neighbors",
    "community_stats",
    "connected_components",
    "core_numbers",
    "degree_entropy",
    "degrees",
    "directed_degrees",
    "edge_overlap",
    "edge_profile",
    "edge_significance",
    "flow_regions",
    "graph_summary",
    "influence",
    "k_core",
    "k_truss",
    "labelled_edges",
    "load_files",
    "louvain",
    "louvain_hierarchy",
    "mean_separation",
    "modularity",
    "neighbor_pages",
    "neighbor_sets",
    "read_communities",
    "read_edges",
    "read_graph",
    "read_vertices",
    "reciprocity",
    "scratch_scope",
    "separation",
    "similar_pairs",
    "social_leaders",
    "strength_core",
    "strengths",
    "strong_components",
    "subgraph",
    "threshold_sweep",
    "triangle_counts",
    "triangles",
    "vertex_diversity",
    "vertex_profile",
    "weight_shares",
    "weighted_clustering",
    "weighted_entropy",
    "write_graph",
    "write_result",
]
