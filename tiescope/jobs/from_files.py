"""Batch jobs that read vertex and edge files and write result tables.

Each job writes its tables and a ``quarantine`` table of malformed lines to its output directory, and
returns the result read back from there. A rerun overwrites those tables. Intermediate tables are
released when the job ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiescope.graph import Graph
from tiescope.operators import build, cores, triangles, weights
from tiescope.operators.louvain import louvain
from tiescope.operators.modularity import modularity, modularity_scores
from tiescope.plans.scratch import scratch_scope
from tiescope.sources.sinks import write_graph, write_table
from tiescope.sources.text import (
    ParsedFiles,
    load_files,
    read_community_output,
    write_community_files,
)


@dataclass(frozen=True)
class FileJob:
    """A job's input and output paths. If ``strict``, a malformed line fails the job before any result is written.

    Weighted metrics treat each line as one direction of an edge. With ``undirected``, each line is a
    separate edge with the same weight in both directions, which suits files that list each edge once.
    """

    spark: SparkSession
    vertex_path: str
    edge_path: str
    output: str
    community_path: str | None = None
    strict: bool = False

    @scratch_scope()
    def directed_graph(self) -> Graph:
        """Write ``vertices`` and ``edges``, with one bidirectional edge per pair of adjacent vertices."""
        files = self._load()
        return write_graph(
            build.build_directed(files.vertices, files.arcs), self.output
        )

    @scratch_scope()
    def undirected_graph(self) -> Graph:
        """Write ``vertices`` and ``edges``, treating each line as a separate edge."""
        files = self._load()
        return write_graph(
            build.build_undirected(files.vertices, files.arcs), self.output
        )

    @scratch_scope()
    def raw_graph(self) -> Graph:
        """Write ``vertices`` and ``edges``, keeping every arc and adding undeclared endpoints as vertices."""
        files = self._load()
        return write_graph(build.build_graph(files.vertices, files.arcs), self.output)

    @scratch_scope()
    def core_numbers(self) -> DataFrame:
        """Write ``core_numbers`` and ``connected_core_numbers``, which excludes isolated vertices.

        An interrupted job resumes from its last completed iteration. Nothing is published
        until the core numbers have converged.
        """
        core_df = cores.core_numbers(self._unweighted_graph(), resume_in=self.output)
        published = write_table(core_df, self.output, "core_numbers")
        write_table(published.filter("core > 0"), self.output, "connected_core_numbers")
        return published

    @scratch_scope()
    def social_leaders(self) -> DataFrame:
        """Write ``social_leaders``: vertices in at least as many triangles as each of their neighbours."""
        return write_table(
            triangles.social_leaders(self._unweighted_graph()),
            self.output,
            "social_leaders",
        )

    @scratch_scope()
    def clustering(self) -> DataFrame:
        """Write ``clustering``: the local clustering coefficient of each vertex."""
        return write_table(
            triangles.clustering_coefficient(self._unweighted_graph()),
            self.output,
            "clustering",
        )

    @scratch_scope()
    def edge_overlap(self) -> DataFrame:
        """Write ``vertices`` and ``edge_overlap``: the neighbourhood overlap of each edge's endpoints."""
        graph = self._unweighted_graph()
        write_table(graph.vertices, self.output, "vertices")
        return write_table(triangles.edge_overlap(graph), self.output, "edge_overlap")

    @scratch_scope()
    def edge_significance(self, undirected: bool = False) -> DataFrame:
        """Write ``vertices`` and ``edge_significance``: the significance of each edge's weight at either endpoint."""
        graph = _build_weighted_graph(self._load(), undirected)
        write_table(graph.vertices, self.output, "vertices")
        return write_table(
            weights.edge_significance(graph), self.output, "edge_significance"
        )

    @scratch_scope()
    def entropy_report(self, undirected: bool = False) -> DataFrame:
        """Write ``entropy``: each vertex's degree, outgoing weight entropy and maximum possible entropy."""
        distribution = weights.compute_weight_distribution(
            _build_weighted_graph(self._load(), undirected)
        )
        return write_table(
            distribution.select("id", "degree", "entropy", "degree_entropy"),
            self.output,
            "entropy",
        )

    @scratch_scope()
    def vertex_diversity(self, undirected: bool = False) -> DataFrame:
        """Write ``diversity``: the normalised entropy of each vertex's outgoing weights."""
        graph = _build_weighted_graph(self._load(), undirected)
        return write_table(weights.vertex_diversity(graph), self.output, "diversity")

    @scratch_scope()
    def undirected_measures(self) -> DataFrame:
        """Write ``vertices`` with entropy and diversity, and ``scored_edges``, treating lines as undirected edges."""
        scored = weights.add_weight_metrics(
            _build_weighted_graph(self._load(), undirected=True)
        )
        write_table(scored.vertices, self.output, "vertices")
        return write_table(
            scored.edges.withColumnRenamed("w_fwd", "weight").drop("w_bwd"),
            self.output,
            "scored_edges",
        )

    @scratch_scope()
    def modularity(self, weighted: bool = False, undirected: bool = False) -> DataFrame:
        """Write ``modularity``: the modularity score of the communities in ``community_path``."""
        files = self._load_with_communities()
        score = modularity(
            _build_weighted_graph(files, undirected), files.communities, weighted
        )
        return write_table(score, self.output, "modularity")

    @scratch_scope()
    def modularity_scores(self) -> DataFrame:
        """Write ``modularity_scores``: weighted and unweighted modularity of the directed and undirected graphs."""
        files = self._load_with_communities()
        directed, undirected = (
            modularity_scores(
                _build_weighted_graph(files, name == "undirected"), files.communities
            ).select(lit(name).alias("graph"), "*")
            for name in ("directed", "undirected")
        )
        return write_table(directed.union(undirected), self.output, "modularity_scores")

    @scratch_scope()
    def communities(self, undirected: bool = False) -> DataFrame:
        """Write ``communities`` detected by the Louvain method. An interrupted run resumes from its checkpoint.

        They are also written as ``community_files``, which other jobs accept as their ``community_path``.
        The result is read back from those files.
        """
        memberships = louvain(
            _build_weighted_graph(self._load(), undirected), resume_in=self.output
        )
        path = write_community_files(
            write_table(memberships, self.output, "communities"), self.output
        )
        return read_community_output(self.spark, path)

    def _load(self) -> ParsedFiles:
        paths = (self.vertex_path, self.edge_path, self.community_path)
        return load_files(self.spark, *paths, strict=self.strict, output=self.output)

    def _load_with_communities(self) -> ParsedFiles:
        if not self.community_path:
            raise ValueError("modularity needs a community path")
        return self._load()

    def _unweighted_graph(self) -> Graph:
        files = self._load()
        return build.build_directed(files.vertices, files.arcs.select("src", "dst"))


def _build_weighted_graph(files: ParsedFiles, undirected: bool) -> Graph:
    builder = build.build_undirected if undirected else build.build_directed
    return builder(files.vertices, build.clean_weights(files.arcs))
