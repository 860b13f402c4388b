"""Semi-supervised label propagation that infers communities for unlabelled vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from tiescope.graph import Graph
from tiescope.learning.models import TrainingResult, held_out, publish_report
from tiescope.operators.modularity import vertex_communities
from tiescope.plans.overlay import MergeOnReadTable
from tiescope.plans.scratch import MaterializedTable, materialize, store

# Vote weights for seed labels and inferred labels.
_GIVEN, _INFERRED = 10, 7


def propagate_communities(graph: Graph, seeds: DataFrame, rounds: int = 3) -> DataFrame:
    """Return ``id, community`` for every vertex that is not in ``seeds`` but is reachable from a seed.

    Each vertex is labelled by a weighted vote of its neighbours. Labels can change during the first
    ``rounds`` iterations. After that, only newly labelled vertices vote, until the frontier is empty.

    Votes are down-weighted by the voter's degree so that a hub's community does not dominate the
    graph. Weights are integers, so near-ties do not depend on floating-point summation order.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    unlabelled_edges = graph.attach(
        graph.neighbors, seeds.select("id"), "id", how="left_anti"
    )
    with_degrees = graph.attach(unlabelled_edges, graph.neighbor_counts, "nbr")
    weighted_edges = store(
        with_degrees.selectExpr("id", "nbr", "ceil(1e5 / sqrt(nbr_degree)) AS weight")
    )
    labels = seed_labels = seeds.selectExpr("id", "community", f"{_GIVEN} AS trust")
    inferred = None
    with graph.lookup.pinned(weighted_edges.frame, "nbr") as pinned_edges:
        for _ in range(rounds):
            previous, inferred = inferred, store(
                _majority_vote(graph, pinned_edges, labels)
            )
            labels = seed_labels.union(_with_inferred_vote_weight(inferred.frame))
            if previous:
                previous.discard()
    remaining_edges = store(
        graph.attach(
            weighted_edges.frame, inferred.frame.select("id"), "id", how="left_anti"
        )
    )
    weighted_edges.discard()
    return inferred.frame.union(
        _propagate_from_seeds(graph, remaining_edges.frame, inferred)
    )


def _propagate_from_seeds(
    graph: Graph, weighted_edges: DataFrame, seeds: MaterializedTable
) -> DataFrame:
    """Return ``id, community`` for each ``id`` in ``weighted_edges`` that is reachable from ``seeds``."""
    initial_labels = weighted_edges.selectExpr(
        "id", "bigint(NULL) AS community"
    ).distinct()
    frontier, frontier_size = seeds.frame, seeds.rows
    with MergeOnReadTable(initial_labels, ["id"]) as labels, graph.lookup.pinned(
        weighted_edges, "nbr"
    ) as pinned_edges:
        while frontier_size:
            unlabelled = labels.frame.filter("community IS NULL").select("id")
            new_labels = unlabelled.join(
                _majority_vote(
                    graph, pinned_edges, _with_inferred_vote_weight(frontier)
                ),
                "id",
            )
            frontier_size = labels.update(
                new_labels, frontier_size, reached="count_if(_fresh)"
            ).metrics["reached"]
            frontier = labels.fresh
        return labels.frame.dropna()


def _with_inferred_vote_weight(inferred: DataFrame) -> DataFrame:
    return inferred.selectExpr("id", "community", f"{_INFERRED} AS trust")


def _majority_vote(
    graph: Graph, weighted_edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``id, community`` by weighted neighbour vote, breaking ties by the smallest community id."""
    votes = graph.attach(weighted_edges, labels, "nbr").groupBy("id", "nbr_community")
    vote_totals = votes.agg(expr("-sum(weight * nbr_trust) AS rank")).groupBy("id")
    return vote_totals.agg(
        expr("min(struct(rank, nbr_community)).nbr_community AS community")
    )


def infer_communities(
    graph: Graph, memberships: DataFrame, output: str
) -> TrainingResult:
    """Return ``id, actual, predicted`` for vertices whose community is missing or held out for evaluation.

    The report, written as the ``quality`` table, gives the ``accuracy`` on the held-out ``rows``.
    """
    communities = vertex_communities(graph, memberships)
    inferred = propagate_communities(graph, communities.filter(~held_out("id")))
    target_vertices = graph.for_all_vertices(communities.toDF("id", "actual")).filter(
        held_out("id") | isnull("actual")
    )
    predictions = materialize(
        target_vertices.join(inferred.toDF("id", "predicted"), "id", "left")
    )
    report = predictions.selectExpr(
        "count(actual) AS rows",
        "try_divide(count_if(actual = predicted), count(actual)) AS accuracy",
    )
    return TrainingResult(predictions, publish_report(report, output, "quality"))
