"""Churn prediction from per-vertex graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiescope.graph import Graph
from tiescope.learning.models import TrainingResult, held_out, train_classifier
from tiescope.operators.degrees import strengths
from tiescope.operators.triangles import local_clustering


def churn_features(graph: Graph) -> DataFrame:
    """Return ``id`` and the churn model's feature columns for every vertex."""
    graph = graph.stored()
    metrics = graph.for_all_vertices(
        strengths(graph).join(local_clustering(graph), "id", "left")
    ).fillna(0)
    return metrics.selectExpr(
        "id",
        "log1p(degree) AS log_degree",
        "log1p(out_strength) AS log_sent",
        "log1p(in_strength) AS log_received",
        "log1p(triangles) AS log_triangles",
        "clustering",
        "double(degree = 0) AS is_isolated",
        "double(degree = 1) AS is_leaf",
    )


def predict_churn(graph: Graph, labels: DataFrame, output: str) -> TrainingResult:
    """Train on ``id, churned`` labels, one per id, and predict ``id, held_out, score`` for every vertex."""
    features = churn_features(graph)
    examples = features.join(
        labels.selectExpr("id", "double(churned) AS label"), "id", "left"
    )
    result = train_classifier(
        examples.withColumn("held_out", held_out("id")), features.columns[1:], output
    )
    return TrainingResult(
        result.predictions.selectExpr("id", "held_out", "prediction AS score"),
        result.report,
    )
