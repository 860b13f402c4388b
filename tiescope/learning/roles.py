"""Structural role discovery: clustering vertices by local structure, regardless of their location in the graph."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql.functions import avg, col, expr

from tiescope.graph import Graph
from tiescope.learning.models import (
    TrainingResult,
    constant_model,
    fit,
    predict,
    publish_report,
    save_model,
)
from tiescope.operators.triangles import local_structure
from tiescope.plans.scratch import store

FEATURES = ("log_degree", "log_triangles", "clustering", "log_neighbor_degree")


def vertex_roles(
    graph: Graph, output: str, num_roles: int = 6, seed: int = 1
) -> TrainingResult:
    """Return ``id, degree, triangles, role`` for non-isolated vertices, using k-means on standardised features.

    The report, written as the ``roles`` table, gives each role's size and mean feature values.
    """
    features = store(
        local_structure(graph).selectExpr(
            "id",
            "degree",
            "triangles",
            "log10(degree) AS log_degree",
            "log10(1 + triangles) AS log_triangles",
            "clustering",
            "log10(mean_neighbor_degree) AS log_neighbor_degree",
        ),
        varied=" OR ".join(f"min({name}) < max({name})" for name in FEATURES),
    )
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True
    )
    kmeans = KMeans(
        featuresCol="standardised", k=num_roles, seed=seed, maxIter=100, tol=1e-2
    )
    model = (
        fit(features.frame, FEATURES, scaler, kmeans)
        if features.metrics["varied"]
        else constant_model(0)
    )
    save_model(model, output)
    assignments = predict(features.frame, output).withColumn(
        "role", col("prediction").cast("bigint")
    )
    report = assignments.groupBy("role").agg(
        expr("count(*) AS size"), *(avg(name).alias(name) for name in FEATURES)
    )
    return TrainingResult(
        assignments.select("id", "degree", "triangles", "role"),
        publish_report(report, output, "roles"),
    )
