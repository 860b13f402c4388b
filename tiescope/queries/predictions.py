"""Machine learning queries on the graph. Each writes a report and any trained model to its output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.learning import churn, propagation, roles, ties
from tiescope.plans.scratch import new_output_path
from tiescope.sources.tables import TableReader


def predict_churn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the churn probability of each vertex."""
    tables = TableReader(spark, data_dir)
    output = output or new_output_path(spark, "churn")
    return churn.predict_churn(
        tables.weighted_graph(), tables["vertex_outcomes"], output
    ).predictions


def predict_new_ties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each candidate pair forms an edge (link prediction)."""
    tables = TableReader(spark, data_dir)
    output = output or new_output_path(spark, "new-ties")
    return ties.predict_new_ties(
        tables.unweighted_graph(), tables["pair_outcomes"], output
    ).predictions


def predict_tie_strength(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict tie strength from structural features and return predicted and actual values for held-out edges."""
    output = output or new_output_path(spark, "tie-strength")
    training_result = ties.predict_tie_strength(
        TableReader(spark, data_dir).weighted_graph(), output
    )
    return training_result.predictions.filter("held_out").drop("held_out")


def infer_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer communities for unassigned vertices and for a labelled subset held out for evaluation."""
    tables = TableReader(spark, data_dir)
    output = output or new_output_path(spark, "inference")
    return propagation.infer_communities(
        tables.unweighted_graph(), tables["memberships"], output
    ).predictions


def vertex_roles(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster vertices into structural roles."""
    output = output or new_output_path(spark, "roles")
    return roles.vertex_roles(
        TableReader(spark, data_dir).unweighted_graph(), output, count
    ).predictions
