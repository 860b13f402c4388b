"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from tests import networks
from tests.odd_tables import write_tables
from tests.support import collect_by_key, create_graph, create_memberships_df, run_sql
from tiescope.learning import churn, models, propagation, ties
from tiescope.queries import predictions, sql
from tiescope.sources.tables import TableReader


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return TableReader(spark, str(folder))


def check_classifier(scored_pdf: pd.DataFrame, label_col: str, output_dir) -> None:
    labeled_pdf = scored_pdf[scored_pdf[label_col].notna()].astype({label_col: bool})
    test_pdf = labeled_pdf[labeled_pdf.held_out]
    base_rate = labeled_pdf[~labeled_pdf.held_out][label_col].mean()
    positive_scores = test_pdf.score[test_pdf[label_col]].to_numpy()
    negative_scores = test_pdf.score[~test_pdf[label_col]].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    log_loss, baseline_loss = (
        -np.log(np.where(test_pdf[label_col], prob, 1 - prob)).mean()
        for prob in (test_pdf.score, base_rate)
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and auc >= 0.68
        and log_loss < baseline_loss
    )
    assert tuple(pd.read_parquet(output_dir / "quality").iloc[0]) == approx(
        (len(test_pdf), auc, log_loss, baseline_loss), abs=1e-3
    )


def test_predicts_churn_without_label_leakage(spark, folder, tables, tmp_path):
    scores_pdf = predictions.predict_churn(spark, str(folder), str(tmp_path)).toPandas()
    outcomes_pdf = pd.read_parquet(folder / "vertex_outcomes.parquet")
    check_classifier(
        scores_pdf.merge(outcomes_pdf, how="left", on="id", validate="1:1"),
        "churned",
        tmp_path,
    )
    assert (scores_pdf.held_out == (scores_pdf.id % 5 == 0)).all()

    graph = tables.weighted_graph()
    expected = approx(dict(zip(scores_pdf.id, scores_pdf.score)))
    assert (
        collect_by_key(
            models.predict(churn.churn_features(graph), str(tmp_path)).select(
                "id", "prediction"
            )
        )
        == expected
    )
    flipped_labels_df = tables["vertex_outcomes"].withColumn(
        "churned", expr("churned <> (id % 5 = 0)")
    )
    assert (
        collect_by_key(
            churn.predict_churn(
                graph, flipped_labels_df, str(tmp_path)
            ).predictions.select("id", "score")
        )
        == expected
    )


def test_predicts_new_ties(spark, folder, tmp_path):
    scores_pdf = predictions.predict_new_ties(
        spark, str(folder), str(tmp_path)
    ).toPandas()
    scored_pdf = pd.read_parquet(folder / "pair_outcomes.parquet").merge(
        scores_pdf, how="outer", on="pair_id", validate="1:1"
    )
    check_classifier(scored_pdf, "linked", tmp_path)
    assert (
        scored_pdf.held_out == (np.minimum(scored_pdf.src, scored_pdf.dst) % 5 == 0)
    ).all()


def test_predicts_tie_strength_without_target_leakage(tables, tmp_path):
    graph = tables.weighted_graph()
    result = ties.predict_tie_strength(graph, str(tmp_path / "first"))
    predictions_pdf = result.predictions.toPandas().sort_values(["src", "dst"])
    test_pdf = predictions_pdf[predictions_pdf.held_out]
    rmse, baseline_rmse = (
        np.sqrt(((test_pdf.actual - predicted) ** 2).mean())
        for predicted in (
            test_pdf.predicted,
            predictions_pdf.actual[~predictions_pdf.held_out].mean(),
        )
    )
    assert rmse <= 0.9 * baseline_rmse
    assert tuple(result.report.first()) == approx((len(test_pdf), rmse, baseline_rmse))

    perturbed_graph = graph.with_edges(
        graph.edges.withColumn("w_fwd", expr("if(src % 5 = 0, 999, w_fwd)"))
    )
    retrained_pdf = ties.predict_tie_strength(
        perturbed_graph, str(tmp_path / "second")
    ).predictions.toPandas()
    np.testing.assert_allclose(
        retrained_pdf.sort_values(["src", "dst"]).predicted, predictions_pdf.predicted
    )


def test_infers_held_out_communities(spark, folder, tmp_path):
    inferred_pdf = predictions.infer_communities(
        spark, str(folder), str(tmp_path)
    ).toPandas()
    test_pdf = inferred_pdf[inferred_pdf.actual.notna()]
    accuracy = (test_pdf.actual == test_pdf.predicted).mean()
    assert accuracy >= 0.6 and (test_pdf.id % 5 == 0).all()
    assert tuple(pd.read_parquet(tmp_path / "quality").iloc[0]) == approx(
        (len(test_pdf), accuracy)
    )


def test_held_out_labels_are_not_propagated(spark, tmp_path):
    graph = create_graph(spark, [*networks.path([1, 5, 2]), (10, 11)], isolated=[3])
    result = propagation.infer_communities(
        graph, create_memberships_df(spark, {1: 7, 5: 8, 10: 9, 99: 1}), str(tmp_path)
    )
    assert collect_by_key(result.predictions) == {
        5: (8, 7),
        2: (None, 7),
        10: (9, None),
        11: (None, None),
        3: (None, None),
    }


def test_vertex_roles_form_compact_clusters(spark, folder, tmp_path):
    statement = """SELECT id, log10(degree) AS a, log10(1 + triangles) AS b, clustering, log10(neighbor_degree) AS c
        FROM structure"""
    features = (
        run_sql(sql.build_statement(sql.GRAPH, sql.COHESION, statement), folder)
        .to_pandas()
        .set_index("id")
    )
    roles = (
        predictions.vertex_roles(spark, str(folder), str(tmp_path))
        .toPandas()
        .set_index("id")
        .role[features.index]
    )
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(roles).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (
        len(centroids) == 6
        and (squared_distances.argmin(axis=1) == roles).mean() >= 0.95
    )
    assert (
        squared_distances[np.arange(len(roles)), roles].sum()
        <= 0.35 * (scaled_features**2).to_numpy().sum()
    )
    report = pd.read_parquet(tmp_path / "roles").sort_values("role")
    np.testing.assert_allclose(report.iloc[:, 2:], features.groupby(roles).mean())
    assert list(report["size"]) == list(roles.value_counts().sort_index())


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (predictions.predict_churn, 3),
        (predictions.predict_new_ties, 3),
        (predictions.predict_tie_strength, 1),
        (predictions.vertex_roles, 2),
    ],
)
def test_returns_finite_predictions_with_insufficient_training_data(
    spark, tmp_path, query, rows
):
    minimal_tables = {
        "vertices": [(5, "a"), (6, None), (7, "c"), (None, "d")],
        "arcs": [(5, 6, None), (5, 5, -1.0), (6, 99, 1.0)],
        "vertex_outcomes": [(6, True), (7, None), (99, False)],
        "pair_outcomes": [(1, 5, 5, True), (2, 99, 6, None), (3, 6, 5, False)],
    }
    result_pdf = query(spark, str(write_tables(tmp_path, minimal_tables))).toPandas()
    assert len(result_pdf) == rows and np.isfinite(result_pdf.iloc[:, -1]).all()


def test_community_label_propagates_along_entire_path(spark):
    graph = create_graph(spark, [*networks.path(range(20)), (30, 31)])
    result_df = propagation.propagate_communities(
        graph, create_memberships_df(spark, {0: 7})
    )
    assert collect_by_key(result_df) == dict.fromkeys(range(1, 20), 7)
