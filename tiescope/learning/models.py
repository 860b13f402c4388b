"""Model training, persistence, inference and evaluation.

Examples have feature columns, a nullable ``label`` and a ``held_out`` flag. Only labelled rows
that are not held out are used for training. Each job writes ``model`` to its ``output`` directory,
along with a ``quality`` table of metrics computed on the labelled held-out rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tiescope.plans.scratch import materialize, store
from tiescope.sources.sinks import write_table

logger = logging.getLogger(__name__)

# Ids divisible by this value are held out from training.
HOLD_OUT_EVERY = 5
_L2_REGULARIZATION = 1e-3
_MAX_LOGGED_ROWS = 20
_TRAIN_FILTER = "NOT held_out AND label IS NOT NULL"
_TEST_FILTER = "held_out AND label IS NOT NULL"


@dataclass(frozen=True)
class TrainingResult:
    """The predictions and summary report produced by a training job."""

    predictions: DataFrame
    report: DataFrame


def held_out(id_column: str) -> Column:
    """Return a boolean column that is true for ids in the deterministic test split."""
    return expr(f"({id_column}) % {HOLD_OUT_EVERY} = 0")


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], *estimators: Estimator
) -> PipelineModel:
    """Fit a pipeline that assembles ``feature_cols`` into a ``features`` vector, then runs the estimators in order."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            *estimators,
        ]
    ).fit(train_df)


def constant_model(prediction: float) -> PipelineModel:
    """Return a model that always predicts ``prediction``, as a fallback for degenerate training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double('{prediction}') AS prediction FROM __THIS__"
            )
        ]
    )


def save_model(model: PipelineModel, output: str) -> None:
    """Save the model in a job's output directory."""
    model.write().overwrite().save(f"{output}/model")


def predict(df: DataFrame, output: str) -> DataFrame:
    """Add ``prediction`` using the model saved in ``output``; for a classifier it is the probability of label 1."""
    scored = PipelineModel.load(f"{output}/model").transform(df)
    prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*df.columns, prediction.alias("prediction"))


def publish_report(report: DataFrame, output: str, name: str) -> DataFrame:
    """Write a small report as a table and log its rows."""
    published = write_table(report, output, name)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s", name, [row.asDict() for row in published.take(_MAX_LOGGED_ROWS)]
        )
    return published


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], output: str
) -> TrainingResult:
    """Train a logistic regression on a 0/1 label. The report has ``rows``, ``auc``, and model and baseline log loss."""
    dataset = store(
        examples,
        known=f"count_if({_TRAIN_FILTER})",
        positive=f"count_if({_TRAIN_FILTER} AND label = 1)",
    )
    train_count = dataset.metrics["known"]
    positive_count = dataset.metrics["positive"]
    if 0 < positive_count < train_count:
        base_rate = positive_count / train_count
        model = fit(
            dataset.frame.filter(_TRAIN_FILTER),
            feature_cols,
            LogisticRegression(regParam=_L2_REGULARIZATION, tol=1e-5),
        )
    else:
        base_rate = (positive_count + 1) / (train_count + 2)
        model = constant_model(base_rate)
    save_model(model, output)
    scored = materialize(predict(dataset.frame, output).drop(*feature_cols))
    return TrainingResult(
        scored,
        publish_report(
            _evaluate_classifier(scored.filter(_TEST_FILTER), base_rate),
            output,
            "quality",
        ),
    )


def train_regressor(
    examples: DataFrame, feature_cols: Sequence[str], output: str
) -> TrainingResult:
    """Train a linear regression on a numeric label. The report has ``rows``, ``rmse`` and ``baseline_rmse``."""
    train_label = f"if({_TRAIN_FILTER}, label, NULL)"
    dataset = store(
        examples,
        mean=f"coalesce(avg({train_label}), 0)",
        varies=f"min({train_label}) < max({train_label})",
    )
    mean = dataset.metrics["mean"]
    if dataset.metrics["varies"]:
        save_model(
            fit(
                dataset.frame.filter(_TRAIN_FILTER),
                feature_cols,
                LinearRegression(regParam=_L2_REGULARIZATION),
            ),
            output,
        )
    else:
        save_model(constant_model(mean), output)
    scored = predict(dataset.frame, output).drop(*feature_cols)
    report = scored.filter(_TEST_FILTER).selectExpr(
        "count(*) AS rows",
        "sqrt(avg(pow(label - prediction, 2))) AS rmse",
        f"sqrt(avg(pow(label - double('{mean}'), 2))) AS baseline_rmse",
    )
    return TrainingResult(scored, publish_report(report, output, "quality"))


def _evaluate_classifier(test_df: DataFrame, base_rate: float) -> DataFrame:
    log_loss = "avg(-ln(greatest(if(label = 1, {0}, 1 - {0}), 1e-15)))"
    auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(test_df)
    return test_df.selectExpr(
        "count(*) AS rows",
        f"if(min(label) < max(label), double('{auc}'), NULL) AS auc",
        f"{log_loss.format('prediction')} AS log_loss",
        f"{log_loss.format(f'double({base_rate})')} AS baseline_log_loss",
    )
