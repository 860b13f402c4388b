"""Link prediction and tie strength regression from local structural features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiescope.graph import Graph, canonicalize_pairs
from tiescope.learning.models import (
    TrainingResult,
    held_out,
    train_classifier,
    train_regressor,
)
from tiescope.operators.contacts import compute_pair_metrics
from tiescope.operators.triangles import compute_edge_embeddedness
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import store
from tiescope.plans.sizes import estimate_max_size

_STRUCTURAL_FEATURES = {
    "log_common": "log1p(common)",
    "is_bridge": "double(common = 0)",
    "known_overlap": "coalesce(overlap, 0)",
    "root_overlap": "sqrt(coalesce(overlap, 0))",
    "log_lower_degree": "log1p(least(src_degree, dst_degree))",
    "log_higher_degree": "log1p(greatest(src_degree, dst_degree))",
}
_PAIR_FEATURES = {
    **_STRUCTURAL_FEATURES,
    "log_allocation": "log1p(allocation)",
    "already_linked": "double(is_linked)",
    "both_active": "double(least(src_degree, dst_degree) > 0)",
}


def new_tie_features(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Return ``candidates`` with ``src <= dst`` and link prediction features added; all are 0 for self-loops."""
    pairs = store(canonicalize_pairs(candidates).distinct())
    features = compute_pair_metrics(graph, pairs).selectExpr(
        "src", "dst", *_to_select_exprs(_PAIR_FEATURES)
    )
    canonicalized = candidates.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "* EXCEPT (src, dst)"
    )
    joined = lookup_join(
        canonicalized,
        features,
        ["src", "dst"],
        "left",
        size=estimate_max_size(features, pairs.rows),
    )
    return joined.fillna(0.0, list(_PAIR_FEATURES))


def predict_new_ties(
    graph: Graph, candidates: DataFrame, output: str
) -> TrainingResult:
    """Train on ``pair_id, src, dst, linked`` rows and predict ``pair_id, held_out, score`` for each."""
    examples = new_tie_features(
        graph, candidates.selectExpr("src", "dst", "pair_id", "double(linked) AS label")
    )
    result = train_classifier(
        examples.withColumn("held_out", held_out("src")), list(_PAIR_FEATURES), output
    )
    return TrainingResult(
        result.predictions.selectExpr("pair_id", "held_out", "prediction AS score"),
        result.report,
    )


def predict_tie_strength(graph: Graph, output: str) -> TrainingResult:
    """Regress ``log10(1 + weight)`` on unweighted features, giving ``src, dst, held_out, actual, predicted`` per edge."""
    examples = compute_edge_embeddedness(graph, graph.tie_weights).selectExpr(
        "src",
        "dst",
        "log10(1 + weight) AS label",
        *_to_select_exprs(_STRUCTURAL_FEATURES),
    )
    result = train_regressor(
        examples.withColumn("held_out", held_out("src")),
        list(_STRUCTURAL_FEATURES),
        output,
    )
    predictions = result.predictions.selectExpr(
        "src", "dst", "held_out", "label AS actual", "prediction AS predicted"
    )
    return TrainingResult(predictions, result.report)


def _to_select_exprs(features: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in features.items()]
