from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_by_key, frame, get_executed_plan
from tiescope.llm import quality
from tiescope.llm.additive_model import BoostingParams, fit_additive_model
from tiescope.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps, a pipe-delimited list, or a repeated phrase."""
    words = generate_text(seed, 40 + seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:4] * 20)][
        seed % 3
    ]


def test_pairwise_terms_learn_feature_interactions():
    rows = np.random.default_rng(0).random((6000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.5)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(rows[4000:]) > 0.5) == labels[4000:])

    pairwise, additive = (
        fit_additive_model(rows[:4000], labels[:4000], BoostingParams(pairs=pairs))
        for pairs in (1, 0)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracy(pairwise) > 0.95 and accuracy(additive) < 0.6


def test_main_effects_recover_true_probabilities():
    rng = np.random.default_rng(1)
    rows = rng.random((20_000, 3))
    true_probs = 1 / (1 + np.exp(-(2 * np.sin(6 * rows[:, 0]) + 3 * rows[:, 1] - 1.5)))
    model = fit_additive_model(rows, (rng.random(len(rows)) < true_probs).astype(float))
    assert np.abs(model.probabilities(rows) - true_probs).mean() < 0.04


def naive_best_tree(rows, gradients, hessians, node_mask, split_orders):
    """Return the gain and per-row predictions of the best tree over the rows in ``node_mask``.

    Each candidate tree splits on the features of one entry of ``split_orders``, in order.
    """
    trees = []
    for feature, *remaining in split_orders:
        for threshold in np.unique(rows[:, feature]):
            child_masks = [
                node_mask & (rows[:, feature] <= threshold),
                node_mask & (rows[:, feature] > threshold),
            ]
            weights = [
                gradients[mask].sum() / (hessians[mask].sum() + 1)
                for mask in child_masks
            ]
            leaves = [
                (weight * gradients[mask].sum(), weight * mask)
                for weight, mask in zip(weights, child_masks)
            ]
            subtrees = (
                [
                    naive_best_tree(rows, gradients, hessians, mask, [remaining])
                    for mask in child_masks
                ]
                if remaining
                else leaves
            )
            # Single-feature trees split greedily; two-feature trees look ahead to the next split.
            gain = sum(
                gain for gain, _ in (leaves if remaining == [feature] else subtrees)
            )
            trees.append((gain, sum(values for _, values in subtrees)))
    return max(trees, key=lambda tree: tree[0])


def test_additive_model_matches_naive_boosted_trees():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 5, (400, 3)).astype(float)
    labels = (
        rng.random(400)
        < 0.1 + 0.05 * rows[:, 1] + 0.5 * ((rows[:, 0] > 1) ^ (rows[:, 2] > 2))
    ).astype(float)
    log_odds, root_mask = np.full(
        400, np.log((labels.sum() + 1) / (401 - labels.sum()))
    ), np.ones(400, bool)

    def fit_tree(feature_a, feature_b):
        probs = 1 / (1 + np.exp(-log_odds))
        return naive_best_tree(
            rows,
            labels - probs,
            probs * (1 - probs),
            root_mask,
            [(feature_a, feature_b), (feature_b, feature_a)],
        )

    for feature in [0, 1, 2] * 4:
        log_odds += 0.3 * fit_tree(feature, feature)[1]
    best_pair = max(
        [(0, 1), (0, 2), (1, 2)], key=lambda features: fit_tree(*features)[0]
    )
    for _ in range(3):
        log_odds += 0.3 * fit_tree(*best_pair)[1]
    model = fit_additive_model(
        rows,
        labels,
        BoostingParams(rounds=4, pairs=1, pair_rounds=3, learning_rate=0.3),
    )
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-12
    )


@pytest.mark.parametrize(
    ("marks", "expected"),
    [((0, 1), 0.5), ((1,), 1), ((0,), 0)],
    ids=["both", "good", "bad"],
)
def test_handles_conflicting_or_single_class_labels(spark, marks, expected):
    documents = create_documents_df(
        spark, [generate_text(seed, 30) for seed in range(40)]
    )
    model = fit_quality_model(
        documents,
        frame(
            spark,
            [(seed, label) for seed in range(40) for label in marks],
            LABELS_SCHEMA,
        ),
    )
    scores = collect_by_key(score_quality(documents, model).drop("text"))
    assert scores == pytest.approx(dict.fromkeys(range(40), expected), abs=0.02)


def test_text_features_match_hand_computed_values():
    features = extract_text_features(
        pa.array(["a a", "", "A a a a a | extraordinary!\n", "a"])
    )
    assert not features[1].any()
    assert dict(zip(FEATURE_NAMES, features[2])) == pytest.approx(
        {
            "capitals": 1 / 27,
            "letters": 18 / 27,
            "digits": 0,
            "stops": 0,
            "exclamations": 1 / 27,
            "symbols": 1 / 27,
        }
        | {
            "line_breaks": 1 / 27,
            "words": 7,
            "word_length": 20 / 7,
            "short_words": 6 / 7,
            "long_words": 1 / 7,
        }
        | {
            "letterless_words": 1 / 7,
            "distinct_words": 3 / 7,
            "commonest_word": 5 / 7,
            "doubled_words": 4 / 7,
        }
        | {"repeated_triples": 2 / 7}
    )


def test_classifies_held_out_documents(spark):
    texts = [
        generate_text(seed, 40 + seed) if seed % 2 else generate_low_quality_text(seed)
        for seed in range(400)
    ]
    label_rows = [(seed, seed % 2) for seed in range(300)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (9999, 0),
    ]
    documents = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    ).withColumn("quality_score", lit("clash"))
    model = fit_quality_model(
        documents.union(documents), frame(spark, label_rows, LABELS_SCHEMA)
    )
    scored_df = score_quality(documents, model)
    scores = collect_by_key(scored_df.drop("text"))
    assert all((scores[seed] >= 0.7) == seed % 2 for seed in range(300, 400))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[400] == scores[401]
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_fit_collects_at_most_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda rows, labels, settings: len(rows)
    )
    documents = frame(
        spark,
        [(seed % 50, generate_text(seed, 5)) for seed in range(200)],
        DOCUMENTS_SCHEMA,
    )
    assert (
        fit_quality_model(
            documents,
            frame(spark, [(seed, 1) for seed in range(500)], LABELS_SCHEMA),
            max_rows=20,
        )
        == 20
    )


def test_handles_empty_input(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_key(
        score_quality(create_documents_df(spark, ["words"]), model).drop("text")
    ) == {0: 0.5}
    assert score_quality(create_documents_df(spark, []), model).collect() == []
