"""A quality classifier: an additive model over features that detect spam, lists, all-caps text and repetition.

Features are language-independent and computed on the full text. The model is trained on a
bounded sample of labelled documents; scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from tiescope.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tiescope.llm.arrays import element_row_indices, row_sums, mix64
from tiescope.llm.texts import (
    NON_BLANK,
    TokenizedWords,
    to_byte_buffer,
    apply_text_udf,
    split_words,
)
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import store

MAX_TRAINING_ROWS = 200_000
# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": rb"[A-Z]",
    "letters": rb"[A-Za-z\x80-\xFF]",
    "digits": rb"[0-9]",
    "stops": rb"[.,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#$%&*+<=>@\\^_`|~{}\[\]]",
    "line_breaks": rb"\n",
}
# Feature names, in the same order as the model's terms.
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams | None = None,
    key: str = "doc_id",
    text: Column | str = "text",
    label: str = "quality",
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, sampled by key hash.

    Null keys, labels other than 0 and 1, and labels with no matching document are skipped. For duplicate
    keys, the labels are averaged and only one text is used. With no training data every score is 0.5,
    and with single-class labels every score is close to that class.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    texts = documents.select(key, text).toDF("key", "text")
    matched_labels = (
        valid_labels.groupBy("key")
        .agg(avg("label").alias("label"))
        .join(texts.select("key").distinct(), "key")
    )
    sample = store(matched_labels.orderBy(xxhash64("key"), "key").limit(max_rows))
    features = apply_text_udf("text", _extract_feature_lists, "ARRAY<DOUBLE>").alias(
        "signals"
    )
    with_features = lookup_join(texts, sample.frame, "key", size=sample.size).select(
        "key", "label", features
    )
    examples = (
        with_features.groupBy("key", "label")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("key")
    )
    sample.discard()
    feature_matrix = (
        examples["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), settings)


def score_quality(
    documents: DataFrame, model: AdditiveModel, text: Column | str = "text"
) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, replacing any column of that name.

    Null text is scored as empty text, whose features are all 0. Long texts are not truncated.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    return documents.withColumn(
        "quality_score",
        apply_text_udf(text, partial(_predict_scores, model=model), "DOUBLE"),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return the feature matrix for non-null texts: one row per text, with columns in ``FEATURE_NAMES`` order."""
    features = _compute_byte_features(texts) | _compute_word_features(
        split_words(texts, NON_BLANK)
    )
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)


def _predict_scores(texts: pa.Array, model: AdditiveModel) -> pa.Array:
    return pa.array(model.probabilities(extract_text_features(texts)))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    ).cast(pa.list_(pa.float64()))


def _bytes_in_class(byte_class: bytes) -> list[int]:
    return list(b"".join(re.findall(byte_class, bytes(range(256)))))


def _compute_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    counts = np.bincount(
        np.repeat(np.arange(len(texts)) << 8, sizes) + data, minlength=len(texts) << 8
    )
    frequencies = counts.reshape(len(texts), 256) / np.maximum(sizes, 1)[:, None]
    return {
        name: frequencies[:, _bytes_in_class(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }


def _compute_word_features(words: TokenizedWords) -> dict[str, np.ndarray]:
    """Compute word-level features. All except ``words`` are normalized by the text's word count."""
    word_ids = words.encoded()[0].astype(np.uint64)
    rows = element_row_indices(words.counts)
    lengths = np.diff(words.offsets) - 1
    num_texts = len(words.counts)
    is_letter = np.isin(np.arange(256), _bytes_in_class(_BYTE_CLASSES["letters"]))
    distinct_counts, mode_counts = _distinct_and_mode_counts(rows, word_ids, num_texts)
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    same_text = rows[2:] == rows[:-2]
    trigram_hashes = mix64(mix64(word_ids[:-2] << 32 | word_ids[1:-1]) ^ word_ids[2:])[
        same_text
    ]
    totals = {
        "word_length": row_sums(lengths, words.bounds),
        "short_words": row_sums(lengths <= 3, words.bounds),
        "long_words": row_sums(lengths >= 12, words.bounds),
        "letterless_words": row_sums(
            ~is_letter[words.joined[words.offsets[:-1]]], words.bounds
        ),
        "distinct_words": distinct_counts,
        "commonest_word": mode_counts,
        "doubled_words": np.bincount(rows[1:][repeats_previous], minlength=num_texts),
        "repeated_triples": np.maximum(words.counts - 2, 0)
        - _distinct_and_mode_counts(rows[2:][same_text], trigram_hashes, num_texts)[0],
    }
    return {"words": words.counts} | {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }


def _distinct_and_mode_counts(
    rows: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the number of distinct values and the count of the most frequent value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    pairs, pair_counts = np.unique(rows << 32 | codes, return_counts=True)
    mode_counts = np.zeros(texts, np.int64)
    np.maximum.at(mode_counts, pairs >> 32, pair_counts)
    return np.bincount(pairs >> 32, minlength=texts), mode_counts
