"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last filters ``docs`` and preserves
its schema. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

Null and empty texts are dropped no later than the language stage, and duplicate rows are reduced to one
by the deduplication stage. If passed directly to a later stage, null and empty texts are treated as the
same empty text. Nulls in other columns are preserved. Extra columns pass through unchanged, regardless
of name, until packing drops them. Long texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tiescope.llm import decontamination, languages, packing, quality, simhash
from tiescope.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIN_QUALITY,
    packing_manifest,
    read_table,
)
from tiescope.plans.scratch import scratch_scope, store

# Spark's default batch sizes assume small rows. These are tuned for documents and apply unless already set on the session.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * 1024 * 1024,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_batch_settings(stage: Stage) -> Stage:
    """Apply any unset ``BATCH_SETTINGS`` before the stage runs. They stay set because its result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in BATCH_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_settings
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on ``labels``. If no document is labeled, keep them all."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.terms:
        return docs
    scored_df = quality.score_quality(_nest_documents(docs), model)
    return scored_df.filter(col("quality_score") >= MIN_QUALITY).select("document.*")


@_with_batch_settings
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in any language that appears in the ``lang`` column of ``docs``.

    Thresholds are per language, so no language is dropped for having a large character set or many documents.
    If ``lang`` has no labels, languages cannot be identified and only texts with no letters are dropped.
    """
    filters = languages.fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = languages.identify_languages(_nest_documents(docs), filters)
    return identified_df.filter("lang_known").select("document.*")


@_with_batch_settings
def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_with_batch_settings
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% overlap with ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@_with_batch_settings
def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its IDs and position."""
    return packing_manifest(packing.pack_documents(docs, END_OF_DOCUMENT_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_kind),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet for the next stage to read.

    The session's original batch size settings are restored on exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    keys_to_unset = [key for key in BATCH_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for _, stage in STAGES:
            with scratch_scope() as scope:
                previous_checkpoint, checkpoint = checkpoint, scope.keep(
                    store(stage(spark, docs, sf_dir))
                )
            docs = checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
    finally:
        for key in keys_to_unset:
            spark.conf.unset(key)
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``text``, so operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")
