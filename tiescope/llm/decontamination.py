"""Detect and remove training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
)

from tiescope.llm.phrase_index import build_index, indexed_documents, search
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import materialize, store


def contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_denominator: int = 20,
    key: Column | str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, spans, contaminated`` for each row of ``documents_df``.

    ``benchmark_df`` must have ``item_id`` and ``text``. A word counts as a hit if it falls within a match
    (as defined by ``search``) of ``window`` consecutive words of an item. ``spans`` lists the matches as
    ``start, stop, item_id``, and ``items`` lists their distinct non-null IDs. A document is contaminated
    if at least ``1 / threshold_denominator`` of its words are hits.

    Null text has no words and is clean, and long texts are not truncated. Duplicate rows and keys are
    evaluated independently. Empty input produces no rows, and an empty benchmark marks every document
    as clean. No other columns of either table are read.
    """
    index = store(build_index(documents_df, key, text))
    report_df = materialize(
        contamination_in_index(
            index.frame, benchmark_df, window, slop, threshold_denominator
        )
    )
    index.discard()
    return report_df


def contamination_in_index(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Compute the ``contamination`` report from persisted ``build_index`` output, without rescanning the texts."""
    matches_df = search(index_df, benchmark_df, window, slop)
    document_keys = ["segment", "origin"]
    preceding_window = (
        Window.partitionBy(*document_keys)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding_window)), lit(0)
    )
    hits_df = (
        matches_df.withColumn("uncovered", newly_covered_words)
        .groupBy(*document_keys)
        .agg(
            expr("sum(uncovered) AS n_hit"),
            expr("collect_set(struct(start, stop, item_id)) AS spans"),
        )
    )
    report_df = indexed_documents(index_df).join(hits_df, document_keys, "left")
    return report_df.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(sort_array(array_compact(array_distinct(spans.item_id))), array()) AS items",
        "coalesce(sort_array(spans), array()) AS spans",
        f"({threshold_denominator} * n_hit >= n_words) IS TRUE AS contaminated",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    slop: int = 0,
    threshold_denominator: int = 20,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``documents_df`` that ``contamination`` does not flag, preserving all columns.

    Contamination depends only on the text, so its digest is the join key and no ID column is required.
    """
    digest = unhex(sha2(coalesce(col(text).cast("string"), lit("")), 224))
    report_df = contamination(
        documents_df, benchmark_df, window, slop, threshold_denominator, digest, text
    )
    contaminated_digests = store(
        report_df.filter("contaminated").selectExpr("doc_id AS digest").distinct()
    )
    keyed_df = documents_df.select(
        struct("*").alias("document"), digest.alias("digest")
    )
    return lookup_join(
        keyed_df,
        contaminated_digests.frame,
        "digest",
        "left_anti",
        size=contaminated_digests.size,
    ).select("document.*")
