"""Tests for the report queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    collect_sorted_rows,
    run_sql,
)
from tiescope.llm import queries
from tiescope.llm.queries import read_table
from tiescope.plans.scratch import materialize


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries.CONTAMINATION_SQL),
        (queries.license_report, queries.CORE_NOTICES_SQL),
        (queries.url_verdicts, queries.URL_RULES_SQL),
        (queries.secret_report, queries.SECRET_RULES_SQL),
    ],
    ids=["contamination", "licenses", "urls", "secrets"],
)
def test_rule_based_columns_match_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(statement, data_dir)
    assert_same_rows(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_embedding_deviations_match_reference_sql(spark, data_dir):
    actual_df = (
        queries.whitened_embeddings(spark, data_dir)
        .select("vec_id", "n", "deviation")
        .distinct()
    )
    assert_same_rows(actual_df.toArrow(), run_sql(queries.DEVIATIONS_SQL, data_dir))


def test_main_texts_match_article_elements(spark, data_dir):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_by_key(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )
    expected = {
        page_id: (extract_article(source), len(extract_article(source)))
        for page_id, source in pages.items()
    }
    assert (
        collect_by_key(
            queries.main_texts(spark, data_dir).select("page_id", "text", "n_chars")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("query", "table", "right"),
    [
        (queries.language_predictions, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, right):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({right}))").first()[0] > 0.97


def test_packed_lengths_match_token_counts_per_document(spark, data_dir):
    packed_lengths = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.sum("length") - 1)
    )
    assert collect_by_key(packed_lengths) == collect_by_key(
        queries.line_token_counts(spark, data_dir).groupBy("doc_id").sum("tokens")
    )


def test_pipeline_output_is_consistent_with_reports(spark, data_dir):
    output_ids = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct()
    duplicate_groups = queries.near_duplicates(spark, data_dir)
    contaminated_ids = (
        queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    labels = read_table(spark, data_dir, "labels")
    clean_ids = (
        duplicate_groups.filter("component_size = 1")
        .join(labels.filter("quality = 1"), "doc_id")
        .select("doc_id")
    )
    assert output_ids.intersect(
        contaminated_ids.union(labels.filter("quality = 0").select("doc_id"))
    ).isEmpty()
    assert (
        output_ids.join(duplicate_groups, "doc_id")
        .groupBy("component_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert clean_ids.subtract(contaminated_ids).subtract(output_ids).isEmpty()


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, tmp_path
):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([generate_text(0, 50), "—é—", "12 + 3", "", None])
    ]
    documents = frame(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, documents, str(tmp_path))
        )
        == rows[:2]
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    benchmark_text, texts = generate_text(900, 20), [
        generate_text(seed, 100) for seed in range(60)
    ]
    # Add synthetic low-quality and foreign-language texts for the first two stages to reject.
    texts += [text.upper().replace(" ", "!! ") for text in texts[:30]]
    texts += [
        generate_text(1, 100).translate(str.maketrans("aeiou", "wxyzq")),
        texts[5],
        f"{generate_text(901, 80)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, None if doc_id == 90 else "aa", "web")
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (None, generate_text(902, 100), None, None),
        *((100, text, None, None) for text in EDGE_CASE_TEXTS[:3]),
    ]
    conflicting_columns = dict.fromkeys(
        ["quality_score", "lang_pred", "document", "start"], lit("clash")
    )
    documents = frame(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    ).withColumns(conflicting_columns)
    labels = frame(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(90)],
        "doc_id BIGINT, quality INT",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    frame(spark, [(1, benchmark_text)], "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    filtered_df = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, filtered_df, str(tmp_path)))
        assert (
            filtered_df.columns == documents.columns
            and filtered_df.exceptAll(documents).isEmpty()
        )
    first_pieces = corpus_pipeline.pack_for_training(
        spark, filtered_df, str(tmp_path)
    ).filter("start = 0")
    assert collect_sorted_rows(first_pieces.select("doc_id")) == [
        *((doc_id,) for doc_id in range(60)),
        (None,),
    ]
    for name in corpus_pipeline.BATCH_SETTINGS:
        spark.conf.unset(name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert not any(
        spark.conf.get(name, None) for name in corpus_pipeline.BATCH_SETTINGS
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [2, 3, 3, None]),
        ("language", [2, 3, 3, None]),
        ("near_duplicates", [0, 2, 3, None]),
        ("decontamination", [0, 1, 2, 3, 3]),
        ("packing", [0, 1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (0, None),
        (1, ""),
        (2, generate_text(2, 150_000)),
        *[(3, generate_text(3, 90))] * 2,
        (None, generate_text(4, 90)),
    ]
    base_df = frame(
        spark,
        [(*row, "aa", None) for row in rows],
        "doc_id BIGINT, text STRING, lang STRING, source STRING",
    )
    documents = base_df.withColumns(
        dict.fromkeys(["lang_known", "identity", "document", "length"], lit("clash"))
    )
    labels = frame(
        spark, [(0, 0), (1, 0), (2, 1), (3, 1)], "doc_id BIGINT, quality INT"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    frame(
        spark, [(1, generate_text(4, 90))], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, str(tmp_path))
    retained_df = result.filter(
        "start = 0"
        if name == "packing"
        else "lang_known = 'clash' AND document = 'clash'"
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(retained_df.select("doc_id"))
    ] == kept
