from __future__ import annotations

import random

import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import frame, get_executed_plan, collect_sorted_rows
from tiescope.llm.decontamination import (
    contamination,
    contamination_in_index,
    drop_contaminated,
)
from tiescope.llm.phrase_index import build_index, search
from tiescope.plans.scratch import materialize

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def contains_subsequence(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def naive_matching_spans(words, item_words, window, slop):
    width = min(len(item_words), window or len(item_words))
    phrases = (
        [
            item_words[offset : offset + width]
            for offset in range(len(item_words) - width + 1)
        ]
        if item_words
        else []
    )
    matches = {
        (start, stop)
        for phrase in phrases
        for start in range(len(words))
        for stop in range(start + width, min(start + width + slop, len(words)) + 1)
        if contains_subsequence(words[start:stop], phrase)
        and not contains_subsequence(words[start + 1 : stop], phrase)
        and not contains_subsequence(words[start : stop - 1], phrase)
    }
    merged_spans = []
    for start, stop in sorted(matches):
        if merged_spans and start < merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], stop)
        else:
            merged_spans.append([start, stop])
    return merged_spans


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(4, 0, 300), (None, 2, 10**6), (3, 1, 10**6)]
)
def test_search_matches_brute_force_scan(
    spark, no_broadcast, window, slop, block_bytes
):
    rng = random.Random(slop)
    texts = EDGE_CASE_TEXTS + [
        " ".join(rng.choices("a A b c d é".split(), k=rng.randrange(40)))
        for _ in range(40)
    ]
    items = EDGE_CASE_TEXTS[:7] + [
        ", ".join(rng.choices("a b c d é q".split(), k=size)) for size in range(1, 9)
    ]
    index_df = materialize(
        build_index(create_documents_df(spark, texts), segment_bytes=200)
    )
    matches_df = search(
        index_df,
        frame(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        window,
        slop,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(matches_df.drop("segment", "origin")) == [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in naive_matching_spans(
            tokenize_words(text), tokenize_words(item), window, slop
        )
    ]


def test_query_blocks_reuse_one_index_shuffle(spark):
    texts = [generate_text(seed, 30) for seed in range(4)]
    index_df = materialize(build_index(create_documents_df(spark, texts)))
    matches_df = search(
        index_df, frame(spark, list(enumerate(texts)), BENCHMARK_SCHEMA), block_bytes=1
    )
    assert sorted(row[2:] for row in collect_sorted_rows(matches_df)) == [
        (i, i, 0, 30) for i in range(4)
    ]
    plan = get_executed_plan(matches_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FlatMapGroupsInArrow"),
        plan.count("- Exchange hashpartitioning(segment"),
    ) == (4, 1)


def test_live_broadcasts_are_limited_to_wave_blocks(spark, monkeypatch):
    live_counts = [0]
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy

    def track_calls(func, delta):
        def wrapper(*args):
            live_counts.append(live_counts[-1] + delta)
            return func(*args)

        return wrapper

    monkeypatch.setattr(SparkContext, "broadcast", track_calls(original_broadcast, 1))
    monkeypatch.setattr(Broadcast, "destroy", track_calls(original_destroy, -1))
    texts = [generate_text(seed, 30) for seed in range(5)]
    index_df = materialize(build_index(create_documents_df(spark, texts)))
    matches_df = search(
        index_df,
        frame(spark, list(enumerate(texts)), BENCHMARK_SCHEMA),
        block_bytes=1,
        wave_blocks=2,
    )
    assert live_counts == [0, 1, 2, 1, 0, 1, 2, 1, 0, 1]
    assert sorted(row[2:] for row in collect_sorted_rows(matches_df)) == [
        (i, i, 0, 30) for i in range(5)
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(0, 15, "bb")
    benchmark_df = frame(
        spark,
        [(7, item), (7, item), (10, item.upper()[:-1].replace("Ö", "ö")), (None, "x")],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (1, f"{generate_text(1, 285)} {item}"),
        (2, f"{item} {generate_text(1, 286)}"),
        (3, " ".join(item.split()[:12])),
        (3, item),
        (3, item),
        (4, f"{generate_text(2, 400_000)} {item}"),
        (5, None),
        (None, "x"),
    ]
    documents_df = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"digest": lit(1), "document": lit("clash")}
    )
    assert collect_sorted_rows(
        contamination(documents_df, benchmark_df).drop("spans")
    ) == [
        (1, 300, 15, [7, 10], True),
        (2, 301, 15, [7, 10], False),
        (3, 12, 0, [], False),
        (3, 15, 15, [7, 10], True),
        (3, 15, 15, [7, 10], True),
        (4, 400_015, 15, [7, 10], False),
        (5, 0, 0, [], False),
        (None, 1, 1, [], True),
    ]
    assert collect_sorted_rows(drop_contaminated(documents_df, benchmark_df)) == [
        (*rows[i], 1, "clash") for i in (1, 2, 5, 6)
    ]


def test_empty_tables(spark):
    benchmark_df = frame(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    assert contamination(create_documents_df(spark, []), benchmark_df).count() == 0
    assert collect_sorted_rows(
        contamination(create_documents_df(spark, ["some words"]), benchmark_df.limit(0))
    ) == [(0, 2, 0, [], [], False)]


def test_saved_index_can_be_reused_for_new_benchmarks(spark, tmp_path):
    build_index(
        create_documents_df(spark, ["One two, three four", "five six", None])
    ).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    benchmark_df = frame(spark, [(7, "two THREE")], BENCHMARK_SCHEMA)
    report_df = contamination_in_index(index_df, benchmark_df).drop("spans")
    assert collect_sorted_rows(report_df) == [
        (0, 4, 2, [7], True),
        (1, 2, 0, [], False),
        (2, 0, 0, [], False),
    ]
