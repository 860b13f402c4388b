from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_by_key, frame, get_executed_plan, collect_sorted_rows
from tiescope.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_TYPE,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tiescope.llm.tokenizer import read_tokenizer


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def count_tokens_by_section(spans, sections, rule):
    counts = {name: 0 for name, _, _ in sections}
    for token_start, token_end in spans:
        overlaps = {
            name: min(token_end, start + length) - max(token_start, start)
            for name, start, length in sections
        }
        overlaps = {
            name: overlap for name, overlap in overlaps.items() if overlap > 0
        } or {None: 1}
        if rule != "proportional":
            overlaps = {
                (
                    max(overlaps, key=overlaps.get)
                    if rule == "largest"
                    else next(iter(overlaps))
                ): 1
            }
        for name, overlap in overlaps.items():
            counts[name] = counts.get(name, 0) + overlap / sum(overlaps.values())
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_matches_brute_force_reference(spark, spans_of, rule):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate(
        EDGE_CASE_TEXTS + [generate_text(seed, 20, "bb") for seed in range(20)]
    ):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=12))
        rows.append(
            (
                doc_id,
                text,
                [
                    (str(i), boundaries[i], boundaries[i + 1] - boundaries[i])
                    for i in range(11)
                    if i % 4
                ],
            )
        )
    counts_df = count_tokens(
        frame(spark, rows, f"{DOCUMENTS_SCHEMA}, sections {SECTIONS_TYPE}"),
        "sections",
        rule,
    )
    expected = {
        (doc_id, name): count
        for doc_id, text, sections in rows
        for name, count in count_tokens_by_section(
            spans_of(text), sections, rule
        ).items()
    }
    assert collect_by_key(
        counts_df.select("doc_id", "section", "tokens"), 2
    ) == pytest.approx(expected)


def test_line_sections_cover_text_and_sum_to_document_total(spark, spans_of):
    texts = [*EDGE_CASE_TEXTS, "one\n\ntwo\nthree", "a line\n" * 20_000]
    counts_df = count_tokens(
        create_documents_df(spark, texts).withColumn("tokens", lit("clash")),
        line_sections(),
    )
    totals_df = counts_df.groupBy("doc_id").agg(
        F.sum("tokens"), F.max("doc_tokens"), expr("sum(stop - start)")
    )
    expected = {
        n: (len(spans_of(text)), len(spans_of(text)), len(text or "") or None)
        for n, text in enumerate(texts)
    }
    assert collect_by_key(totals_df) == expected
    lines_df = counts_df.filter(f"doc_id = {len(EDGE_CASE_TEXTS)}").select(
        "section", "start", "stop"
    )
    assert collect_sorted_rows(lines_df) == [
        ("1", 0, 4),
        ("2", 4, 5),
        ("3", 5, 9),
        ("4", 9, 14),
    ]
    assert "Exchange" not in get_executed_plan(counts_df)


def test_token_spanning_two_fields_is_counted_once(spark):
    documents = frame(
        spark,
        [(None, "inform", "ation", None)] * 2,
        "doc_id BIGINT, a STRING, b STRING, c STRING",
    )
    text, sections = concat_fields_with_sections(["a", "b", "c"], separator="")
    counts_df = count_tokens(documents, sections, text=text).select(
        "section", "tokens", "crossing", "doc_tokens"
    )
    assert collect_sorted_rows(counts_df) == sorted(
        [("a", 1, 1, 1), ("b", 0, 1, 1), ("c", 0, 0, 1)] * 2
    )


def test_invalid_sections_are_clipped_and_missing_sections_yield_one_row(spark):
    sections = [
        ("late", 5, 99),
        ("early", -4, 11),
        ("backwards", 9, -2),
        (None, 20, None),
    ]
    rows = [(1, "one two three", sections), (2, "one two", None), (3, None, [])]
    counts_df = count_tokens(
        frame(spark, rows, f"{DOCUMENTS_SCHEMA}, sections {SECTIONS_TYPE}"), "sections"
    )
    assert collect_sorted_rows(counts_df.drop("crossing", "doc_tokens")) == [
        (1, "backwards", 13, 13, 0),
        (1, "early", 0, 7, 2),
        (1, "late", 7, 13, 1),
        (1, None, 13, 13, 0),
        (2, None, None, None, 2),
        (3, None, None, None, 0),
    ]
    assert count_tokens(create_documents_df(spark, []), line_sections()).count() == 0
