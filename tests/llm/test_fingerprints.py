from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_by_key, frame, collect_sorted_rows
from tiescope.llm.fingerprints import fingerprint, likeness, phrases


def splitmix64(value: int) -> int:
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def naive_parse_level(symbols: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Compute the next parse level of (hash, byte length) symbols without vectorization."""
    runs = [
        (symbol_hash, [size for _, size in run])
        for symbol_hash, run in groupby(symbols, lambda symbol: symbol[0])
    ]
    labels = [symbol_hash for symbol_hash, _ in runs]
    for _ in range(4):
        bits = [
            0,
            *(
                next(bit for bit in range(64) if (left ^ right) >> bit & 1)
                for left, right in pairwise(labels)
            ),
        ]
        labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
    local_maxima = [
        i for i in range(2, len(runs) - 1) if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    next_level = []
    for phrase in (
        runs[start:stop] for start, stop in pairwise([0, *local_maxima, len(runs)])
    ):
        terms = (
            splitmix64(symbol_hash ^ len(sizes) << 32) * (splitmix64(i) | 1)
            for i, (symbol_hash, sizes) in enumerate(phrase, 1)
        )
        next_level.append(
            (splitmix64(sum(terms)), sum(sum(sizes) for _, sizes in phrase))
        )
    return next_level


def test_phrases_match_reference_parser(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 7 * seed, "cc") for seed in range(25)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        symbols, level = [(byte, 1) for byte in (text or "").encode()], 0
        while len(symbols) > min(level, 1):
            symbols, level = naive_parse_level(symbols), level + 1
            spans = pairwise(accumulate((size for _, size in symbols), initial=0))
            expected += [
                (doc_id, level, *span, symbol_hash)
                for span, (symbol_hash, _) in zip(spans, symbols)
            ]
    actual = collect_sorted_rows(
        phrases(create_documents_df(spark, texts), min_level=1)
    )
    assert [(*row[:-1], row[-1] % 2**64) for row in actual] == expected


def test_each_level_reconstructs_text_and_hashes_identify_content(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed, "bb") for seed in range(12)),
    ]
    levels, content_by_hash = defaultdict(list), {}
    for row in sorted(
        phrases(
            create_documents_df(spark, texts).withColumn("name", lit("clash")),
            min_level=1,
        ).collect()
    ):
        content = texts[row.doc_id].encode()[row.start : row.stop]
        levels[row.doc_id, row.level].append(content)
        assert content_by_hash.setdefault(row.name, content) == content
    assert {doc_id for doc_id, _ in levels} == {
        doc_id for doc_id, text in enumerate(texts) if text
    }
    for (doc_id, level), parts in levels.items():
        assert b"".join(parts) == texts[doc_id].encode()
        assert len(levels.get((doc_id, level + 1), [])) <= len(parts) / 2


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(0, 1500)
    prefixes = [generate_text(seed, 30)[:seed] for seed in range(0, 90, 7)]
    texts = [
        f"{prefix}{passage}{generate_text(len(prefix), 9, 'bb')}" for prefix in prefixes
    ]
    interior_phrases = [set() for _ in texts]
    for row in (
        phrases(create_documents_df(spark, texts), min_level=1)
        .filter("level <= 4")
        .collect()
    ):
        shift = len(prefixes[row.doc_id])
        margin = 8 * 3**row.level
        start, stop = row.start - shift, row.stop - shift
        if margin <= start and stop <= len(passage) - margin:
            interior_phrases[row.doc_id].add((row.level, start, stop, row.name))
    assert (
        all(actual == interior_phrases[0] for actual in interior_phrases)
        and sum(level == 4 for level, *_ in interior_phrases[0]) > 50
    )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 5001,
        "ba" * 3000,
        generate_text(1, 300_000),
        generate_text(1, 300_000) + ".",
    ] * 2
    fingerprints = collect_by_key(
        create_documents_df(spark, texts)
        .repartition(3)
        .select("doc_id", fingerprint("text"))
    )
    assert len(
        {(text or "", fingerprints[doc_id]) for doc_id, text in enumerate(texts)}
    ) == len(set(fingerprints.values()))
    assert len(set(fingerprints.values())) == len({text or "" for text in texts})
    assert create_documents_df(spark, []).select(fingerprint("text")).collect() == []


def test_likeness_estimates_jaccard_similarity_of_phrases(spark):
    base = generate_text(0, 900)
    variants = [
        base[: len(base) * quarters // 4] + generate_text(1, 900 - 225 * quarters, "bb")
        for quarters in range(5)
    ]
    hashes_by_doc = defaultdict(set)
    for row in phrases(create_documents_df(spark, variants), min_level=2).collect():
        hashes_by_doc[row.doc_id].add(row.name)
    expected = [
        len(hashes_by_doc[doc_id] & hashes_by_doc[4])
        / len(hashes_by_doc[doc_id] | hashes_by_doc[4])
        for doc_id in range(5)
    ] + [1, 0, 1]
    rows = [
        *((base, variant) for variant in variants),
        (None, ""),
        ("", "a"),
        ("a", "a"),
    ]
    similarity_df = frame(spark, rows, "one STRING, other STRING").select(
        likeness(fingerprint("one"), fingerprint("other"))
    )
    assert [row[0] for row in similarity_df.collect()] == pytest.approx(
        expected, abs=0.1
    )
