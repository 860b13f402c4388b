from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import collect_by_key, frame, collect_sorted_rows, session_settings
from tiescope.llm.languages import fit_language_filters, identify_languages

EXAMPLES_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (f"{generate_text(seed, 200, lang)} {generate_text(0, 5)}", lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return fit_language_filters(
        frame(
            spark,
            [*rows, (None, "aa"), (generate_text(1, 50), None), ("123", "dd")],
            EXAMPLES_SCHEMA,
        )
    )


def identify(spark, filters, texts):
    documents_df = create_documents_df(spark, texts).withColumn("lang_pred", lit(0))
    predictions_df = identify_languages(documents_df, filters).select(
        "doc_id", "lang_pred", "lang_score"
    )
    return [
        prediction for _, prediction in sorted(collect_by_key(predictions_df).items())
    ]


def test_identifies_language_of_unseen_texts(spark, filters):
    langs = [lang for lang in SYLLABLES for _ in range(30)]
    predictions = identify(
        spark,
        filters,
        [generate_text(100 + seed, 3, lang).upper() for seed, lang in enumerate(langs)],
    )
    assert [lang for lang, _ in predictions] == langs and min(
        score for _, score in predictions
    ) > 0.7


def test_prediction_uses_full_text(spark, filters):
    [(lang, score)] = identify(
        spark,
        filters,
        [f"{generate_text(1, 150_000)} {generate_text(2, 300_000, 'bb')}"],
    )
    assert lang == "bb" and 0.6 < score < 0.8


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [*EDGE_CASE_TEXTS, "—…€ ²", "́", "٣", "—é—"]
    for text, (lang, score) in zip(texts, identify(spark, filters, texts)):
        assert (lang == "und") == (not any(map(str.isalpha, text or ""))), text
        assert 0 <= score <= (0 if lang == "und" else 1)


def test_scores_correct_for_false_positives_of_saturated_bloom_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.table.shape) < 0.9).astype(
        np.uint8
    )
    table = filters.table | noise
    false_positive_rates = np.append(
        (table & 1).mean() ** 3, filters.false_positives[1:]
    )
    saturated_filters = replace(
        filters, table=table, false_positives=false_positive_rates
    )
    unknown_text = "".join(random.Random(0).choices("jqwxyz ", k=3000))
    text = f"{generate_text(5, 300, 'bb')} {unknown_text}"
    assert identify(spark, saturated_filters, [text])[0][0] == "bb"
    assert (
        identify(
            spark, replace(saturated_filters, false_positives=np.zeros(3)), [text]
        )[0][0]
        == "aa"
    )
    assert identify(spark, filters, [unknown_text])[0][1] < 0.1


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    rows = [(letter * 6, f"lang-{letter}") for letter in "abcdefghijk"] + [
        ("kkkkkk", "lang-z")
    ]
    fitted_filters = fit_language_filters(frame(spark, rows, EXAMPLES_SCHEMA))
    assert [
        lang for lang, _ in identify(spark, fitted_filters, ["aaa", "jjjj", "kkk"])
    ] == ["lang-a", "lang-j", "lang-k"]


def test_empty_tables(spark, filters):
    assert identify(spark, filters, []) == []
    assert (
        identify(
            spark,
            fit_language_filters(frame(spark, [], EXAMPLES_SCHEMA)),
            ["words"] * 2,
        )
        == [("und", 0)] * 2
    )


def extract_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[start : start + n]
        for word in padded_words
        for n in (2, 3, 4, 5)
        for start in range(len(word) - n + 1)
    ]


def test_scores_match_exact_ngram_sets(spark):
    rows = [
        (generate_text(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(3)
    ]
    counts = defaultdict(Counter)
    for text, lang in rows:
        counts[lang].update(extract_ngrams(text))
    freqs = {
        lang: {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        for lang, lang_counts in counts.items()
    }
    max_freqs = {
        ngram: max(lang_freqs.get(ngram, 0) for lang_freqs in freqs.values())
        for ngram in sum(counts.values(), Counter())
    }
    ngram_sets = {
        lang: {
            ngram for ngram in lang_freqs if lang_freqs[ngram] >= max_freqs[ngram] / 4
        }
        for lang, lang_freqs in freqs.items()
    }
    texts = [
        f"{generate_text(seed, 900, lang)} {generate_text(seed, 30 * seed)}"
        for lang in SYLLABLES
        for seed in range(5, 15)
    ]
    fitted_filters = fit_language_filters(frame(spark, rows, EXAMPLES_SCHEMA))
    for text, (lang, score) in zip(texts, identify(spark, fitted_filters, texts)):
        exact_scores = {
            lang: np.mean([ngram in ngram_set for ngram in extract_ngrams(text)])
            for lang, ngram_set in ngram_sets.items()
        }
        assert lang == max(
            exact_scores, key=exact_scores.get
        ) and score == pytest.approx(exact_scores[lang], abs=0.03)
    expected_coverages = [
        sum(freqs[lang][ngram] for ngram in ngram_sets[lang] if counts[lang][ngram] > 1)
        for lang in sorted(ngram_sets)
    ]
    assert fitted_filters.coverages == pytest.approx(expected_coverages)


def generate_unspaced_text(seed, first=0x4E00):
    """Generate text in a synthetic language with a 3,000-character script and no spaces."""
    return "".join(
        chr(first + int(3000 * random.Random(f"{seed} {n}").random() ** 2))
        for n in range(150)
    )


@pytest.mark.parametrize("count", [100, 3000])
def test_keeps_language_with_large_character_set_at_any_corpus_size(
    spark, tmp_path, count
):
    texts = [
        (generate_text(seed, 60, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(50)
    ]
    texts += [
        (generate_unspaced_text(seed), "zz" if seed % 10 else None)
        for seed in range(count)
    ]
    unknown_texts = [
        (text, None)
        for seed in range(20)
        for text in (
            generate_text(seed, 60, "cc"),
            generate_unspaced_text(seed, 0xAC00),
        )
    ]
    rows = [(doc_id, *example) for doc_id, example in enumerate(texts + unknown_texts)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, frame(spark, rows, f"doc_id BIGINT, {EXAMPLES_SCHEMA}"), str(tmp_path)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(texts))
    ]


def test_filters_too_large_to_broadcast_give_same_predictions(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ] + [(generate_unspaced_text(0), "zz")]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_unspaced_text(0),
        generate_unspaced_text(1),
        *(generate_text(n // 2, 30, lang) for lang in SYLLABLES for n in range(20)),
    ]
    documents_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["lang_score", "digest", "row"], lit("clash"))
    )
    columns = ["doc_id", "digest", "lang_pred", "lang_score", "lang_known"]
    results = []
    for broadcast_limit in (10**6, 1000):
        with session_settings(
            spark, {"spark.tiescope.broadcastBytes": str(broadcast_limit)}
        ):
            fitted_filters = fit_language_filters(
                frame(spark, rows, EXAMPLES_SCHEMA), max_shard_slots=2048
            )
            assert fitted_filters.shard_count > 2 and (
                fitted_filters.table is None
            ) == (broadcast_limit == 1000)
            results.append(
                collect_sorted_rows(
                    identify_languages(documents_df, fitted_filters).select(columns)
                )
            )
    assert len(results[0]) == len(texts) and results[0] == results[1]
