"""Tests for secret detection and redaction. All keys, tokens and passwords here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import inline, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_by_key, frame, get_executed_plan
from tiescope.llm import queries
from tiescope.llm.secrets import (
    ALPHABET,
    fit_secret_model,
    generate_training_samples,
    log_ratio,
    redact_secrets,
    scan_secrets,
)

SAMPLES_SCHEMA = "sample STRING, secret BOOLEAN"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def naive_log_likelihood(value, samples, order):
    transition_counts, total = defaultdict(Counter), 0
    for padded in (" " * order + sample for sample in samples):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                transition_counts[padded[pos - length : pos]][padded[pos]] += 1
    padded = " " * order + value
    for pos in range(order, len(padded)):
        prob = 1 / len(ALPHABET)
        for counts in (
            transition_counts[padded[pos - length : pos]] for length in range(order + 1)
        ):
            prob = (0.8 * counts[padded[pos]] + (0.2 * counts.total() + 50) * prob) / (
                counts.total() + 50
            )
        total += math.log(prob)
    return total


def key(seed):
    rng = random.Random(seed)
    charset = rng.choice(
        [
            ALPHABET[:62],
            ALPHABET[:64],
            "0123456789ABCDEF",
            string.ascii_lowercase + string.digits,
        ]
    )
    return "".join(rng.choices(charset, k=rng.randint(24, 44)))


def identifier(seed):
    words = re.findall("[a-z]+", generate_text(seed, 5))
    styles = [
        *(separator.join(words) for separator in "_-/"),
        "_".join(words).upper(),
        "".join(map(str.title, words)),
    ]
    return styles[seed % len(styles)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_training_samples(
            create_documents_df(spark, [generate_text(seed, 400) for seed in range(40)])
        )
    )


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "Api_Key",
        "PASSWORD",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "AKIA",
    ]
    parts += ["0123abcd", "deadbeef", "ZZZZ777", "a.b-c_d/e+f=", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=200)) for _ in range(300)),
    ]
    texts += [
        "token=password = abcdefghijkl",
        "apikey:AKIA" + "0" * 16,
        "😀 secret='0123456789abcdef' " * 30_000,
    ]
    create_documents_df(spark, texts).withColumn("secrets", lit("clash")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.secret_report(spark, str(tmp_path))
    actual = collect_by_key(report)
    assert len(actual) == len(texts) and not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(report)
    )
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        *counts, digest, reported_spans = actual[doc_id]
        expected = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(expected.encode()).hexdigest()
        assert (
            ",".join(
                span
                for span in reported_spans.split(",")
                if not span.startswith("random")
            )
            == expected
        )


def test_assignment_match_includes_name_but_only_value_is_redacted(spark, model):
    scanned_df = scan_secrets(
        create_documents_df(spark, ["😀 Token = 'zzzz.zzzz.zzzz'"]), model
    )
    (span,) = scanned_df.first().secrets
    assert (span.kind, span.match_start, span.start, span.end) == ("assign", 2, 11, 25)
    assert redact_secrets(scanned_df, "<>").first().text == "😀 Token = '<>'"


@pytest.mark.parametrize("order", [1, 2])
def test_log_ratios_match_naive_markov_models(spark, order):
    keys = [*map(key, range(300)), key(0)]
    identifiers = [*map(identifier, range(300))]
    rows = [
        *((sample, True) for sample in keys),
        *((sample, False) for sample in identifiers),
    ]
    fitted_model = fit_secret_model(
        frame(
            spark,
            [*rows, (None, True), ("", False), ("unlabelled", None)],
            SAMPLES_SCHEMA,
        ),
        order,
    )
    values = [
        "",
        key(1000),
        key(1001),
        identifier(1000),
        identifier(1004),
        "".join(map(key, range(2000, 2300))),
    ]
    expected = {
        v: naive_log_likelihood(v, keys, order)
        - naive_log_likelihood(v, identifiers, order)
        for v in values
    }
    scored_df = frame(spark, [(value,) for value in values], "value STRING").select(
        "value", log_ratio("value", fitted_model)
    )
    assert collect_by_key(scored_df) == pytest.approx(expected, abs=0.02, rel=1e-5)


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    keys = [*map(key, range(300))]
    non_secrets = [*map(identifier, range(500, 800)), "-" * 70, "4111111111111111"]
    texts = [f"😀 see {value}, ka" for value in keys + non_secrets]
    spans = (
        scan_secrets(create_documents_df(spark, texts), model, rules=[])
        .select("doc_id", inline("secrets"))
        .collect()
    )
    flagged = {texts[span.doc_id][span.start : span.end] for span in spans}
    assert flagged <= set(keys) and len(flagged) >= 0.98 * len(keys)


def test_redaction_masks_exactly_the_detected_spans(spark, model):
    def mask_spans(text, spans):
        secret_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        runs = groupby(range(len(text)), secret_positions.__contains__)
        return "".join(
            "<>" if is_secret else "".join(text[pos] for pos in run)
            for is_secret, run in runs
        )

    rng = random.Random(1)
    parts = [
        "token=",
        " ",
        "\n",
        "😀",
        "AKIA" + "Z" * 14,
        "0123456789abcdef",
        "a.b",
        key(3),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=size % 40)) for size in range(200)),
    ]
    texts += [key(1), key(1), "😀 secret='0123456789abcdef' " * 20_000]
    scanned_df = scan_secrets(create_documents_df(spark, texts), model).withColumn(
        "start", lit("clash")
    )
    redacted_df = redact_secrets(scanned_df, "<>")
    actual = collect_by_key(redacted_df.select("doc_id", "text", "secrets"))
    assert redacted_df.columns == scanned_df.columns and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(redacted_df)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][0] == (text and mask_spans(text, actual[doc_id][1]))
    assert (
        actual[len(texts) - 2][0] == "<>"
        and redact_secrets(scanned_df.limit(0)).isEmpty()
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark, model):
    documents = frame(spark, [(None, key(1))] * 2, "doc_id BIGINT, text STRING")
    assert [
        len(row.secrets) for row in scan_secrets(documents, model, rules=[]).collect()
    ] == [1, 1]
    assert scan_secrets(documents.limit(0), model).count() == 0
    assert set(
        fit_secret_model(
            generate_training_samples(documents.limit(0)), order=1
        ).evidence
    ) == {0}
