"""Scan documents for license notices and SPDX identifier tags.

An Aho-Corasick automaton matches all phrases and tags in a single pass over the normalized words, so
matching ignores case, punctuation and line breaks within a notice. The expression following each tag
is then parsed and evaluated. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tiescope.llm import license_terms
from tiescope.llm.license_terms import RESTRICTIONS, UNKNOWN, Terms
from tiescope.llm.texts import ALPHANUMERIC, SPACE, split_words, with_text_metrics

SPDX_TAG = "spdx license identifier"
# Common notice phrases mapped to their license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "cc0 1 0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}

_RESULT_SCHEMA = (
    "n_words BIGINT, findings ARRAY<STRUCT<word: BIGINT, phrase: STRING, label: STRING>>, labels ARRAY<STRING>,"
    " license STRING, restriction DOUBLE"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])
)


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    text: Column | str = "text",
) -> DataFrame:
    """Detect licenses and add the columns ``n_words, findings, labels, license, restriction``.

    ``findings`` holds the zero-based start index (``word``), ``phrase`` and ``label`` of every notice,
    plus one entry per license named in a tag. ``labels`` holds the sorted distinct labels. All notices
    and tags in a text apply together: ``license`` is the most restrictive one and ``restriction`` is
    its score, from 0 to 1. A phrase nested in a longer notice or an expression is reported but does not
    affect either value. Malformed expressions and unrecognized licenses are treated as ``unknown``.

    Ties go to the license whose name sorts last. Text with no findings, including null or empty text,
    gets a null ``license`` and restriction 0. Long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with these names are overwritten.
    """
    phrases = {
        _normalize_phrase(phrase): (phrase, label)
        for phrase, label in {**notices, SPDX_TAG: UNKNOWN}.items()
    }
    if not all(pattern.strip() for pattern in phrases):
        raise ValueError("every notice needs at least one word")
    return with_text_metrics(
        documents, text, partial(_scan_batch, phrases=phrases), _RESULT_SCHEMA
    )


class _PhraseMatch(NamedTuple):
    word: int
    stop: int
    phrase: str
    label: str


def _normalize_phrase(phrase: str) -> str:
    """Convert a phrase to an automaton pattern: one character per byte, with a space on both sides of each word."""
    return b" ".join(
        [b"", *phrase.encode().translate(ALPHANUMERIC).split(), b""]
    ).decode("latin-1")


def _scan_batch(
    texts: pa.Array, phrases: Mapping[str, tuple[str, str]]
) -> pa.StructArray:
    automaton = ahocorasick.Automaton()
    for pattern, (phrase, label) in phrases.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, phrase, label))
    automaton.make_automaton()
    words = split_words(texts, ALPHANUMERIC)
    matches_by_row = defaultdict(list)
    for end, (word_count, phrase, label) in automaton.iter(
        " " + words.joined.tobytes().decode("latin-1")
    ):
        stop = int(words.offsets.searchsorted(end))
        row = int(words.bounds.searchsorted(stop)) - 1
        stop -= int(words.bounds[row])
        if stop >= word_count:
            matches_by_row[row].append(
                _PhraseMatch(stop - word_count, stop, phrase, label)
            )
    findings = [[] for _ in range(len(texts))]
    terms = [(0.0, None)] * len(texts)
    for row, matches in matches_by_row.items():
        findings[row], terms[row] = _resolve_findings(
            texts[row].as_buffer().to_pybytes(), matches
        )
    restrictions, licenses = zip(*terms)
    labels = pa.array(
        [sorted({label for _, _, label in row_findings}) for row_findings in findings],
        pa.list_(pa.string()),
    )
    columns = [
        words.counts,
        pa.array(findings, _FINDINGS_TYPE),
        labels,
        pa.array(licenses, pa.string()),
        restrictions,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "findings", "labels", "license", "restriction"]
    )


def _resolve_findings(
    text: bytes, matches: list[_PhraseMatch]
) -> tuple[list[tuple[int, str, str]], Terms]:
    """Return the sorted findings for one text and the most restrictive terms that apply to it."""
    findings = [
        (match.word, match.phrase, match.label)
        for match in matches
        if match.phrase != SPDX_TAG
    ]
    spans = [
        (
            match.word,
            match.stop,
            Terms(RESTRICTIONS.get(match.label, RESTRICTIONS[UNKNOWN]), match.label),
        )
        for match in matches
        if match.phrase != SPDX_TAG
    ]
    if tags := [match for match in matches if match.phrase == SPDX_TAG]:
        for start, stop, labels, terms in _parse_spdx_tags(text, tags):
            findings += [(start, SPDX_TAG, label) for label in labels]
            spans.append((start, stop, terms))
    applicable_terms, max_stop = [], 0
    for _, stop, terms in sorted(spans, key=lambda span: (span[0], -span[1])):
        if stop > max_stop:
            applicable_terms.append(terms)
            max_stop = stop
    return sorted(findings), max(applicable_terms)


def _parse_spdx_tags(
    text: bytes, tags: list[_PhraseMatch]
) -> Iterator[tuple[int, int, set[str], Terms]]:
    """Yield ``(start, stop, families, terms)`` per tag. The word range covers the tag and its expression."""
    in_word = np.frombuffer(text.translate(ALPHANUMERIC) + b" ", np.uint8) != SPACE
    word_ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
    decoded_text = text.decode("latin-1")
    separator_pattern = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
    stop = 0
    for tag in tags:
        if tag.word < stop:
            continue
        start = separator_pattern.match(decoded_text, word_ends[tag.stop - 1]).end()
        tokens, end = license_terms.tokenize_expression(decoded_text, start)
        stop = int(word_ends.searchsorted(end, "right"))
        try:
            postfix = license_terms.to_postfix(tokens)
            terms, license_ids = license_terms.evaluate(
                postfix
            ), license_terms.extract_license_ids(postfix)
        except ValueError:
            terms, license_ids = Terms(RESTRICTIONS[UNKNOWN], UNKNOWN), [UNKNOWN]
        yield tag.word, stop, set(map(license_terms.family, license_ids)), terms
