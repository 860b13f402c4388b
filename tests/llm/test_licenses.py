from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, tokenize_words
from tests.support import collect_by_key, get_executed_plan
from tiescope.llm.license_terms import (
    RESTRICTIONS,
    evaluate,
    family,
    tokenize_expression,
    to_postfix,
)
from tiescope.llm.licenses import NOTICES, scan_licenses


def evaluate_expression(expression):
    return evaluate(to_postfix(tokenize_expression(expression)[0]))


def combine(sides):
    (left, left_restriction), operator, (right, right_restriction) = sides
    return f"({left} {operator} {right})", (max if operator == "AND" else min)(
        left_restriction, right_restriction
    )


LICENSES = st.sampled_from(["MIT", "GPL-3.0+", "CC0-1.0", "CC-BY-NC-SA-4.0", "MPL-2.0"])
EXPRESSIONS = st.recursive(
    LICENSES.map(lambda license_id: (license_id, RESTRICTIONS[family(license_id)])),
    lambda children: st.tuples(children, st.sampled_from(["AND", "OR"]), children).map(
        combine
    ),
)


@given(EXPRESSIONS)
def test_restriction_matches_expression_tree_evaluation(case):
    assert evaluate_expression(case[0]).restriction == case[1]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("MIT OR GPL-3.0 AND AGPL-3.0", (0.1, "MIT")),
        ("(MIT OR GPL-3.0) and AGPL-3.0 */", (0.8, "AGPL-3.0")),
        (
            "Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            (0.4, "GPL-2.0 WITH Classpath-exception-2.0"),
        ),
        ("GPL-2.0 WITH Other-exception -->", (0.7, "GPL-2.0 WITH Other-exception")),
        ("LicenseRef-Own. The text goes on", (0.9, "LicenseRef-Own")),
        ("(" * 5000 + "0BSD" + ")" * 5000, (0.1, "0BSD")),
    ],
    ids=range(6),
)
def test_operator_precedence_and_license_exceptions(expression, expected):
    assert evaluate_expression(expression) == expected


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "()", "(MIT OR ISC) WITH Other"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_finds_all_occurrences_of_license_notices(spark):
    rng = random.Random(0)
    fragments = [*NOTICES, "CC", "By", "bye", "ALL", "rights", "é", "public"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", ".\n", ""]) for _ in range(12)
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by starts",
        "filler " * 500_000 + "cc by",
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, texts).withColumn("labels", lit("clash"))
    )
    assert get_executed_plan(scanned_df).count(
        "by_slices("
    ) == 1 and "Exchange" not in get_executed_plan(scanned_df)
    for doc_id, (n_words, findings) in collect_by_key(
        scanned_df.select("doc_id", "n_words", "findings")
    ).items():
        words = tokenize_words(texts[doc_id])
        expected = [
            (start, phrase, label)
            for start, word in enumerate(words)
            if word != "filler"
            for phrase, label in NOTICES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (n_words, list(map(tuple, findings))) == (len(words), sorted(expected))


def test_most_restrictive_license_takes_precedence(spark):
    cases = {
        "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0\nint x;": (
            ["cc-by", "cc-by-nc", "mit"],
            "MIT",
            0.1,
        ),
        "SPDX-License-Identifier: MIT\nAll rights reserved.": (
            ["mit", "reserved"],
            "reserved",
            1.0,
        ),
        "spdx-license-identifier: (MIT OR\nApache-2.0)": (["unknown"], "unknown", 0.9),
        "the GNU Lesser General Public License": (["gpl", "lgpl"], "lgpl", 0.5),
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: BSD-2-Clause": (
            ["bsd", "mit"],
            "MIT",
            0.1,
        ),
        "SPDX-License-Identifier: BSD-2-Clause\nSPDX-License-Identifier: MIT": (
            ["bsd", "mit"],
            "MIT",
            0.1,
        ),
        None: ([], None, 0.0),
    }
    documents_df = create_documents_df(spark, cases)
    assert collect_by_key(
        scan_licenses(documents_df).drop("text", "n_words", "findings")
    ) == dict(enumerate(cases.values()))
    assert scan_licenses(documents_df.union(documents_df)).filter(
        "restriction >= 0"
    ).count() == 2 * len(cases)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
