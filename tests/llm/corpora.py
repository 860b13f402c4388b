"""Small test corpora and reference implementations of shared text operations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "aa": "ka lo mi tu ne ra shi po".split(),
    "bb": "sch ung ber keit öff ach ver zu".split(),
    "cc": "да ни ко сто про ль ще ва".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "12 34 -- !!",
    "ÉCOLE École école ß İ 漢字かな 😀😀 é",
    "a\x00b\x1cc d   e  f \u0085g\n\n\nh  ",
    "it's they'RE we'll ...a., 'd <|endoftext|> x's.",
    "z" * 5000,
    "ab" * 3000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def create_documents_df(spark, texts):
    return frame(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
