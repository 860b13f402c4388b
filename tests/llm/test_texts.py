"""Tests that batched word splitting and encoding match processing each text individually."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, tokenize_words
from tiescope.llm.texts import ALPHANUMERIC, split_words
from tiescope.llm.tokenizer import Encoder, read_tokenizer

TEXTS = st.lists(
    st.text(st.sampled_from("ab Z.,'s\n\t  1é  　漢😀") | st.characters(codec="utf-8")),
    min_size=1,
)


@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    codes, vocabulary = words.encoded()
    assert vocabulary.take(codes).to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_and_spans_match_reference_tokenizer(vocabulary):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def assert_encodings_match(texts):
        actual = [
            (
                tokens.ids[start:stop].tolist(),
                list(zip(tokens.starts[start:stop], tokens.ends[start:stop])),
            )
            for tokens in encoder.encode(pa.array(texts), spans=True)
            for start, stop in zip(tokens.bounds, tokens.bounds[1:])
        ]
        expected = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        assert actual == [(encoding.ids, encoding.offsets) for encoding in expected]

    assert_encodings_match(
        [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 500)]
    )
    settings(max_examples=300, deadline=None)(given(TEXTS)(assert_encodings_match))()
