"""Encode whole documents with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain, count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tiescope.llm.arrays import lengths_to_offsets, element_row_indices
from tiescope.llm.texts import SPACE, from_byte_buffer, to_byte_buffer, text_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Size of the chunk of text within which words are deduplicated before encoding.
_SHARED_BYTES = 48 * 1024 * 1024
# Approximate amount of text passed to each tokenizer call.
_BYTES_PER_CALL = 2048
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Words of Latin, Greek or Cyrillic letters, which the standard pre-tokenizer does not split further.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+$"
# A byte-level vocabulary maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    The content travels with the job, so executors do not need the file.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class TokenBatch(NamedTuple):
    """Flattened token ``ids`` for the texts in ``rows``, with each text's offsets into them in ``bounds``.

    When spans are requested, ``starts`` and ``ends`` hold each token's code point offsets within its text.
    """

    rows: slice
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


class Encoder:
    """Batch encoder that produces the same ids and offsets as running the tokenizer on each whole text.

    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    Byte-level BPE never merges across words, so in that case each distinct word is encoded once per batch.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._by_words = _is_plain_byte_bpe(tokenizer)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, spans: bool = False) -> Iterator[TokenBatch]:
        """Tokenize non-null texts, yielding one ``TokenBatch`` per slice of rows."""
        encode_fn = self._encode_words if self._by_words else self._encode_texts
        for chunk in text_slices(texts, _SHARED_BYTES):
            for tokens in encode_fn(texts[chunk], spans):
                yield tokens._replace(
                    rows=slice(
                        chunk.start + tokens.rows.start, chunk.start + tokens.rows.stop
                    )
                )

    def _encode_texts(self, texts: pa.Array, spans: bool) -> Iterator[TokenBatch]:
        for rows in text_slices(texts):
            encodings = [
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts[rows].to_pylist()
            ]
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                self.id_type,
            )
            offsets = chain.from_iterable(encoding.offsets for encoding in encodings)
            char_spans = np.fromiter(offsets, (np.int64, 2)).T if spans else ()
            yield TokenBatch(
                rows, ids, lengths_to_offsets(list(map(len, encodings))), *char_spans
            )

    def _encode_words(self, texts: pa.Array, spans: bool) -> Iterator[TokenBatch]:
        slices = text_slices(texts)
        word_chunks = [_pretokenize(texts[rows]) for rows in slices]
        words = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_distinct(words.dictionary)
        chunk_offsets = lengths_to_offsets(list(map(len, word_chunks)))
        for rows, start, stop in zip(slices, chunk_offsets, chunk_offsets[1:]):
            ids = to_byte_buffer(ids_by_word.take(words.indices[start:stop]))[0].view(
                self.id_type
            )
            data, text_offsets = to_byte_buffer(texts[rows])
            byte_offsets = lengths_to_offsets(self._token_bytes[ids])
            token_bounds = np.searchsorted(byte_offsets, text_offsets)
            yield TokenBatch(
                rows,
                ids,
                token_bounds,
                *(_char_spans(data, byte_offsets, token_bounds) if spans else ()),
            )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed into a binary value of ``id_type`` elements."""
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_plain, kind="stable")
        num_plain = int(is_plain.sum())
        words = words.take(order).view(pa.string())
        encodings = chain(
            self._merge_only(words[:num_plain]),
            self._split_and_merge(words[num_plain:]),
        )
        ids = np.fromiter(chain.from_iterable(encodings), self.id_type)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_byte_buffer(words)[1]
        )
        return from_byte_buffer(ids, offsets * self.id_type.itemsize).take(
            np.argsort(order, kind="stable")
        )

    def _merge_only(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode words directly with the BPE model, which is three times as fast as the full tokenizer pipeline."""
        code_points = count(0x100)
        tokenize = self._tokenizer.model.tokenize
        alphabet = "".join(
            chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
            for byte in range(256)
        )
        for rows in text_slices(words, _BYTES_PER_CALL):
            data, offsets = to_byte_buffer(words[rows])
            decoded = codecs.charmap_decode(data, "strict", alphabet)[0]
            yield [
                token.id
                for start, stop in pairwise(offsets.tolist())
                for token in tokenize(decoded[start:stop])
            ]

    def _split_and_merge(self, words: pa.Array) -> Iterator[list[int]]:
        for rows in text_slices(words, _BYTES_PER_CALL):
            yield self._tokenizer.encode(
                words[rows].to_pylist(), is_pretokenized=True, add_special_tokens=False
            ).ids


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that applies only standard pre-tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Split where the standard pre-tokenizer always does: before a word's leading space or trailing period or comma."""
    data, offsets = to_byte_buffer(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    next_bytes = data[spaces + 1]
    split_mask[
        spaces[
            (next_bytes > SPACE) & ~np.isin(next_bytes, list(_UNICODE_SPACE_LEAD_BYTES))
        ]
    ] = True
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    split_mask[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    split_mask[offsets] = True
    return from_byte_buffer(data, np.flatnonzero(split_mask))


def _char_spans(
    data: np.ndarray, byte_offsets: np.ndarray, token_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token ``byte_offsets`` to code point spans. A span includes any character the token partly covers."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation), byte_offsets
    )
    text_starts = char_offsets[token_bounds[:-1]][
        element_row_indices(np.diff(token_bounds))
    ]
    return (
        char_offsets[:-1] - is_continuation[byte_offsets[:-1]] - text_starts,
        char_offsets[1:] - text_starts,
    )
