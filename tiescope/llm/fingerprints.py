"""Document fingerprinting using locally consistent parsing (Sahinalp and Vishkin, 1994).

A text's UTF-8 bytes are split into short phrases, each phrase is replaced by its content hash, and the
hashes are parsed recursively until one remains. Boundaries are chosen by deterministic coin tossing
(Cole and Vishkin, 1986), which depends on only a few neighbouring symbols. A passage therefore yields
the same phrases regardless of its position, except for a few at either end on each level.

A fingerprint is the root hash, which identifies the text, followed by a MinHash sketch of the
phrase hashes, which estimates the similarity of two texts. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    substr,
    transform,
    when,
    zip_with,
)

from tiescope.llm.arrays import element_row_indices, concat_ranges, mix64
from tiescope.llm.texts import (
    column_ddl,
    to_byte_buffer,
    apply_text_udf,
    text_slices,
    whole_text,
)

# Fingerprint layout: 16 hex digits for the root hash, then 2 ** _BIN_BITS sketch bins of 4 hex digits each.
_BIN_BITS = 7
_NAME_DIGITS = 16
_EMPTY_BIN = "0000"
# Skip level 1: its phrases are about three bytes long, so any two texts in the same language share many of them.
_FIRST_SKETCHED_LEVEL = 2
# Four rounds reduce 64-bit symbols to six labels, which limits a phrase to eleven symbols.
_COIN_TOSSING_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(1, 13, dtype=np.uint64)) | np.uint64(1)
_SLICE_BYTES = 256 * 1024


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as a fixed-length hex string.

    Null text is treated as empty, and long texts are not truncated.
    """
    return apply_text_udf(text, _compute_fingerprints, "STRING", _SLICE_BYTES)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """
    left, right = (
        col(value) if isinstance(value, str) else value for value in (left, right)
    )
    bins = (
        regexp_extract_all(substr(value, lit(_NAME_DIGITS + 1)), lit(".{4}"), 0)
        for value in (left, right)
    )
    match_flags = zip_with(
        *bins, lambda a, b: when(a != b, "-").when(a != _EMPTY_BIN, "+")
    )
    # Wrap the flags in a single-element array so they are evaluated once despite being referenced twice.
    wrapped_flags = array(array_join(match_flags, ""))
    similarity = transform(
        wrapped_flags, lambda flags: regexp_count(flags, lit("[+]")) / length(flags)
    )[0]
    return when(left == right, 1.0).otherwise(similarity)


def phrases(
    documents_df: DataFrame,
    min_level: int = 4,
    key: Column | str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return ``doc_id, level, start, stop, name`` for every phrase at ``min_level`` or above.

    ``start`` and ``stop`` are UTF-8 byte offsets. ``name`` is the phrase's content hash, so grouping by it
    finds shared passages. Phrase length roughly triples with each level. Null and empty texts produce no
    phrases, long texts are not truncated, and duplicate rows produce duplicate phrases. Empty input
    produces no rows, and no other columns are read.
    """
    texts_df = documents_df.select(key, whole_text(text)).toDF("doc_id", "text")
    schema = f"{column_ddl(texts_df, 'doc_id')}, level INT, start BIGINT, stop BIGINT, name BIGINT"
    return texts_df.mapInArrow(partial(_list_phrases, min_level=min_level), schema)


class _ParseLevel(NamedTuple):
    """The phrases at one level of the parse.

    ``rows`` holds the text indices and ``bounds`` each text's offsets into ``names`` (phrase hashes)
    and ``sizes`` (phrase lengths in bytes).
    """

    number: int
    rows: np.ndarray
    bounds: np.ndarray
    names: np.ndarray
    sizes: np.ndarray


def _parse_levels(texts: pa.Array) -> Iterator[_ParseLevel]:
    """Parse a batch of texts level by level. Texts reduced to a single phrase are excluded from later levels."""
    hashes, offsets = to_byte_buffer(texts)
    rows = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    sizes = np.ones(len(hashes), np.int32)
    for level_number in count(1):
        if not len(rows):
            return
        run_starts = _run_starts(hashes, offsets)
        symbols = hashes[run_starts]
        run_lengths = np.diff(run_starts, append=len(hashes)).astype(np.uint64)
        phrase_starts = _phrase_starts(symbols, np.searchsorted(run_starts, offsets))
        positions = concat_ranges(
            0 * phrase_starts, np.diff(phrase_starts, append=len(run_starts))
        )
        hash_terms = (
            mix64(symbols ^ run_lengths << 32) * _POSITION_MULTIPLIERS[positions]
        )
        hashes = mix64(np.add.reduceat(hash_terms, phrase_starts))
        sizes = np.add.reduceat(sizes, run_starts[phrase_starts])
        offsets = np.searchsorted(run_starts[phrase_starts], offsets)
        yield _ParseLevel(level_number, rows, offsets, hashes, sizes)
        lengths = np.diff(offsets)
        is_active = np.repeat(lengths > 1, lengths)
        hashes = hashes[is_active]
        sizes = sizes[is_active]
        rows = rows[lengths > 1]
        offsets = np.append(0, np.cumsum(lengths[lengths > 1]))


def _run_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical symbols.

    Each run is treated as one symbol because coin tossing requires adjacent symbols to differ.
    """
    is_start = np.append(True, symbols[1:] != symbols[:-1])
    is_start[offsets[:-1]] = True
    return np.flatnonzero(is_start)


def _phrase_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase: the beginning of a text, or a local maximum of the labels.

    Each coin-tossing round relabels a symbol with the index and value of the lowest bit in which it differs
    from its predecessor. Adjacent labels remain distinct but need far fewer bits.
    """
    labels, text_starts = symbols, offsets[:-1]
    for _ in range(_COIN_TOSSING_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) << 1 | (labels & lowest_bit != 0)
    is_start = np.zeros(len(labels) + 1, bool)
    is_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_start[text_starts + 1] = is_start[offsets[1:] - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Compute each text's fingerprint. Each sketch bin stores its minimum phrase hash, reduced to 16 bits."""
    empty_sentinel = np.iinfo(np.uint64).max
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) << _BIN_BITS, empty_sentinel, np.uint64)
    for level in _parse_levels(texts):
        lengths = np.diff(level.bounds)
        root_hashes[level.rows] = level.names[level.bounds[:-1]]
        rows = level.rows[lengths == 1]
        hashes = level.names[level.bounds[:-1][lengths == 1]]
        if level.number >= _FIRST_SKETCHED_LEVEL:
            rows = np.repeat(level.rows, lengths)
            hashes = level.names
        np.minimum.at(
            min_hashes,
            rows << _BIN_BITS | (hashes >> 64 - _BIN_BITS).view(np.int64),
            hashes,
        )
    bins = (
        np.where(min_hashes == empty_sentinel, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(len(texts), -1)
    )
    return pa.array(
        [
            f"{root_hash:0{_NAME_DIGITS}x}{sketch.tobytes().hex()}"
            for root_hash, sketch in zip(root_hashes.tolist(), bins)
        ]
    )


def _list_phrases(
    batches: Iterator[pa.RecordBatch], min_level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            for level in (
                level
                for level in _parse_levels(batch["text"][row_slice])
                if level.number >= min_level
            ):
                text_indices = element_row_indices(np.diff(level.bounds))
                stops = np.cumsum(level.sizes, dtype=np.int64)
                stops -= (stops - level.sizes)[level.bounds[:-1]][text_indices]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(
                            level.rows[text_indices]
                        ),
                        "level": np.full(len(stops), level.number, np.int32),
                        "start": stops - level.sizes,
                        "stop": stops,
                        "name": level.names.view(np.int64),
                    }
                )
