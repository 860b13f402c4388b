"""Vectorized text helpers that process slices of documents as flat byte buffers instead of word by word.

Slices never split a text, so a task's memory use scales with ``SLICE_BYTES`` or the longest text,
whichever is larger.
"""

from __future__ import annotations

import ctypes
import gc
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tiescope.llm.arrays import slices_by_weight

SLICE_BYTES = 1024 * 1024
SPACE = ord(" ")


def whole_text(text: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as DDL, for the output schema of a UDF that passes it through."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of whole texts as an Arrow UDF. Only the text column leaves the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            yield pa.concat_arrays(
                [func(texts[rows]) for rows in text_slices(texts, slice_bytes)]
            )

    return arrow_udf(process_batches, result_type)(whole_text(text))


def with_text_metrics(
    df: DataFrame,
    text: Column | str,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add a column for each field of the struct that ``func`` returns, as declared by the DDL ``schema``."""
    metrics = apply_text_udf(text, func, schema)
    return df.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema).names}
    )


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield each batch, releasing freed memory to the OS after it is processed.

    The Arrow and libc allocators each retain freed memory. A worker that Spark reuses across
    operators would otherwise end up holding the peak usage of both allocators at once.
    """
    gc.collect()
    malloc_trim = (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        if malloc_trim:
            malloc_trim(0)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices that each cover about ``target_bytes`` of text."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings or binaries, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its value ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps bytes matching ``separator_pattern`` to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Words consist of letters, digits and any non-ASCII characters.
ALPHANUMERIC = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Words consist of anything except ASCII whitespace.
NON_BLANK = make_translation_table(rb"[\x20\x09-\x0D]")


class TokenizedWords(NamedTuple):
    """The words of a batch of texts, stored in one flat buffer.

    ``joined`` contains every word followed by a single space, and word ``i`` starts at byte
    ``offsets[i]``. Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    joined: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary."""
        encoded = from_byte_buffer(self.joined, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), pc.ascii_rtrim(
            encoded.dictionary.view(pa.string()), " "
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedWords:
    """Split texts into words using a table from ``make_translation_table``."""
    data, text_offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(
        np.insert(data, text_offsets[1:], SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    keep_mask = normalized != SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    joined = normalized[keep_mask]
    word_offsets = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return TokenizedWords(
        joined,
        word_offsets,
        np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
    )
