"""Token counts for the fields or sections of documents.

Encoding sections separately would miscount, because a tokenizer merges across section boundaries.
Each document is therefore encoded once in full, and its tokens' character spans are interval-joined
to its sections. Both sides of the join are in the same row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from tiescope.llm.arrays import lengths_to_offsets, element_row_indices, concat_ranges
from tiescope.llm.texts import column_ddl, whole_text
from tiescope.llm.tokenizer import Encoder, TokenBatch, read_tokenizer

ATTRIBUTION_RULES = ("largest", "first", "proportional")
SECTIONS_TYPE = "ARRAY<STRUCT<name: STRING, start: BIGINT, length: BIGINT>>"
_COUNTS_SCHEMA = "section STRING, start BIGINT, stop BIGINT, tokens DOUBLE, crossing BIGINT, doc_tokens BIGINT"


def count_tokens(
    documents: DataFrame,
    sections: Column | str,
    rule: str = "largest",
    tokenizer_path: str | None = None,
    key: Column | str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Count tokens per document section, returning ``doc_id, section, start, stop, tokens, crossing, doc_tokens``.

    ``sections`` is an array of ``(name, start, length)`` in code points. A section with a null start
    begins where the previous one ends, and one without a positive length is empty. Sections are
    clipped to the text, and any overlap is assigned to the section that starts first.

    ``crossing`` counts the tokens that lie only partly in the section. ``rule`` controls how they are
    attributed: to the section with the ``largest`` overlap (the earlier one on a tie), to the
    ``first`` overlapping section, or to all overlapping sections in ``proportional`` shares.

    Tokens outside every section are reported in a row with null ``section``, ``start`` and ``stop``,
    so ``tokens`` always sums to ``doc_tokens``. A document without sections has only that row. Null
    text is treated as empty, and long texts are never truncated. Duplicate rows and keys are counted
    independently, empty input produces empty output, and no other columns are read.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    df = documents.select(key, whole_text(text), sections).toDF(
        "doc_id", "text", "sections"
    )
    df = df.withColumn("sections", col("sections").cast(SECTIONS_TYPE))
    schema = f"{column_ddl(df, 'doc_id')}, {_COUNTS_SCHEMA}"
    return df.mapInArrow(
        partial(_count_batches, tokenizer=read_tokenizer(tokenizer_path), rule=rule),
        schema,
    )


def line_sections(text: Column | str = "text") -> Column:
    """Build one section per line of text, numbered from 1 and including the line break."""
    lines = regexp_extract_all(whole_text(text), lit("[^\n]+\n?|\n"), 0)
    return transform(
        lines,
        lambda line, index: _make_section(
            (index + 1).cast("string"), lit(None), F.length(line)
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the fields concatenated as model input, and one section per field. Nulls are treated as empty."""
    parts = list(map(whole_text, fields))
    start = lit(0)
    sections = []
    for name, part in zip(fields, parts):
        sections.append(_make_section(lit(name), start, F.length(part)))
        start += F.length(part) + len(separator)
    return concat_ws(separator, *parts), array(*sections)


def _make_section(name: Column, start: Column, length: Column) -> Column:
    return struct(
        name.alias("name"), start.cast("bigint").alias("start"), length.alias("length")
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, rule: str
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer)
    for batch in batches:
        for tokens in encoder.encode(batch["text"], spans=True):
            yield from _count_slice(batch[tokens.rows], tokens, rule)


def _count_slice(
    documents: pa.RecordBatch, tokens: TokenBatch, rule: str
) -> Iterator[pa.RecordBatch]:
    """Join all tokens to sections at once using global offsets, with a one-character gap between documents."""
    lengths = pc.utf8_length(documents["text"]).to_numpy()
    doc_offsets = lengths_to_offsets(lengths + 1)[:-1]
    doc_tokens = np.diff(tokens.bounds)
    shift = np.repeat(doc_offsets, doc_tokens)
    rows, names, starts, stops = _disjoint_sections(
        documents["sections"], doc_offsets, lengths
    )
    counts, crossing = _attribute_tokens(
        tokens.starts + shift, tokens.ends + shift, starts, stops, rule
    )
    columns = ["doc_id", "section", "start", "stop", "tokens", "crossing", "doc_tokens"]
    spans = [names, starts - doc_offsets[rows], stops - doc_offsets[rows]]
    yield pa.record_batch(
        [documents["doc_id"].take(rows), *spans, counts, crossing, doc_tokens[rows]],
        columns,
    )
    unassigned = np.abs(np.rint(doc_tokens - np.bincount(rows, counts, len(lengths))))
    extra_rows = np.flatnonzero(
        (unassigned > 0) | (np.bincount(rows, minlength=len(lengths)) == 0)
    )
    spans = [
        pa.nulls(len(extra_rows), dtype)
        for dtype in (names.type, pa.int64(), pa.int64())
    ]
    yield pa.record_batch(
        [
            documents["doc_id"].take(extra_rows),
            *spans,
            unassigned[extra_rows],
            0 * extra_rows,
            doc_tokens[extra_rows],
        ],
        columns,
    )


def _disjoint_sections(
    sections: pa.Array, doc_offsets: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Resolve overlaps and return each section's row index, name, start and stop, sorted by global offset."""
    rows = element_row_indices(pc.list_value_length(sections).fill_null(0).to_numpy())
    names, explicit_starts, sizes = sections.flatten().flatten()
    sizes = np.clip(sizes.fill_null(0).to_numpy(), 0, np.iinfo(np.int32).max)
    is_anchor = explicit_starts.is_valid().to_numpy(zero_copy_only=False) | (
        np.diff(rows, prepend=-1) > 0
    )
    anchors = np.flatnonzero(is_anchor)[np.cumsum(is_anchor) - 1]
    cumulative_sizes = lengths_to_offsets(sizes)[:-1]
    starts = (
        explicit_starts.fill_null(0).to_numpy()[anchors]
        + cumulative_sizes
        - cumulative_sizes[anchors]
    )
    starts, stops = (
        np.clip([starts, starts + sizes], 0, lengths[rows]) + doc_offsets[rows]
    )
    order = np.lexsort((stops, starts))
    stops = np.maximum.accumulate(stops[order])
    return (
        rows[order],
        names.take(order),
        np.maximum(starts[order], np.append(0, stops)[:-1]),
        stops,
    )


def _attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's attributed token count and the number of tokens that cross its boundaries.

    Tokens are sorted, so those overlapping a section form a contiguous range with the fully contained
    ones in the middle. Only the few boundary tokens are expanded into (section, token) pairs.
    """
    first = np.searchsorted(token_ends, starts, "right")
    stop = np.where(
        starts < stops, np.maximum(np.searchsorted(token_starts, stops), first), first
    )
    first_inside = np.clip(np.searchsorted(token_starts, starts), first, stop)
    stop_inside = np.clip(
        np.searchsorted(token_ends, stops, "right"), first_inside, stop
    )
    crossing = np.stack([first_inside - first, stop - stop_inside], axis=1)
    section_idx = element_row_indices(crossing.sum(axis=1))
    token_idx = concat_ranges(
        np.stack([first, stop_inside], axis=1).ravel(), crossing.ravel()
    )
    overlap = np.minimum(token_ends[token_idx], stops[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    if rule == "proportional":
        shares = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        ranked = np.lexsort(
            (section_idx, -overlap, token_idx)
            if rule == "largest"
            else (section_idx, token_idx)
        )
        shares = np.zeros(len(token_idx))
        shares[ranked[np.diff(token_idx[ranked], prepend=-1) > 0]] = 1
    inside_counts = (stop_inside - first_inside).astype(float)
    return inside_counts + np.bincount(section_idx, shares, len(starts)), crossing.sum(
        axis=1
    )
