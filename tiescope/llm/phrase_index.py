"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document: a *segment* holds the postings for a few megabytes of complete
documents, with positions relative to the segment. Building it therefore needs no shuffle, and posting
lists stay short even for frequent terms. A search reads only the posting lists of its query terms. In
each segment it starts from the positions of a window's rarest term and intersects them with the other
lists in ascending frequency order, shifting each by its term's offset in the window.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, xxhash64

from tiescope.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    slices_by_weight,
)
from tiescope.llm.texts import (
    ALPHANUMERIC,
    column_ddl,
    iter_with_memory_release,
    split_words,
    text_slices,
    whole_text,
)
from tiescope.plans.lookup import lookup_join
from tiescope.plans.ordering import add_running_totals
from tiescope.plans.scratch import scratch_scope, store

SEGMENT_BYTES = 4 * 1024 * 1024
# Approximate size of a query block, and the maximum number of blocks broadcast at once (one wave).
BLOCK_BYTES, WAVE_BLOCKS = 8 * 1024 * 1024, 4
# Number of candidate positions a task checks per batch.
_MAX_CANDIDATES = 1 << 20
_ROW_OVERHEAD = 32


def build_index(
    documents: DataFrame,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build the index rows, which must be written to a table before they are searched.

    Rows with a ``term`` hold its sorted ``positions`` within a ``segment``. The remaining rows describe
    the segment's documents: ``doc_id``, ``origin`` (the position of the first word) and ``n_words``.
    Null text has no words. Each input row is indexed as a separate document, even if its key is duplicated.
    """
    docs = documents.select(key, whole_text(text)).toDF("doc_id", "text")
    doc_fields = f"{column_ddl(docs, 'doc_id')}, origin BIGINT, n_words BIGINT"
    schema = f"segment BIGINT, term STRING, positions ARRAY<INT>, {doc_fields}"
    return docs.mapInArrow(
        partial(_build_postings, segment_bytes=segment_bytes), schema
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment, origin, doc_id, n_words`` per document. The first two are unique even with duplicate keys."""
    return index.filter("origin IS NOT NULL").select(
        "segment", "origin", "doc_id", "n_words"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    window: int | None = None,
    slop: int = 0,
    key: Column | str = "item_id",
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
    wave_blocks: int = WAVE_BLOCKS,
) -> DataFrame:
    """Return the word spans that match a query, as ``segment, origin, doc_id, item_id, start, stop``.

    Each sliding window of ``window`` query words is searched for. If the query is shorter or ``window``
    is not set, the full query is used. A match contains those words in order, with at most ``slop``
    intervening words in total, and contains no shorter match. Overlapping matches for the same query
    row are merged into one span. Word offsets are zero-based and ``stop`` is exclusive.

    Queries with no words match nothing, and duplicate query rows are dropped. Queries run in waves of
    ``wave_blocks`` blocks of ``block_bytes``. Each wave scans the index once and shuffles only its terms' posting
    lists. Its matches are materialized and its broadcasts destroyed before the next wave, which bounds memory use.
    """
    if slop < 0 or wave_blocks < 1 or (window is not None and window < 1):
        raise ValueError(
            "slop must not be negative, and window and wave_blocks must be positive"
        )
    items = queries.select(key, whole_text(text)).toDF("item_id", "text").distinct()
    key_fields = f"{column_ddl(index, 'doc_id')}, {column_ddl(items, 'item_id')}"
    schema = f"segment BIGINT, origin BIGINT, {key_fields}, start BIGINT, stop BIGINT"
    query_blocks = _assign_query_blocks(items, block_bytes)
    broadcast = index.sparkSession.sparkContext.broadcast
    block_ids = sorted(
        block_id for (block_id,) in query_blocks.select("block").distinct().collect()
    )
    if not block_ids:
        return index.sparkSession.createDataFrame([], schema)

    def search_wave(wave: list[int]) -> tuple[DataFrame, list[Broadcast]]:
        segments = _group_relevant_index_rows(
            index, query_blocks.filter(col("block").isin(wave))
        )
        tables = (
            query_blocks.filter(col("block") == block_id).toArrow() for block_id in wave
        )
        blocks = [broadcast(tuple(_QueryWindows.of(table, window))) for table in tables]
        return (
            reduce(
                DataFrame.union,
                (_search_block(segments, block, slop, schema) for block in blocks),
            ),
            blocks,
        )

    *earlier_waves, last_wave = (
        block_ids[i : i + wave_blocks] for i in range(0, len(block_ids), wave_blocks)
    )
    wave_results = []
    for wave in earlier_waves:
        with scratch_scope() as scope:
            matches, blocks = search_wave(wave)
            wave_results.append(scope.keep(store(matches)).frame)
        for block in blocks:
            block.destroy()
    return reduce(DataFrame.union, wave_results, search_wave(last_wave)[0])


class _QueryWindows(NamedTuple):
    """A query block. Window ``w`` belongs to ``items[w]`` and spans ``lengths[w]`` words from ``firsts[w]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int | None) -> _QueryWindows:
        """Build the sliding windows for a table of ``item_id, text`` rows."""
        words = split_words(block["text"].combine_chunks(), ALPHANUMERIC)
        term_ids, vocabulary = words.encoded()
        lengths = np.minimum(words.counts, window or words.counts)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = element_row_indices(window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        return cls(
            block["item_id"].combine_chunks(),
            vocabulary,
            term_ids,
            items,
            starts,
            lengths[items],
        )


class _Postings:
    """A segment's posting lists for a vocabulary, packed into one sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        lists = (
            rows["positions"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, rows["term"].combine_chunks()))
        )
        self.counts = (
            pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self._firsts = lengths_to_offsets(self.counts)
        self._positions = lists.flatten().to_numpy().astype(np.int64)
        self._keys = np.concatenate(
            [
                [-1 << 32],
                element_row_indices(self.counts) << 32 | self._positions,
                [len(lists) + 1 << 32],
            ]
        )

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return self._positions[concat_ranges(self._firsts[terms], self.counts[terms])]

    def next_place(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value past any segment's end if none."""
        return self._keys[
            np.searchsorted(self._keys[:-1], (terms << 32) + positions)
        ] - (terms << 32)

    def previous_place(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before a position, or a large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys[1:], (terms << 32) + positions, "right")
        ] - (terms << 32)


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's index rows, skipping one position after each document to keep origins unique."""
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in iter_with_memory_release(batches):
        for row_slice in text_slices(batch["text"], segment_bytes):
            words = split_words(batch["text"][row_slice], ALPHANUMERIC)
            term_ids, vocabulary = words.encoded()
            origins = words.bounds[:-1] + np.arange(len(words.counts))
            positions = np.sort(
                term_ids.astype(np.int64) << 32 | concat_ranges(origins, words.counts)
            ).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(term_ids)).astype(np.int32), positions
            )
            doc_table = pa.table(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "origin": origins,
                    "n_words": words.counts,
                }
            )
            postings = pa.table({"term": vocabulary, "positions": lists})
            segment = pa.concat_tables([postings, doc_table], promote_options="default")
            yield from segment.add_column(
                0, "segment", [np.full(len(segment), next(segment_ids))]
            ).to_batches()


def _assign_query_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each query a ``block`` ID. A block exceeds ``block_bytes`` by at most one query."""
    with_sizes = items.selectExpr(
        "*", f"octet_length(text) + {_ROW_OVERHEAD}L AS bytes"
    )
    with_totals = add_running_totals(
        with_sizes, xxhash64("item_id", "text"), through="bytes"
    )
    return with_totals.selectExpr(
        "item_id", "text", f"(through - bytes) DIV {block_bytes} AS block"
    )


def _group_relevant_index_rows(index: DataFrame, items: DataFrame) -> GroupedData:
    """Filter the index to document rows and the posting lists of query terms, then group by segment."""
    terms = store(
        items.select("text").mapInArrow(_extract_terms, "term STRING").distinct()
    )
    postings = lookup_join(
        index.filter("origin IS NULL"),
        terms.frame,
        "term",
        "left_semi",
        size=terms.size,
    )
    return postings.unionByName(index.filter("origin IS NOT NULL")).groupBy("segment")


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield pa.record_batch(
                {
                    "term": split_words(
                        batch["text"][row_slice], ALPHANUMERIC
                    ).encoded()[1]
                }
            )


def _search_block(
    segments: GroupedData, windows: Broadcast, slop: int, schema: str
) -> DataFrame:
    return segments.applyInArrow(
        lambda segment: _search_segment(segment, _QueryWindows(*windows.value), slop),
        schema,
    )


def _search_segment(segment: pa.Table, windows: _QueryWindows, slop: int) -> pa.Table:
    documents = segment.filter(segment["origin"].is_valid()).sort_by("origin")
    origins = documents["origin"].to_numpy()
    postings = _Postings(segment, windows.vocabulary)
    spans = np.zeros((3, 0), np.int64)
    for window_ids, terms in _iter_candidate_windows(windows, postings):
        match_rows, starts, stops = _find_matches(postings, terms, slop)
        same_doc = np.searchsorted(origins, starts, "right") == np.searchsorted(
            origins, stops - 1, "right"
        )
        spans = _merge_overlapping_spans(
            np.hstack(
                [
                    spans,
                    np.stack([windows.items[window_ids[match_rows]], starts, stops])[
                        :, same_doc
                    ],
                ]
            )
        )
    items, starts, stops = spans
    doc_rows = np.searchsorted(origins, starts, "right") - 1
    return pa.table(
        {
            name: documents[name].take(doc_rows)
            for name in ("segment", "origin", "doc_id")
        }
        | {
            "item_id": windows.item_ids.take(items),
            "start": starts - origins[doc_rows],
            "stop": stops - origins[doc_rows],
        }
    )


def _iter_candidate_windows(
    windows: _QueryWindows, postings: _Postings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows whose terms all occur in the segment, bounding candidates per batch."""
    cumulative_missing = lengths_to_offsets(postings.counts[windows.words] == 0)
    candidates = np.flatnonzero(
        cumulative_missing[windows.firsts + windows.lengths]
        == cumulative_missing[windows.firsts]
    )
    for length in np.unique(windows.lengths[candidates]):
        window_ids = candidates[windows.lengths[candidates] == length]
        for chunk in slices_by_weight(windows.lengths[window_ids], _MAX_CANDIDATES):
            terms = windows.words[
                windows.firsts[window_ids[chunk], None] + np.arange(length)
            ].astype(np.int64)
            for batch in slices_by_weight(
                postings.counts[terms].min(axis=1), _MAX_CANDIDATES
            ):
                yield window_ids[chunk][batch], terms[batch]


def _find_matches(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's row index in ``terms``, start position and stop position."""
    frequency_order = np.argsort(postings.counts[terms], axis=1, kind="stable")
    rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
    match_rows = element_row_indices(postings.counts[rarest_terms])
    starts = postings.places(rarest_terms) - frequency_order[match_rows, 0]
    for offsets in frequency_order.T[1:]:
        expected = starts + offsets[match_rows]
        within_slop = (
            postings.next_place(terms[match_rows, offsets[match_rows]], expected - slop)
            <= expected + slop
        )
        match_rows = match_rows[within_slop]
        starts = starts[within_slop]
    return (
        _find_shortest_matches(postings, terms, match_rows, starts, slop)
        if slop
        else (match_rows, starts, starts + terms.shape[1])
    )


def _find_shortest_matches(
    postings: _Postings,
    terms: np.ndarray,
    match_rows: np.ndarray,
    max_starts: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the shortest in-order matches that start up to ``slop`` words before ``max_starts``."""
    length, matches = terms.shape[1], []
    for shift in range(slop + 1):
        stops = max_starts - shift
        for offset in range(length):
            stops = postings.next_place(terms[match_rows, offset], stops) + 1
        starts = stops
        for offset in reversed(range(length)):
            starts = postings.previous_place(terms[match_rows, offset], starts - 1)
        matches.append(
            np.stack([match_rows, starts, stops])[
                :, stops - (max_starts - shift) <= length + slop
            ]
        )
    return np.hstack(matches)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. Each column of ``spans`` is (item, start, stop)."""
    items, starts, stops = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_stop = np.maximum.accumulate((items << 32) + stops)
    group_starts = np.flatnonzero(
        (items << 32) + starts >= np.append(0, running_max_stop)[:-1]
    )
    return np.stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(stops, group_starts),
        ]
    )
