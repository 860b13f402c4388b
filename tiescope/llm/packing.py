"""Pack documents into training sequences that each contain a fixed mixture of sources.

Each source is a queue of tokens, and each sequence is one round of deficit round-robin over the
queues (Shreedhar and Varghese, 1996). On its turn, a queue is credited its share of the capacity, sends
as many whole tokens as the credit covers, and carries the remainder to the next sequence as its deficit.

Credits are additive, so the deficits after any number of sequences can be computed from a single
round over their combined capacity. Each partition can therefore derive its starting deficits without
waiting for earlier partitions. Texts are tokenized once and their ids are shuffled once, into queue order.

Sources that would send only a few tokens per turn are grouped into a *pool* that is scheduled as one
queue. Each is credited its share of the pool's turn and accumulates deficit until it covers a
minimum-size piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tiescope.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    slices_by_weight,
)
from tiescope.llm.texts import (
    from_byte_buffer,
    column_ddl,
    to_byte_buffer,
    iter_with_memory_release,
    whole_text,
)
from tiescope.llm.tokenizer import Encoder, read_tokenizer
from tiescope.plans.lookup import lookup_join
from tiescope.plans.ordering import add_running_totals
from tiescope.plans.scratch import materialize, store
from tiescope.plans.sizes import get_shuffle_partitions

# Maximum token ids per row. Longer documents are split into chunks that stay contiguous in their queue.
CHUNK_TOKENS = 1 << 16
# Shares are scaled to integer weights that sum to roughly this value, so deficits are exact.
_WEIGHT_SCALE = 1 << 16
# Queues are split into buckets, sized so that a shuffle partition holds about this many.
_BUCKETS_PER_PARTITION = 16
# Number of token ids that a task splits into pieces at a time.
_SLICE_TOKENS = 1 << 20
_PIECES_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


class SourceQueue(NamedTuple):
    """Token count and weight of a source's queue. Sources without a dedicated queue share the ``None`` queue."""

    source: str | None
    tokens: int
    weight: int


class DeficitRoundRobin:
    """Deficit round-robin scheduler that fills sequences of ``window`` tokens.

    Queues are served in the order in which they will be exhausted. Each is credited its share of the
    remaining capacity, so capacity that an exhausted queue cannot use is redistributed by weight.
    """

    def __init__(self, queues: list[SourceQueue], window: int):
        self.queues = sorted(
            queues,
            key=lambda queue: (Fraction(queue.tokens, queue.weight), -queue.weight),
        )
        self.window = window
        self.tokens = sum(queue.tokens for queue in queues)
        if self.tokens * sum(queue.weight for queue in queues) >= 1 << 63:
            raise ValueError(
                "too many tokens for 64-bit deficits; pack the corpus in parts"
            )

    def turns(
        self, queue_index: int, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each sequence, return the queue's previously sent token count, its allocation and that allocation's offset."""
        prior_capacity = np.minimum(sequence_ids * self.window, self.tokens)
        capacity = full_capacity = np.minimum(self.tokens - prior_capacity, self.window)
        for index in range(queue_index + 1):
            offset = full_capacity - capacity
            sent, deficit = self._serve(
                index, prior_capacity, sent=0, deficit=0, passed_on=0
            )
            prior_capacity = prior_capacity - sent
            allocated, _ = self._serve(
                index, capacity, sent, deficit, passed_on=prior_capacity
            )
            capacity = capacity - allocated
        return sent, allocated, offset

    def sequences_of(self, queue_index: int, positions: np.ndarray) -> np.ndarray:
        """Binary search for the ids of the sequences that contain the queue's tokens at ``positions``."""
        sequence_ids = np.zeros_like(positions)
        for bit in reversed(range((self.tokens // self.window).bit_length())):
            candidates = sequence_ids + (1 << bit)
            sequence_ids = np.where(
                self.turns(queue_index, candidates)[0] <= positions,
                candidates,
                sequence_ids,
            )
        return sequence_ids

    def _serve(
        self, queue_index: int, capacity: np.ndarray, sent, deficit, passed_on
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tokens allocated to a queue out of ``capacity``, and its new deficit.

        ``sent`` is the number of tokens it has already sent, and ``passed_on`` is the capacity already
        given to later queues. The queue exceeds its credit only when they cannot fill the remainder.
        """
        queue = self.queues[queue_index]
        later_queues = self.queues[queue_index + 1 :]
        token_cost = queue.weight + sum(other.weight for other in later_queues)
        credit = deficit + capacity * queue.weight
        shortfall = capacity - (sum(other.tokens for other in later_queues) - passed_on)
        allocated = np.minimum(
            np.maximum(credit // token_cost, shortfall), queue.tokens - sent
        )
        return allocated, credit - allocated * token_cost


def pack_documents(
    documents: DataFrame,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    min_piece: int = 64,
    seed: int = 0,
    tokenizer_path: str | None = None,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    source: Column | str = "source",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are ``doc_id, source, start, length, doc_tokens, sequence_id, offset, ids``.
    Each document is encoded as its token ids followed by ``end_id``, and every id belongs to exactly one
    piece. ``ids`` holds the piece's token ids as little-endian uint32. All sequences but the last are full.

    ``mixture`` sets each source's relative token share and defaults to the corpus proportions. A source
    keeps its share until it is exhausted. Null and unlisted sources share one queue, weighted by
    ``mixture[None]`` if given and minimally otherwise. Without a mixture, up to ``max_queues`` sources with
    at least ``min_piece`` tokens per sequence get a dedicated queue. All other sources send ``min_piece``
    tokens at a time and stay within roughly that many tokens of their share. ``seed`` determines the
    random document order within each source.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with null or
    duplicate keys are each packed as a separate document. Other columns are not read. The result is
    independent of input partitioning, and empty input gives empty output.
    """
    if min(window, min_piece) < 1 or min((mixture or {}).values(), default=1) <= 0:
        raise ValueError("window, min_piece and all shares must be positive")
    input_df = documents.select(key, source, whole_text(text)).toDF(
        "doc_id", "source", "text"
    )
    input_df = input_df.withColumn("source", col("source").cast("string")).withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "source", "text")
    )
    key_schema = f"{column_ddl(input_df, 'doc_id')}, source STRING"
    encode = partial(
        _encode_chunks, tokenizer=read_tokenizer(tokenizer_path), end_id=end_id
    )
    chunks = materialize(
        input_df.withColumn("copy", monotonically_increasing_id()).mapInArrow(
            encode,
            f"{key_schema}, draw BIGINT, copy BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
        )
    )
    totals = store(
        chunks.groupBy("source").agg(F.sum("length").alias("tokens")),
        tokens="coalesce(sum(tokens), 0)",
    )
    schedule = DeficitRoundRobin(
        _build_queues(totals, mixture, max_queues, min(min_piece / window, 1)), window
    )
    if mixture or totals.rows == len(schedule.queues):
        positioned_df = _assign_queue_positions(chunks, schedule)
    else:
        positioned_df = _assign_interleaved_positions(
            chunks, schedule, totals, min_piece
        )
    split = partial(_split_into_pieces, schedule=schedule)
    return positioned_df.drop("draw", "copy").mapInArrow(
        split, f"{key_schema}, {_PIECES_SCHEMA}"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per sequence, with columns ``sequence_id, length, ids, pieces``.

    The ``pieces`` column lists the document and position of each piece.
    ``ids`` is padded to ``window`` unless ``length`` is a power of two.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', if(bit_count(length) = 1, 0, {window} - length)))"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        f"aggregate(parts.ids, X'', (ids, more) -> ids || more) || {padding} AS ids",
        "transform(parts, part -> struct(part.doc_id, part.start, part.length, part.offset)) AS pieces",
    )


def _build_queues(
    totals: Stored,
    mixture: Mapping[str | None, float] | None,
    max_queues: int,
    min_share: float,
) -> list[SourceQueue]:
    """Build the non-empty queues. Only sources with a dedicated queue are collected to the driver."""
    is_large = col("source").isNotNull() & (
        col("tokens") >= min_share * totals.metrics["tokens"]
    )
    candidates_df = totals.frame.filter(
        col("source").isin(list(mixture)) if mixture else is_large
    )
    token_counts = dict(
        candidates_df.orderBy(desc("tokens"), "source").take(
            len(mixture) if mixture else max_queues
        )
    )
    if remaining_tokens := totals.metrics["tokens"] - sum(token_counts.values()):
        token_counts[None] = remaining_tokens
    shares = (
        {source: mixture.get(source, 0) for source in token_counts}
        if mixture
        else token_counts
    )
    scale = _WEIGHT_SCALE / (sum(shares.values()) or 1)
    return [
        SourceQueue(source, token_counts[source], max(round(share * scale), 1))
        for source, share in shares.items()
    ]


def _tokens_per_bucket(chunks: DataFrame, schedule: DeficitRoundRobin) -> int:
    return (
        schedule.tokens
        // (_BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession))
        + 1
    )


def _assign_queue_positions(
    chunks: DataFrame, schedule: DeficitRoundRobin, pooled: bool = False
) -> DataFrame:
    """Add each chunk's ``queue`` index and its starting ``position`` in that queue.

    If ``pooled`` is true, ``chunks`` must not contain rows from the ``None`` queue.
    """
    sources = [queue.source for queue in schedule.queues]
    token_counts = np.array(
        [
            0 if pooled and queue.source is None else queue.tokens
            for queue in schedule.queues
        ],
        np.int64,
    )
    bucket_tokens = _tokens_per_bucket(chunks, schedule)
    bucket_counts = -(-token_counts // bucket_tokens)
    source_position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue_index = (
        when(source_position > 0, source_position - 1)
        .otherwise(sources.index(None) if None in sources else None)
        .cast("int")
    )
    queued_df = chunks.withColumn("queue", queue_index)
    positioned_df = _assign_global_positions(
        queued_df,
        _lookup_by_queue(lengths_to_offsets(bucket_counts)),
        _lookup_by_queue(bucket_counts),
        bucket_tokens,
    )
    return positioned_df.withColumn(
        "position", col("position") - _lookup_by_queue(lengths_to_offsets(token_counts))
    )


def _assign_global_positions(
    chunks: DataFrame, first: Column, num_buckets: Column, bucket_tokens: int
) -> DataFrame:
    """Add each chunk's starting ``position`` in the concatenation of all chunks, source by source.

    Each source is split by its ``draw`` hash into ``num_buckets`` buckets (the ``stretch`` column),
    numbered from ``first``, so a skewed source is spread across many tasks. Bucket offsets are a
    prefix sum computed from the lengths alone.
    """
    bucketed_df = chunks.withColumn(
        "stretch", first + shiftright(shiftrightunsigned("draw", 32) * num_buckets, 32)
    )
    bucketed_df = _salt_duplicate_rows(bucketed_df, bucket_tokens)
    bucket_lengths = store(
        bucketed_df.groupBy("stretch").agg(F.sum("length").alias("length"))
    )
    offsets_df = add_running_totals(
        bucket_lengths.frame, col("stretch"), end="length"
    ).selectExpr("stretch", "end - length AS base")
    joined_df = lookup_join(
        bucketed_df, offsets_df, "stretch", size=bucket_lengths.size
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("draw", "copy", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("base") + F.sum("length").over(running_window) - col("length")
    return joined_df.withColumn("position", position).drop("stretch", "base")


def _assign_interleaved_positions(
    chunks: DataFrame, schedule: DeficitRoundRobin, totals: Stored, min_piece: int
) -> DataFrame:
    """Like ``_assign_queue_positions``, but split the chunks of the ``None`` queue to interleave its sources."""
    sources = [queue.source for queue in schedule.queues]
    has_queue = col("source").isin(sources).eqNullSafe(True)
    pool_df = chunks.filter(~has_queue)
    bucket_tokens = _tokens_per_bucket(chunks, schedule)
    # The null source is also a pool member, so the join key must be non-null.
    member_expr = "concat_ws(' ', 'source', source) AS member"
    num_buckets_expr = f"tokens DIV {bucket_tokens} + 1 AS stretches"
    members = totals.frame.filter(~has_queue).selectExpr(
        member_expr, "tokens", num_buckets_expr
    )
    members = store(
        add_running_totals(
            members, col("member"), tokens_end="tokens", stretches_end="stretches"
        )
    )
    with_totals_df = lookup_join(
        pool_df.drop("ids").selectExpr("*", member_expr),
        members.frame,
        "member",
        size=members.size,
    )
    positioned_df = _assign_global_positions(
        with_totals_df,
        expr("stretches_end - stretches"),
        col("stretches"),
        bucket_tokens,
    )
    interleaved_df = _interleave_pooled_sources(
        positioned_df.withColumn("position", expr("position - (tokens_end - tokens)")),
        min_piece,
    )
    bytes_per_id = "int(length(ids) DIV length)"
    exploded_df = pool_df.join(interleaved_df, ["copy", "start"]).withColumn(
        "part", explode("parts")
    )
    parts_df = exploded_df.withColumns(
        {
            "queue": lit(sources.index(None)),
            "position": col("part.position"),
            "start": expr("start + part.skipped"),
            "length": col("part.length"),
            "ids": expr(
                f"substring(ids, int(part.skipped) * {bytes_per_id} + 1, int(part.length) * {bytes_per_id})"
            ),
        }
    )
    return _assign_queue_positions(
        chunks.filter(has_queue), schedule, pooled=True
    ).unionByName(parts_df.drop("parts", "part"))


def _interleave_pooled_sources(chunks: DataFrame, min_piece: int) -> DataFrame:
    """Return each chunk's ``parts``, with their offset in the chunk (``skipped``), ``length`` and pool ``position``.

    The input ``position`` is relative to the pool member, which has ``tokens`` tokens in total. Credit accrues
    in proportion to ``tokens``, so the virtual time at which a deficit covers the next piece is known in
    advance, and a single sort on that time replaces the rounds. Each member's initial deficit is hashed
    to stagger members of equal size.
    """
    pieces_expr = f"explode(sequence(position DIV {min_piece}, (position + length - 1) DIV {min_piece})) AS piece"
    bounds_df = chunks.selectExpr("*", pieces_expr).selectExpr(
        "*",
        f"piece * {min_piece} AS low",
        f"least((piece + 1) * {min_piece}, tokens) AS high",
    )
    parts_df = bounds_df.selectExpr(
        "copy",
        "start",
        "greatest(low - position, 0) AS skipped",
        "least(high, position + length) - greatest(low, position) AS length",
        "struct((high - (high - low) * pmod(xxhash64(member), 65536) / 65536) / tokens, member, low, position) AS due",
    )
    scheduled_df = add_running_totals(materialize(parts_df), col("due"), end="length")
    parts_agg = expr(
        "collect_list(struct(skipped, length, end - length AS position)) AS parts"
    )
    return scheduled_df.groupBy("copy", "start").agg(parts_agg)


def _salt_duplicate_rows(bucketed_df: DataFrame, bucket_tokens: float) -> DataFrame:
    """Salt duplicate rows across dedicated buckets when their combined length exceeds one bucket.

    There are fewer such hot keys than buckets, so their ``draw`` hashes are safe to collect. Duplicates
    stay adjacent in their queue and are indistinguishable, so salting does not change the result.
    """
    counts_df = (
        bucketed_df.filter("start = 0")
        .groupBy("draw")
        .agg(count("*").alias("n"), F.sum("doc_tokens").alias("tokens"))
    )
    hot_keys = [
        row.draw
        for row in counts_df.filter(
            (col("n") > 1) & (col("tokens") > bucket_tokens)
        ).collect()
    ]
    if not hot_keys:
        return bucketed_df
    hot_key_array = lit(hot_keys).cast("array<bigint>")
    row_hash = col("draw")
    num_salts = get_shuffle_partitions(bucketed_df.sparkSession)
    is_hot_key = array_contains(hot_key_array, row_hash)
    # Split each bucket into ranges in hash order: rows before the first hot key, that key itself, and so on.
    range_index = 2 * array_size(
        F.filter(hot_key_array, lambda hot_key: hot_key < row_hash)
    ) + is_hot_key.cast("int")
    salt = when(is_hot_key, pmod(xxhash64("copy"), lit(num_salts))).otherwise(0)
    return bucketed_df.withColumn(
        "stretch",
        (col("stretch") * (2 * len(hot_keys) + 1) + range_index) * num_salts + salt,
    )


def _lookup_by_queue(values: Iterable[int]) -> Column:
    return get(lit(list(map(int, values))).cast("array<bigint>"), "queue")


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document into chunks of token ids, using the smallest dtype that fits."""
    encoder = Encoder(tokenizer)
    id_type = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
    for batch in iter_with_memory_release(batches):
        for tokens in encoder.encode(batch["text"]):
            ids = np.insert(
                tokens.ids.astype(id_type, copy=False), tokens.bounds[1:], end_id
            )
            doc_tokens = np.diff(tokens.bounds) + 1
            chunk_counts = -(-doc_tokens // CHUNK_TOKENS)
            rows, starts = (
                element_row_indices(chunk_counts),
                concat_ranges(0 * chunk_counts, chunk_counts) * CHUNK_TOKENS,
            )
            lengths = np.minimum(doc_tokens[rows] - starts, CHUNK_TOKENS)
            yield pa.record_batch(
                {
                    name: batch[name][tokens.rows].take(rows)
                    for name in ("doc_id", "source", "draw", "copy")
                }
                | {"start": starts, "length": lengths, "doc_tokens": doc_tokens[rows]}
                | {
                    "ids": from_byte_buffer(
                        ids, lengths_to_offsets(lengths) * id_type.itemsize
                    )
                }
            )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], schedule: DeficitRoundRobin
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        queue_indices = batch["queue"].to_numpy()
        for queue_index in np.unique(queue_indices).tolist():
            chunks = batch.filter(queue_indices == queue_index)
            for row_slice in slices_by_weight(
                chunks["length"].to_numpy(), _SLICE_TOKENS
            ):
                yield _split_queue_chunks(chunks[row_slice], queue_index, schedule)


def _split_queue_chunks(
    chunks: pa.RecordBatch, queue_index: int, schedule: DeficitRoundRobin
) -> pa.RecordBatch:
    """Split one queue's chunks into pieces at the end of the queue's allocation in each sequence."""
    positions = chunks["position"].to_numpy()
    lengths = chunks["length"].to_numpy()
    first, last = schedule.sequences_of(
        queue_index, np.stack([positions, positions + lengths - 1])
    )
    rows = element_row_indices(last - first + 1)
    sequence_ids = concat_ranges(first, last - first + 1)
    sent, allocated, offsets = schedule.turns(queue_index, sequence_ids)
    rows, sequence_ids, sent, allocated, offsets = np.stack(
        [rows, sequence_ids, sent, allocated, offsets]
    )[:, allocated > 0]
    starts = np.maximum(sent, positions[rows])
    ends = np.minimum(sent + allocated, (positions + lengths)[rows])
    id_bytes = to_byte_buffer(chunks["ids"])[0]
    ids = id_bytes.view(f"<u{len(id_bytes) // lengths.sum()}").astype("<u4")
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(rows),
            "source": chunks["source"].take(rows),
            "start": (chunks["start"].to_numpy() - positions)[rows] + starts,
            "length": ends - starts,
            "doc_tokens": chunks["doc_tokens"].take(rows),
            "sequence_id": sequence_ids,
            "offset": offsets + starts - sent,
            "ids": from_byte_buffer(
                ids, lengths_to_offsets(ends - starts) * ids.itemsize
            ),
        }
    )
