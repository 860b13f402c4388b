from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_by_key, frame, collect_sorted_rows, session_settings
from tiescope.llm.packing import (
    SourceQueue,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from tiescope.llm.tokenizer import read_tokenizer

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source STRING"


def naive_deficit_round_robin(queues, window):
    """Simulate deficit round robin sequentially and return each queue's token count per sequence."""
    remaining = [queue.tokens for queue in queues]
    deficits = [Fraction(0)] * len(queues)
    rounds = []
    while any(remaining):
        capacity = min(window, sum(remaining))
        allocated = []
        for i, queue in enumerate(queues):
            deficits[i] += Fraction(
                capacity * queue.weight, sum(other.weight for other in queues[i:])
            )
            allocated.append(
                min(
                    max(deficits[i] // 1, capacity - sum(remaining[i + 1 :])),
                    remaining[i],
                )
            )
            deficits[i], remaining[i], capacity = (
                deficits[i] - allocated[-1],
                remaining[i] - allocated[-1],
                capacity - allocated[-1],
            )
        rounds.append(allocated)
    return np.array(rounds)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 200), st.integers(1, 500)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_random_access_schedule_matches_sequential_simulation(queue_specs, window):
    schedule = DeficitRoundRobin(
        [SourceQueue(str(i), *spec) for i, spec in enumerate(queue_specs)], window
    )
    rounds = naive_deficit_round_robin(schedule.queues, window)
    assert rounds.min() >= 0 and set(rounds[:-1].sum(axis=1)) <= {window}
    for i, queue in enumerate(schedule.queues):
        starts, lengths, offsets = schedule.turns(i, np.arange(len(rounds)))
        assert lengths.tolist() == rounds[:, i].tolist()
        assert starts.tolist() == (np.cumsum(lengths) - lengths).tolist()
        assert offsets.tolist() == rounds[:, :i].sum(axis=1).tolist()
        sequence_ids = schedule.sequences_of(i, np.arange(queue.tokens))
        assert (
            sequence_ids.tolist() == np.repeat(np.arange(len(rounds)), lengths).tolist()
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, 3 * seed) for seed in range(40)),
    ]
    rows = [
        (doc_id, text, ["web", "web", "books", None, "code"][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    pieces_df = pack_documents(
        frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA).withColumn("length", lit("clash")),
        end_id=1,
        window=96,
        max_queues=2,
    )
    sequences = sorted(assemble_sequences(pieces_df, pad_id=7, window=96).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.length for row in sequences[:-1]} == {96}
    restored = defaultdict(dict)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert token_ids[row.length :] == [7] * (
            0 if row.length.bit_count() == 1 else 96 - row.length
        )
        for piece in row.pieces:
            restored[piece.doc_id].update(
                enumerate(
                    token_ids[piece.offset : piece.offset + piece.length], piece.start
                )
            )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert restored == {
        doc_id: dict(enumerate(token_ids)) for doc_id, token_ids in enumerate(expected)
    }
    assert sum(row.length for row in sequences) == sum(map(len, expected))


def test_sequences_follow_mixture_weights_until_source_is_exhausted(
    spark, no_broadcast
):
    rows = [
        (seed, generate_text(seed, 60), ["web", "books", "code"][seed % 3])
        for seed in range(90)
    ]
    mixture = {"web": 0.555, "books": 0.333, "code": 0.112}
    pieces = pack_documents(
        frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA), 1, 100, mixture
    ).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    last_web_id, last_books_id = (
        max(seq_id for seq_id, source in token_counts if source == name)
        for name in ("web", "books")
    )
    for source, weight in mixture.items():
        assert all(
            abs(token_counts[seq_id, source] - 100 * weight) < 2
            for seq_id in range(last_web_id)
        )
        assert (
            abs(
                sum(token_counts[seq_id, source] for seq_id in range(last_web_id))
                - 100 * weight * last_web_id
            )
            < 2
        )
    assert {
        token_counts[seq_id, "books"]
        for seq_id in range(last_web_id + 1, last_books_id)
    } == {74, 75}
    assert sorted(
        pack_documents(
            frame(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(5),
            1,
            100,
            mixture,
        ).collect()
    ) == sorted(pieces)


def test_many_sources_get_proportional_share_of_each_sequence(spark, no_broadcast):
    sources = [None, *(f"site{i}" for i in range(99))]
    rows = [
        (seed, generate_text(seed, 40 + seed % 100), sources[seed % 100])
        for seed in range(200)
    ]
    pieces = pack_documents(
        frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA), end_id=1, min_piece=1
    ).collect()
    token_counts = Counter()
    source_totals = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
        source_totals[piece.source] += piece.length
    quotas = {
        source: 2048 * source_totals[source] / source_totals.total()
        for source in sources
    }
    assert (
        max(
            abs(token_counts[seq_id, source] - quotas[source])
            for seq_id in range(source_totals.total() // 2048)
            for source in sources
        )
        < 2
    )
    spans = sorted(
        (2048 * piece.sequence_id + piece.offset, piece.length) for piece in pieces
    )
    assert [start for start, _ in spans] == [
        0,
        *(start + length for start, length in spans[:-1]),
    ]
    tokens_by_doc = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == tokens_by_doc[piece.doc_id]
        tokens_by_doc[piece.doc_id] += piece.length
    assert len(tokens_by_doc) == len(rows) and tokens_by_doc == {
        piece.doc_id: piece.doc_tokens for piece in pieces
    }


def test_small_sources_accumulate_deficit_to_avoid_fragmentation(spark):
    rows = [
        (
            seed,
            generate_text(seed, 60 + seed % 90),
            f"site{seed}" if seed < 1000 else "web",
        )
        for seed in range(1300)
    ]
    pieces_pdf = (
        pack_documents(frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA), end_id=1)
        .drop("ids")
        .toPandas()
    )
    assert pieces_pdf["length"].median() >= 60
    cumulative_tokens = pieces_pdf.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).cumsum()
    expected_tokens = np.outer(
        cumulative_tokens.sum(axis=1),
        cumulative_tokens.iloc[-1] / pieces_pdf["length"].sum(),
    )
    assert (cumulative_tokens - expected_tokens).abs().max().max() < 66 and (
        cumulative_tokens - expected_tokens
    )["web"].abs().max() < 8
    repartitioned_pieces_df = pack_documents(
        frame(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(3), end_id=1
    ).drop("ids")
    assert collect_sorted_rows(repartitioned_pieces_df) == sorted(
        pieces_pdf.itertuples(index=False, name=None)
    )


def test_does_not_collect_all_sources_to_driver(spark, monkeypatch):
    documents_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "'one two' AS text", "string(id) AS source"
    )
    collected = []
    original_collect = type(documents_df).collect
    monkeypatch.setattr(
        type(documents_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    sequences_df = (
        pack_documents(documents_df, end_id=1)
        .groupBy("sequence_id")
        .agg(F.sum("length"), expr("max(offset + length)"))
    )
    assert collect_by_key(sequences_df) == dict.fromkeys(range(146), (2048, 2048)) | {
        146: (992, 992)
    }
    assert max(map(len, collected[:-1])) <= 64


def test_packs_duplicate_rows_and_null_keys(spark):
    rows = [(1, "one two", "web")] * 3 + [(None, None, None)] * 2
    pieces_df = pack_documents(
        frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA), end_id=70_000, window=64
    )
    assert (
        collect_sorted_rows(pieces_df.select("doc_id", "start", "length"))
        == [(1, 0, 3)] * 3 + [(None, 0, 1)] * 2
    )
    assert {row.ids[-4:] for row in pieces_df.collect()} == {
        (70_000).to_bytes(4, "little")
    }
    assert (
        pack_documents(frame(spark, [], SOURCED_DOCUMENTS_SCHEMA), end_id=1).count()
        == 0
    )


def test_duplicate_rows_are_spread_across_partitions(spark):
    rows = [(None, generate_text(0, 20), "web")] * 600 + [
        (seed, generate_text(seed, 20), "web") for seed in range(300)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pieces = (
            pack_documents(frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA), end_id=1)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    duplicates_per_partition = Counter(
        piece.task for piece in pieces if piece.doc_id is None and piece.start == 0
    )
    assert (
        duplicates_per_partition.total() == 600
        and max(duplicates_per_partition.values()) < 300
    )
    spans = sorted(
        (2048 * piece.sequence_id + piece.offset, piece.length) for piece in pieces
    )
    assert [start for start, _ in spans] == [
        0,
        *(start + length for start, length in spans[:-1]),
    ]
    repartitioned_pieces = pack_documents(
        frame(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(3), end_id=1
    ).collect()
    assert Counter(map(tuple, repartitioned_pieces)) == Counter(
        piece[:-1] for piece in pieces
    )
