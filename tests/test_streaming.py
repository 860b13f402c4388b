"""Check that each streaming job produces exact results after a mid-batch failure and restart."""

from __future__ import annotations

import datetime
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tests import naive
from tests.support import (
    Stopped,
    arrow_table,
    collect_by_key,
    create_memberships_df,
    collect_sorted_rows,
    stopping_at,
)
from tiescope import streaming
from tiescope.cli import main
from tiescope.sources.tables import SCHEMAS
from tiescope.sources.upserts import TableStore
from tiescope.streaming.replay import HistoryChangedError

FIRST = datetime.date(2025, 1, 1)
SECOND = datetime.date(2025, 1, 2)


def timestamp_at(hours):
    return (
        None
        if hours is None
        else datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=hours)
    )


# event_id, src, dst, weight, event time and log time (both as hour offsets).
FIRST_BATCH = [
    (1, 1, 2, 3.0, 5, 5),
    (1, 1, 2, 3.0, 5, 5),
    (2, 2, 1, None, 6, 6),
    (3, 2, 3, 2.0, 7, 31),
    (4, 3, 1, math.nan, 30, 30),
    (5, 4, 4, 8.0, 8, 8),
    (6, None, 1, 1.0, 9, 9),
    (7, 1, 5, 1.0, None, 9),
]
# Two duplicates of earlier events, a late-arriving event with the earliest event time, and new arcs.
SECOND_BATCH = [
    (1, 1, 2, 3.0, 5, 5),
    (4, 3, 1, math.nan, 30, 30),
    (8, 2, 1, 1.0, 1, 200),
    (9, 1, 3, 1.0, 30, 31),
    (10, 4, 1, -2.0, 32, 32),
    (11, 4, 3, 0.0, 33, 33),
]


def write_event_batch(input_dir, name: str, events) -> None:
    input_dir.mkdir(exist_ok=True)
    rows = [
        (*event[:4], timestamp_at(event[4]), timestamp_at(event[5])) for event in events
    ]
    pq.write_table(
        arrow_table(rows, SCHEMAS["arc_feed"]), input_dir / f"{name}.parquet"
    )


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on both batches, restarting it after one injected failure.

    The failure occurs in the second batch, while the given table is being staged or published.
    """

    def run_with_failure(job_class, *job_args, stop_at: int, step: str = "_publish"):
        input_dir = tmp_path / "inbox"

        def run_job():
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(streaming.read_feed(spark, str(input_dir)))
            return job

        write_event_batch(input_dir, "early", FIRST_BATCH)
        run_job()
        write_event_batch(input_dir, "later", SECOND_BATCH)
        injected_failure = stopping_at(monkeypatch, TableStore, step, stop_at)
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
        job = run_job()
        raw_df = spark.read.parquet(f"{job.folder}/{job.tables[0].name}")
        assert collect_sorted_rows(
            raw_df.select(job.result().columns)
        ) == collect_sorted_rows(job.result())
        return job

    return run_with_failure


def test_daily_strengths(replay):
    job = replay(streaming.DailyStrengths, stop_at=2, step="_stage")
    assert collect_by_key(job.result(), 2) == {
        (FIRST, 1): (1, 1, 3, 1),
        (FIRST, 2): (2, 1, 3, 3),
        (FIRST, 3): (0, 1, 0, 2),
        (FIRST, 4): (1, 1, 8, 8),
        (SECOND, 1): (1, 2, 1, 0),
        (SECOND, 3): (1, 2, 0, 1),
        (SECOND, 4): (2, 0, 0, 0),
    }
    assert collect_sorted_rows(job.late_events()) == [
        (8, 2, 1, 1.0, timestamp_at(1), timestamp_at(200))
    ]


def test_daily_modularity(spark, replay):
    communities = {1: 3, 2: 3}
    job = replay(
        streaming.DailyModularity,
        create_memberships_df(spark, {**communities, 4: None}),
        stop_at=2,
    )
    first_day_modularity = naive.modularity(
        {(1, 2): 3, (2, 1): 2, (2, 3): 2}, communities
    )
    assert collect_by_key(job.result()) == {
        FIRST: (7, approx(first_day_modularity)),
        SECOND: (1, 0),
    }


def test_vertex_diversity(replay):
    entropy = -(0.75 * math.log10(0.75) + 0.25 * math.log10(0.25))
    assert collect_by_key(replay(streaming.VertexDiversity, stop_at=1).result()) == {
        1: (3, 4, approx(entropy / math.log10(3))),
        2: (2, 4, approx(1)),
        3: (3, 0, 0),
        4: (2, 0, 0),
    }


def test_mutual_ties(replay):
    result_df = replay(streaming.MutualTies, stop_at=1).result()
    assert collect_by_key(result_df, 2) == {
        (1, 2): (2, timestamp_at(1), timestamp_at(5)),
        (1, 3): (1, timestamp_at(30), timestamp_at(30)),
    }


def test_triangle_closures(replay):
    result_df = replay(streaming.TriangleClosures, stop_at=2).result()
    assert collect_by_key(result_df, 3) == {
        (1, 2, 3): (timestamp_at(1), timestamp_at(30)),
        (1, 3, 4): (timestamp_at(30), timestamp_at(33)),
    }


def test_insert_only_closures_are_staged_without_join_or_delete(
    spark, tmp_path, monkeypatch
):
    job = streaming.TriangleClosures(spark, str(tmp_path / "job"))
    write_event_batch(tmp_path / "inbox", "early", FIRST_BATCH)
    with stopping_at(monkeypatch, TableStore, "_stage", call=0) as stage_calls:
        job.catch_up(streaming.read_feed(spark, str(tmp_path / "inbox")))
    assert collect_by_key(job.result(), 3) == {
        (1, 2, 3): (timestamp_at(5), timestamp_at(30))
    }
    closures_upsert = stage_calls[0][1]
    assert (
        closures_upsert.delete is None
        and "Join"
        not in closures_upsert.rows._jdf.queryExecution().analyzed().toString()
    )


def test_batch_updates_only_affected_state_rows(spark, tmp_path):
    job = streaming.VertexDiversity(spark, str(tmp_path / "job"))
    updated_row_counts = []
    for name, neighbors in (("history", range(1, 5000)), ("news", range(4998, 5003))):
        write_event_batch(
            tmp_path / "inbox",
            name,
            [(len(name) * 10_000 + dst, 0, dst, 1.0, 5, 5) for dst in neighbors],
        )
        query = job.start(streaming.read_feed(spark, str(tmp_path / "inbox")))
        query.awaitTermination()
        updated_row_counts.append(
            {state.numRowsUpdated for state in query.lastProgress.stateOperators}
        )
    assert updated_row_counts == [{4999}, {5}]
    assert collect_by_key(job.result().filter("id = 0").drop("diversity")) == {
        0: (5002, 5004)
    }


@pytest.mark.parametrize(
    ("job_class", "arcs", "expected"),
    [
        (
            streaming.MutualTies,
            [(0, 1), (1, 0)],
            lambda base_id, *timestamps: (base_id, base_id + 1, base_id, *timestamps),
        ),
        (
            streaming.TriangleClosures,
            [(0, 1), (1, 2), (2, 0)],
            lambda base_id, *timestamps: (
                base_id,
                base_id + 1,
                base_id + 2,
                *timestamps,
            ),
        ),
    ],
    ids=["mutual ties", "closures"],
)
def test_batch_rewrites_only_changed_date_partitions(
    spark, tmp_path, job_class, arcs, expected
):
    def build_events(base_id, open_hour, close_hour):
        timed_arcs = zip(arcs, [open_hour] * (len(arcs) - 1) + [close_hour])
        return [
            (1000 * hour + base_id + src, base_id + src, base_id + dst, 1.0, hour, 200)
            for (src, dst), hour in timed_arcs
        ]

    def run_batch_and_list_files(name, *groups):
        write_event_batch(
            tmp_path / "inbox",
            name,
            [event for group in groups for event in build_events(*group)],
        )
        job.catch_up(streaming.read_feed(spark, str(tmp_path / "inbox")))
        return set((tmp_path / "job" / job.tables[0].name).glob("*/*.parquet"))

    job = job_class(spark, str(tmp_path / "job"))
    files_before = run_batch_and_list_files(
        "history", (10, 1, 2), (20, 1, 26), (30, 1, 74), (40, 1, 98)
    )
    # Newer events for the first group, duplicates for the second, a late event that backdates the third, and a new group.
    files_after = run_batch_and_list_files(
        "news", (10, 121, 122), (20, 1, 26), (30, 1, 50), (50, 121, 122)
    )
    assert {int(file.parent.name[-2:]) for file in files_before ^ files_after} == {
        3,
        4,
        6,
    }
    groups = [(10, 1, 2), (20, 1, 26), (30, 1, 50), (40, 1, 98), (50, 121, 122)]
    assert collect_sorted_rows(job.result()) == [
        expected(base_id, timestamp_at(open_hour), timestamp_at(close_hour))
        for base_id, open_hour, close_hour in groups
    ]


def test_rejects_result_table_with_mismatched_partitioning(spark, tmp_path):
    (tmp_path / "mutual_ties" / "bucket_of_8=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not partitioned by mutual_on"):
        streaming.MutualTies(spark, str(tmp_path)).result()


def test_edge_files_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    (tmp_path / "vertices.txt").write_text("1,a\n2,b\n3,c\n")
    (input_dir / "first.txt").write_text("1,2\n1,2\n3,3,x,2\nnot an edge\n1,9\n")
    job = streaming.EdgeFiles(spark, output_dir, spark.range(1, 4))

    def fail_before_stream_commit(batch_df, batch_id):
        streaming.EdgeFiles.apply(job, batch_df, batch_id)
        raise RuntimeError("lost")

    monkeypatch.setattr(job, "apply", fail_before_stream_commit)
    with pytest.raises(StreamingQueryException, match="lost"):
        job.catch_up(streaming.watch_edge_files(spark, str(input_dir)))
    (input_dir / "second.txt").write_text("2,1,x,-4\n1,2,x,0.5\n")
    path_args = [
        "--input",
        str(input_dir),
        "--vertices",
        str(tmp_path / "vertices.txt"),
        "--output",
        output_dir,
    ]
    main(["stream", "edge-files", *path_args, "--export"])
    assert collect_by_key(spark.read.parquet(f"{output_dir}/result"), 2) == {
        (1, 2): (1, -4, 4),
        (3, 3): (2, 2, 1),
    }
    assert collect_sorted_rows(job.quarantine().drop("file_name")) == [
        (4, "not an edge", "field_count")
    ]


def test_interrupted_backfill_resumes_then_ingests_live_files(
    spark, tmp_path, monkeypatch
):
    write_event_batch(tmp_path, "history", FIRST_BATCH)
    history_df = spark.read.parquet(str(tmp_path / "history.parquet"))
    job = streaming.MutualTies(spark, str(tmp_path / "job"))
    with stopping_at(
        monkeypatch, streaming.MutualTies, "catch_up", call=2
    ), pytest.raises(Stopped):
        streaming.replay_feed(job, history_df, batches=2)
    assert collect_by_key(streaming.replay_feed(job, history_df, batches=2), 2) == {
        (1, 2): (1, timestamp_at(5), timestamp_at(6))
    }
    with pytest.raises(HistoryChangedError):
        streaming.replay_feed(job, history_df.union(history_df.limit(1)), batches=2)
    write_event_batch(tmp_path / "job" / "inbox", "live", SECOND_BATCH)
    job.catch_up(streaming.read_feed(spark, f"{job.folder}/inbox"))
    assert collect_by_key(job.result(), 2) == {
        (1, 2): (2, timestamp_at(1), timestamp_at(5)),
        (1, 3): (1, timestamp_at(30), timestamp_at(30)),
    }
