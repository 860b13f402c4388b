"""Backfills that run a streaming job over historical data from a table.

The data is written unchanged to the ``inbox`` folder under the job's folder, where live files can be
added later. Completed writes are never repeated, so an interrupted backfill can be resumed with the
same table. Resuming with a table that has changed raises ``HistoryChangedError``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiescope.plans.progress import compute_input_digest
from tiescope.sources import filesystem
from tiescope.sources.tables import split_by_time
from tiescope.sources.text import restore_files
from tiescope.streaming.feeds import read_feed, watch_edge_files
from tiescope.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


class HistoryChangedError(ValueError):
    """Raised when a job's folder already contains a backfill with different rows or a different batch count."""


def replay_feed(
    job: StreamJob, events: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay ``events`` in equal ``logged_at`` intervals, running the job once per interval, and return its result."""
    input_dir = _prepare_input_folder(job, compute_input_digest(events, batches))
    for batch_index, batch_df in enumerate(split_by_time(events, "logged_at", batches)):
        history_dir = f"{input_dir}/history-{batch_index}"
        if not filesystem.exists(job.spark, f"{history_dir}/_SUCCESS"):
            batch_df.write.parquet(history_dir, mode="overwrite")
            filesystem.touch(job.spark, f"{history_dir}/_SUCCESS")
        job.catch_up(read_feed(job.spark, input_dir))
    return job.result()


def replay_edge_files(
    job: StreamJob, lines: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the files archived in ``lines`` through the job in micro-batches, and return its result."""
    input_dir = _prepare_input_folder(job, compute_input_digest(lines))
    history_dir = f"{input_dir}/history"
    if not filesystem.exists(job.spark, f"{history_dir}/_SUCCESS"):
        restore_files(lines, history_dir, mode="overwrite")
        filesystem.touch(job.spark, f"{history_dir}/_SUCCESS")
    file_count = len(job.spark.read.text(history_dir).inputFiles())
    job.catch_up(watch_edge_files(job.spark, input_dir, max(file_count // batches, 1)))
    return job.result()


def _prepare_input_folder(job: StreamJob, digest: str) -> str:
    """Return the job's input folder. The first backfill records its input digest, which later runs must match."""
    marker = f"history-{digest}"
    existing_markers = [
        name
        for name in filesystem.children(job.spark, job.folder)
        if name.startswith("history-")
    ]
    if existing_markers not in ([], [marker]):
        raise HistoryChangedError(
            f"{job.folder} was filled from different history. Use a new folder, or add the new rows to its inbox."
        )
    filesystem.touch(job.spark, f"{job.folder}/{marker}")
    return f"{job.folder}/inbox"
