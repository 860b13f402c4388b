"""A commit protocol for named Parquet datasets that become visible only once fully written.

Each write goes to a new directory, ``<name>.<attempt>``, and is committed once Spark writes its
``_SUCCESS`` marker. Incomplete writes are ignored, so a job can be restarted without cleanup.
Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tiescope.sources import filesystem


def write_folder(
    df: DataFrame, path: str, mark_success: bool = True, options: Mapping | None = None
) -> None:
    """Write a new Parquet directory. ``mark_success`` overrides the cluster default for the ``_SUCCESS`` marker."""
    writer = df.write.options(**(options or {}))
    writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    ).parquet(path)


class CommitLog:
    """A snapshot of the write attempts in ``base_dir``, listed at construction time."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._attempts: dict[str, list[int]] = {}
        for child in filesystem.children(spark, base_dir):
            name, _, attempt = child.rpartition(".")
            if attempt.isdigit():
                self._attempts.setdefault(name, []).append(int(attempt))

    @property
    def names(self) -> list[str]:
        """The sorted names of all datasets with a write attempt, committed or not."""
        return sorted(self._attempts)

    def path(self, name: str) -> str | None:
        """Return the path of the latest committed write of ``name``, or ``None`` if there is none."""
        for attempt in sorted(self._attempts.get(name, []), reverse=True):
            path = f"{self._folder}/{name}.{attempt}"
            if filesystem.exists(self._spark, f"{path}/_SUCCESS"):
                return path
        return None

    def next_path(self, name: str) -> str:
        """Return an unused path for the next write attempt of ``name``."""
        return f"{self._folder}/{name}.{max(self._attempts.get(name, [0])) + 1}"
