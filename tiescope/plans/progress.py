"""Checkpoints that allow an interrupted iterative job to resume."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tiescope.plans.scratch import (
    MaterializedTable,
    read_with_metrics,
    store,
    store_progress,
)
from tiescope.sources.commits import CommitLog


def compute_input_digest(rows: DataFrame, *parameters: object) -> str:
    """Return a checksum of a job's input rows and parameters, independent of row order."""
    checksum = rows.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(28, 0)))"
    ).first()
    return hashlib.sha256(repr((tuple(checksum), parameters)).encode()).hexdigest()[:32]


class CheckpointStore:
    """Stores named checkpoints in ``folder``. Without a folder, they are scratch tables and runs cannot resume."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder

    @classmethod
    def of(
        cls, output: str | None, rows: DataFrame, *parameters: object
    ) -> CheckpointStore:
        """Return the checkpoint store under the ``output`` directory for these exact input rows and parameters.

        Later applications can resume from it. Its path contains the input digest, so changed input starts a new run.
        """
        return cls(
            rows.sparkSession,
            output and f"{output}/_progress/{compute_input_digest(rows, *parameters)}",
        )

    @property
    def resumable(self) -> bool:
        """Whether a later run can resume from these checkpoints."""
        return self._folder is not None

    def within(self, name: str) -> CheckpointStore:
        """Return a nested store that keeps an inner loop's checkpoints separate."""
        return CheckpointStore(self._spark, self._folder and f"{self._folder}/{name}")

    def find(self, name: str, **metrics: str) -> MaterializedTable | None:
        """Return the checkpoint ``name``, or ``None`` if it has not been committed."""
        path = self.resumable and CommitLog(self._spark, self._folder).path(name)
        return read_with_metrics(self._spark, path, metrics) if path else None

    def latest(self) -> str | None:
        """Return the name of the last committed checkpoint in sort order, if any."""
        if not self.resumable:
            return None
        commit_log = CommitLog(self._spark, self._folder)
        return next(filter(commit_log.path, reversed(commit_log.names)), None)

    def step(self, name: str, df: DataFrame, **metrics: str) -> MaterializedTable:
        """Return the checkpoint ``name``, computing it from ``df`` unless it is already committed."""
        if not self.resumable:
            return store(df, **metrics)
        existing = self.find(name, **metrics)
        return existing or store_progress(
            df, CommitLog(self._spark, self._folder).next_path(name), metrics
        )
