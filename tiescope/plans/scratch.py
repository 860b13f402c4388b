"""Materialization of intermediate results as Parquet tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike a checkpointed plan it also
has accurate size statistics for choosing a join strategy, and supports column pruning in
downstream reads.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tiescope.plans.sizes import size_aggregate_sql
from tiescope.sources import filesystem
from tiescope.sources.commits import write_folder

_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_folders: dict[tuple[str, str], str] = {}


@dataclass(frozen=True, eq=False)
class MaterializedTable:
    """A table written to storage, with the metrics observed during the write."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    _own_path: str | None = None

    @property
    def rows(self) -> int:
        """The number of rows."""
        return self.metrics["rows"]

    @property
    def size(self) -> float:
        """The estimated in-memory size in bytes."""
        return self.metrics["size"]

    def discard(self) -> None:
        """Delete the table's files if this run wrote them. The DataFrame must not be used afterwards."""
        if self._own_path is None:
            return
        # Delete the _SUCCESS marker first, so that a partially deleted checkpoint never appears committed.
        for path in (f"{self._own_path}/_SUCCESS", self._own_path):
            fs, hadoop_path = filesystem.resolve_path(self.frame.sparkSession, path)
            fs.delete(hadoop_path, True)


@dataclass
class ScratchScope:
    """Tracks the tables created inside one ``scratch_scope``."""

    outer: ScratchScope | None
    scratch: list[MaterializedTable] = field(default_factory=list)
    progress: list[MaterializedTable] = field(default_factory=list)

    def keep(self, table: MaterializedTable) -> MaterializedTable:
        """Exclude ``table`` from this scope's cleanup and transfer it to the enclosing scope, if any."""
        is_checkpoint = table in self.progress
        (self.progress if is_checkpoint else self.scratch).remove(table)
        if self.outer:
            (self.outer.progress if is_checkpoint else self.outer.scratch).append(table)
        return table


def get_checkpoint_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiescope-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tiescope"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for persistent output."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory for temporary files, deleted when the application exits."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def store(df: DataFrame, **metrics: str) -> MaterializedTable:
    """Materialize ``df``, computing the given SQL aggregates in the same pass.

    The table is retained until it is discarded, its ``scratch_scope`` exits, or the application ends.
    """
    table = write_with_metrics(
        df, new_scratch_path(df.sparkSession), metrics, marked=False
    )
    if scope := _current_scope.get():
        scope.scratch.append(table)
    return table


def store_progress(
    df: DataFrame, path: str, metrics: Mapping[str, str]
) -> MaterializedTable:
    """Write a checkpoint that a later run can resume from. It is retained until its ``scratch_scope`` exits without error."""
    table = write_with_metrics(df, path, metrics)
    if scope := _current_scope.get():
        scope.progress.append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in a long-running application.

    Write or collect results before the block ends, and do not reuse graphs whose metrics were computed inside it.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
        scope.scratch += scope.progress
    finally:
        _current_scope.reset(token)
        for table in scope.scratch:
            table.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result."""
    return store(df).frame


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, str],
    marked: bool = True,
    options: Mapping | None = None,
) -> MaterializedTable:
    """Write ``df`` to ``path``, which must not already exist, and collect metrics during the write."""
    observation = Observation()
    write_folder(
        df.observe(observation, *map(expr, _build_metric_exprs(df, metrics))),
        path,
        marked,
        options,
    )
    return MaterializedTable(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get, path
    )


def read_with_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, str]
) -> MaterializedTable:
    """Read a table written by a previous run and compute its metrics."""
    df = spark.read.parquet(path)
    return MaterializedTable(df, compute_metrics(df, **metrics))


def compute_metrics(df: DataFrame, **metrics: str) -> dict[str, Any]:
    """Compute ``rows``, ``size`` and the given SQL aggregates for ``df`` without materializing it."""
    return df.selectExpr(*_build_metric_exprs(df, metrics)).first().asDict()


def _build_metric_exprs(df: DataFrame, metrics: Mapping[str, str]) -> list[str]:
    all_metrics = {"rows": "count(*)", "size": size_aggregate_sql(df), **metrics}
    return [f"{aggregate} AS `{name}`" for name, aggregate in all_metrics.items()]


def _get_scratch_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_root(spark))
    if cache_key not in _scratch_folders:
        folder = new_output_path(spark, "scratch")
        fs, hadoop_path = filesystem.resolve_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_folders[cache_key] = folder
    return _scratch_folders[cache_key]
