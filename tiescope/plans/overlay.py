"""Merge-on-read state for iterative algorithms that update fewer rows with each iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by

from tiescope.plans.progress import CheckpointStore
from tiescope.plans.scratch import MaterializedTable
from tiescope.plans.sizes import can_broadcast, get_shuffle_partitions

# Compact the table once the delta may exceed this fraction of the base row count.
COMPACTION_RATIO = 0.25


class MergeOnReadTable:
    """A table with one row per ``key``, stored as a base table plus a delta of the rows changed since.

    A small update shuffles and writes only the delta. The base stays cached and partitioned by key,
    and is recomputed from its materialized table if an executor is lost. ``start`` must be cheap to
    read. Given ``checkpoints``, the table resumes from the last update of a previous run.
    """

    def __init__(
        self,
        start: DataFrame,
        key: Sequence[str],
        checkpoints: CheckpointStore | None = None,
    ):
        self._spark = start.sparkSession
        self._key = list(key)
        self._progress = checkpoints or CheckpointStore(self._spark)
        self._rows, self._pinned = start, False
        self._base: MaterializedTable | None = None
        self._changes: MaterializedTable | None = None
        self.updates = self._base_update = 0
        if latest_step := self._progress.latest():
            self.updates, self._base_update = map(int, latest_step.split("-"))
            self._rest_on(
                self._progress.find(_step_name(self._base_update, self._base_update))
            )
            self._changes = (
                self._progress.find(latest_step)
                if self.updates > self._base_update
                else None
            )

    def __enter__(self) -> MergeOnReadTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._unpin()

    @property
    def frame(self) -> DataFrame:
        """The current snapshot: the base with the delta applied."""
        if self._changes is None:
            return self._rows
        return self._covered(self._rows, self._changes.frame).drop("_fresh")

    @property
    def fresh(self) -> DataFrame:
        """The rows changed by the last update, with at least the columns it supplied."""
        return (self._changes or self._base).frame.filter("_fresh").drop("_fresh")

    def update(
        self,
        changed: DataFrame,
        estimated_rows: float,
        keep_filter: str = "true",
        **metrics: str,
    ) -> MaterializedTable:
        """Update existing keys with the non-null values in ``changed``, which has at most about ``estimated_rows`` rows.

        Rows outside this update that fail ``keep_filter`` may be dropped. The ``metrics`` are computed
        over the rows written, where ``_fresh`` flags those from ``changed``.
        """
        delta_df = changed.withColumn("_fresh", lit(True))
        estimated_delta_rows = estimated_rows + (
            self._changes.rows if self._changes else 0
        )
        if (
            self._base is None
            or estimated_delta_rows > COMPACTION_RATIO * self._base.rows
        ):
            return self._rewrite(
                self._covered(self.frame, delta_df).filter(f"_fresh OR {keep_filter}"),
                metrics,
            )
        if previous_delta := self._changes:
            combined_df = delta_df.unionByName(
                previous_delta.frame.withColumn("_fresh", lit(False))
            )
            latest_values = (
                max_by(name, "_fresh").alias(name)
                for name in delta_df.drop(*self._key).columns
            )
            delta_df = combined_df.groupBy(*self._key).agg(*latest_values)
        self.updates += 1
        self._changes = self._progress.step(
            _step_name(self.updates, self._base_update), delta_df, **metrics
        )
        if previous_delta:
            previous_delta.discard()
        return self._changes

    def replace(self, rows: DataFrame, **metrics: str) -> MaterializedTable:
        """Overwrite the whole table with ``rows``, which requires no join."""
        return self._rewrite(rows.withColumn("_fresh", lit(True)), metrics)

    def _rewrite(
        self, snapshot_df: DataFrame, metrics: dict[str, str]
    ) -> MaterializedTable:
        self.updates += 1
        stale_tables = [self._changes, self._base]
        self._rest_on(
            self._progress.step(
                _step_name(self.updates, self.updates), snapshot_df, **metrics
            )
        )
        self._changes, self._base_update = None, self.updates
        for table in filter(None, stale_tables):
            table.discard()
        return self._base

    def _covered(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the non-null values and the ``_fresh`` column of ``delta_df`` into ``base_df``."""
        rename_map = {
            name: f"_new_{name}" for name in delta_df.drop(*self._key, "_fresh").columns
        }
        joined = base_df.join(
            delta_df.withColumnsRenamed(rename_map), self._key, "left"
        )
        return joined.withColumns(
            {old: coalesce(new, old) for old, new in rename_map.items()}
        ).drop(*rename_map.values())

    def _rest_on(self, base: MaterializedTable) -> None:
        self._unpin()
        self._base, self._rows = base, base.frame.drop("_fresh")
        if not can_broadcast(self._spark, base.size):
            partitioned = self._rows.repartition(
                get_shuffle_partitions(self._spark), *self._key
            )
            self._rows, self._pinned = (
                partitioned.sortWithinPartitions(*self._key).persist(),
                True,
            )
            self._rows.count()

    def _unpin(self) -> None:
        if self._pinned:
            self._rows.unpersist()
        self._pinned = False


def _step_name(version: int, base_version: int) -> str:
    return f"{version:08d}-{base_version:08d}"
