"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiescope.plans.scratch import materialize, scratch_scope
from tiescope.sources.upserts import TableSpec, TableStore, Upsert


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    Per-event and per-pair state is kept in Spark's state store. The job's ``tables`` are plain Parquet,
    and the first holds its result. Each micro-batch updates them atomically and records its batch id,
    so replaying a batch after a restart is idempotent.
    """

    tables: Sequence[TableSpec]
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.stored = TableStore(spark, folder, self.tables)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. The result is emitted in update output mode."""

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        """Return the upserts for one micro-batch of the prepared stream."""

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.stored.read(self.tables[0])

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (such as ``"1 minute"``) or with ``availableNow`` if unset."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables, unless it has already been committed."""
        with scratch_scope():
            # Evaluating a stateful batch advances the state store, so it must be evaluated exactly once.
            df = materialize(batch_df) if self.stateful else batch_df
            if not self.stored.has(str(batch_id)):
                self.stored.commit(*self.changes(df, batch_id), batch=str(batch_id))
