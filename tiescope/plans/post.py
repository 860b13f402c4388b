"""Message routing for steps in which the blocks of a packed graph exchange compressed tables.

Unlike a superstep in :mod:`tiescope.plans.blocks`, a step may read the messages of several earlier steps. These
are co-partitioned pair RDDs, whose union needs no shuffle, so each message is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tiescope.functions import letters

LETTERS = from_arrow_schema(letters.MESSAGE_SCHEMA)


class MessageRouter:
    """Routes messages between ``count`` blocks. Messages are cached, and recomputed if an executor is lost."""

    def __init__(self, spark: SparkSession, count: int):
        self.spark = spark
        self.count = count
        self._cached: list[RDD] = []

    def send(
        self,
        rule: Callable[..., letters.Outbox],
        *message_rdds: RDD,
        **rule_kwargs: object,
    ) -> RDD:
        """Apply ``rule`` to each block's messages, and route its output to the destination blocks."""
        return self._shuffled(self._written(partial(rule, **rule_kwargs), message_rdds))

    def load(self, table: DataFrame) -> RDD:
        """Route the rows of a table with the ``LETTERS`` schema to their destination blocks."""
        return self._shuffled(table.rdd.map(letters.keyed))

    def rows(
        self,
        rule: Callable[..., letters.Outbox],
        *message_rdds: RDD,
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Deserialize the messages emitted by ``rule`` into a DataFrame with the given bigint ``columns``."""
        messages_df = self.spark.createDataFrame(
            self._written(rule, message_rdds).map(letters.flat), LETTERS
        )
        schema = ", ".join(f"{name} BIGINT" for name in columns)
        return messages_df.mapInArrow(partial(letters.unsealed, names=columns), schema)

    def gathered(self, *message_rdds: RDD) -> RDD:
        """Return the union of ``message_rdds``, with one partition per block."""
        return self.spark.sparkContext.union(list(message_rdds))

    def release(self, *retained_rdds: RDD) -> None:
        """Unpersist all message RDDs except ``retained_rdds``. Unpersisted RDDs remain readable."""
        for rdd in self._cached:
            if rdd not in retained_rdds:
                rdd.unpersist()
        self._cached = list(retained_rdds)

    def _written(
        self, rule: Callable[..., letters.Outbox], message_rdds: tuple[RDD, ...]
    ) -> RDD:
        return self.gathered(*message_rdds).mapPartitionsWithIndex(
            partial(letters.deliver, count=self.count, rule=rule)
        )

    def _shuffled(self, pair_rdd: RDD) -> RDD:
        self._cached.append(
            pair_rdd.partitionBy(self.count, int).persist(StorageLevel.MEMORY_AND_DISK)
        )
        return self._cached[-1]
