"""Daily metrics from the contact feed. Late-arriving events update the results for their event date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from tiescope.graph import attach, edge_endpoints
from tiescope.operators.modularity import (
    assign_communities,
    community_volumes,
    modularity_of_volumes,
)
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import materialize, store
from tiescope.sources.tables import SCHEMAS
from tiescope.sources.upserts import TableSpec, Upsert, make_combiner
from tiescope.streaming.feeds import deduplicate_events, clean_events
from tiescope.streaming.job import StreamJob

_STRENGTHS_TABLE = TableSpec(
    "daily_strengths",
    "event_date DATE, id BIGINT, sent BIGINT, received BIGINT, out_strength DOUBLE, in_strength DOUBLE",
    ["event_date", "id"],
    "event_date",
)
_LATE_EVENTS_TABLE = TableSpec(
    "late_events", f"{SCHEMAS['arc_feed']}, logged_on DATE", ["event_id"], "logged_on"
)
_MODULARITY_TABLE = TableSpec(
    "daily_modularity",
    "event_date DATE, total_weight DOUBLE, modularity DOUBLE",
    ["event_date"],
    "event_date",
)
_VOLUMES_TABLE = TableSpec(
    "volumes",
    "event_date DATE, community BIGINT, alone BOOLEAN, internal DOUBLE, out_volume DOUBLE, in_volume DOUBLE",
    ["event_date", "community", "alone"],
    "event_date",
)


class DailyStrengths(StreamJob):
    """Track daily contact counts and volume per vertex: ``event_date, id, sent, received, out_strength, in_strength``.

    Events logged more than ``max_delay`` after their event time are routed to a side table instead. The
    check compares the event's own timestamps, so it is independent of arrival order. Running totals are
    kept in the state store, and each batch rewrites only the affected date partitions.
    """

    tables = (_STRENGTHS_TABLE, _LATE_EVENTS_TABLE)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: datetime.timedelta = datetime.timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = deduplicate_events(clean_events(stream, keep_loops=True))
        is_late = (
            col("logged_at") > col("event_time") + lit(self._max_delay)
        ).eqNullSafe(True)
        endpoints = events.withColumn(
            "late", when(is_late, struct(*_LATE_EVENTS_TABLE.columns[:-1]))
        ).selectExpr(
            "late",
            "date(event_time) AS event_date",
            "weight",
            "stack(2, src, true, dst, false) AS (id, sending)",
        )
        # Each late event forms its own group, so it passes through the aggregation intact.
        grouped = endpoints.filter("sending OR late IS NULL").groupBy(
            "late", "event_date", "id"
        )
        return grouped.agg(
            expr("count_if(sending) AS sent"),
            expr("count_if(NOT sending) AS received"),
            expr("sum(if(sending, weight, 0)) AS out_strength"),
            expr("sum(if(sending, 0, weight)) AS in_strength"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        late_events = batch_df.filter("late IS NOT NULL").selectExpr(
            "late.*", "date(late.logged_at) AS logged_on"
        )
        return [
            Upsert(_STRENGTHS_TABLE, batch_df.filter("late IS NULL")),
            Upsert(_LATE_EVENTS_TABLE, late_events),
        ]

    def late_events(self) -> DataFrame:
        """Return the events excluded from the totals for exceeding ``max_delay``."""
        return self.stored.read(_LATE_EVENTS_TABLE).drop("logged_on")


class DailyModularity(StreamJob):
    """Track the modularity of the given communities over each day's events: ``event_date, total_weight, modularity``.

    Three sums are stored per date and community, so each batch reads and recomputes only the affected dates.
    """

    tables = (_MODULARITY_TABLE, _VOLUMES_TABLE)

    def __init__(self, spark: SparkSession, folder: str, memberships: DataFrame):
        super().__init__(spark, folder)
        self._communities = store(assign_communities(memberships))

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = deduplicate_events(clean_events(stream))
        return events.selectExpr(
            "date(event_time) AS event_date",
            "src",
            "dst",
            "weight AS w_fwd",
            "0D AS w_bwd",
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        joiner = SkewSafeJoiner(edge_endpoints(batch_df), self._communities.rows)
        with_communities = attach(
            joiner, batch_df, self._communities.frame, "src", "dst", how="left"
        )
        batch_volumes = store(
            community_volumes(with_communities, "event_date").select(
                _VOLUMES_TABLE.columns
            ),
            days="collect_set(event_date)",
        )
        existing_volumes = self.stored.read(
            _VOLUMES_TABLE, batch_volumes.metrics["days"]
        )
        volumes = materialize(
            make_combiner(_VOLUMES_TABLE)(batch_volumes.frame.union(existing_volumes))
        )
        agg_exprs = expr(
            "sum(out_volume) AS total_weight"
        ), modularity_of_volumes().alias("modularity")
        return [
            Upsert(_MODULARITY_TABLE, volumes.groupBy("event_date").agg(*agg_exprs)),
            Upsert(_VOLUMES_TABLE, volumes),
        ]
