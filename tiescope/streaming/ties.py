"""Streaming jobs that track when ties become mutual and when triangles close.

Both depend only on each pair's earliest event time, which duplicate events cannot change and late
events can only move earlier. They therefore need neither deduplication nor a watermark.

Results are partitioned by the date the tie became mutual or the triangle closed. An event cannot affect
rows dated before its event time, so each batch reads back only as far as its events go and rewrites
only the affected date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, to_date

from tiescope.graph import canonicalize_pairs
from tiescope.operators.build import aggregate_unordered_pairs
from tiescope.operators.contacts import find_common_neighbors_by_degree
from tiescope.operators.triangles import sort_triangle_vertices
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import store
from tiescope.plans.sieve import split_by_bloom_filter
from tiescope.sources.upserts import TableSpec, TableStore, Upsert
from tiescope.streaming.feeds import clean_events
from tiescope.streaming.job import StreamJob

_MUTUAL_TIES_TABLE = TableSpec(
    "mutual_ties",
    "src BIGINT, dst BIGINT, initiator BIGINT, first_at TIMESTAMP_NTZ, mutual_at TIMESTAMP_NTZ, mutual_on DATE",
    ["mutual_on", "src", "dst"],
    "mutual_on",
)
_CLOSURES_TABLE = TableSpec(
    "closures",
    "id_a BIGINT, id_b BIGINT, id_c BIGINT, opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, closed_on DATE",
    ["closed_on", "id_a", "id_b", "id_c"],
    "closed_on",
)
_TIE_STARTS_TABLE = TableSpec(
    "starts",
    "src BIGINT, dst BIGINT, start TIMESTAMP_NTZ, span BIGINT",
    ["span", "src", "dst"],
    "span",
)
_DEGREES_TABLE = TableSpec("degrees", "id BIGINT, degree BIGINT", ["id"])
# Batches per partition of the tie start log. Rolling over to a new partition avoids rewriting older ones.
_BATCHES_PER_SPAN = 16


class MutualTies(StreamJob):
    """Track ``src, dst, initiator, first_at, mutual_at`` for each pair with contact in both directions.

    Spark's state store holds two timestamps per pair. If they are equal, ``initiator`` is ``src``.
    """

    tables = (_MUTUAL_TIES_TABLE,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = clean_events(stream)
        start_times = aggregate_unordered_pairs(events, start="min(event_time)").filter(
            "start_fwd IS NOT NULL AND start_bwd IS NOT NULL"
        )
        return start_times.unionByName(
            canonicalize_pairs(events, "event_time"), allowMissingColumns=True
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        min_time_exprs = (
            F.min(name).alias(name) for name in ("start_fwd", "start_bwd", "event_time")
        )
        pairs = batch_df.groupBy("src", "dst").agg(*min_time_exprs)
        ties = pairs.filter("event_time <= greatest(start_fwd, start_bwd)").selectExpr(
            "src",
            "dst",
            "if(start_fwd <= start_bwd, src, dst) AS initiator",
            "least(start_fwd, start_bwd) AS first_at",
            "greatest(start_fwd, start_bwd) AS mutual_at",
        )
        return [
            _upsert_for_changed_rows(
                self.stored,
                _MUTUAL_TIES_TABLE,
                ties.withColumn("mutual_on", to_date("mutual_at")),
            )
        ]

    def result(self) -> DataFrame:
        return super().result().drop("mutual_on")


class TriangleClosures(StreamJob):
    """Track when the first and last edges of each triangle appeared: ``id_a, id_b, id_c, opened_at, closed_at``.

    The state store identifies the pairs that a batch adds or backdates, and only their triangles are searched
    for. The search scans the logged pairs, but expands each changed pair only from its lower-degree endpoint.
    """

    tables = (_CLOSURES_TABLE, _TIE_STARTS_TABLE, _DEGREES_TABLE)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = canonicalize_pairs(clean_events(stream), "event_time")
        pair_state = events.groupBy("src", "dst").agg(
            expr("min(event_time) AS start"), expr("count(*) AS events")
        )
        return pair_state.unionByName(events, allowMissingColumns=True)

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        pairs = batch_df.groupBy("src", "dst").agg(
            expr("min(start) AS start"),
            expr("min(event_time) = min(start) AS is_earliest"),
            expr("count(event_time) = max(events) AS is_new"),
        )
        changed_pairs = store(pairs.filter("is_earliest").drop("is_earliest"))
        degree_deltas = (
            changed_pairs.frame.selectExpr("stack(2, src, dst) AS id", "is_new")
            .groupBy("id")
            .agg(count_if("is_new"))
        )
        joined_degrees = degree_deltas.toDF("id", "gained").join(
            self.stored.read(_DEGREES_TABLE), "id", "left"
        )
        degrees = store(
            joined_degrees.selectExpr("id", "gained + coalesce(degree, 0) AS degree")
        ).frame
        # A pair's superseded start times can only produce later timestamps, which the min aggregation discards.
        ties = (
            self.stored.read(_TIE_STARTS_TABLE)
            .drop("span")
            .union(changed_pairs.frame.drop("is_new"))
        )
        triangles = find_common_neighbors_by_degree(
            ties, changed_pairs, degrees
        ).selectExpr(
            "src AS a",
            "dst AS b",
            "contact AS c",
            "least(start, near_start, far_start) AS opened_at",
            "greatest(start, near_start, far_start) AS closed_at",
        )
        closures = (
            sort_triangle_vertices(triangles)
            .groupBy("a", "b", "c")
            .agg(F.min("opened_at"), F.min("closed_at"))
        )
        dated_closures = closures.toDF(*_CLOSURES_TABLE.columns[:-1]).withColumn(
            "closed_on", to_date("closed_at")
        )
        return [
            _upsert_for_changed_rows(self.stored, _CLOSURES_TABLE, dated_closures),
            Upsert(
                _TIE_STARTS_TABLE,
                changed_pairs.frame.withColumn(
                    "span", lit(batch_id // _BATCHES_PER_SPAN)
                ),
            ),
            Upsert(_DEGREES_TABLE, degrees),
        ]

    def result(self) -> DataFrame:
        return super().result().drop("closed_on")


def _upsert_for_changed_rows(
    table_store: TableStore, table: TableSpec, df: DataFrame
) -> Upsert:
    """Build an upsert of the new or changed rows in ``df``, deleting backdated rows from their previous partition."""
    incoming = store(df, since=f"min({table.partition})")
    join_keys = [key for key in table.keys if key != table.partition]
    recent = table_store.read(table).filter(
        col(table.partition) >= lit(incoming.metrics["since"])
    )
    candidates = split_by_bloom_filter(
        recent, incoming.frame.select(join_keys), incoming.rows, incoming.size
    ).candidates
    existing = store(
        lookup_join(
            candidates,
            incoming.frame.select(join_keys),
            join_keys,
            "left_semi",
            size=incoming.size,
        )
    )
    if not existing.rows:
        return Upsert(table, incoming.frame)
    stale_keys = existing.frame.join(
        incoming.frame, list(table.keys), "left_anti"
    ).select(*table.keys)
    return Upsert(
        table,
        incoming.frame.join(existing.frame, table.columns, "left_anti"),
        delete=stale_keys,
    )
