"""Per-vertex degree and diversity, updated incrementally from the contact feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tiescope.functions.formulas import (
    normalized_entropy,
    entropy_from_sums,
    entropy_term,
)
from tiescope.operators.build import aggregate_unordered_pairs, fill_missing_weights
from tiescope.sources.upserts import TableSpec, Upsert, make_combiner
from tiescope.streaming.feeds import deduplicate_events, clean_events
from tiescope.streaming.job import StreamJob

_DIVERSITY_TABLE = TableSpec(
    "diversity",
    "id BIGINT, degree BIGINT, out_strength DOUBLE, diversity DOUBLE, entropy_terms DOUBLE, receivers BIGINT",
    ["id"],
)


class VertexDiversity(StreamJob):
    """Track ``id, degree, out_strength, diversity`` over all events processed so far.

    The state store holds running totals per pair. Entropy is derived from sums over a vertex's pairs, so each
    batch only applies the deltas from its own pairs. No other pairs are read, even for high-degree vertices.
    """

    tables = (_DIVERSITY_TABLE,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = deduplicate_events(clean_events(stream)).select("src", "dst", "weight")
        return _aggregate_pair_totals(events).unionByName(
            events, allowMissingColumns=True
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> list[Upsert]:
        batch_totals = _aggregate_pair_totals(
            batch_df.filter("weight IS NOT NULL").select("src", "dst", "weight")
        )
        batch_totals = batch_totals.select("src", "dst", struct("*").alias("added"))
        pairs = batch_df.filter("weight IS NULL").join(batch_totals, ["src", "dst"])
        endpoints = pairs.selectExpr(
            "n_fwd + n_bwd = added.n_fwd + added.n_bwd AS is_new",
            "stack(2, src, w_fwd, added.w_fwd, weighty_fwd > added.weighty_fwd,"
            " dst, w_bwd, added.w_bwd, weighty_bwd > added.weighty_bwd) AS (id, total, more, had_weight)",
        )
        previous_term = f"if(had_weight, {entropy_term('total - more')}, 0)"
        deltas = endpoints.groupBy("id").agg(
            expr("count_if(is_new) AS degree"),
            expr("sum(more) AS out_strength"),
            expr(f"sum({entropy_term('total')} - {previous_term}) AS entropy_terms"),
            expr("count_if(more > 0 AND NOT had_weight) AS receivers"),
        )
        return [Upsert(_DIVERSITY_TABLE, deltas, _combine_diversity)]

    def result(self) -> DataFrame:
        return super().result().select("id", "degree", "out_strength", "diversity")


def _aggregate_pair_totals(events: DataFrame) -> DataFrame:
    return fill_missing_weights(
        aggregate_unordered_pairs(
            events, w="sum(weight)", n="count(*)", weighty="count_if(weight > 0)"
        )
    )


def _combine_diversity(rows: DataFrame) -> DataFrame:
    entropy = entropy_from_sums("out_strength", "entropy_terms", "receivers")
    totals = make_combiner(_DIVERSITY_TABLE)(rows).withColumn("entropy", entropy)
    return totals.withColumn("diversity", normalized_entropy("entropy", "degree"))
