"""The local moving phase of one Louvain level, with a cost that scales with the number of moves.

Community labels are node ids, so one *state* table describes both nodes and communities. Each ``id`` row holds

- the node's ``sent`` and ``received`` weight, its degree (``ends``) and its ``community``;
- its best alternative community (``target``) and the weight of its links to other communities (``cut``);
- the ``gain`` from moving to the target or, if negative, the margin before a move becomes beneficial;
- the totals ``all_sent``, ``all_received`` and ``all_ends`` of the community labelled ``id``;
- the change in quality (``rise``) due to the row's last update.

A move adjusts the totals of two communities by the node's volumes. It increases each neighbour's gain by
at most twice the weight of their link, and a neighbour is rescored only once its margin is exhausted.
This avoids shuffling a hub's links each time one of its low-volume neighbours moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiescope.plans.lookup import (
    SkewSafeJoiner,
    join_prepartitioned,
    sum_and_join_prepartitioned,
)
from tiescope.plans.sizes import estimate_max_size

_VOLUME_COLUMNS = ("sent", "received", "ends")
_TOTAL_COLUMNS = tuple(f"all_{name}" for name in _VOLUME_COLUMNS)
# A node below this fraction of total weight is light: chained moves into it will not form an oversized community.
_LIGHT_COMMUNITY_RATIO = 0.005
FOLLOWED_MOVES = 3
_GAIN_SQL = "bigint(if(offer.score > staying, offer.score, least(greatest(offer.score, 0), staying)) - staying)"
MOVE_METRICS = {
    "on_offer": "coalesce(sum(greatest(gain, 0)), 0)",
    "keenest": "max(struct(gain, id)).id",
    "active": "count_if(gain > 0)",
    "reach": "coalesce(sum(if(gain > 0, ends + 2, 0)), 0)",
}


def light_community_threshold(total: int, resolution: float) -> int:
    """Return the volume (sent plus received) below which a community is considered light."""
    return int(_LIGHT_COMMUNITY_RATIO * total / max(resolution, 1))


@dataclass(frozen=True)
class Level:
    """A Louvain level with ``nodes`` (``id, sent, received``) and pinned, symmetric ``links`` (``id, nbr, weight``).

    Every node has at least one link, possibly a zero-weight self-loop. ``total`` is the total outgoing weight.
    """

    nodes: DataFrame
    links: DataFrame
    pair_count: int
    lookup: SkewSafeJoiner
    total: int
    resolution: float

    @property
    def metrics(self) -> dict[str, str]:
        """SQL aggregates over a state; ``quality`` is modularity times twice the total, as of the latest scores."""
        return {
            **MOVE_METRICS,
            "nodes": "count(*)",
            "quality": f"sum(2 * (sent - {self._expected()}) - cut)",
        }

    @property
    def suffix(self) -> str:
        """Checkpoint name suffix; empty because the state does not depend on partitioning."""
        return ""

    def first_offers(self) -> DataFrame:
        """Return the scored initial state of singleton communities, flagging whether each target is ``light``."""
        neighbors = self._announced(self.nodes.toDF("id", "all_sent", "all_received"))
        candidates = self.lookup.join(neighbors, self.nodes, "id").selectExpr(
            "*", "id AS community", "nbr AS option"
        )
        scores = self._weighed(candidates, "1L AS ends")
        return _with_best_move(
            self.nodes.unionByName(scores, allowMissingColumns=True)
        ).selectExpr(
            "id",
            *_VOLUME_COLUMNS,
            *(f"{name} AS all_{name}" for name in _VOLUME_COLUMNS),
            "offer.target",
            "offer.light",
            f"{_GAIN_SQL} AS gain",
            "outward AS cut",
        )

    def opened(self, initial_state: DataFrame, move_condition: str) -> DataFrame:
        """Move nodes matching ``move_condition`` to their targets and mark every node for scoring.

        Two nodes that target each other merge under the smaller id. If a node's target itself moves to a
        light node, the chain is followed, which would otherwise take one sweep per hop.
        """
        proposals = initial_state.selectExpr(
            "id",
            *_VOLUME_COLUMNS,
            "light",
            f"if({move_condition}, target, id) AS community",
        )
        joined = self.lookup.join(
            proposals,
            proposals.selectExpr("id AS community", "community AS answer"),
            "community",
        )
        members = joined.withColumn(
            "community", expr("if(answer = id, least(id, community), community)")
        )
        next_hops = members.selectExpr(
            "id AS community", "if(light OR answer = id, community, id) AS onward"
        )
        for _ in range(FOLLOWED_MOVES):
            members = self.lookup.join(members, next_hops, "community").selectExpr(
                "id", *_VOLUME_COLUMNS, "onward AS community"
            )
        stacked = members.selectExpr(
            "stack(2, id, true, community, false) AS (id, own)",
            "community",
            *_VOLUME_COLUMNS,
        )
        state = stacked.groupBy("id").agg(
            *(
                expr(f"sum(if(own, {name}, 0)) AS {name}")
                for name in (*_VOLUME_COLUMNS, "community")
            ),
            *(
                expr(f"sum(if(own, 0, {name})) AS all_{name}")
                for name in _VOLUME_COLUMNS
            ),
        )
        return state.selectExpr("*", "id AS target", "1L AS gain", "0L AS cut")

    def differences(
        self, nodes: DataFrame, count: int, move_condition: str
    ) -> DataFrame:
        """Compute deltas to gains and totals from moving the (at most ``count``) nodes matching ``move_condition``."""
        moving_nodes = nodes.filter(move_condition)
        affected_links = self.lookup.join_pinned(
            self.links, moving_nodes.select("id"), "id", count, "left_semi"
        )
        volume_deltas = moving_nodes.selectExpr(
            "stack(2, community, -1, target, 1) AS (id, sign)", *_VOLUME_COLUMNS
        )
        volume_deltas = volume_deltas.selectExpr(
            "id", *(f"sign * {name} AS _all_{name}" for name in _VOLUME_COLUMNS)
        )
        return affected_links.selectExpr(
            "nbr AS id", "2 * weight AS _gain"
        ).unionByName(volume_deltas, allowMissingColumns=True)

    def moved(
        self,
        state: DataFrame,
        deltas: DataFrame,
        move_condition: str,
        full_rewrite: bool,
    ) -> DataFrame:
        """Apply moves and return the changed rows, or all rows if ``full_rewrite``. Positive gains need rescoring."""
        net_deltas = deltas.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in deltas.columns[1:])
        )
        joined = state.join(net_deltas, "id", "left").filter(
            f"{full_rewrite} OR gain > 0 OR coalesce(_gain, _all_ends) IS NOT NULL"
        )
        update_exprs = {
            name: f"{name} + coalesce(_{name}, 0)" for name in ("gain", *_TOTAL_COLUMNS)
        }
        update_exprs["rise"] = (
            f"2 * ({self._expected()} - {self._expected(update_exprs['all_sent'], update_exprs['all_received'])})"
        )
        update_exprs["community"] = f"if({move_condition}, target, community)"
        return joined.selectExpr(
            *(f"{update_exprs.get(name, name)} AS {name}" for name in state.columns)
        )

    def scored(self, state: DataFrame) -> DataFrame:
        """Score all nodes in a state returned by ``opened``."""
        return self._with_offers(
            state, state, self._announced(state.selectExpr("id", "community AS option"))
        )

    def rescored(self, state: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
        """Return the state rows in ``nodes``, rescoring the ``count`` of them that have a positive gain.

        Only the links of the rescored nodes are shuffled.
        """
        active_links = self.lookup.join_pinned(
            self.links, nodes.filter("gain > 0").select("id"), "id", count, "left_semi"
        )
        labels = state.selectExpr("id AS nbr", "community AS option", "ends AS uses")
        labelled_links = join_prepartitioned(
            active_links, labels, "nbr", "uses", 2 * self.pair_count, self._size(labels)
        )
        return self._with_offers(
            state, nodes, labelled_links.withColumnRenamed("weight", "pull")
        )

    def grouping(self, state: DataFrame) -> DataFrame:
        """Return ``state`` unchanged, since it already holds the community assignments."""
        return state

    def members(self, assignments: DataFrame) -> DataFrame:
        """Return ``id, community, sent, received`` for every node."""
        return assignments.select("id", "community", "sent", "received")

    def labels(self, assignments: DataFrame) -> DataFrame:
        """Return ``id, community`` for every node."""
        return assignments.select("id", "community")

    def between(self, assignments: DataFrame) -> DataFrame:
        """Return inter-community links as ``src, dst, weight``, with each endpoint replaced by its community."""
        labels = assignments.select("id", "community")
        src_labelled = self.lookup.join(
            self.links.filter("id < nbr"), labels.toDF("id", "src"), "id"
        ).drop("id")
        labelled = self.lookup.join(src_labelled, labels.toDF("nbr", "dst"), "nbr")
        return labelled.filter("src <> dst").select("src", "dst", "weight")

    def _announced(self, node_attrs: DataFrame) -> DataFrame:
        """Return ``id, nbr, pull`` for every link, joined with the ``node_attrs`` of ``nbr``.

        Links are joined on their pinned key and then reversed, so only ``node_attrs`` is shuffled.
        """
        joined = self.lookup.join(self.links, node_attrs, "id")
        return joined.selectExpr(
            "nbr AS id", "id AS nbr", "weight AS pull", *node_attrs.drop("id").columns
        )

    def _with_offers(
        self, state: DataFrame, nodes: DataFrame, labelled_links: DataFrame
    ) -> DataFrame:
        """Score the ``nodes`` that have a positive gain, using the ``id, option, pull`` of their links.

        Node attributes are joined last to avoid shuffling them with every link.
        """
        active_nodes = nodes.filter("gain > 0").select(
            "id", "sent", "received", "community"
        )
        # The current community is always a candidate, even if the node has no link into it.
        link_weights = labelled_links.select("id", "option", "pull").union(
            active_nodes.selectExpr("id", "community", "0L")
        )
        totals = state.filter("all_ends > 0").selectExpr(
            "id AS option", "all_sent", "all_received", "all_ends AS uses"
        )
        candidates = sum_and_join_prepartitioned(
            link_weights,
            "pull",
            totals,
            "option",
            "uses",
            2 * self.pair_count,
            self._size(totals),
        )
        scores = self._weighed(self.lookup.join(candidates, active_nodes, "id"))
        return _with_best_move(
            nodes.unionByName(scores, allowMissingColumns=True)
        ).selectExpr(
            "id",
            *_VOLUME_COLUMNS,
            "community",
            *_TOTAL_COLUMNS,
            "coalesce(offer.target, target) AS target",
            f"if(gain > 0, {_GAIN_SQL}, gain) AS gain",
            "coalesce(outward, cut) AS cut",
            "coalesce(cut - outward, 0) AS rise",
        )

    def _size(self, df: DataFrame) -> float:
        return estimate_max_size(df, self.lookup.key_count)

    @property
    def _rate(self) -> str:
        """SQL for the factor that converts a product of volumes into the expected weight under the null model."""
        return f"double('{self.resolution / self.total}')"

    def _expected(self, sent: str = "all_sent", received: str = "all_received") -> str:
        return f"bigint({self._rate} * ({sent}) * ({received}))"

    def _weighed(self, candidates: DataFrame, *extra_exprs: str) -> DataFrame:
        """Score each ``option`` from its totals and ``pull``: ``staying`` for the current community, else ``offer``."""
        sent, received = (
            f"(all_{name} - if(option = community, {name}, 0))"
            for name in ("sent", "received")
        )
        score_sql = f"pull - {self._rate} * (double(sent) * {received} + double(received) * {sent})"
        # The tie-breaking hash is symmetric, so singletons never target each other in a cycle of three or more.
        move_sql = (
            f"struct({score_sql} AS score, xxhash64(least(id, option), greatest(id, option)) AS draw, option AS target,"
            f" all_sent + all_received < {light_community_threshold(self.total, self.resolution)}L AS light)"
        )
        return candidates.selectExpr(
            "id",
            *extra_exprs,
            "if(option = community, 0, pull) AS outward",
            f"if(option = community, {score_sql}, 0) AS staying",
            f"if(option = community, NULL, {move_sql}) AS offer",
        )


def _with_best_move(df: DataFrame) -> DataFrame:
    """Aggregate to one row per node, keeping the best ``offer`` and summing the other columns."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in df.drop("id", "offer").columns
    )
    return df.groupBy("id").agg(expr("max(offer) AS offer"), *sum_exprs)
