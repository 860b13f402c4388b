"""Block-based version of :mod:`tiescope.operators.moves` for large levels: identical moves with far less data.

Nodes and their links are partitioned into blocks once. A community's totals are stored with the node whose id
labels it. To score its nodes, a block requests its neighbours' communities and then those communities' totals,
with requests deduplicated per block. Link endpoints and weights are never reshuffled.

A hub's links are co-located with its neighbours. Their weights are summed and scored in each community's
block, and only the best candidate from each block is sent to the hub.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tiescope.functions import offers
from tiescope.functions.letters import Outbox
from tiescope.functions.offers import MoveSampling
from tiescope.operators.moves import FOLLOWED_MOVES, light_community_threshold
from tiescope.plans.blocks import BLOCK_ROWS, get_block_count
from tiescope.plans.post import LETTERS, MessageRouter
from tiescope.plans.scratch import materialize

# A hub's degree exceeds this fraction of a block. Hubs are detected by sampling, which only affects load balance.
_HUB_SHARE, _HUB_SIGHTINGS = 0.1, 50
_SUM_COLUMNS = ("nodes", "on_offer", "quality")
_SCORED_SCHEMA = StructType(
    [
        *LETTERS,
        *(StructField(name, LongType()) for name in (*_SUM_COLUMNS, "gain", "id")),
    ]
)


class PackedLevel:
    """A block-partitioned level of about ``link_count`` symmetric links (``id, nbr, weight, sent, received``).

    A node's volumes are the sums over its rows. The state is a table with one row per block.
    """

    def __init__(
        self, links: DataFrame, link_count: int, total: int, resolution: float
    ):
        self._rate = resolution / total
        self._light = light_community_threshold(total, resolution)
        self._post = router = MessageRouter(
            links.sparkSession,
            get_block_count(links.sparkSession, link_count, BLOCK_ROWS),
        )
        hubs = _find_hubs(links)
        link_messages = links.mapInArrow(
            partial(offers.deal, count=router.count, hubs=hubs, block_rows=BLOCK_ROWS),
            LETTERS,
        )
        self._layout = router.send(
            offers.pack, router.load(link_messages).unpersist(), hubs=hubs
        )

    @property
    def metrics(self) -> dict[str, str]:
        """SQL aggregates over a state, used for move selection and convergence checks."""
        return {
            "keenest": "max(struct(gain, id)).id",
            **{name: f"sum({name})" for name in _SUM_COLUMNS},
        }

    @property
    def suffix(self) -> str:
        """Checkpoint name suffix; includes the block count because a state is only valid for that count."""
        return f"-blocks-{self._post.count}"

    def close(self) -> None:
        """Release the level's cached data."""
        self._post.release()

    def first_offers(self) -> DataFrame:
        """Return the scored initial state of singleton communities."""
        return self._scored(self._send(offers.start_alone), first=True)

    def opened(self, initial_state: DataFrame, draw: MoveSampling) -> DataFrame:
        """Move the sampled nodes to their targets and score all nodes."""
        state_rdd = self._load(initial_state)
        proposals = self._send(offers.wish, state_rdd, draw=draw)
        resolved = self._send(
            offers.meet,
            state_rdd,
            proposals,
            self._send(offers.tell_choices, proposals, turn=0),
        )
        target_rdds = [resolved]
        for hop in range(1, FOLLOWED_MOVES + 1):
            responses = self._send(offers.tell_choices, *target_rdds, turn=hop)
            target_rdds = [
                resolved,
                self._send(
                    offers.follow,
                    target_rdds[-1],
                    responses,
                    turn=hop,
                    last=hop == FOLLOWED_MOVES,
                ),
            ]
        return self._scored(self._send(offers.start_joined, target_rdds[-1]))

    def swept(self, state: DataFrame, draw: MoveSampling) -> DataFrame:
        """Run one sweep: move the sampled nodes and rescore the nodes affected."""
        state_rdd = self._load(state)
        moves = self._send(offers.move, state_rdd, draw=draw)
        return self._scored(self._send(offers.start_moved, state_rdd, moves, draw=draw))

    def grouping(
        self, state: DataFrame, final_moves: MoveSampling | None = None
    ) -> RDD:
        """Return the community assignments in ``state``, after applying ``final_moves`` if given."""
        return self._send(offers.finish, self._load(state), draw=final_moves)

    def members(self, assignments: RDD) -> DataFrame:
        """Return ``id, community, sent, received`` for every node."""
        return self._post.rows(
            offers.members,
            self._layout,
            assignments,
            columns=("id", "community", "sent", "received"),
        )

    def labels(self, assignments: RDD) -> DataFrame:
        """Return ``id, community`` for every node, materialized so it remains valid after the level is closed."""
        return materialize(self.members(assignments).select("id", "community"))

    def between(self, assignments: RDD) -> DataFrame:
        """Return inter-community links as ``src, dst, weight``."""
        neighbor_labels = self._send(offers.announce, assignments)
        return self._post.rows(
            offers.between,
            self._layout,
            assignments,
            neighbor_labels,
            columns=("src", "dst", "weight"),
        )

    def _scored(self, state: RDD, first: bool = False) -> DataFrame:
        neighbor_labels = self._send(offers.announce, state)
        requests = self._send(offers.ask_totals, state, neighbor_labels)
        responses = self._send(offers.tell_totals, state, requests, rate=self._rate)
        score_partition = partial(
            offers.score,
            count=self._post.count,
            rate=self._rate,
            light=self._light,
            first=first,
        )
        scored = self._post.gathered(
            self._layout, state, neighbor_labels, responses
        ).mapPartitionsWithIndex(score_partition)
        return self._post.spark.createDataFrame(scored, _SCORED_SCHEMA)

    def _send(
        self, rule: Callable[..., Outbox], *messages: RDD, **kwargs: object
    ) -> RDD:
        return self._post.send(rule, self._layout, *messages, **kwargs)

    def _load(self, state: DataFrame) -> RDD:
        """Load a materialized state and release the messages that produced it, which are no longer needed."""
        self._post.release(self._layout)
        return self._post.load(state)


def _find_hubs(links: DataFrame) -> list[int]:
    """Return the ids of nodes with too many links for their block. There are at most about ten per block."""
    max_degree = _HUB_SHARE * BLOCK_ROWS
    fraction = min(_HUB_SIGHTINGS / max_degree, 1.0)
    sampled_degrees = links.select("id").sample(fraction, seed=0).groupBy("id").count()
    return [
        hub
        for hub, _ in sampled_degrees.filter(
            f"count > {max_degree * fraction}"
        ).collect()
    ]
