"""Executor-side kernels for one block of a Louvain level; see :mod:`tiescope.operators.packed_moves`.

A block stores its ``nodes`` sorted by id, and ``at`` is an index into them. A link's ``sender`` is an index into
the neighbour ids that the block requests from all blocks in its ``wanted`` messages. An ``option`` is a candidate
community for a node, and ``pull`` is the edge weight between the two.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from tiescope.functions.letters import (
    MESSAGE_SCHEMA,
    Inbox,
    Outbox,
    Rows,
    assign_blocks,
    scatter,
    compress_columns,
    concat_rows,
    sum_by_keys,
    take,
    sum_by_index,
    xxhash64,
)

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOLUMES = ("sent", "received")
_TOTALS = ("all_sent", "all_received")
_STATE_COLUMNS = ("community", "gain", "cut", *_TOTALS)


class MoveSampling(NamedTuple):
    """Parameters for sampling which nodes with a positive gain move.

    The top-gain node ``keenest`` always moves. The others are hash-sampled at the rate ``share``, or at
    ``heavy_share``, if set, when the target community has a high volume.
    """

    seed: str
    keenest: int
    share: float
    heavy_share: float | None = None


def deal(
    batches: Iterator[pa.RecordBatch], count: int, hubs: list[int], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``id, nbr, weight, sent, received`` rows into messages by ``id``, or by ``nbr`` if ``id`` is a hub."""
    for chunk in _rebatch(batches, block_rows):
        rows = {name: chunk[name].to_numpy() for name in chunk.column_names}
        is_hub = np.isin(rows["id"], hubs)
        # Move each hub's volumes onto a zero-weight self-loop, so they reach the hub's own block.
        self_loops = sum_by_keys(take(rows, is_hub, "id", *_VOLUMES), "id")
        rows |= {name: np.where(is_hub, 0, rows[name]) for name in _VOLUMES}
        rows = concat_rows(
            rows,
            self_loops
            | {"nbr": self_loops["id"], "weight": np.zeros_like(self_loops["id"])},
        )
        rows = take(rows, np.argsort(rows["id"]))
        blocks = assign_blocks(
            np.where(np.isin(rows["id"], hubs), rows["nbr"], rows["id"]), count
        )
        messages = [
            (block, 0, name, list(compress_columns(part).items()))
            for block, name, part in scatter("dealt", rows, blocks)
        ]
        yield pa.record_batch(list(zip(*messages)), schema=MESSAGE_SCHEMA)


def pack(box: Inbox, hubs: list[int]) -> Outbox:
    """Build a block's ``nodes``, ``links`` and hub edges (``spokes``), and send each block the ids ``wanted`` from it."""
    rows = box.read("dealt", "id", *_VOLUMES)
    nodes = sum_by_keys(rows, "id")
    nodes = take(nodes, assign_blocks(nodes["id"], box.count) == box.number)
    nodes = take(nodes, np.argsort(nodes["id"]))
    rows = {"id": rows["id"]} | box.read("dealt", "nbr", "weight")
    index_of = pd.Index(nodes["id"]).get_indexer
    non_loop = rows["id"] != rows["nbr"]
    is_hub = np.isin(rows["id"], hubs)
    links = take(rows, non_loop & ~is_hub)
    hub_links = take(rows, non_loop & is_hub)
    requested_ids, senders = box.listed(links["nbr"])
    links = {"at": index_of(links["id"]), "sender": senders, "weight": links["weight"]}
    yield box.number, "nodes", nodes | {"is_hub": np.isin(nodes["id"], hubs)}
    yield box.number, "links", take(links, np.argsort(senders))
    yield box.number, "spokes", {
        "hub": hub_links["id"],
        "at": index_of(hub_links["nbr"]),
        "weight": hub_links["weight"],
    }
    yield box.number, "senders", {"home": assign_blocks(requested_ids, box.count)}
    yield from box.homeward("wanted", {"id": requested_ids})


def start_alone(box: Inbox) -> Outbox:
    """Initialize the state with singleton communities and mark every node for scoring."""
    nodes = box.read("nodes", "id", *_VOLUMES)
    yield from _mark_all_for_scoring(
        box,
        {
            "community": nodes["id"],
            "all_sent": nodes["sent"],
            "all_received": nodes["received"],
        },
    )


def wish(box: Inbox, draw: MoveSampling) -> Outbox:
    """Propose a target community for each sampled node, and request each target's own proposal."""
    nodes = box.read("nodes", "id") | box.read("scored", "target", "gain", "light")
    yield from _request_communities(
        box, np.where(_sample_movers(nodes, draw), nodes["target"], nodes["id"]), 0
    )


def tell_choices(box: Inbox, turn: int) -> Outbox:
    """Answer this round's lookups with each node's proposal in round 0, and with its ``onward`` pointer afterwards."""
    yield from _answer_lookups(
        box, f"asked {turn}", box.read("onward" if turn else "chosen 0", "community")
    )


def meet(box: Inbox) -> Outbox:
    """Resolve mutual proposals to the smaller id.

    Only mutual pairs and nodes with a low-volume target get an ``onward`` pointer; the rest point to themselves.
    """
    ids = box.column("nodes", "id")
    proposals = box.column("chosen 0", "community")
    is_mutual = _read_lookup_response(box, 0) == ids
    targets = np.where(is_mutual, np.minimum(ids, proposals), proposals)
    yield box.number, "onward", {
        "community": np.where(box.column("scored", "light") | is_mutual, targets, ids)
    }
    yield from _request_communities(box, targets, 1)


def follow(box: Inbox, turn: int, last: bool) -> Outbox:
    """Follow each node's pointer one hop, then request the next or, if ``last``, add its volumes to that community."""
    targets = _read_lookup_response(box, turn)
    if last:
        yield box.number, "joined", {"community": targets}
        yield from box.homeward(
            "shifts", sum_by_keys({"id": targets} | box.read("nodes", *_VOLUMES), "id")
        )
    else:
        yield from _request_communities(box, targets, turn + 1)


def start_joined(box: Inbox) -> Outbox:
    """Initialize the state from the initial merge phase and mark every node for scoring."""
    yield from _mark_all_for_scoring(
        box, box.read("joined", "community") | _sum_community_deltas(box)
    )


def move(box: Inbox, draw: MoveSampling) -> Outbox:
    """Notify the sampled nodes' neighbours, and send volume deltas to the communities that the nodes leave and join."""
    nodes = box.read("nodes", "id", *_VOLUMES) | box.read(
        "scored", "community", "target", "gain"
    )
    is_moving = _sample_movers(nodes, draw)
    hub_links = box.read("spokes", "hub", "at", "weight")
    for block, requested_ids in box.each("wanted", "id"):
        yield block, "moved", {
            "mask": is_moving[np.searchsorted(nodes["id"], requested_ids)]
        }
    movers = take(nodes, is_moving)
    hub_links = take(hub_links, is_moving[hub_links["at"]])
    removal_deltas = {"id": movers["community"]} | {
        name: -movers[name] for name in _VOLUMES
    }
    yield from box.homeward(
        "shifts",
        sum_by_keys(
            concat_rows(removal_deltas, movers | {"id": movers["target"]}), "id"
        ),
    )
    yield from box.homeward(
        "strains",
        sum_by_keys({"id": hub_links["hub"], "weight": hub_links["weight"]}, "id"),
    )


def start_moved(box: Inbox, draw: MoveSampling) -> Outbox:
    """Apply the moves to the state, and request rescoring for the nodes whose gain may now be positive."""
    nodes = box.read("nodes", "id") | box.read("scored", "target", *_STATE_COLUMNS)
    links = box.read("links", "at", "sender", "weight")
    hub_moved_weights = box.read("strains", "id", "weight")
    links = take(
        links,
        np.flatnonzero(box.column("moved", "mask")[links["sender"]]),
        "at",
        "weight",
    )
    links = concat_rows(
        links,
        hub_moved_weights
        | {"at": np.searchsorted(nodes["id"], hub_moved_weights["id"])},
    )
    state = {
        name: nodes[name] + delta for name, delta in _sum_community_deltas(box).items()
    }
    state["community"] = np.where(
        _sample_movers(nodes, draw), nodes["target"], nodes["community"]
    )
    state["gain"] = nodes["gain"] + sum_by_index(
        links["at"], 2 * links["weight"], len(nodes["id"])
    )
    yield from _request_rescoring(box, state | {"cut": nodes["cut"]})


def finish(box: Inbox, draw: MoveSampling | None) -> Outbox:
    """Apply any final moves and request the community of every neighbour."""
    nodes = box.read("nodes", "id") | box.read("scored", "community", "target", "gain")
    is_moving = _sample_movers(nodes, draw) if draw else False
    yield from _mark_all_for_scoring(
        box, {"community": np.where(is_moving, nodes["target"], nodes["community"])}
    )


def announce(box: Inbox) -> Outbox:
    """Send each block the communities of the neighbours that it requested."""
    ids = box.column("nodes", "id")
    community = box.column("state", "community")
    for (block, requested_ids), (_, request_mask) in zip(
        box.each("wanted", "id"), box.each("asking", "mask"), strict=True
    ):
        yield block, "announced", {
            "community": community[np.searchsorted(ids, requested_ids[request_mask])]
        }


def ask_totals(box: Inbox) -> Outbox:
    """Request each candidate community's totals. Hub weights go to the candidate's block instead, to be scored there."""
    current_communities = box.column("state", "community")[_local_nodes_to_score(box)]
    hub_communities = box.column("hubs", "community")
    candidates = np.concatenate(
        [box.column("announced", "community"), current_communities]
    )
    yield from box.homeward("asked", {"id": pd.unique(candidates)})
    hub_weights = concat_rows(
        _hub_weights_to_communities(box),
        _stay_candidates(np.arange(len(hub_communities)), hub_communities),
    )
    yield from box.homeward("pulls", sum_by_keys(hub_weights, "at", "option"), "option")


def tell_totals(box: Inbox, rate: float) -> Outbox:
    """Answer lookups of community totals, and send each hub its best local candidate and its current community."""
    totals = box.read("state", *_TOTALS)
    hubs = box.read("hubs", "id", "community", *_VOLUMES)
    yield from _answer_lookups(box, "asked", totals)
    candidates = sum_by_keys(box.read("pulls", "at", "option", "pull"), "at", "option")
    candidates |= take(
        totals, np.searchsorted(box.column("nodes", "id"), candidates["option"])
    )
    _, is_current, best_indices = _score_candidates(hubs, candidates, rate)
    cut_weights = sum_by_index(
        candidates["at"], candidates["pull"] * ~is_current, len(hubs["id"])
    )
    candidates |= {
        "id": hubs["id"][candidates["at"]],
        "outward": cut_weights[candidates["at"]] * ~is_current,
    }
    yield from box.homeward(
        "shortlist",
        take(candidates, np.concatenate([best_indices, np.flatnonzero(is_current)])),
    )


def score(
    number: int, mail: Iterable[tuple], count: int, rate: float, light: int, first: bool
) -> Iterator[tuple]:
    """Score a block's candidate moves and yield its ``scored`` state as a message row.

    The row ends with the block's node count, total positive gain, quality, maximum gain and top-gain node.
    """
    box = Inbox(number, count, mail)
    nodes = box.read("nodes", "id", *_VOLUMES) | box.read("state", *_STATE_COLUMNS)
    size = len(nodes["id"])
    active = nodes["gain"] > 0
    candidates = _build_candidates(box, nodes)
    scores, is_current, best_indices = _score_candidates(nodes, candidates, rate)
    best_moves = take(candidates, best_indices)
    stay_score = _to_dense(candidates["at"][is_current], scores[is_current], size)
    move_score = _to_dense(best_moves["at"], scores[best_indices], size)
    improves = _to_dense(
        best_moves["at"], scores[best_indices] > stay_score[best_moves["at"]], size
    )
    gain = (
        np.where(
            improves, move_score, np.minimum(np.maximum(move_score, 0), stay_score)
        )
        - stay_score
    )
    nodes["gain"] = np.where(active, gain.astype(np.int64), nodes["gain"])
    nodes["cut"] = np.where(
        active,
        sum_by_index(candidates["at"], candidates["outward"], size),
        nodes["cut"],
    )
    nodes["target"] = _to_dense(best_moves["at"], best_moves["option"], size) * improves
    nodes["light"] = _to_dense(
        best_moves["at"],
        best_moves["all_sent"] + best_moves["all_received"] < light,
        size,
    )
    expected = (rate * nodes["all_sent"] * nodes["all_received"]).astype(np.int64)
    total_gain = np.maximum(nodes["gain"], 0).sum()
    quality = (2 * (nodes["sent"] - expected) - nodes["cut"]).sum()
    max_gain = nodes["gain"].max(initial=0)
    max_gain_id = nodes["id"][nodes["gain"] == max_gain].max(
        initial=np.iinfo(np.int64).min
    )
    columns = (
        {"gain": nodes["gain"] > 0, "light": nodes["light"]}
        if first
        else {name: nodes[name] for name in _STATE_COLUMNS}
    )
    state = compress_columns(columns | {"target": nodes["target"]})
    yield number, number, "scored", state, *map(
        int, (size, total_gain, quality, max_gain, max_gain_id)
    )


def members(box: Inbox) -> Outbox:
    """Emit ``id, community, sent, received`` for the block's nodes."""
    yield box.number, "members", box.read("nodes", "id", *_VOLUMES) | box.read(
        "state", "community"
    )


def between(box: Inbox) -> Outbox:
    """Emit ``src, dst, weight`` for inter-community edges, counting each once from the side with the smaller label."""
    for weights, message_name in (
        (_link_weights_to_communities(box), "state"),
        (_hub_weights_to_communities(box), "hubs"),
    ):
        pairs = {
            "src": box.column(message_name, "community")[weights["at"]],
            "dst": weights["option"],
            "weight": weights["pull"],
        }
        yield box.number, "between", sum_by_keys(
            take(pairs, pairs["src"] < pairs["dst"]), "src", "dst"
        )


def _rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _sample_movers(nodes: Rows, draw: MoveSampling) -> np.ndarray:
    fraction = (
        draw.share
        if draw.heavy_share is None
        else np.where(nodes["light"], draw.share, draw.heavy_share)
    )
    is_sampled = xxhash64(nodes["id"], text=draw.seed) % 1_000_000 + 1 <= 1e6 * fraction
    return (nodes["gain"] > 0) & (is_sampled | (nodes["id"] == draw.keenest))


def _request_communities(box: Inbox, targets: np.ndarray, turn: int) -> Outbox:
    yield box.number, f"chosen {turn}", {"community": targets}
    yield from box.homeward(f"asked {turn}", {"id": pd.unique(targets)})


def _answer_lookups(box: Inbox, request_name: str, lookup_table: Rows) -> Outbox:
    ids = box.column("nodes", "id")
    for block, requested_ids in box.each(request_name, "id"):
        yield block, "answers", take(lookup_table, np.searchsorted(ids, requested_ids))


def _read_lookup_response(box: Inbox, turn: int) -> np.ndarray:
    return box.column("answers", "community")[
        box.listed(box.column(f"chosen {turn}", "community"))[1]
    ]


def _sum_community_deltas(box: Inbox) -> Rows:
    """Sum the volume deltas in the ``shifts`` messages by community."""
    ids = box.column("nodes", "id")
    deltas = box.read("shifts", "id", *_VOLUMES)
    indices = np.searchsorted(ids, deltas["id"])
    return {
        f"all_{name}": sum_by_index(indices, deltas[name], len(ids))
        for name in _VOLUMES
    }


def _mark_all_for_scoring(box: Inbox, state: Rows) -> Outbox:
    return _request_rescoring(
        box,
        state
        | {
            "gain": np.ones_like(state["community"]),
            "cut": np.zeros_like(state["community"]),
        },
    )


def _request_rescoring(box: Inbox, state: Rows) -> Outbox:
    """Save ``state``, request the neighbour communities of active (positive-gain) nodes, and broadcast active hubs."""
    yield box.number, "state", state
    links = box.read("links", "at", "sender")
    sender_blocks = box.column("senders", "home")
    active = state["gain"] > 0
    request_mask = np.zeros(len(sender_blocks), bool)
    request_mask[links["sender"][active[links["at"]]]] = True
    yield from scatter("asking", {"mask": request_mask}, sender_blocks)
    if (active := active & box.column("nodes", "is_hub")).any():
        hubs = take(
            box.read("nodes", "id", *_VOLUMES) | {"community": state["community"]},
            active,
        )
        yield from ((block, "hubs", hubs) for block in range(box.count))


def _link_weights_to_communities(box: Inbox) -> Rows:
    """Return ``at, option, pull`` (node index, neighbour community, weight) for each link of an active node."""
    links = box.read("links", "at", "sender", "weight")
    links = take(links, (box.column("state", "gain") > 0)[links["at"]])
    response_indices = np.cumsum(np.diff(links["sender"], prepend=-1) > 0) - 1
    return {
        "at": links["at"],
        "option": box.column("announced", "community")[response_indices],
        "pull": links["weight"],
    }


def _hub_weights_to_communities(box: Inbox) -> Rows:
    """Return ``at, option, pull`` for each edge of an active hub, where ``at`` is an index into ``hubs``."""
    hub_links = box.read("spokes", "hub", "at", "weight")
    hub_indices = pd.Index(box.column("hubs", "id")).get_indexer(hub_links["hub"])
    return take(
        {
            "at": hub_indices,
            "option": box.column("state", "community")[hub_links["at"]],
            "pull": hub_links["weight"],
        },
        hub_indices >= 0,
    )


def _local_nodes_to_score(box: Inbox) -> np.ndarray:
    """Return the indices of the active nodes, excluding hubs."""
    return np.flatnonzero(
        (box.column("state", "gain") > 0) & ~box.column("nodes", "is_hub")
    )


def _stay_candidates(node_indices: np.ndarray, community: np.ndarray) -> Rows:
    """Return zero-weight candidates, so a node's current community is scored even if the node has no link into it."""
    return {
        "at": node_indices,
        "option": community[node_indices],
        "pull": np.zeros_like(node_indices),
    }


def _build_candidates(box: Inbox, nodes: Rows) -> Rows:
    """Build the active nodes' candidate communities, with their totals and cut weight contribution (``outward``)."""
    stay_candidates = _stay_candidates(_local_nodes_to_score(box), nodes["community"])
    candidates = sum_by_keys(
        concat_rows(_link_weights_to_communities(box), stay_candidates), "at", "option"
    )
    candidates |= take(
        box.read("answers", *_TOTALS), box.listed(candidates["option"])[1]
    )
    candidates["outward"] = candidates["pull"] * (
        candidates["option"] != nodes["community"][candidates["at"]]
    )
    hub_candidates = box.read("shortlist", "id", *candidates)
    return concat_rows(
        candidates,
        hub_candidates | {"at": np.searchsorted(nodes["id"], hub_candidates["id"])},
    )


def _score_candidates(
    nodes: Rows, candidates: Rows, rate: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates' scores, a mask of current communities, and the index of each node's best alternative."""
    node_indices = candidates["at"]
    communities = candidates["option"]
    out_volume = nodes["sent"][node_indices]
    in_volume = nodes["received"][node_indices]
    is_current = communities == nodes["community"][node_indices]
    others_out = candidates["all_sent"] - is_current * out_volume
    others_in = candidates["all_received"] - is_current * in_volume
    scores = candidates["pull"] - rate * (
        out_volume.astype(float) * others_in + in_volume.astype(float) * others_out
    )
    max_scores = np.full(len(nodes["id"]), -np.inf)
    np.maximum.at(max_scores, node_indices, np.where(is_current, -np.inf, scores))
    tied = np.flatnonzero(~is_current & (scores == max_scores[node_indices]))
    endpoints = nodes["id"][node_indices[tied]], communities[tied]
    tied = tied[
        np.lexsort(
            [
                communities[tied],
                xxhash64(np.minimum(*endpoints), np.maximum(*endpoints)),
                node_indices[tied],
            ]
        )
    ]
    return scores, is_current, tied[np.diff(node_indices[tied], append=-1) != 0]


def _to_dense(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return a dense array with ``values`` at ``indices`` and zero elsewhere."""
    dense = np.zeros(size, values.dtype)
    dense[indices] = values
    return dense
