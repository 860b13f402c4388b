"""Executor-side kernels for one block of a packed graph; see :mod:`tiescope.plans.blocks`.

A *message* is a row that holds one named array, sent from the block ``origin`` to ``block``.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAY_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "origin": pa.int32(),
        "name": pa.string(),
        "kind": pa.string(),
        "full_size": pa.int64(),
        "busy": pa.int64(),
        "data": pa.binary(),
    }
)
# Outgoing values are truncated to this many significant bits, so each compresses to about a byte.
_SENT_PRECISION_BITS = 4
# Sized so that one batch of sketches fits in the CPU cache.
_MERGE_BATCH_SIZE = 1024


class StepResult(NamedTuple):
    """One block's superstep output: the next ``state``, the value ``sent`` by each vertex, and how many changed.

    If the ``sending`` mask is set, only the selected vertices' values are shuffled, along with the mask.
    """

    state: dict[str, np.ndarray]
    sent: np.ndarray
    busy: int
    sending: np.ndarray | None = None


class Block:
    """The messages received by one block. Messages with the same name are read as one array, ordered by origin."""

    def __init__(self, *tables: pa.Table):
        self.parts: dict[str, dict[int, dict]] = defaultdict(dict)
        for row in sorted(
            (row for table in tables for row in table.to_pylist()),
            key=lambda row: row["origin"],
        ):
            self.number = row["block"]
            self.parts[row["name"]][row["origin"]] = row

    def __getitem__(self, name: str) -> np.ndarray:
        return np.concatenate(
            [values for _, values in self.each(name)] or [np.zeros(0, np.int32)]
        )

    def each(self, name: str) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the origin and array of each message with this name, decoding lazily."""
        return (
            (origin, _decode_message(row)) for origin, row in self.parts[name].items()
        )

    def part(self, name: str, origin: int) -> np.ndarray:
        """Decode the array of a single message."""
        return _decode_message(self.parts[name][origin])

    def received(self) -> np.ndarray:
        """Return the value received on each link, aligned with ``targets``."""
        return np.repeat(self["sent"], self["copies"])


def pack(nodes: pa.Table, links: pa.Table) -> pa.Table:
    """Encode a block's vertices and incoming links as arrays, and send each source block the ids ``wanted`` from it."""
    block, nodes = nodes["block"][0].as_py(), nodes.drop_columns("block").sort_by("id")
    links = links.take(
        np.lexsort([links["nbr"].to_numpy(), links["origin"].to_numpy()])
    )
    origins = links["origin"].to_numpy()
    senders = links["nbr"].to_numpy()
    sender_starts = _run_starts(origins, senders)
    arrays = {name: nodes[name].to_numpy() for name in nodes.column_names}
    targets = (
        pd.Index(arrays["id"]).get_indexer(links["id"].to_numpy()).astype(np.int32)
    )
    run_lengths = np.diff(sender_starts, append=len(senders)).astype(np.int32)
    if "weight" in links.column_names:
        arrays["weights"] = links["weight"].to_numpy()
    origin_starts = _run_starts(origins[sender_starts])
    messages = [
        _encode_message(block, block, name, values) for name, values in arrays.items()
    ]
    by_origin = (
        np.split(senders[sender_starts], origin_starts[1:]),
        np.split(run_lengths, origin_starts[1:]),
        np.split(targets, sender_starts[origin_starts[1:]]),
    )
    for origin, ids, repeats, receivers in zip(
        origins[sender_starts][origin_starts], *by_origin
    ):
        messages += [
            _encode_message(block, origin, "copies", repeats),
            _encode_message(block, origin, "targets", receivers),
        ]
        messages.append(_encode_message(origin, block, "wanted", ids, squeeze=True))
    return _messages_to_table(messages)


def route(parcels: pa.Table) -> pa.Table:
    """Build the ``sources`` routing table: the local indices of the vertices that each block requested in ``wanted``."""
    block = Block(parcels)
    ids = pd.Index(block["id"])
    routes = {
        origin: ids.get_indexer(requested_ids).astype(np.int32)
        for origin, requested_ids in block.each("wanted")
    }
    return _messages_to_table(
        _encode_message(block.number, origin, "sources", indices)
        for origin, indices in routes.items()
    )


def run_superstep(
    layout: pa.Table, inbox: pa.Table, rule: Callable[[Block], StepResult]
) -> pa.Table:
    """Apply ``rule`` once, sending the new state to this block and the vertex values to the blocks that need them."""
    block = Block(layout, inbox)
    result, block_id = rule(block), block.number
    messages = [
        _encode_message(block_id, block_id, name, values, squeeze=True)
        for name, values in result.state.items()
    ]
    messages[0]["busy"] = result.busy
    for destination, indices in block.each("sources"):
        if result.sending is None:
            messages.append(
                _encode_message(
                    destination, block_id, "sent", result.sent[indices], squeeze=True
                )
            )
        elif (send_mask := result.sending[indices]).any():
            messages.append(
                _encode_message(
                    destination,
                    block_id,
                    "sent",
                    result.sent[indices[send_mask]],
                    squeeze=True,
                )
            )
            messages.append(
                _encode_message(
                    destination, block_id, "sending", send_mask, squeeze=True
                )
            )
    return _messages_to_table(messages)


def unpack_vertex_rows(parcels: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decode the arrays named in ``schema`` into a table with one row per vertex."""
    block = Block(parcels)
    return pa.table({name: block[name] for name in schema.names}).cast(schema)


def lower_bounds(block: Block) -> StepResult:
    """Lower each ``core`` to the h-index of the bounds received. A vertex without incoming links keeps its bound."""
    if "start" in block.parts:
        core = block["start"].astype(np.min_scalar_type(block["start"].max()))
        return StepResult({"core": core, "was": core}, core, len(core))
    prev_core = block["core"]
    targets = block["targets"]
    bounds = block.received()
    support = np.bincount(
        targets[bounds >= prev_core[targets]], minlength=len(prev_core)
    )
    needs_update = (support < prev_core)[targets]
    max_bound = int(bounds.max(initial=0))
    sorted_keys = np.sort(
        targets[needs_update].astype(np.int64) * (max_bound + 1)
        + (max_bound - bounds[needs_update].astype(np.int64))
    )
    vertex_indices, gaps_to_max = np.divmod(sorted_keys, max_bound + 1)
    starts = _run_starts(vertex_indices)
    core = prev_core.copy()
    ranks = np.arange(1, len(vertex_indices) + 1) - np.repeat(
        starts, np.diff(starts, append=len(vertex_indices))
    )
    core[vertex_indices[starts]] = np.maximum.reduceat(
        np.minimum(max_bound - gaps_to_max, ranks), starts
    )
    return StepResult(
        {"core": core, "was": prev_core},
        core.astype(np.min_scalar_type(core.max())),
        len(starts),
    )


def pass_on(block: Block, enough: float) -> StepResult:
    """Add most of a vertex's residual (``due``) to its ``score`` and propagate it, if it exceeds ``enough * score``.

    The unsent remainder stays in the residual, so sending low-precision values loses nothing. The state is
    rounded to a relative precision of ``enough / 8`` or finer, since extra bits would only increase shuffle size.
    """
    if "start" in block.parts:
        score = np.zeros(len(block["start"]))
        residual = block["start"]
    else:
        score = block["score"]
        residual = block["due"] + np.bincount(
            block["targets"], block["weights"] * block.received(), len(score)
        )
    sent = np.where(
        residual > enough * score,
        _round_to_precision(residual, _SENT_PRECISION_BITS, np.floor),
        0,
    ).astype(np.float32)
    precision_bits = 3 + int(np.ceil(-np.log2(min(enough, 1e-3))))
    state = {
        "score": _round_to_precision(score + sent, precision_bits, np.rint),
        "due": _round_to_precision(residual - sent, precision_bits, np.rint),
    }
    return StepResult(state, sent, int(np.count_nonzero(sent)))


def widen_sketches(block: Block, sizes: np.ndarray) -> StepResult:
    """OR the received sketches into each vertex's own, and add the newly reached vertices to its running sums.

    A sketch with ``n`` bits set has an estimated cardinality of ``sizes[n]``. It starts as the single bit ``start``,
    or empty for a hub's proxy (``deputy``), whose ``start`` is negative. The sums cover vertices more than one hop
    away: their count (``further``), their distances (``steps``) and their inverse distances (``closeness``).
    """
    if "start" in block.parts:
        start, distance = block["start"], 0
        is_proxy = start < 0
        prev_bit_counts = 0
        reached = np.ones(len(start))
        sums = dict.fromkeys(("further", "steps", "closeness"), np.zeros(len(start)))
        sketches = np.zeros((len(start), len(sizes) // 64), np.uint64)
        sketches[~is_proxy, start[~is_proxy] // 64] = np.uint64(1) << (
            start[~is_proxy] % 64
        ).astype(np.uint64)
    else:
        is_proxy, prev_bit_counts, reached, distance = (
            block["deputy"],
            block["bits"],
            block["within"],
            block["distance"][0] + 1,
        )
        sums = {name: block[name] for name in ("further", "steps", "closeness")}
        sketches = (
            block.part("sketch", block.number)
            .view(np.uint64)
            .reshape(len(is_proxy), -1)
        )
        _merge_received_sketches(block, sketches)
    _merge_into_proxies(block, sketches, is_proxy)
    bit_counts = np.bitwise_count(sketches).sum(axis=1, dtype=np.uint16)
    changed = bit_counts > prev_bit_counts
    newly_reached = np.where(
        changed & (distance > 0), np.maximum(sizes[bit_counts] - reached, 0), 0
    )
    if distance > 1:
        sums = {
            name: sums[name] + newly_reached * weight
            for name, weight in zip(sums, (1, distance, 1 / distance))
        }
    records = sketches.view(f"V{sketches[0].nbytes}").ravel()
    state = {
        "sketch": records,
        "bits": bit_counts,
        "within": reached + newly_reached,
        "deputy": is_proxy,
        **sums,
    }
    return StepResult(
        state | {"distance": np.array([distance])}, records, int(changed.sum()), changed
    )


def _merge_received_sketches(block: Block, sketches: np.ndarray) -> None:
    for origin, incoming in block.each("sent"):
        send_mask = block.part("sending", origin)
        run_lengths = block.part("copies", origin)
        targets = block.part("targets", origin)[np.repeat(send_mask, run_lengths)]
        senders = np.repeat(np.arange(len(incoming)), run_lengths[send_mask])
        _merge_sketches(
            sketches,
            targets,
            incoming.view(np.uint64).reshape(len(incoming), -1),
            senders,
        )


def _merge_into_proxies(
    block: Block, sketches: np.ndarray, is_proxy: np.ndarray
) -> None:
    """Merge local sketches into hub proxies within the same superstep, so that a proxy adds no extra hop."""
    if is_proxy.any() and block.number in block.parts["sources"]:
        sources, run_lengths, targets = (
            block.part(name, block.number) for name in ("sources", "copies", "targets")
        )
        _merge_sketches(
            sketches,
            targets[is_proxy[targets]],
            sketches,
            np.repeat(sources, run_lengths)[is_proxy[targets]],
        )


def _merge_sketches(
    sketches: np.ndarray, targets: np.ndarray, incoming: np.ndarray, senders: np.ndarray
) -> None:
    """OR each row of ``incoming[senders]`` into the matching row of ``sketches[targets]``, in place."""
    order = np.argsort(targets)
    for offset in range(0, len(order), _MERGE_BATCH_SIZE):
        batch = order[offset : offset + _MERGE_BATCH_SIZE]
        starts = _run_starts(targets[batch])
        sketches[targets[batch[starts]]] |= np.bitwise_or.reduceat(
            incoming[senders[batch]], starts
        )


def _round_to_precision(
    values: np.ndarray, precision_bits: int, round_fn: np.ufunc
) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return np.ldexp(
        round_fn(mantissas * 2.0**precision_bits), exponents - precision_bits
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _encode_message(
    block: int, origin: int, name: str, values: np.ndarray, squeeze: bool = False
) -> dict:
    header = {
        "block": int(block),
        "origin": int(origin),
        "name": name,
        "kind": values.dtype.str,
    }
    if not squeeze:
        return header | {"data": values.tobytes()}
    # Byte shuffle: group bytes of equal significance, so the unused ones compress to almost nothing.
    planes = values.view(np.uint8).reshape(-1, _plane_count(values.dtype)).T
    return header | {
        "full_size": values.nbytes,
        "data": pa.compress(planes.ravel(), "zstd", asbytes=True),
    }


def _decode_message(row: dict) -> np.ndarray:
    dtype = np.dtype(row["kind"])
    if row["full_size"] is None:
        return np.frombuffer(row["data"], dtype)
    planes = np.frombuffer(
        pa.decompress(row["data"], row["full_size"], "zstd"), np.uint8
    )
    return np.stack(planes.reshape(_plane_count(dtype), -1), axis=1).ravel().view(dtype)


def _plane_count(dtype: np.dtype) -> int:
    """Return the number of byte planes. Raw byte records are not split, since they repeat as whole records."""
    return 1 if dtype.kind == "V" else dtype.itemsize


def _messages_to_table(parcels: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(parcels), ARRAY_MESSAGE_SCHEMA)
