"""What a task reads and writes when blocks exchange tables; see :mod:`tiescope.plans.post`.

A *letter* is a named table of whole numbers and flags, compressed column by column, on its way to a block.
"""

from __future__ import annotations

import struct
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# The kernels travel with the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "origin": pa.int32(),
        "name": pa.string(),
        "columns": pa.map_(pa.string(), pa.binary()),
    }
)
Rows = dict[str, np.ndarray]
# Each letter's block, name and rows.
Outbox = Iterator[tuple[int, str, Rows]]

# A column starts with its form, its length, how many numbers are stored for it, and their width in bytes.
_HEADER_FORMAT = "<cIIB"
_FLAGS = b"f"
_RISING = b"r"
_CODED = b"c"
_PLAIN = b"p"
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


class Inbox:
    """The letters that have reached the block ``number`` of ``count``. Those of one name are in order of origin."""

    def __init__(self, number: int, count: int, letters: Iterable[tuple]):
        self.number, self.count = number, count
        self._letters = defaultdict(list)
        for _, (origin, name, columns) in sorted(
            letters, key=lambda letter: letter[1][0]
        ):
            self._letters[name].append((origin, columns))

    def each(self, name: str, column: str) -> Iterator[tuple[int, np.ndarray]]:
        """The origin and one column of each letter of this name."""
        return (
            (origin, decompress_array(columns[column]))
            for origin, columns in self._letters[name]
        )

    def column(self, name: str, column: str) -> np.ndarray:
        """One column of all letters of this name."""
        return np.concatenate(
            [values for _, values in self.each(name, column)] or [np.zeros(0, np.int64)]
        )

    def read(self, name: str, *columns: str) -> Rows:
        """Some columns of all letters of this name."""
        return {column: self.column(name, column) for column in columns}

    def listed(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``ids`` in the order in which their blocks answer, and the place of each id among them."""
        codes, distinct = pd.factorize(ids, sort=True)
        order = np.argsort(assign_blocks(distinct, self.count), kind="stable")
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return distinct[order], places[codes]

    def homeward(self, name: str, rows: Rows, key: str = "id") -> Outbox:
        """Letters that take each row to the block of its ``key``, in order of that key."""
        rows = take(rows, np.argsort(rows[key]))
        return scatter(name, rows, assign_blocks(rows[key], self.count))


def deliver(
    number: int, letters: Iterable[tuple], count: int, rule: Callable[[Inbox], Outbox]
) -> Iterator[tuple]:
    """The letters that ``rule`` writes for those of one block, keyed by where they go."""
    for block, name, rows in rule(Inbox(number, count, letters)):
        yield int(block), (number, name, compress_columns(rows))


def keyed(row: tuple) -> tuple:
    """A row of ``LETTERS``, keyed by its block."""
    return row[0], tuple(row[1 : len(MESSAGE_SCHEMA)])


def flat(letter: tuple) -> tuple:
    """A keyed letter as a row of ``LETTERS``."""
    return letter[0], *letter[1]


def compress_columns(rows: Rows) -> dict[str, bytes]:
    """The compressed columns of a letter."""
    return {name: compress_array(values) for name, values in rows.items()}


def unsealed(
    batches: Iterator[pa.RecordBatch], names: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """The rows inside batches of ``LETTERS``."""
    for batch in batches:
        for columns in map(dict, batch["columns"].to_pylist()):
            yield pa.record_batch(
                {name: decompress_array(columns[name]) for name in names}
            )


def scatter(name: str, rows: Rows, blocks: np.ndarray) -> Outbox:
    """One letter for each block that occurs in ``blocks``, with its rows in their given order."""
    order = np.argsort(blocks, kind="stable")
    sizes = np.bincount(blocks)
    for block, places in enumerate(np.split(order, np.cumsum(sizes))):
        if len(places):
            yield block, name, take(rows, places)


def assign_blocks(ids: np.ndarray, count: int) -> np.ndarray:
    """The block that each id is dealt to."""
    return (xxhash64(ids) % count).astype(np.min_scalar_type(count))


def take(rows: Rows, places: np.ndarray, *names: str) -> Rows:
    """The rows at these places, or under this mask, with the named columns or all."""
    return {name: rows[name][places] for name in names or rows}


def concat_rows(first: Rows, *others: Rows) -> Rows:
    """The rows of several tables, with the columns of the first."""
    return {
        name: np.concatenate([rows[name] for rows in (first, *others)])
        for name in first
    }


def sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The exact sum of the values at each of ``size`` places."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, places, values)
    return sums


def sum_by_keys(rows: Rows, *keys: str) -> Rows:
    """One row per combination of ``keys``, with the sums of the other columns."""
    groups, distinct = pd.factorize(rows[keys[0]])
    for key in keys[1:]:
        groups, distinct = pd.factorize(
            pd.factorize(rows[key])[0] * len(distinct) + groups
        )
    examples = np.empty(len(distinct), np.int64)
    examples[groups] = np.arange(len(groups))
    sums = {
        name: sum_by_index(groups, values, len(distinct))
        for name, values in rows.items()
        if name not in keys
    }
    return take(rows, examples, *keys) | sums


def compress_array(values: np.ndarray) -> bytes:
    """Compress flags as bits, rising numbers as differences, and numbers that mostly repeat as codes."""
    if values.dtype == bool:
        form, numbers = _FLAGS, np.packbits(values)
    elif np.all(values[1:] >= values[:-1]):
        form = _RISING
        numbers = np.diff(values, prepend=0)
    else:
        codes, distinct = pd.factorize(values)
        repeating = 2 * len(distinct) < len(values) and values.max() > len(values)
        form, numbers = (
            (_CODED, np.concatenate([codes, distinct]))
            if repeating
            else (_PLAIN, values)
        )
    numbers = numbers.astype("<u8")
    width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    # Bytes of equal significance are laid side by side, so the rarely used ones compress to little.
    planes = numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.ravel()
    return struct.pack(
        _HEADER_FORMAT, form, len(values), len(numbers), width
    ) + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(data: bytes) -> np.ndarray:
    """The values that ``squeeze`` was given; numbers come back as 64-bit integers."""
    form, length, stored, width = struct.unpack_from(_HEADER_FORMAT, data)
    planes = np.frombuffer(
        pa.decompress(data[struct.calcsize(_HEADER_FORMAT) :], stored * width, "zstd"),
        np.uint8,
    )
    octets = np.zeros((stored, 8), np.uint8)
    for significance, plane in enumerate(planes.reshape(width, stored)):
        octets[:, significance] = plane
    numbers = octets.ravel().view("<i8")
    if form == _FLAGS:
        return np.unpackbits(numbers.astype(np.uint8), count=length).view(bool)
    if form == _CODED:
        return numbers[length:][numbers[:length]]
    return np.cumsum(numbers) if form == _RISING else numbers


def xxhash64(*columns: np.ndarray, text: str | None = None) -> np.ndarray:
    """SQL's ``xxhash64`` of some bigint columns, and then of a ``text`` of under 32 bytes."""
    state = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        state = _xxhash_avalanche(
            _xxhash_update(state + (_P5 + 8), column.view(np.uint64))
        )
    if text is None:
        return state.view(np.int64)
    rest = text.encode()
    state = state + (_P5 + len(rest))
    while rest:
        size = next(size for size in (8, 4, 1) if size <= len(rest))
        part, rest = (
            np.array([int.from_bytes(rest[:size], "little")], np.uint64),
            rest[size:],
        )
        if size == 8:
            state = _xxhash_update(state, part)
        elif size == 4:
            state = _rotate_left(state ^ part * _P1, 23) * _P2 + _P3
        else:
            state = _rotate_left(state ^ part * _P5, 11) * _P1
    return _xxhash_avalanche(state).view(np.int64)


def _xxhash_update(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _rotate_left(state ^ _rotate_left(word * _P2, 31) * _P1, 27) * _P1 + _P4


def _xxhash_avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (64 - bits)
