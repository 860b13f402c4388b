"""Bloom filtering to avoid shuffling all of a large table when joining it to a batch of changes.

A batch that is too large to broadcast is usually still small relative to the history it is joined to.
Its keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007) that uses at most three
bytes per key and never exceeds the broadcast threshold. Only rows that pass the filter need to be joined.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from tiescope.plans.scratch import materialize
from tiescope.plans.sizes import get_broadcast_threshold, can_broadcast

# A block is a row of this many 64-bit lanes, and a key sets one bit in each lane of one block.
_NUM_HASHES = 8
_BLOCK_BITS = 64 * _NUM_HASHES
_BLOCK_BYTES = 8 * (_NUM_HASHES + 2)
# Target and minimum bits per key, giving false positive rates of about 0.1% and 33% respectively.
_AMPLE_BITS, _FEWEST_BITS = 16, 4


class BloomFilterResult(NamedTuple):
    """The input rows, split into possible matches (``candidates``) and definite non-matches (``others``)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, count: int, size_bytes: float
) -> BloomFilterResult:
    """Split off rows that cannot match ``keys``, the join keys (at most ``count`` distinct) of a table of ``size_bytes``.

    The columns of ``keys`` are matched by name. All rows remain candidates if the table itself can be
    broadcast, or if the broadcast threshold allows too few bits per key. The subsequent join removes
    any false positives, so results do not depend on the filter.
    """
    spark, key_cols = df.sparkSession, keys.columns
    num_blocks = min(
        math.ceil(count * _AMPLE_BITS / _BLOCK_BITS),
        get_broadcast_threshold(spark) // _BLOCK_BYTES,
    )
    if (
        can_broadcast(spark, size_bytes)
        or num_blocks * _BLOCK_BITS <= count * _FEWEST_BITS
    ):
        return BloomFilterResult(df, df.limit(0))
    # Cast the keys to the input's types, because equal values of different types hash differently.
    cast_keys = keys.select(
        *(col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    lane_exprs = (
        expr(f"bit_or({_bit_mask_sql(lane)}) AS _lane_{lane}")
        for lane in range(_NUM_HASHES)
    )
    bloom_filter = materialize(
        _add_hash_columns(cast_keys, key_cols, num_blocks)
        .groupBy("_block")
        .agg(*lane_exprs)
    )
    joined = _add_hash_columns(df, key_cols, num_blocks).join(
        broadcast(bloom_filter), "_block", "left"
    )
    might_match = expr(
        " AND ".join(
            f"(_lane_{lane} & {_bit_mask_sql(lane)}) <> 0"
            for lane in range(_NUM_HASHES)
        )
    )
    unmatched_df = joined.filter(~might_match.eqNullSafe(True))
    return BloomFilterResult(
        materialize(joined.filter(might_match).select(df.columns)),
        unmatched_df.select(df.columns),
    )


def _add_hash_columns(df: DataFrame, key_cols: list[str], num_blocks: int) -> DataFrame:
    block_hash, bits_hash = (xxhash64(lit(seed), *key_cols) for seed in (1, 2))
    return df.withColumns(
        {"_block": pmod(block_hash, lit(num_blocks)), "_bits": bits_hash}
    )


def _bit_mask_sql(lane: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * lane}) & 63))"
