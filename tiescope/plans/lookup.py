"""Skew-safe joins for data in which one key, such as a hub or a giant community, has most of the rows.

A lookup table that is known to be small is broadcast. Otherwise a salted shuffle join spreads
the rows of each hot key over several tasks, and replicates the matching lookup rows to each of
them. Either way, the result is the same as that of a plain equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tiescope.plans.scratch import MaterializedTable, store
from tiescope.plans.sizes import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_max_size,
)

# Fraction of rows sampled to detect hot keys. It affects only load balancing, never results.
SKEW_SAMPLE_FRACTION = 0.01
# Minimum salt bucket size in sampled rows, so that sampling noise alone does not split a key.
MIN_SAMPLE_COUNT = 4
# Each salt bucket of a hot key is at most about a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4
# Maximum number of keys collected into a filter, which lets a scan skip cached batches that do not contain them.
MAX_INLINE_KEYS = 256

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_MAX_LOOP_ROW_BYTES = 64
_PARTITION_COLUMN = "_partition"


class SkewSafeJoiner:
    """Joins lookup tables to DataFrames that have the same key distribution as ``keys``.

    ``keys`` has one row per occurrence of a key; it is read once, and only if a lookup table is too
    large to broadcast. ``key_count``, a number or a lazily evaluated callable, is an upper bound on
    the row count of lookup tables that are joined without a ``size``.
    """

    def __init__(
        self, keys: DataFrame, key_count: float | Callable[[], int] = math.inf
    ):
        self._keys = keys
        self._spark = keys.sparkSession
        self._key_count = key_count

    @cached_property
    def key_count(self) -> float:
        """An upper bound on the number of distinct keys."""
        return self._key_count() if callable(self._key_count) else self._key_count

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        size: float | None = None,
    ) -> DataFrame:
        """Join ``lookup_df``, of at most ``size`` bytes, to ``df``. ``on`` must list the skewed key columns first."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
        on = _to_column_list(on)
        key_cols = on[: len(self._keys.columns)]
        salt_col = _salt_column_name(key_cols)
        if can_broadcast(
            self._spark,
            estimate_max_size(lookup_df, self.key_count) if size is None else size,
        ):
            joined = df.join(broadcast(lookup_df), on, how)
        elif self._frequent.rows:
            joined = self._salted(df, key_cols).join(
                self._copied(lookup_df, key_cols), [*on, salt_col], how
            )
        else:
            joined = df.join(lookup_df, on, how)
        return joined.drop(salt_col, _PARTITION_COLUMN)

    def join_pinned(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        count: float,
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or semi-join ``lookup_df``, of at most ``count`` rows, to a DataFrame ``pinned`` on a bigint column.

        Cached rows are sorted and each batch has min/max statistics, so looking up a few keys reads one
        batch per key instead of a full scan. ``lookup_df`` is then read twice, so it should be cheap to compute.
        """
        if _PARTITION_COLUMN in df.columns and count <= MAX_INLINE_KEYS:
            keys = (
                self._copied(lookup_df.select(on), [on])
                if self._frequent.rows
                else lookup_df.select(on)
            )
            key_partitions = (
                keys.groupBy(on)
                .agg(F.min(self._partition(keys.columns)), F.count("*"))
                .collect()
            )
            # A hot key spans several partitions, so it gets no partition filter.
            predicates = (
                f"{on} = {key}L"
                + f" AND {_PARTITION_COLUMN} = {partition_id}" * (num_splits == 1)
                for key, partition_id, num_splits in key_partitions
            )
            df = df.filter(" OR ".join(predicates) or "false")
        return self.join(df, lookup_df, on, how, estimate_max_size(lookup_df, count))

    def prepare(self) -> bool:
        """Return whether a loop's joins may be salted. Detects hot keys eagerly so they outlive per-iteration scratch scopes."""
        return (
            not can_broadcast(self._spark, self.key_count * _MAX_LOOP_ROW_BYTES)
            and self._frequent.rows > 0
        )

    @contextmanager
    def pinned(self, df: DataFrame, on: str | Sequence[str]) -> Iterator[DataFrame]:
        """Cache ``df`` partitioned and sorted by ``on``, so that repeated joins shuffle only the lookup tables.

        Cached partitions lost with an executor are recomputed from ``df``.
        """
        if can_broadcast(self._spark, self.key_count * _MAX_LOOP_ROW_BYTES):
            yield df
            return
        partition_cols = _to_column_list(on)
        if self._frequent.rows:
            df = self._salted(df, partition_cols)
            partition_cols = [*partition_cols, _salt_column_name(partition_cols)]
        partitioned = df.repartition(
            get_shuffle_partitions(self._spark), *partition_cols
        ).sortWithinPartitions(*partition_cols)
        cached = partitioned.withColumn(
            _PARTITION_COLUMN, self._partition(partition_cols)
        ).persist()
        try:
            cached.count()
            yield cached
        finally:
            cached.unpersist()

    @cached_property
    def _frequent(self) -> MaterializedTable:
        """The hot keys and the number of salt buckets for each.

        Each hot key has more than ``1 / total_splits`` of the rows, so there are fewer than
        ``total_splits`` of them and the table is always safe to broadcast.
        """
        total_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(self._spark)
        sample_counts = (
            self._keys.sample(SKEW_SAMPLE_FRACTION, seed=0)
            .groupBy(*self._keys.columns)
            .count()
        )
        rows_per_split = sample_counts.selectExpr(
            f"greatest(sum(count) / {total_splits}, {MIN_SAMPLE_COUNT})"
        ).scalar()
        split_counts = sample_counts.withColumn(
            "_pieces", ceil(col("count") / rows_per_split).cast("int")
        )
        return store(split_counts.filter("_pieces > 1").drop("count"))

    def _partition(self, partition_cols: list[str]) -> Column:
        """Return the id of the shuffle partition that these columns hash to."""
        return pmod(F.hash(*partition_cols), lit(get_shuffle_partitions(self._spark)))

    def _with_pieces(self, df: DataFrame, key_cols: list[str]) -> DataFrame:
        return df.join(
            broadcast(self._frequent.frame.toDF(*key_cols, "_pieces")), key_cols, "left"
        )

    def _salted(self, df: DataFrame, key_cols: list[str]) -> DataFrame:
        if _salt_column_name(key_cols) in df.columns:
            return df
        # The partition id distinguishes duplicate rows and, unlike a random salt, is stable across task retries.
        hash_inputs = ", ".join(
            [
                "spark_partition_id()",
                *(f"`{name}`" for name, dtype in df.dtypes if dtype == "bigint"),
            ]
        )
        salt = expr(f"if(_pieces IS NULL, 0, pmod(hash({hash_inputs}), _pieces))")
        return (
            self._with_pieces(df, key_cols)
            .withColumn(_salt_column_name(key_cols), salt)
            .drop("_pieces")
        )

    def _copied(self, lookup_df: DataFrame, key_cols: list[str]) -> DataFrame:
        salts = expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
        return (
            self._with_pieces(lookup_df, key_cols)
            .withColumn(_salt_column_name(key_cols), salts)
            .drop("_pieces")
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    size: float,
) -> DataFrame:
    """Perform a single skew-safe join of ``lookup_df``, of at most ``size`` bytes, to ``df``."""
    return SkewSafeJoiner(df.select(*_to_column_list(on))).join(
        df, lookup_df, on, how, size
    )


def join_prepartitioned(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    count_col: str,
    total_count: int,
    size: float,
) -> DataFrame:
    """Left-join on a bigint column without shuffling a ``lookup_df`` that is already partitioned by it.

    The lookup column ``count_col``, which is dropped, is an upper bound on the rows of ``df`` per key and sums
    to at most ``total_count``. This limits the number of hot keys. Their lookup values are broadcast, and
    their rows are shuffled on hashed surrogate keys to avoid skew.
    """
    spark = df.sparkSession
    if can_broadcast(spark, size):
        return df.join(broadcast(lookup_df.drop(count_col)), on, "left")
    values = struct(*lookup_df.drop(on, count_col).columns)
    hot_keys = _filter_hot_keys(lookup_df, count_col, total_count)
    with_hot_values = df.join(
        broadcast(hot_keys.select(on, values.alias("_frequent"))), on, "left"
    )
    rekeyed = with_hot_values.withColumn(
        "_key", when(isnull("_frequent"), col(on)).otherwise(xxhash64(*df.columns))
    )
    joined = rekeyed.join(
        lookup_df.select(col(on).alias("_key"), values.alias("_values")), "_key", "left"
    )
    return joined.withColumn("_values", coalesce("_frequent", "_values")).select(
        *df.columns, "_values.*"
    )


def sum_and_join_prepartitioned(
    df: DataFrame,
    sum_col: str,
    lookup_df: DataFrame,
    on: str,
    count_col: str,
    total_count: int,
    size: float,
) -> DataFrame:
    """Sum ``sum_col`` grouped by all other columns, then join like ``join_prepartitioned``, sharing one shuffle.

    Rows with a hot key are instead pre-aggregated before the shuffle, so ``df`` may be read twice.
    """
    spark = df.sparkSession

    def sum_by_group(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*input_df.drop(sum_col).columns).agg(
            F.sum(sum_col).alias(sum_col)
        )

    if can_broadcast(spark, size):
        return sum_by_group(df).join(broadcast(lookup_df.drop(count_col)), on, "left")
    hot_keys = broadcast(
        _filter_hot_keys(lookup_df, count_col, total_count).drop(count_col)
    )
    non_skewed_df = df.join(hot_keys, on, "left_anti").repartition(
        get_shuffle_partitions(spark), on
    )
    return (
        sum_by_group(non_skewed_df)
        .join(lookup_df.drop(count_col), on, "left")
        .unionByName(sum_by_group(df.join(hot_keys, on)))
    )


def _filter_hot_keys(
    lookup_df: DataFrame, count_col: str, total_count: int
) -> DataFrame:
    return lookup_df.filter(
        col(count_col)
        > total_count
        / (SPLITS_PER_PARTITION * get_shuffle_partitions(lookup_df.sparkSession))
    )


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _salt_column_name(key_cols: Sequence[str]) -> str:
    return "_salt_" + "_".join(key_cols)
