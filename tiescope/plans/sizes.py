"""Table size estimates, and the threshold check that guards every broadcast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BROADCAST_THRESHOLD_KEY = "spark.tiescope.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_ONE_WORD_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def estimate_max_size(df: DataFrame, row_count: float) -> float:
    """Return the maximum size in bytes of ``row_count`` rows of ``df``; infinite if any column is variable-width."""
    if not row_count:
        return 0
    return row_count * (
        _WORD_BYTES + sum(_get_type_width(field.dataType) for field in df.schema)
    )


def size_aggregate_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the in-memory size of ``df`` in bytes."""
    fixed_bytes, variable_size_exprs = _WORD_BYTES, []
    for field in df.schema:
        dtype, column = field.dataType, f"`{field.name}`"
        if isinstance(dtype, (StringType, BinaryType)):
            variable_size_exprs.append(f"{2 * _WORD_BYTES} + octet_length({column})")
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, _ONE_WORD_TYPES
        ):
            variable_size_exprs.append(f"{_WORD_BYTES}L * (3 + array_size({column}))")
        else:
            fixed_bytes += _get_type_width(dtype)
    return " + ".join(
        [
            f"nanvl(count(*) * double('{fixed_bytes}'), 0)",
            *(f"coalesce(sum({expr}), 0)" for expr in variable_size_exprs),
        ]
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if Spark's automatic broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` fits the broadcast threshold. Always false if automatic broadcast joins are disabled."""
    return size_bytes <= get_broadcast_threshold(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_type_width(dtype: DataType) -> float:
    if isinstance(dtype, StructType):
        return 2 * _WORD_BYTES + sum(_get_type_width(field.dataType) for field in dtype)
    if isinstance(dtype, DecimalType):
        return 3 * _WORD_BYTES
    return _WORD_BYTES if isinstance(dtype, _ONE_WORD_TYPES) else math.inf
