"""Skew-aware many-to-many join, where the cost per key is the product of its row counts on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import store
from tiescope.plans.sizes import get_shuffle_partitions

# Target number of rows from each side per tile (a pair of left and right salt buckets).
TILE_ROWS = 256


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys on both sides to distribute their cross product across tasks.

    Both inputs are scanned twice, so they should be materialized or cheap to recompute.
    """
    tagged_keys = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false")
    )
    bucket_counts = tagged_keys.groupBy(*on).agg(
        expr(f"int(ceil(count_if(_left) / {tile_rows})) AS _rows"),
        expr(f"int(ceil(count_if(NOT _left) / {tile_rows})) AS _columns"),
    )
    skewed_keys = store(
        bucket_counts.filter(
            "least(_rows, _columns) > 0 AND greatest(_rows, _columns) > 1"
        )
    )
    join_keys = [*on, "_row", "_column"] if skewed_keys.rows else list(on)

    def salt_and_repartition(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        if skewed_keys.rows:
            salt = pmod(F.hash(*df.columns), expr(f"coalesce({salt_col}s, 1)"))
            other_salts = expr(
                f"explode(sequence(0, coalesce({other_salt_col}s, 1) - 1))"
            )
            with_bucket_counts = lookup_join(
                df, skewed_keys.frame, on, "left", size=skewed_keys.size
            )
            df = with_bucket_counts.select(
                *df.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
            )
        # An explicit partition count prevents AQE from coalescing partitions based on their small input size.
        return df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    return (
        salt_and_repartition(left, "_row", "_column")
        .join(salt_and_repartition(right, "_column", "_row"), join_keys)
        .drop("_row", "_column")
    )
