"""Running totals and top-N queries that avoid sorting a whole table in a single task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tiescope.plans.scratch import materialize


def add_running_totals(df: DataFrame, order_by: Column, **sum_cols: str) -> DataFrame:
    """For each ``name=column``, add the cumulative sum of an integer column, including the current row.

    Rows are range-partitioned by ``order_by`` and summed in parallel. Only one subtotal per shuffle
    partition is collected. ``df`` is read twice, so it should be materialized or cheap to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    sum_exprs = [F.sum(column).alias(name) for name, column in sum_cols.items()]
    subtotals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    partition_window = Window.partitionBy("_range").orderBy(order_by)
    totals = {}
    for name, column in sum_cols.items():
        preceding_subtotals = (
            subtotals[index][name] if index in subtotals else 0
            for index in range(max(subtotals, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_subtotals, initial=0)
        )
        totals[name] = expr(f"array({offsets})[_range]") + F.sum(column).over(
            partition_window
        )
    return partitioned.withColumns(totals).drop("_range")


def get_top_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1 in ``place``. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(count).select(row_number.alias("place"), "*")
