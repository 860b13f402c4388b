"""Output sinks. Each writer returns the written data, read back from storage."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiescope.graph import Graph
from tiescope.plans.scratch import materialize

# Text formats need these options for values to round-trip unchanged.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_result(
    df: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Write a DataFrame in any file format that Spark supports."""
    options = _FORMAT_OPTIONS.get(format, {})
    df.write.save(path, format=format, mode=mode, **options)
    return df.sparkSession.read.load(path, format=format, schema=df.schema, **options)


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write the Parquet table ``name`` under ``base_dir``. A rerun overwrites only that table."""
    return write_result(df, f"{base_dir}/{name}", mode="overwrite")


def write_partitions(
    df: DataFrame,
    base_dir: str,
    name: str,
    date_col: str,
    partitions: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Write a table partitioned by ``date_col``, overwriting the whole table or only the given ``partitions``.

    A requested partition is truncated if ``df`` has no rows for it.
    """
    path = f"{base_dir}/{name}"
    empty_partitions = set(partitions or ())
    if partitions:
        df = materialize(df)
        empty_partitions -= {
            date
            for (date,) in df.filter(col(date_col).isin(*partitions))
            .select(date_col)
            .distinct()
            .collect()
        }
    mode = "static" if partitions is None else "dynamic"
    writer = df.hint("rebalance", date_col).write.option("partitionOverwriteMode", mode)
    writer.parquet(path, mode="overwrite", partitionBy=date_col)
    for date in empty_partitions:
        df.drop(date_col).limit(0).write.parquet(
            f"{path}/{date_col}={date}", mode="overwrite"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_graph(graph: Graph, base_dir: str) -> Graph:
    """Write the ``vertices`` and ``edges`` tables under ``base_dir``."""
    edges = write_table(graph.edges, base_dir, "edges")
    return Graph(write_table(graph.vertices, base_dir, "vertices"), edges, graph.merged)


def read_graph(spark: SparkSession, base_dir: str, merged: bool = False) -> Graph:
    """Read a graph written by ``write_graph``."""
    return Graph(
        spark.read.parquet(f"{base_dir}/vertices"),
        spark.read.parquet(f"{base_dir}/edges"),
        merged,
    )
