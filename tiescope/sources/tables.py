"""Read graph data stored as Parquet tables in one directory, each at ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiescope.graph import Graph
from tiescope.operators.build import build_directed, clean_weights
from tiescope.plans.scratch import new_scratch_path
from tiescope.sources.text import restore_files

_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# Read schemas for the input tables. Any additional columns are ignored.
SCHEMAS = {
    "vertices": "id BIGINT, label STRING",
    "arcs": "src BIGINT, dst BIGINT, weight DOUBLE",
    "memberships": "id BIGINT, community BIGINT",
    "scheme_memberships": "id BIGINT, scheme STRING, community BIGINT",
    "arc_feed": (
        "event_id BIGINT, src BIGINT, dst BIGINT, weight DOUBLE, event_time TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "vertex_outcomes": "id BIGINT, churned BOOLEAN",
    "pair_outcomes": "pair_id BIGINT, src BIGINT, dst BIGINT, linked BOOLEAN",
    "vertex_lines": _LINES_SCHEMA,
    "arc_lines": _LINES_SCHEMA,
    "community_lines": _LINES_SCHEMA,
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "part": "p_partkey BIGINT",
}


@dataclass(frozen=True)
class TableReader:
    """Reads tables by name: ``TableReader(spark, folder)["arcs"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def weighted_graph(self) -> Graph:
        """Build the merged graph from ``vertices`` and ``arcs``, with cleaned weights."""
        return build_directed(self["vertices"], clean_weights(self["arcs"]))

    def unweighted_graph(self) -> Graph:
        """Build the merged graph with weight 1 on every arc, without reading the weight column."""
        return build_directed(self["vertices"], self["arcs"].select("src", "dst"))

    def restored_files(self, kind: str) -> str:
        """Write the ``vertex``, ``arc`` or ``community`` lines to scratch text files and return their directory."""
        return restore_files(self[f"{kind}_lines"], new_scratch_path(self.spark))


def split_by_time(df: DataFrame, time_col: str, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches over equal intervals of ``time_col``. Nulls go into the first batch."""
    min_time, max_time = df.selectExpr(
        f"string(min({time_col}))", f"string(max({time_col}))"
    ).first()
    if min_time is None:
        return [df, *[df.limit(0)] * (count - 1)]
    data_type = df.schema[time_col].dataType.simpleString()
    start, end = (f"CAST('{time}' AS {data_type})" for time in (min_time, max_time))
    split_predicates = [
        f"{time_col} > {start} + ({end} - {start}) / {count} * {index}"
        for index in range(1, count)
    ]
    lower_bounds = ["true", *split_predicates]
    upper_bounds = [
        f"({time_col} IS NULL OR NOT {predicate})" for predicate in split_predicates
    ] + ["true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
