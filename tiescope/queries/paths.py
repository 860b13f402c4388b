"""Queries that traverse the whole graph: PageRank, distances and reachability."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import distances, influence, reach
from tiescope.plans.scratch import new_output_path
from tiescope.sources.sinks import write_table
from tiescope.sources.tables import TableReader

logger = logging.getLogger(__name__)


def compute_influence_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None, damping: float = 0.85
) -> DataFrame:
    """Write each vertex's influence score (weighted PageRank). Interrupted runs can be resumed."""
    output = output or new_output_path(spark, "influence")
    scores = influence.influence(
        TableReader(spark, data_dir).weighted_graph(), damping, resume_in=output
    )
    return write_table(scores, output, "influence")


def compute_degrees_of_separation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-vertex hop distance statistics and a ``summary`` table with the graph's mean distance."""
    output = output or new_output_path(spark, "separation")
    distance_stats = write_table(
        distances.separation(TableReader(spark, data_dir).unweighted_graph()),
        output,
        "separation",
    )
    summary = write_table(
        distances.mean_separation(distance_stats), output, "summary"
    ).first()
    logger.info("Mean distance over %d pairs: %s", summary.pairs, summary.mean_distance)
    return distance_stats


def flow_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and the vertices upstream or downstream of the largest one."""
    return reach.flow_regions(TableReader(spark, data_dir).weighted_graph())
