"""Approximate queries that accept a documented error in exchange for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import cores, estimates
from tiescope.plans.scratch import new_output_path
from tiescope.sources.sinks import write_partitions
from tiescope.sources.tables import TableReader


def approx_neighbor_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per vertex and day, then use the sketches to estimate distinct neighbor counts."""
    sketches = estimates.daily_contact_sketches(
        TableReader(spark, data_dir)["arc_feed"]
    )
    stored_sketches = write_partitions(
        sketches,
        output or new_output_path(spark, "sketches"),
        "contact_sketches",
        "event_date",
    )
    return estimates.contacts_in_period(stored_sketches)


def approx_triangle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph's triangle count and mean clustering coefficient by edge sampling."""
    return estimates.approx_triangle_summary(
        TableReader(spark, data_dir).unweighted_graph()
    )


def approx_edge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each edge's neighborhood overlap from bounded-size sketches instead of full neighbor lists."""
    return estimates.approx_edge_overlap(
        TableReader(spark, data_dir).unweighted_graph()
    )


def approx_core_numbers(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Estimate each vertex's core number within a guaranteed approximation factor."""
    return cores.approx_core_numbers(
        TableReader(spark, data_dir).unweighted_graph(), factor
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of degree, strength and edge weight, for use as hub and weak-tie thresholds."""
    return estimates.measure_quantiles(TableReader(spark, data_dir).weighted_graph())
