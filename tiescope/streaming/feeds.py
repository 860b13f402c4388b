"""Streaming sources for contact events and edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tiescope.operators.build import clean_weights
from tiescope.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream contact events from Parquet files arriving in ``folder``. Jobs accept any stream with this schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["arc_feed"])
        .parquet(folder)
    )


def watch_edge_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of edge files arriving in ``folder``."""
    return _create_stream_reader(spark, files_per_batch).text(folder)


def clean_events(events: DataFrame, keep_loops: bool = False) -> DataFrame:
    """Drop events missing an endpoint or event time, drop self-loops unless ``keep_loops``, and clean the weights."""
    endpoint_filter = (
        "src IS NOT NULL AND dst IS NOT NULL" if keep_loops else "src <> dst"
    )
    return clean_weights(events.filter(f"{endpoint_filter} AND event_time IS NOT NULL"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed by ``event_id``, regardless of how late a duplicate arrives.

    A watermark would drop very late events, so the state store retains every id. With RocksDB,
    which ``build_session`` configures, the state is kept on disk and each batch looks up only its own ids.
    """
    return events.dropDuplicates(["event_id"])


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
