"""Queries that replay historical tables through the streaming jobs.

Each query returns the job's final result. Rerunning with the same output directory resumes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope import streaming
from tiescope.plans.scratch import new_output_path
from tiescope.queries import sql
from tiescope.sources.tables import TableReader
from tiescope.sources.text import read_vertices

_EVENTS = f"{sql.FEED}, timed AS (FROM feed WHERE event_time IS NOT NULL), contacts AS (FROM timed WHERE src <> dst)"


def stream_daily_strengths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each vertex's daily sent and received volume, excluding events beyond the allowed lateness."""
    job = streaming.DailyStrengths(
        spark, output or new_output_path(spark, "daily-strengths")
    )
    return streaming.replay_feed(job, TableReader(spark, data_dir)["arc_feed"])


DAILY_STRENGTHS_SQL = sql.build_statement(
    _EVENTS,
    """SELECT event_time::DATE AS event_date, id, count(*) FILTER (sending) AS sent,
           count(*) FILTER (NOT sending) AS received, coalesce(sum(weight) FILTER (sending), 0) AS out_strength,
           coalesce(sum(weight) FILTER (NOT sending), 0) AS in_strength
    FROM (SELECT *, unnest([src, dst]) AS id, unnest([true, false]) AS sending FROM timed)
    WHERE logged_at <= event_time + INTERVAL 24 HOURS GROUP BY 1, 2""",
)


def stream_daily_modularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the modularity of the given community assignments over each day's events."""
    tables = TableReader(spark, data_dir)
    job = streaming.DailyModularity(
        spark,
        output or new_output_path(spark, "daily-modularity"),
        tables["memberships"],
    )
    return streaming.replay_feed(job, tables["arc_feed"])


DAILY_MODULARITY_SQL = sql.build_statement(
    _EVENTS,
    """ members AS (SELECT id, 'group ' || min(community) AS name FROM memberships GROUP BY id),
    placed AS (
        SELECT event_time::DATE AS event_date, weight, coalesce(a.name, 'id ' || src) AS sender,
               coalesce(b.name, 'id ' || dst) AS receiver
        FROM contacts LEFT JOIN members a ON a.id = src LEFT JOIN members b ON b.id = dst),
    sent AS (SELECT event_date, sender AS name, sum(weight) AS o FROM placed GROUP BY ALL),
    received AS (SELECT event_date, receiver AS name, sum(weight) AS n FROM placed GROUP BY ALL),
    expected AS (
        SELECT event_date, sum(o * n) AS products FROM sent JOIN received USING (event_date, name) GROUP BY 1)""",
    """SELECT event_date, sum(weight) AS total_weight,
           coalesce(sum(weight) FILTER (sender = receiver), 0) / nullif(total_weight, 0)
           - coalesce(max(products), 0) / pow(nullif(total_weight, 0), 2) AS modularity
    FROM placed LEFT JOIN expected USING (event_date) GROUP BY event_date""",
)


def stream_vertex_diversity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each vertex's degree and diversity."""
    job = streaming.VertexDiversity(
        spark, output or new_output_path(spark, "vertex-diversity")
    )
    return streaming.replay_feed(job, TableReader(spark, data_dir)["arc_feed"])


VERTEX_DIVERSITY_SQL = sql.build_statement(
    _EVENTS,
    """ totals AS (
        SELECT id, sum(weight) AS w, sum(sum(weight)) OVER (PARTITION BY id) AS s
        FROM (SELECT src AS id, dst AS nbr, weight FROM contacts UNION ALL SELECT dst, src, 0 FROM contacts)
        GROUP BY id, nbr)""",
    """SELECT id, count(*) AS degree, sum(w) AS out_strength,
           CASE WHEN count(*) = 1 THEN 1
                ELSE sum(CASE WHEN w > 0 THEN -w / s * log10(w / s) ELSE 0 END) / log10(count(*)) END AS diversity
    FROM totals GROUP BY id""",
)


def stream_mutual_ties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect when a directed edge is first reciprocated."""
    job = streaming.MutualTies(spark, output or new_output_path(spark, "mutual-ties"))
    return streaming.replay_feed(job, TableReader(spark, data_dir)["arc_feed"])


MUTUAL_TIES_SQL = sql.build_statement(
    _EVENTS,
    " starts AS (SELECT src, dst, min(event_time) AS began FROM contacts GROUP BY ALL)",
    """SELECT a.src, a.dst, CASE WHEN a.began <= b.began THEN a.src ELSE a.dst END AS initiator,
           least(a.began, b.began) AS first_at, greatest(a.began, b.began) AS mutual_at
    FROM starts a JOIN starts b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""",
)


def stream_triangle_closures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect triangles and the event time at which each one closed."""
    job = streaming.TriangleClosures(
        spark, output or new_output_path(spark, "triangle-closures")
    )
    return streaming.replay_feed(job, TableReader(spark, data_dir)["arc_feed"])


TRIANGLE_CLOSURES_SQL = sql.build_statement(
    _EVENTS,
    """ starts AS (
        SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(event_time) AS began
        FROM contacts GROUP BY 1, 2)""",
    """SELECT ab.src AS id_a, ab.dst AS id_b, ac.dst AS id_c, least(ab.began, ac.began, bc.began) AS opened_at,
           greatest(ab.began, ac.began, bc.began) AS closed_at
    FROM starts ab JOIN starts ac ON ab.src = ac.src JOIN starts bc ON bc.src = ab.dst AND bc.dst = ac.dst""",
)


def stream_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a merged edge table as edge files arrive."""
    tables = TableReader(spark, data_dir)
    vertices = read_vertices(spark, tables.restored_files("vertex"))
    job = streaming.EdgeFiles(
        spark, output or new_output_path(spark, "edge-files"), vertices
    )
    return streaming.replay_edge_files(job, tables["arc_lines"])


EDGE_FILES_SQL = sql.build_statement(
    sql.file_input_cte(),
    sql.MERGED_GRAPH,
    """SELECT e.*, count(*) AS line_count
    FROM edges e JOIN used u ON e.src = least(u.src, u.dst) AND e.dst = greatest(u.src, u.dst) GROUP BY ALL""",
)
