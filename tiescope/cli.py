"""Command-line interface: ``tiescope files|tables|stream JOB ...``. Each job has its own ``--help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tiescope import streaming
from tiescope.jobs.from_files import FileJob
from tiescope.queries import (
    communities,
    cores,
    degrees,
    estimates,
    files,
    graphs,
    paths,
    predictions,
    reports,
    streams,
    triangles,
    weights,
)
from tiescope.session import build_session
from tiescope.sources.sinks import write_result, write_table
from tiescope.sources.text import read_vertices

QUERY_MODULES = (
    files,
    graphs,
    degrees,
    weights,
    triangles,
    cores,
    paths,
    communities,
    reports,
)
QUERY_MODULES += (estimates, predictions, streams)
STREAM_JOBS = {
    "edge_files": streaming.EdgeFiles,
    "daily_strengths": streaming.DailyStrengths,
    "daily_modularity": streaming.DailyModularity,
    "vertex_diversity": streaming.VertexDiversity,
    "mutual_ties": streaming.MutualTies,
    "triangle_closures": streaming.TriangleClosures,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiescope").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the ``files``, ``tables`` and ``stream`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="tiescope", description="Measure a large weighted network with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="FAMILY")
    for name, summary, add_jobs in (
        ("files", "from vertex and edge text files to stored tables", _add_file_jobs),
        ("tables", "analyse a folder of Parquet tables", _add_queries),
        ("stream", "keep a result current from arriving files", _add_stream_jobs),
    ):
        add_jobs(
            subparsers.add_parser(name, help=summary).add_subparsers(
                required=True, metavar="JOB"
            )
        )
    return parser


def discover_table_queries() -> dict[str, Callable]:
    """Return the public query functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_job(
    jobs, name: str, job: Callable, runner: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with ``--output`` and an option for each ``job`` parameter with a numeric or boolean default."""
    description = inspect.getdoc(job).replace("``", "")
    parser = jobs.add_parser(
        name.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parameters = inspect.signature(job).parameters.values()
    settings = {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, (int, float))
    }
    for setting, default in settings.items():
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": type(default)}
        )
        parser.add_argument(
            f"--{setting.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **type_kwargs,
        )
    parser.set_defaults(job=job, run=runner, settings=list(settings))
    return parser


def _settings(options: argparse.Namespace) -> dict[str, object]:
    return {name: getattr(options, name) for name in options.settings}


def _add_file_jobs(jobs) -> None:
    for name, method in inspect.getmembers(FileJob, inspect.isfunction):
        if name.startswith("_"):
            continue
        parser = _add_job(jobs, name, method, _run_file_job)
        parser.add_argument("--vertices", required=True, help="files of id,label lines")
        parser.add_argument(
            "--edges",
            required=True,
            help="files of src,dst or src,dst,ignored,weight lines",
        )
        requires_communities = method in (FileJob.modularity, FileJob.modularity_scores)
        parser.add_argument(
            "--communities",
            required=requires_communities,
            help="files of id,community lines",
        )
        parser.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )


def _run_file_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = FileJob(
        spark,
        options.vertices,
        options.edges,
        options.output,
        options.communities,
        options.strict,
    )
    options.job(job, **_settings(options))


def _add_queries(jobs) -> None:
    for name, query in discover_table_queries().items():
        parser = _add_job(jobs, name, query, _run_query)
        parser.add_argument(
            "--input",
            required=True,
            help="folder with vertices.parquet, arcs.parquet and so on",
        )
        parser.add_argument(
            "--format", default="parquet", help="file format of the table 'result'"
        )
        if "weeks" in inspect.signature(query).parameters:
            parser.add_argument(
                "--weeks",
                nargs="+",
                type=date.fromisoformat,
                help="a day of each week to replace",
            )
            parser.set_defaults(settings=[*parser.get_default("settings"), "weeks"])


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(options.job).parameters
        else {}
    )
    result_df = options.job(spark, options.input, **output_kwargs, **_settings(options))
    write_result(
        result_df, f"{options.output}/result", options.format, mode="overwrite"
    )


def _add_stream_jobs(jobs) -> None:
    for name, job in STREAM_JOBS.items():
        parser = _add_job(jobs, name, job, _run_stream_job)
        parser.add_argument("--input", required=True, help="folder to watch")
        parser.add_argument(
            "--interval",
            help="keep running, with a batch every so often, such as '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most new files to take at once"
        )
        parser.add_argument(
            "--export",
            action="store_true",
            help="at the end, copy the result to 'result'",
        )
        if job is streaming.EdgeFiles:
            parser.add_argument(
                "--vertices", required=True, help="files of id,label lines"
            )
        if job is streaming.DailyModularity:
            parser.add_argument(
                "--memberships", required=True, help="Parquet table of id and community"
            )


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> None:
    read_stream, static_dfs = streaming.read_feed, []
    if options.job is streaming.EdgeFiles:
        read_stream = streaming.watch_edge_files
        static_dfs = [read_vertices(spark, options.vertices)]
    if options.job is streaming.DailyModularity:
        static_dfs = [spark.read.parquet(options.memberships)]
    job = options.job(spark, options.output, *static_dfs)
    job.start(
        read_stream(spark, options.input, options.files_per_batch), options.interval
    ).awaitTermination()
    if options.export:
        write_table(job.result(), options.output, "result")
