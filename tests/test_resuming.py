"""Check that a failed job resumes in a new Spark application that shares only its output directory."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import tiescope
from tests import naive, networks
from tests.support import Stopped, create_graph, collect_sorted_rows, stopping_at
from tiescope.plans import progress

EDGES = [*networks.clique(range(0, 5)), *networks.clique(range(5, 9)), (4, 5), (8, 9)]
JOBS = (tiescope.core_numbers, tiescope.louvain)


def finish_jobs(output_dir: str) -> None:
    """Resume each job and print its first checkpointed step and its result as JSON."""
    graph = create_graph(
        tiescope.build_session("local[2]", {"spark.sql.shuffle.partitions": "2"}), EDGES
    )
    report = []
    assert graph.spark.conf.get("spark.checkpoint.dir", None) is None
    for job in JOBS:
        with stopping_at(
            pytest.MonkeyPatch(), progress, "store_progress", call=0
        ) as checkpoint_calls:
            result = collect_sorted_rows(job(graph, resume_in=output_dir))
        report.append((checkpoint_calls[0][1], result))
    print(json.dumps(report))


def test_new_process_resumes_from_failed_step(spark, tmp_path, monkeypatch):
    failed_steps = []
    for job in JOBS:
        with stopping_at(
            monkeypatch, progress, "store_progress", call=2
        ) as checkpoint_calls, pytest.raises(Stopped):
            job(create_graph(spark, EDGES), resume_in=str(tmp_path))
        failed_steps.append(checkpoint_calls[-1][1])
    command = [
        sys.executable,
        "-c",
        f"from {__name__} import finish_jobs; finish_jobs({str(tmp_path)!r})",
    ]
    env_without_spark_conf = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    stdout = subprocess.check_output(
        command,
        cwd=Path(__file__).parent.parent,
        env=env_without_spark_conf,
        timeout=300,
    )
    first_steps, (cores, communities) = zip(*json.loads(stdout.splitlines()[-1]))
    assert list(first_steps) == failed_steps
    assert dict(cores) == naive.core_numbers(EDGES)
    assert dict(communities) == {vertex: 0 if vertex < 5 else 5 for vertex in range(10)}
