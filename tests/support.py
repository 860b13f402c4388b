"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiescope import build_directed

ARCS_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_arcs_df(spark, arcs):
    """Create an arcs DataFrame from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    return frame(spark, [(*arc, 1.0)[:3] for arc in arcs], ARCS_SCHEMA)


def create_graph(spark, arcs, isolated=(), build=build_directed):
    ids = {endpoint for arc in arcs for endpoint in arc[:2]} | set(isolated)
    vertices_df = frame(
        spark, [(vertex, str(vertex)) for vertex in ids], "id BIGINT, label STRING"
    )
    return build(vertices_df, create_arcs_df(spark, arcs))


def create_memberships_df(spark, communities: dict):
    return frame(spark, communities.items(), "id BIGINT, community BIGINT")


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_by_key(df, num_key_columns: int = 1) -> dict:
    """Collect rows into a dict keyed by the leading columns, which must be unique.

    Single-column keys and values are returned as scalars rather than tuples.
    """
    rows = df.collect()
    rows_by_key = {
        _unwrap_singleton(row[:num_key_columns]): _unwrap_singleton(
            row[num_key_columns:]
        )
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that the session currently has on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate the failure of a running job."""


@contextmanager
def stopping_at(monkeypatch, owner, name: str, call: int):
    """Patch ``owner.name`` to raise ``Stopped`` on the given call (1-based, so 0 never raises).

    Yields a list that records the positional arguments of each call.
    """
    original, calls = getattr(owner, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield calls


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-12,
            err_msg=name,
        )


def _unwrap_singleton(values: tuple):
    return values[0] if len(values) == 1 else tuple(values)
