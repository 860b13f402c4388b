"""Upserts into plain partitioned Parquet tables, for jobs that update their results incrementally.

``spark.read.parquet`` on a table's folder returns its current rows. A batch of changes to one or more
tables first stages the new contents of the affected partitions and writes a commit marker. Only then are
the partitions replaced, using dynamic partition overwrite. A failure before the marker is written leaves
the tables unchanged. If the job fails after that, the next writer finishes publishing the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tiescope.plans.scratch import MaterializedTable, store, write_with_metrics
from tiescope.plans.sieve import split_by_bloom_filter
from tiescope.plans.sizes import get_shuffle_partitions
from tiescope.sources import filesystem

# Tables without an explicit partition column get one named with this prefix followed by the bucket count.
_BUCKET_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class TableSpec:
    """A table with unique ``keys``, hash-partitioned on them unless a date or integer ``partition`` column is given."""

    name: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in ``schema``."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class Upsert:
    """The ``rows`` to upsert into ``table`` (at most one per key), and other keys to ``delete`` from it.

    By default, a new row replaces the existing one. If ``combine`` is set, it receives the union of the
    new rows and the existing rows with matching keys, and its result is written instead.
    """

    table: TableSpec
    rows: DataFrame
    combine: Callable[[DataFrame], DataFrame] | None = None
    delete: DataFrame | None = None


def make_combiner(
    table: TableSpec, **agg_functions: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that aggregates by key, using each column's ``agg_functions`` entry or ``sum``."""
    agg_exprs = [
        f"{agg_functions.get(name, 'sum')}({name}) AS {name}"
        for name in table.columns
        if name not in table.keys
    ]
    return lambda df: df.groupBy(*table.keys).agg(*map(expr, agg_exprs))


class TableStore:
    """Storage for one job's ``tables``, each in its own folder under ``path``. Assumes a single writer at a time.

    A hash-partitioned table's bucket count is fixed at creation to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[TableSpec]):
        self._spark = spark
        self._path = path
        self._tables = {table.name: table for table in tables}

    def read(self, table: TableSpec, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only ``partitions``, as of the last commit. The result is valid until the next batch."""
        df = self._stored(table, partitions)
        for staging_dir in self._unpublished():
            if filesystem.exists(self._spark, f"{staging_dir}/{table.name}"):
                staged = self._spark.read.parquet(f"{staging_dir}/{table.name}")
                partition_col, affected_partitions = _get_staged_partitions(
                    table, staged
                )
                selected = (
                    staged
                    if partitions is None
                    else staged.filter(col(partition_col).isin(*partitions))
                )
                unchanged = df.filter(
                    ~col(self._partition_column(table)).isin(*affected_partitions)
                )
                df = unchanged.select(table.columns).union(
                    selected.filter("_is_row").select(table.columns)
                )
        return df.select(table.columns)

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed. Runs recovery first, so only the writer should call it."""
        self.recover()
        return filesystem.exists(
            self._spark, f"{self._path}/_committed/batch-{quote(batch, safe='')}"
        )

    def recover(self) -> None:
        """Finish publishing a batch committed by an interrupted run. Writers call this before reading."""
        for staging_dir in self._unpublished():
            for name in self._tables.keys() & set(
                filesystem.children(self._spark, staging_dir)
            ):
                staged = self._spark.read.parquet(f"{staging_dir}/{name}")
                self._publish(
                    self._tables[name],
                    staged,
                    *_get_staged_partitions(self._tables[name], staged),
                )
            self._close(staging_dir)

    def commit(self, *upserts: Upsert, batch: str = "") -> None:
        """Apply ``upserts`` atomically. If a ``batch`` name is given, record it as committed."""
        self.recover()
        staging_dir = f"{self._path}/_staged/{uuid.uuid4().hex}-{quote(batch, safe='')}"
        staged_tables = [
            (upsert.table, self._stage(upsert, staging_dir)) for upsert in upserts
        ]
        filesystem.touch(self._spark, f"{staging_dir}/_COMMITTED")
        for table, staged in staged_tables:
            if staged:
                partition_has_rows = {
                    value: value in staged.metrics["filled"]
                    for value in staged.metrics["touched"]
                }
                self._publish(
                    table,
                    staged.frame,
                    self._partition_column(table),
                    partition_has_rows,
                )
        self._close(staging_dir)
        fs, staging_path = filesystem.resolve_path(self._spark, staging_dir)
        # Delete the commit marker first so that a partially deleted staging directory is never published.
        fs.delete(staging_path.suffix("/_COMMITTED"), False)
        fs.delete(staging_path, True)

    def _stage(self, upsert: Upsert, staging_dir: str) -> MaterializedTable | None:
        """Stage the new contents of the affected partitions, with placeholder rows in case any become empty."""
        table = upsert.table
        keys = list(upsert.table.keys)
        partition_col = self._partition_column(upsert.table)
        path = f"{staging_dir}/{table.name}"
        incoming = _prepare_upsert_rows(
            upsert.rows.to(StructType.fromDDL(table.schema)), table, partition_col
        )
        if upsert.delete is None and not self._folders(table):
            # There is nothing to update or delete, so stage the rows without materializing them first.
            df = (
                upsert.combine(incoming.drop("_is_row")) if upsert.combine else incoming
            )
            return _write_staging_table(
                _prepare_upsert_rows(df, table, partition_col), partition_col, path
            )
        if upsert.delete is not None:
            incoming = incoming.unionByName(
                upsert.delete.withColumn("_is_row", lit(False)),
                allowMissingColumns=True,
            )
        changes = store(
            incoming.withColumn(partition_col, _partition_value(table, partition_col)),
            touched=f"collect_set({partition_col})",
        )
        staged = None
        if changes.rows:
            affected_partitions = changes.metrics["touched"]
            updates = changes.frame.filter("_is_row")
            candidates, unchanged = split_by_bloom_filter(
                self._stored(table, affected_partitions),
                changes.frame.select(keys),
                changes.rows,
                changes.size,
            )
            if upsert.combine:
                updates = upsert.combine(
                    updates.drop("_is_row").unionByName(
                        candidates.join(updates, keys, "left_semi")
                    )
                )
            retained = candidates.join(changes.frame, keys, "left_anti").unionByName(
                unchanged
            )
            merged = _prepare_upsert_rows(
                retained.select(table.columns).union(updates.select(table.columns)),
                table,
                partition_col,
            )
            partition_values = explode(
                lit(affected_partitions).cast(
                    ArrayType(merged.schema[partition_col].dataType)
                )
            )
            placeholders = self._spark.sql("SELECT false AS _is_row").withColumn(
                partition_col, partition_values
            )
            staged = _write_staging_table(
                merged.unionByName(placeholders, allowMissingColumns=True),
                partition_col,
                path,
            )
        changes.discard()
        return staged

    def _publish(
        self,
        table: TableSpec,
        staged: DataFrame,
        partition_col: str,
        partition_has_rows: dict[object, bool],
    ) -> None:
        path = f"{self._path}/{table.name}"
        df = staged.filter("_is_row").drop("_is_row")
        writer = df.hint("rebalance", partition_col).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite", partitionBy=partition_col)
        for value in (
            value for value in partition_has_rows if not partition_has_rows[value]
        ):
            df.drop(partition_col).limit(0).write.parquet(
                f"{path}/{partition_col}={value}", mode="overwrite"
            )

    def _close(self, staging_dir: str) -> None:
        if batch_name := _parse_batch_name(staging_dir):
            filesystem.touch(self._spark, f"{self._path}/_committed/batch-{batch_name}")
        filesystem.touch(self._spark, f"{staging_dir}/_PUBLISHED")

    def _unpublished(self) -> list[str]:
        """List the staging directories that are committed but not yet published (at most one)."""
        staging_dirs = (
            f"{self._path}/_staged/{name}"
            for name in filesystem.children(self._spark, f"{self._path}/_staged")
        )
        listings = (
            (staging_dir, filesystem.children(self._spark, staging_dir))
            for staging_dir in staging_dirs
        )
        return [
            staging_dir
            for staging_dir, names in listings
            if "_COMMITTED" in names and "_PUBLISHED" not in names
        ]

    def _partition_column(self, table: TableSpec) -> str:
        if table.partition:
            return table.partition
        existing = (
            name.partition("=")[0]
            for name in self._folders(table)
            if name.startswith(_BUCKET_PREFIX)
        )
        return next(existing, f"{_BUCKET_PREFIX}{get_shuffle_partitions(self._spark)}")

    def _folders(self, table: TableSpec) -> set[str]:
        """Return the folder names of the published partitions."""
        return {
            name
            for name in filesystem.children(self._spark, f"{self._path}/{table.name}")
            if "=" in name
        }

    def _stored(self, table: TableSpec, partitions: Collection | None) -> DataFrame:
        """Read the published rows with their partition column, listing files only in the requested partitions."""
        path = f"{self._path}/{table.name}"
        partition_col = self._partition_column(table)
        schema = StructType.fromDDL(
            table.schema if table.partition else f"{table.schema}, {partition_col} INT"
        )
        partition_dirs = self._folders(table)
        if any(not name.startswith(f"{partition_col}=") for name in partition_dirs):
            raise ValueError(
                f"{path} is not partitioned by {partition_col}, so it cannot be continued. Use a new folder."
            )
        if partitions is not None:
            partition_dirs &= {f"{partition_col}={value}" for value in partitions}
        if not partition_dirs:
            return self._spark.range(0).select().to(schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(f"{path}/{name}" for name in partition_dirs))
        )


def _partition_value(table: TableSpec, partition_col: str) -> Column:
    if table.partition:
        return col(partition_col)
    return pmod(
        xxhash64(*table.keys), lit(int(partition_col.removeprefix(_BUCKET_PREFIX)))
    ).cast("int")


def _prepare_upsert_rows(
    df: DataFrame, table: TableSpec, partition_col: str
) -> DataFrame:
    """Select the table's columns from ``df``, then add the partition column and the ``_is_row`` flag."""
    return df.select(table.columns).withColumns(
        {partition_col: _partition_value(table, partition_col), "_is_row": lit(True)}
    )


def _write_staging_table(
    df: DataFrame, partition_col: str, path: str
) -> MaterializedTable | None:
    """Stage ``df``, recording the affected and non-empty partitions. Discard the output if ``df`` is empty."""
    metric_exprs = {
        "touched": f"collect_set({partition_col})",
        "filled": f"collect_set(if(_is_row, {partition_col}, NULL))",
    }
    staged = write_with_metrics(df, path, metric_exprs)
    if staged.rows:
        return staged
    staged.discard()
    return None


def _get_staged_partitions(
    table: TableSpec, staged: DataFrame
) -> tuple[str, dict[object, bool]]:
    """Return a staged table's partition column and a mapping from each affected partition to whether it has rows."""
    partition_col = table.partition or next(
        name for name in staged.columns if name.startswith(_BUCKET_PREFIX)
    )
    return partition_col, dict(
        staged.groupBy(partition_col).agg(F.max("_is_row")).collect()
    )


def _parse_batch_name(staging_dir: str) -> str:
    return staging_dir.rpartition("/")[2].partition("-")[2]
