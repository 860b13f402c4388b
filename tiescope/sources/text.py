"""Readers and writers for vertex, edge and community files. See :mod:`tiescope.functions.lines` for the line formats.

A path may be a file, a folder or a glob. Files are parsed once into a materialized table, which
provides both the typed rows and the malformed lines.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from tiescope.functions.lines import (
    SEPARATOR,
    WEIGHT_INDEX,
    parse_arc_lines,
    parse_community_lines,
    parse_vertex_lines,
)
from tiescope.plans.scratch import MaterializedTable, store
from tiescope.sources.sinks import write_table

logger = logging.getLogger(__name__)

REJECTED_COLUMNS = ("kind", "file_name", "line_no", "line", "reason")
LINES_PER_PART = 1_000_000
_PARTITION_COLUMNS = ("file_name", "lines_before")
_PART_PATH_PATTERN = "/file_name=([^/]+)/lines_before=([0-9]+)/[^/]+$"
_BYTE_ORDER_MARK = "\ufeff"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match the expected format."""


@dataclass(frozen=True)
class ParsedFiles:
    """The parsed lines of a set of files."""

    _parsed: MaterializedTable

    @classmethod
    def parse(
        cls, lines_by_kind: Mapping[str, DataFrame], weight_index: int = WEIGHT_INDEX
    ) -> ParsedFiles:
        """Parse DataFrames from ``add_line_locations``, keyed by ``vertex``, ``arc`` or ``community``."""
        location_columns = {
            "file": xxhash64("kind", "file_name"),
            "position": monotonically_increasing_id(),
        }
        error_columns = {
            name: expr(f"if(reason IS NULL, NULL, {name})")
            for name in ("file_name", "line")
        }
        parsed = check_lines(lines_by_kind, weight_index).withColumns(
            {**location_columns, **error_columns}
        )
        return cls(store(parsed, rejected="count(reason)"))

    @property
    def vertices(self) -> DataFrame:
        """``id, label`` for each well-formed vertex line."""
        return self._accepted("vertex").select("id", "label")

    @property
    def arcs(self) -> DataFrame:
        """``src, dst, weight`` for each well-formed arc line."""
        return self._accepted("arc").select("src", "dst", "weight")

    @property
    def communities(self) -> DataFrame:
        """``id, community`` for each well-formed community line."""
        return self._accepted("community").select("id", "community")

    @property
    def rejected_count(self) -> int:
        """The number of malformed lines."""
        return self._parsed.metrics["rejected"]

    @property
    def rejected(self) -> DataFrame:
        """``kind, file_name, line_no, line, reason`` for each malformed line.

        Large files are read in blocks by multiple tasks. A line number is the position within the block
        plus the line counts of the preceding blocks, so the window only processes one row per block.
        """
        block_keys = ["file", "block"]
        parsed = (
            self._parsed.frame if self.rejected_count else self._parsed.frame.limit(0)
        )
        blocks = parsed.groupBy(*block_keys).agg(
            expr("count(*) AS lines"), expr("max(position) AS last")
        )
        blocks = blocks.withColumn(
            "last_no", F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
        )
        numbered = parsed.filter("reason IS NOT NULL").join(blocks, block_keys)
        numbered = numbered.withColumn("line_no", expr("last_no - (last - position)"))
        return _restore_line_locations(numbered.select(*REJECTED_COLUMNS))

    def _accepted(self, kind: str) -> DataFrame:
        return self._parsed.frame.filter(f"kind = '{kind}' AND reason IS NULL")


def add_line_locations(text_df: DataFrame) -> DataFrame:
    """Return ``file_name, block, line`` from a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def check_lines(
    lines_by_kind: Mapping[str, DataFrame], weight_index: int = WEIGHT_INDEX
) -> DataFrame:
    """Parse and union the inputs, adding each line's ``kind``, typed fields and a ``reason`` if malformed."""
    parsers = {
        "vertex": parse_vertex_lines,
        "arc": partial(parse_arc_lines, weight_index=weight_index),
        "community": parse_community_lines,
    }
    parsed = (
        parsers[kind](df).withColumn("kind", lit(kind))
        for kind, df in lines_by_kind.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parsed
    )


def load_files(
    spark: SparkSession,
    vertex_path: str | None = None,
    edge_path: str | None = None,
    community_path: str | None = None,
    *,
    strict: bool = False,
    output: str | None = None,
    weight_index: int = WEIGHT_INDEX,
) -> ParsedFiles:
    """Read the given files, separating out malformed lines or, if ``strict``, raising ``MalformedLineError``.

    If an ``output`` folder is given, malformed lines are written to its ``quarantine`` table in either mode.
    """
    paths = {"vertex": vertex_path, "arc": edge_path, "community": community_path}
    scans = {
        kind: spark.read.text(path, recursiveFileLookup=True)
        for kind, path in paths.items()
        if path
    }
    if not scans:
        raise ValueError("give at least one path")
    parsed = ParsedFiles.parse(
        {kind: add_line_locations(scan) for kind, scan in scans.items()}, weight_index
    )
    if output:
        write_table(parsed.rejected, output, "quarantine")
    if parsed.rejected_count and strict:
        first = parsed.rejected.orderBy("file_name", "line_no").first()
        raise MalformedLineError(
            f"{parsed.rejected_count} malformed lines, starting at {first.file_name}:{first.line_no} ({first.reason})"
        )
    if parsed.rejected_count:
        logger.warning("Set aside %d malformed lines", parsed.rejected_count)
    return parsed


def read_vertices(
    spark: SparkSession, path: str, *, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Return ``id, label`` for each well-formed line of the vertex files. See ``load_files`` for the options."""
    return load_files(spark, vertex_path=path, strict=strict, output=output).vertices


def read_edges(
    spark: SparkSession,
    path: str,
    weight_index: int = WEIGHT_INDEX,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Return ``src, dst, weight`` for each well-formed line of the edge files."""
    return load_files(
        spark, edge_path=path, strict=strict, output=output, weight_index=weight_index
    ).arcs


def read_communities(
    spark: SparkSession, path: str, *, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Return ``id, community`` for each well-formed line of the community files."""
    return load_files(
        spark, community_path=path, strict=strict, output=output
    ).communities


def restore_files(
    lines: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    part_lines: int = LINES_PER_PART,
) -> str:
    """Write archived ``file_name, line_no, line`` rows back to text files unchanged, and return ``folder``.

    Each file is written in parallel, in parts of ``part_lines`` lines. A part's path records the file name
    and line offset, so malformed lines are reported at their original location. Readers strip a byte-order
    mark (BOM) at the start of a part, so a first line that begins with a BOM is prefixed with a second one.
    """
    parts = lines.withColumn(
        "lines_before", expr(f"(line_no - 1) DIV {part_lines} * {part_lines}")
    )
    bom_safe_line = f"if(line_no = lines_before + 1 AND startswith(line, '{_BYTE_ORDER_MARK}'), left(line, 1) || line, line)"
    ordered = (
        parts.repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "line_no")
        .selectExpr(*_PARTITION_COLUMNS, bom_safe_line)
    )
    ordered.write.mode(mode).partitionBy(*_PARTITION_COLUMNS).text(folder)
    return folder


def _restore_line_locations(rejected: DataFrame) -> DataFrame:
    """Restore the original file name and line number of lines written by ``restore_files``."""
    original_name, line_offset = (
        regexp_extract("file_name", _PART_PATH_PATTERN, group) for group in (1, 2)
    )
    # The name is percent-encoded twice: for the partition folder and for the URI. A plus sign is literal in both.
    for _ in range(2):
        original_name = url_decode(replace(original_name, lit("+"), lit("%2B")))
    file_name = when(line_offset != "", original_name).otherwise(col("file_name"))
    line_no = col("line_no") + zeroifnull(line_offset.try_cast("bigint"))
    return rejected.withColumns({"file_name": file_name, "line_no": line_no})


def write_vertex_files(vertices: DataFrame, folder: str) -> str:
    """Write ``id,label`` lines under ``folder`` and return the output path.

    Labels that the format cannot represent (null, empty, or containing a comma or line break)
    are replaced with the id.
    """
    label_expr = f"if(label RLIKE r'\\A[^{SEPARATOR}\\n\\r]++\\z', label, string(id))"
    return _write_lines(vertices, f"{folder}/vertex_files", "id", label_expr)


def write_edge_files(arcs: DataFrame, folder: str) -> str:
    """Write ``src,dst,,weight`` lines under ``folder`` and return the output path. Weights round-trip exactly."""
    return _write_lines(arcs, f"{folder}/edge_files", "src", "dst", "''", "weight")


def write_community_files(memberships: DataFrame, folder: str) -> str:
    """Write ``id,community`` lines under ``folder`` and return the output path."""
    return _write_lines(memberships, f"{folder}/community_files", "id", "community")


def read_community_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id, community`` from ``write_community_files`` output, which is valid and so needs no materialization."""
    return spark.read.csv(
        path, "id BIGINT, community BIGINT", sep=SEPARATOR, mode="FAILFAST"
    )


def _write_lines(df: DataFrame, path: str, *fields: str) -> str:
    df.selectExpr(f"concat_ws('{SEPARATOR}', {', '.join(fields)}) AS line").write.mode(
        "overwrite"
    ).text(path)
    return path
