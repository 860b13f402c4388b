"""Parsers for the three comma-separated line formats, built from Spark SQL expressions.

A line is split at every comma and trailing empty fields are dropped. Quoting, headers, comments
and whitespace trimming are not supported, and extra trailing fields are ignored.

    vertex       id,label
    arc          src,dst    or    src,dst,ignored,weight
    community    id,community

Each parser takes a DataFrame with a ``line`` column and adds the typed columns, plus a rejection
``reason`` that is null for a valid line and otherwise the first of ``field_count``, ``bad_integer``
and ``bad_weight`` that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiescope.functions.formulas import DEFAULT_WEIGHT

# The field separator, the zero-based index of an arc's weight, and the regexes for the two numeric types.
SEPARATOR = ","
WEIGHT_INDEX = 3
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Parse vertex lines, adding ``id``, ``label`` and ``reason``."""
    parsed_df = _split(lines, 2).selectExpr(
        "*", f"{_parse_integer(0)} AS id", "get(_fields, 1) AS label"
    )
    return _add_rejection_reason(
        parsed_df, field_count="size(_fields) < 2", bad_integer="id IS NULL"
    )


def parse_arc_lines(lines: DataFrame, weight_index: int = WEIGHT_INDEX) -> DataFrame:
    """Parse arc lines, adding ``src``, ``dst``, ``weight`` and ``reason``. Two-field lines get the default weight."""
    if weight_index < 2:
        raise ValueError(
            "weight_index must be at least 2, since the first two fields are the ends"
        )
    parsed_df = _split(lines, weight_index + 1).selectExpr(
        "*",
        f"{_parse_integer(0)} AS src",
        f"{_parse_integer(1)} AS dst",
        f"if(size(_fields) = 2, {DEFAULT_WEIGHT}D, {_parse_field(weight_index, DECIMAL_PATTERN, 'DOUBLE')}) AS weight",
    )
    return _add_rejection_reason(
        parsed_df,
        field_count=f"size(_fields) <> 2 AND size(_fields) <= {weight_index}",
        bad_integer="src IS NULL OR dst IS NULL",
        bad_weight="weight IS NULL OR abs(weight) = double('inf')",
    )


def parse_community_lines(lines: DataFrame) -> DataFrame:
    """Parse community lines, adding ``id``, ``community`` and ``reason``."""
    parsed_df = _split(lines, 2).selectExpr(
        "*", f"{_parse_integer(0)} AS id", f"{_parse_integer(1)} AS community"
    )
    return _add_rejection_reason(
        parsed_df,
        field_count="size(_fields) < 2",
        bad_integer="id IS NULL OR community IS NULL",
    )


def _split(lines: DataFrame, num_fields: int) -> DataFrame:
    return lines.selectExpr(
        "*",
        f"split(trim(TRAILING '{SEPARATOR}' FROM line), '{SEPARATOR}', {num_fields + 1}) AS _fields",
    )


def _parse_field(index: int, pattern: str, sql_type: str) -> str:
    return f"if(get(_fields, {index}) RLIKE r'{pattern}', try_cast(get(_fields, {index}) AS {sql_type}), NULL)"


def _parse_integer(index: int) -> str:
    return _parse_field(index, INTEGER_PATTERN, "BIGINT")


def _add_rejection_reason(parsed_df: DataFrame, **conditions: str) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return parsed_df.selectExpr("* EXCEPT (_fields)", f"CASE {cases} END AS reason")
