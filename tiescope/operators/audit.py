"""Data quality audit of the input rows that graph construction would drop, merge or fill with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiescope.graph import attach, edge_endpoints
from tiescope.plans.lookup import SkewSafeJoiner


def audit_inputs(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``finding, total`` with one row per finding, including those with a total of 0.

    Vertex findings are ``null_id``, ``repeated_id`` and ``label_conflict``, and weight findings are
    ``default_weight`` and ``bad_weight``. Each arc is also counted in the first matching category of
    ``null_end``, ``undeclared_end``, ``repeated_arc``, ``loop`` and ``kept``.
    """
    by_id = vertices.groupBy("id").agg(
        expr("count(*) AS copies"), expr("min(label) <> max(label) AS conflict")
    )
    vertex_findings = _count_findings(
        by_id,
        null_id="if(id IS NULL, copies, 0)",
        repeated_id="int(id IS NOT NULL AND copies > 1)",
        label_conflict="int(id IS NOT NULL AND conflict)",
    )
    by_pair = arcs.groupBy("src", "dst").agg(
        expr("count(*) AS copies"),
        expr("count_if(weight IS NULL) AS defaulted"),
        expr("count_if(weight < 0 OR weight >= double('inf')) AS bad"),
    )
    declared_ids = (
        vertices.filter("id IS NOT NULL")
        .select("id")
        .distinct()
        .selectExpr("id", "true AS declared")
    )
    flagged_pairs = attach(
        SkewSafeJoiner(edge_endpoints(arcs), vertices.count()),
        by_pair.dropna(),
        declared_ids,
        "src",
        "dst",
        how="left",
    )
    # Pairs with a null endpoint bypass the join, where null keys would all be shuffled to one task.
    flagged_pairs = flagged_pairs.unionByName(
        by_pair.filter("src IS NULL OR dst IS NULL"), allowMissingColumns=True
    )
    arc_findings = _count_findings(
        flagged_pairs.selectExpr(
            "*",
            "src IS NULL OR dst IS NULL AS broken",
            "(src_declared AND dst_declared) IS TRUE AS usable",
        ),
        default_weight="defaulted",
        bad_weight="bad",
        null_end="if(broken, copies, 0)",
        undeclared_end="if(broken OR usable, 0, copies)",
        repeated_arc="if(usable, copies - 1, 0)",
        loop="int(usable AND src = dst)",
        kept="int(usable AND src <> dst)",
    )
    return vertex_findings.union(arc_findings)


def _count_findings(df: DataFrame, **findings: str) -> DataFrame:
    totals = df.selectExpr(
        *(
            f"coalesce(sum({count_expr}), 0) AS {name}"
            for name, count_expr in findings.items()
        )
    )
    return totals.unpivot([], list(findings), "finding", "total")
