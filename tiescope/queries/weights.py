"""Queries for weight distribution, edge significance and backbone extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import weights
from tiescope.operators.backbone import backbone, threshold_sweep
from tiescope.operators.baskets import top_significant_pairs
from tiescope.operators.build import build_graph, clean_weights
from tiescope.operators.components import connected_components
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import new_output_path, scratch_scope
from tiescope.plans.sizes import estimate_max_size
from tiescope.queries import sql
from tiescope.sources.sinks import write_graph
from tiescope.sources.tables import TableReader


def weight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each edge's weight in each direction by the source vertex's total outgoing weight."""
    return weights.weight_shares(TableReader(spark, data_dir).weighted_graph())


WEIGHT_SHARES_SQL = sql.build_statement(
    sql.GRAPH, sql.WEIGHT_METRICS, "SELECT src, dst, p_fwd, p_bwd FROM scored"
)


def weighted_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy of each vertex's outgoing weights."""
    return weights.weighted_entropy(TableReader(spark, data_dir).weighted_graph())


WEIGHTED_ENTROPY_SQL = sql.build_statement(
    sql.GRAPH, sql.WEIGHT_METRICS, "SELECT id, entropy FROM spread"
)


def degree_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's maximum possible entropy, ``log10(degree)``."""
    return weights.degree_entropy(TableReader(spark, data_dir).unweighted_graph())


DEGREE_ENTROPY_SQL = sql.build_statement(
    sql.GRAPH, "SELECT id, log10(count(*)) AS degree_entropy FROM ends GROUP BY id"
)


def vertex_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's diversity, the normalized entropy of its outgoing weights."""
    return weights.vertex_diversity(TableReader(spark, data_dir).weighted_graph())


VERTEX_DIVERSITY_SQL = sql.build_statement(
    sql.GRAPH, sql.WEIGHT_METRICS, "SELECT id, diversity FROM spread"
)


def edge_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's disparity filter p-value in both directions."""
    return weights.edge_significance(TableReader(spark, data_dir).weighted_graph())


EDGE_SIGNIFICANCE_SQL = sql.build_statement(
    sql.GRAPH, sql.WEIGHT_METRICS, "SELECT src, dst, alpha_fwd, alpha_bwd FROM scored"
)


def arc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arc's disparity filter p-value among arcs with the same source, including undeclared vertices."""
    return weights.arc_significance(
        build_graph(None, clean_weights(TableReader(spark, data_dir)["arcs"]))
    )


ARC_SIGNIFICANCE_SQL = sql.build_statement(
    sql.TABLE_INPUT,
    """SELECT src, dst, weight,
           CASE WHEN sum(weight) OVER sender > 0
                THEN pow(1 - weight / sum(weight) OVER sender, count(*) OVER sender - 1) ELSE 1 END AS alpha
    FROM given WINDOW sender AS (PARTITION BY src)""",
)

_BACKBONE = (
    " backbone AS (SELECT * FROM scored WHERE src < dst AND round(alpha, 9) < 0.05)"
)


@scratch_scope()
def significant_backbone(
    spark: SparkSession, data_dir: str, output: str | None = None, level: float = 0.05
) -> DataFrame:
    """Write the subgraph of edges that are significant for at least one endpoint, and return those edges."""
    backbone_graph = backbone(TableReader(spark, data_dir).weighted_graph(), level)
    return write_graph(
        backbone_graph, output or new_output_path(spark, "backbone")
    ).edges


BACKBONE_SQL = sql.build_statement(
    sql.GRAPH,
    sql.WEIGHT_METRICS,
    _BACKBONE,
    "SELECT src, dst, w_fwd, w_bwd, alpha, round(greatest(alpha_fwd, alpha_bwd), 9) < 0.05 AS both_ends FROM backbone",
)


def backbone_components(
    spark: SparkSession, data_dir: str, level: float = 0.05
) -> DataFrame:
    """Find the connected components of the backbone at the given significance level."""
    return connected_components(
        backbone(TableReader(spark, data_dir).weighted_graph(), level).edges
    )


BACKBONE_COMPONENTS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.WEIGHT_METRICS,
    _BACKBONE,
    sql.components_cte("backbone", "found"),
    "SELECT * FROM found",
)


def backbone_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edge count, vertex count and share of total weight retained at each significance level."""
    return threshold_sweep(TableReader(spark, data_dir).weighted_graph())


THRESHOLD_SWEEP_SQL = sql.build_statement(
    sql.GRAPH,
    sql.WEIGHT_METRICS,
    """ levels AS (SELECT unnest([1, 10, 50, 100, 200, 500])::BIGINT AS per_mille),
    kept AS (
        SELECT per_mille, unnest([src, dst]) AS id, w_fwd + w_bwd AS weight
        FROM levels JOIN scored ON src < dst AND round(alpha, 9) < per_mille / 1000)""",
    """SELECT per_mille, count(id) // 2 AS edge_count, count(DISTINCT id) AS vertex_count,
           coalesce(sum(weight), 0) / 2 / (SELECT nullif(sum(weight), 0) FROM ties) AS weight_share
    FROM levels LEFT JOIN kept USING (per_mille) GROUP BY per_mille""",
)


def top_co_ordered_parts(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top ``count`` product pairs, ranked by the significance of their co-occurrence in orders."""
    tables = TableReader(spark, data_dir)
    products = tables["part"].toDF("item")
    line_items = tables["lineitem"].toDF("basket", "item").dropna()
    valid_items = lookup_join(
        line_items,
        products,
        "item",
        "left_semi",
        size=estimate_max_size(products, products.count()),
    )
    return top_significant_pairs(valid_items, count)


TOP_CO_ORDERED_PARTS_SQL = sql.build_statement(
    """ held AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem JOIN part ON p_partkey = l_partkey),
    pairs AS (
        SELECT a.l_partkey AS id, b.l_partkey AS nbr, count(*) AS weight
        FROM held a JOIN held b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey GROUP BY ALL),
    seen AS (
        SELECT *, pow(1 - weight / sum(weight) OVER own, count(*) OVER own - 1) AS score
        FROM pairs WINDOW own AS (PARTITION BY id)),
    scored AS (
        SELECT least(id, nbr) AS src, greatest(id, nbr) AS dst, weight, min(score) AS alpha FROM seen GROUP BY ALL)""",
    "SELECT row_number() OVER (ORDER BY round(alpha, 6), src, dst) AS place, * FROM scored QUALIFY place <= 20",
)
