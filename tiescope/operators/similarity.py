"""Exact set-similarity join on vertex neighbourhoods, using prefix filtering to avoid comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tiescope.functions import formulas
from tiescope.graph import Graph
from tiescope.plans.lookup import SkewSafeJoiner
from tiescope.plans.scratch import MaterializedTable, materialize, store
from tiescope.plans.tiles import TILE_ROWS, tiled_join

# Approximate maximum number of ids per chunk when comparing neighbour lists.
CHUNK_SIZE = 4096
# Tolerance so that floating-point error does not reject a value exactly on a bound.
_EPSILON = 1e-6
# Each neighbour sets one bit of a vertex's signature (``mark``). A bit set in only one signature implies an unshared neighbour.
_SIGNATURE_SQL = "bit_or(shiftleft(1L, hash(nbr)))"
_COMMON_UPPER_BOUND_SQL = "least(src_degree - bit_count(src_mark & ~dst_mark), dst_degree - bit_count(dst_mark & ~src_mark))"
_PAIR_COLUMNS = ["src", "dst", "src_degree", "dst_degree"]


def similar_pairs(
    graph: Graph,
    min_overlap: float = 0.5,
    min_common: int = 3,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``src, dst, common, overlap, is_linked`` for all pairs, linked or not, that meet both thresholds."""
    if not 0 < min_overlap <= 1 or min_common < 1:
        raise ValueError("min_overlap must be in (0, 1] and min_common at least 1")
    signatures = materialize(
        graph.neighbors.groupBy("id").agg(
            expr("count(*) AS degree"), expr(f"{_SIGNATURE_SQL} AS mark")
        )
    )
    ties = materialize(
        graph.attach(graph.ties.select("src", "dst"), signatures, "src", "dst")
    )
    adjacency = _neighbor_lists(ties, chunk_size)

    def meets_thresholds_sql(common_sql: str, linked_sql: str) -> str:
        required_common_sql = f"double({min_overlap / (1 + min_overlap)}) * (src_degree + dst_degree - if({linked_sql}, 2, 0))"
        return f"{common_sql} + {_EPSILON} >= greatest({min_common}, {required_common_sql})"

    candidates = _generate_candidate_pairs(
        _build_prefix_index(
            graph, adjacency.frame, min_overlap, min_common, chunk_size
        ),
        min_overlap,
    )
    unlinked = candidates.filter(
        meets_thresholds_sql(
            f"least(src_room, dst_room, {_COMMON_UPPER_BOUND_SQL})", "false"
        )
    ).selectExpr(
        "least(src, dst)",
        "greatest(src, dst)",
        "if(src < dst, src_degree, dst_degree)",
        "if(src < dst, dst_degree, src_degree)",
    )
    linked = ties.filter(
        meets_thresholds_sql(
            f"least(src_degree - 1, dst_degree - 1, {_COMMON_UPPER_BOUND_SQL})", "true"
        )
    )
    intersections = _compare_chunks(
        adjacency,
        materialize(linked.select(*_PAIR_COLUMNS).union(unlinked).distinct()),
        chunk_size,
    )
    prefiltered = intersections.filter(
        f"chunks > 1 OR {meets_thresholds_sql('common', 'is_linked')}"
    )
    pairs = prefiltered.groupBy(*_PAIR_COLUMNS).agg(
        expr("sum(common) AS common"), expr("max(is_linked) AS is_linked")
    )
    overlap = formulas.neighborhood_overlap(
        "common", "src_degree", "dst_degree", linked="is_linked"
    )
    scored_pairs = pairs.select(
        "src", "dst", "common", overlap.alias("overlap"), "is_linked"
    )
    return scored_pairs.filter(
        f"common >= {min_common} AND overlap >= double('{min_overlap}')"
    )


def _neighbor_lists(ties: DataFrame, chunk_size: int) -> MaterializedTable:
    """Return ``id, chunk, degree, mark, ids, degrees``: each vertex's neighbours, sorted by descending degree.

    A list that spans several chunks is sorted only within each chunk, and its signature (``mark``) is null.
    """
    half_edges = ties.selectExpr(
        "stack(2, src, dst, src_degree, dst_degree, dst, src, dst_degree, src_degree) AS (id, nbr, degree, nbr_degree)"
    )
    chunked = half_edges.selectExpr(
        "*", f"pmod(hash(nbr), {_chunk_count_sql('degree', chunk_size)}) AS chunk"
    ).repartition("id", "chunk")
    adjacency = chunked.groupBy("id", "chunk", "degree").agg(
        expr(f"if(degree <= {chunk_size}, {_SIGNATURE_SQL}, NULL) AS mark"),
        expr("sort_array(collect_list((nbr_degree, nbr)), false) AS ranked"),
    )
    return store(
        adjacency.selectExpr(
            "* EXCEPT (ranked)", "ranked.nbr AS ids", "ranked.nbr_degree AS degrees"
        )
    )


def _build_prefix_index(
    graph: Graph,
    adjacency: DataFrame,
    min_overlap: float,
    min_common: int,
    chunk_size: int,
) -> DataFrame:
    """Build the ``id, degree, mark, nbr, nbr_degree, room`` index for prefix filtering (Xiao et al., 2008).

    With neighbours sorted by ascending degree, two similar unlinked vertices must share one early
    enough that the remaining suffix, of length at most ``room``, can hold the required overlap. Hubs
    sort last, so they generate candidate pairs only where shared hubs alone could meet the thresholds.
    """
    entries = adjacency.selectExpr("*", "posexplode(ids) AS (place, nbr)").selectExpr(
        "id",
        "degree",
        "mark",
        "nbr",
        "degrees[place] AS nbr_degree",
        "place + 1L AS room",
    )
    single_chunk = entries.filter(f"degree <= {chunk_size}")
    multi_chunk = entries.filter(f"degree > {chunk_size}").drop("room")
    # The window runs over a vertex's distinct neighbour degrees, of which there are at most 2 * sqrt(ties).
    suffix_length = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("nbr_degree"))
    )
    suffix_lengths = store(
        multi_chunk.groupBy("id", "nbr_degree")
        .count()
        .select("id", "nbr_degree", suffix_length.alias("room"))
    )
    combined = single_chunk.unionByName(
        graph.lookup.join(
            multi_chunk,
            suffix_lengths.frame,
            ["id", "nbr_degree"],
            size=suffix_lengths.size,
        )
    )
    return combined.filter(
        f"nbr_degree > 1 AND room + {_EPSILON} >= greatest({min_common}, double({min_overlap}) * degree)"
    )


def _generate_candidate_pairs(prefixes: DataFrame, min_overlap: float) -> DataFrame:
    """Return vertex pairs whose prefixes share a neighbour, with each vertex's ``degree``, ``room`` and ``mark``.

    ``src`` is the lower-degree vertex. The few vertices sharing a low-degree neighbour are collected into
    one row and exploded into pairs; high-degree neighbours use a tiled join. The suffix length (``room``)
    bounds the other vertex's degree, so both degree buckets are part of the join key.
    """
    low_degree_groups = (
        prefixes.filter(f"nbr_degree <= {TILE_ROWS}").repartition("nbr").groupBy("nbr")
    )
    exploded_pairs = low_degree_groups.agg(
        expr("collect_list((id, degree, room, mark)) AS members")
    )
    for endpoint in ("src", "dst"):
        exploded_pairs = exploded_pairs.selectExpr(
            "*",
            f"inline(members) AS ({endpoint}, {endpoint}_degree, {endpoint}_room, {endpoint}_mark)",
        )
    high_degree_entries = materialize(prefixes.filter(f"nbr_degree > {TILE_ROWS}"))
    max_degree_sql = f"floor((room + {_EPSILON}) * double({(1 + min_overlap) / min_overlap})) - degree"
    min_degree_sql = f"ceil(double({min_overlap}) * degree - {_EPSILON})"

    def build_join_side(
        endpoint: str, other_endpoint: str, lower_bound: str, upper_bound: str
    ) -> DataFrame:
        return high_degree_entries.filter(f"{lower_bound} <= {upper_bound}").selectExpr(
            "nbr",
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in ("degree", "room", "mark")),
            f"{_degree_bucket_sql('degree')} AS {endpoint}_class",
            f"explode(sequence({_degree_bucket_sql(lower_bound)}, {_degree_bucket_sql(upper_bound)})) AS {other_endpoint}_class",
        )

    src_side = build_join_side("src", "dst", "degree", max_degree_sql)
    dst_side = build_join_side(
        "dst",
        "src",
        f"greatest({min_degree_sql}, 1)",
        f"least(degree, {max_degree_sql})",
    )
    tiled_pairs = tiled_join(
        src_side, dst_side, ["nbr", "src_class", "dst_class"]
    ).drop("src_class", "dst_class")
    candidates = exploded_pairs.drop("members").unionByName(tiled_pairs)
    return candidates.filter(
        "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    )


def _degree_bucket_sql(degree: str) -> str:
    """Return SQL for a log-scale degree bucket. With four per doubling, degrees up to nine get separate buckets."""
    return f"int(4 * log2({degree}))"


def _chunk_count_sql(degree: str, chunk_size: int) -> str:
    """Return SQL for the number of chunks in a neighbour list, rounded up to a power of two."""
    return f"shiftleft(1, int(ceil(log2(ceil({degree} / {chunk_size})))))"


def _compare_chunks(
    adjacency: MaterializedTable, pairs: DataFrame, chunk_size: int
) -> DataFrame:
    """Return ``chunks`` rows per pair, whose ``common`` values sum to the pair's common neighbour count.

    Lists are hash-partitioned into a power-of-two number of chunks, so each chunk of the longer list
    can intersect only one chunk of the shorter.
    """
    chunk_counts = {
        endpoint: _chunk_count_sql(f"{endpoint}_degree", chunk_size)
        for endpoint in ("src", "dst")
    }
    probes = (
        pairs.selectExpr(
            "*", f"greatest({chunk_counts['src']}, {chunk_counts['dst']}) AS chunks"
        )
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS chunk")
        .selectExpr(
            "*",
            *(
                f"pmod(chunk, {count}) AS {endpoint}_chunk"
                for endpoint, count in chunk_counts.items()
            ),
        )
    )
    chunks = adjacency.frame.select("id", "chunk", "ids")
    joiner = SkewSafeJoiner(
        probes.selectExpr("stack(2, src, src_chunk, dst, dst_chunk) AS (id, chunk)")
    )
    for endpoint in ("src", "dst"):
        join_keys = [endpoint, f"{endpoint}_chunk"]
        probes = joiner.join(
            probes,
            chunks.toDF(*join_keys, f"{endpoint}_ids"),
            join_keys,
            "left",
            adjacency.size,
        )
    # Wrap the results in a generator so that a pushed-down filter does not recompute the intersection.
    results_sql = "coalesce(array_size(array_intersect(src_ids, dst_ids)), 0), array_contains(src_ids, dst) IS TRUE"
    return probes.selectExpr(
        *pairs.columns, "chunks", f"stack(1, {results_sql}) AS (common, is_linked)"
    )
