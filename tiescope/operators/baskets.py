"""Find the most significant item pairs in a basket co-occurrence network.

The network is never materialized. The first pass aggregates pairs as they are generated into each
item's totals and its best pair. Only the items with the highest-ranked pairs can contribute a top
pair, so the second pass enumerates partners for those candidates only.

Items that appear in the same large baskets are interchangeable with respect to those baskets. They
form an equivalence class, and large baskets generate pairs of classes instead of pairs of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tiescope.functions.formulas import round_p_value, disparity_p_value
from tiescope.graph import attach
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.ordering import get_top_rows
from tiescope.plans.scratch import MaterializedTable, materialize, store
from tiescope.plans.tiles import tiled_join

# Baskets with more items than this are aggregated by item class. Affects performance only, never the result.
LARGE_BASKET_THRESHOLD = 300
# Pairs are ranked by p-value rounded to this many decimals, then by id.
RANK_DECIMALS = 6


def top_significant_pairs(
    transactions: DataFrame, count: int, giant_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return ``place, src, dst, weight, alpha`` for the item pairs with the most significant co-occurrence.

    ``transactions`` has ``basket`` and ``item`` columns. A pair's weight is the number of baskets containing
    both items, and ``alpha`` is the smaller of its two disparity-filter p-values. The result is exact
    regardless of the number and size of the baskets.
    """
    basket_items = store(
        transactions.selectExpr("basket", "item AS id").dropna().distinct()
    )
    large_baskets = store(
        basket_items.frame.groupBy("basket")
        .count()
        .filter(col("count") > giant_basket)
        .select("basket")
    )
    if large_baskets.rows:
        weight_stats = _aggregate_by_item_class(basket_items, large_baskets)
    else:
        weight_stats = _aggregate_by_weight(
            _count_item_pairs(basket_items.frame).selectExpr(
                "*", "1L AS degree", "weight AS strength"
            )
        )
    candidates = store(
        _best_pair_per_item(materialize(weight_stats))
        .orderBy("best")
        .limit(2 * count)
        .drop("best")
    )
    candidate_baskets = store(
        lookup_join(basket_items.frame, candidates.frame, "id", size=candidates.size)
    )
    cooccurrences = lookup_join(
        basket_items.frame.toDF("basket", "partner"),
        candidate_baskets.frame,
        "basket",
        size=candidate_baskets.size,
    )
    by_pair = cooccurrences.filter("id <> partner").groupBy(
        *candidates.frame.columns, "partner"
    )
    # A pair with the same rank from both endpoints has two adjacent rows, so a limit of 2 * count includes both.
    top_rows = (
        _score_pairs(by_pair.agg(expr("count(*) AS weight")))
        .orderBy("rank", "src", "dst")
        .limit(2 * count)
    )
    pairs = top_rows.groupBy("src", "dst", "weight").agg(
        expr("min(alpha) AS alpha"), expr("min(rank) AS rank")
    )
    return get_top_rows(pairs, count, "rank", "src", "dst").drop("rank")


def _count_item_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences in baskets of bounded size, returning ``id, partner, weight`` in both directions."""
    baskets = (
        basket_items.repartition("basket")
        .groupBy("basket")
        .agg(expr("collect_list(id) AS ids"))
    )
    cooccurrences = baskets.selectExpr("explode(ids) AS id", "ids").selectExpr(
        "id", "explode(ids) AS partner"
    )
    # Most pairs occur once, so the aggregation holds about one row per co-occurrence. Counting one direction halves it.
    pair_counts = (
        cooccurrences.filter("id < partner")
        .groupBy("id", "partner")
        .agg(expr("count(*) AS weight"))
    )
    return pair_counts.selectExpr(
        "stack(2, id, partner, partner, id) AS (id, partner)", "weight"
    )


def _aggregate_by_weight(edges: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by ``id`` and ``weight``, taking the minimum ``partner`` and summing ``degree`` and ``strength``."""
    sums = (F.sum(name).alias(name) for name in ("degree", "strength"))
    return edges.groupBy("id", "weight", *extra_keys).agg(
        F.min("partner").alias("partner"), *sums
    )


def _score_pairs(edges: DataFrame) -> DataFrame:
    """Add the canonical pair ``src, dst``, and its ``alpha`` and ``rank`` relative to ``id``."""
    pairs = edges.selectExpr(
        "*", "least(id, partner) AS src", "greatest(id, partner) AS dst"
    )
    scored = pairs.withColumn(
        "alpha", disparity_p_value("weight", "strength", "degree")
    )
    return scored.withColumn("rank", round_p_value("alpha", RANK_DECIMALS))


def _best_pair_per_item(weight_stats: DataFrame) -> DataFrame:
    """Return ``id, degree, strength, best``. Each item has fewer than ``sqrt(2 * strength)`` distinct weights."""
    totals = weight_stats.groupBy("id").agg(
        expr("sum(degree) AS degree"), expr("sum(strength) AS strength")
    )
    candidate_pairs = _score_pairs(
        weight_stats.drop("degree", "strength").join(totals, "id")
    )
    return candidate_pairs.groupBy(*totals.columns).agg(
        expr("min(struct(rank, src, dst)) AS best")
    )


def _aggregate_by_item_class(
    basket_items: MaterializedTable, large_baskets: MaterializedTable
) -> DataFrame:
    """Return rows like those of ``_aggregate_by_weight`` without enumerating the item pairs of large baskets.

    Each class contributes its smallest member as a candidate partner, weighted by large baskets only. If
    small baskets add to that pair, it is emitted again at its full weight, which can only improve its rank.
    """
    small_basket_items, large_basket_items = (
        lookup_join(
            basket_items.frame,
            large_baskets.frame,
            "basket",
            how,
            size=large_baskets.size,
        )
        for how in ("left_anti", "left_semi")
    )
    members = _build_item_classes(large_basket_items)
    item_joiner = SkewSafeJoiner(basket_items.frame.select("id"))
    classes = members.frame.select("id", "class")
    pairs = attach(
        item_joiner,
        _count_item_pairs(small_basket_items),
        classes,
        "id",
        "partner",
        how="left",
        size=members.size,
    )
    lookup_pairs = pairs.selectExpr(
        "id_class AS id", "partner_class AS partner"
    ).dropna()

    representatives = members.frame.filter("id = class").select("id", "size")
    basket_classes = materialize(
        item_joiner.join(large_basket_items, representatives, "id", size=members.size)
    )
    cooccurrences = tiled_join(
        basket_classes.drop("size"),
        basket_classes.withColumnRenamed("id", "partner"),
        ["basket"],
    )
    class_edges = cooccurrences.unionByName(
        lookup_pairs, allowMissingColumns=True
    ).groupBy("id", "partner")
    class_edges = class_edges.agg(
        expr("count(basket) AS weight"),
        expr("if(id = partner, 0, max(size)) AS degree"),
        expr("if(count(*) > count(basket) OR id = partner, partner, NULL) AS apart"),
    )
    class_stats = store(
        _aggregate_by_weight(
            class_edges.filter("weight > 0").selectExpr(
                "*", "weight * degree AS strength"
            ),
            "apart",
        )
    )

    class_pair_weights = class_stats.frame.filter("apart IS NOT NULL").select(
        "id", "partner", "weight"
    )
    join_keys = ["id_class", "partner_class"]
    joined = lookup_join(
        pairs,
        class_pair_weights.toDF(*join_keys, "shared"),
        join_keys,
        "left",
        size=class_stats.size,
    )
    small_basket_edges = joined.selectExpr(
        "id",
        "partner",
        "weight + coalesce(shared, 0)",
        "bigint(shared IS NULL)",
        "weight",
    ).toDF("id", "partner", "weight", "degree", "strength")
    inter_class_totals = _aggregate_by_weight(
        class_stats.frame.filter("id <> partner")
    ).withColumnRenamed("id", "class")
    inter_class_stats = lookup_join(
        classes, inter_class_totals, "class", size=class_stats.size
    ).drop("class")
    intra_class_stats = members.frame.filter("size > 1").selectExpr(
        "id",
        "baskets AS weight",
        "if(id = class, second, class) AS partner",
        "size - 1 AS degree",
        "(size - 1) * baskets AS strength",
    )
    return (
        _aggregate_by_weight(small_basket_edges)
        .unionByName(inter_class_stats)
        .unionByName(intra_class_stats)
    )


def _build_item_classes(basket_items: DataFrame) -> MaterializedTable:
    """Return ``class, id, baskets, size, second``, grouping items by a 128-bit checksum of their basket set.

    A class is identified by its smallest member, and ``second`` is its second-smallest member.
    """
    checksum = expr(
        "struct(bit_xor(xxhash64(basket)), bit_xor(xxhash64(1, basket))) AS checksum"
    )
    item_checksums = materialize(
        basket_items.groupBy("id").agg(expr("count(*) AS baskets"), checksum)
    )
    class_ids = store(item_checksums.groupBy("checksum").agg(expr("min(id) AS class")))
    members = lookup_join(
        item_checksums, class_ids.frame, "checksum", size=class_ids.size
    ).drop("checksum")
    sizes = store(
        members.groupBy("class").agg(
            expr("count(*) AS size"), expr("min(nullif(id, class)) AS second")
        )
    )
    return store(lookup_join(members, sizes.frame, "class", size=sizes.size))
