from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pytest import approx

from tests.support import frame, collect_sorted_rows, session_settings
from tiescope.operators.baskets import _count_item_pairs, top_significant_pairs


def naive_ranked_pairs(baskets) -> list[tuple]:
    weights = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    weights_by_item = defaultdict(list)
    for pair, weight in weights.items():
        for item in pair:
            weights_by_item[item].append(weight)
    scored_pairs = [
        (
            *pair,
            weight,
            min(
                (1 - weight / sum(weights_by_item[item]))
                ** (len(weights_by_item[item]) - 1)
                for item in pair
            ),
        )
        for pair, weight in weights.items()
    ]
    return sorted(scored_pairs, key=lambda row: (round(row[3], 6), row[0], row[1]))


@pytest.mark.parametrize(
    ("large", "small", "count"),
    [(1, 0, 5), (4, 10, 8), (3, 60, 400), (70, 5, 20), (100, 30, 20), (0, 80, 10)],
)
def test_top_pairs_match_brute_force_with_oversized_baskets(spark, large, small, count):
    rng = random.Random(large)
    baskets = [rng.sample(range(-10, 70), 40) for _ in range(large)]
    baskets += [rng.choices(range(90), k=4) for _ in range(small)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = frame(spark, rows, "basket LONG, item LONG")
    expected = [
        (rank, *row[:3], approx(row[3]))
        for rank, row in enumerate(naive_ranked_pairs(baskets)[:count], 1)
    ]
    assert (
        collect_sorted_rows(
            top_significant_pairs(basket_items_df, count, giant_basket=10)
        )
        == expected
    )


def test_basket_with_billions_of_pairs_is_not_exploded(spark):
    oversized_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    basket_items_df = oversized_basket_df.union(
        frame(spark, [(1, 70_000), (1, 80_000)], "basket LONG, item LONG")
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(top_significant_pairs(basket_items_df, 2))
    ] == [(1, 70_000, 80_000, 2), (2, 0, 1, 1)]


def test_pairs_are_shuffled_once_and_returned_in_both_directions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = _count_item_pairs(
            spark.range(40).selectExpr("id DIV 4 AS basket", "id")
        )
        assert collect_sorted_rows(pairs_df) == [
            (a, b, 1)
            for a in range(40)
            for b in range(40)
            if a != b and a // 4 == b // 4
        ]
        plan_node = pairs_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 10 * 6


def test_ignores_null_and_duplicate_rows(spark):
    rows = [
        (1, 5),
        (1, 5),
        (1, 6),
        (1, None),
        (None, 5),
        (None, 7),
        (2, 6),
        (2, 5),
        (2, 7),
        (3, 8),
    ]
    result_df = top_significant_pairs(frame(spark, rows, "basket LONG, item LONG"), 5)
    assert collect_sorted_rows(result_df) == [
        (1, 5, 6, 2, approx(1 / 3)),
        (2, 5, 7, 1, approx(0.5)),
        (3, 6, 7, 1, approx(0.5)),
    ]
