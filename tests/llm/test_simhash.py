from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    generate_text,
)
from tests.support import collect_by_key, frame, collect_sorted_rows
from tiescope.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tiescope.llm.vantage import find_pairs_within_distance


def plain_simhash(text):
    words = lower(text).encode().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    ("reach", "shard_rows"), [(2, 16), (3, 512), (2, 100_000), (0, 64)]
)
def test_vp_tree_finds_each_pair_within_hamming_distance_once(spark, reach, shard_rows):
    rng = random.Random(reach)
    points = [rng.getrandbits(64) for _ in range(1500)] + list(range(512))
    for _ in range(2000):
        points.append(
            rng.choice(points) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    values = np.unique(np.array(points, np.uint64).view(np.int64))
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    expected = [
        (values[a], values[b], distances[a, b])
        for a, b in np.argwhere(np.triu(distances <= reach, 1))
    ]
    fingerprints = frame(spark, [(value,) for value in values], "fingerprint BIGINT")
    assert (
        collect_sorted_rows(find_pairs_within_distance(fingerprints, reach, shard_rows))
        == expected
    )


def test_groups_match_connected_components_of_near_duplicate_pairs(spark, no_broadcast):
    words = generate_text(0, 1200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *(generate_text(seed % 10, 50) for seed in range(30)),
        generate_text(1, 50_000),
    ]
    texts += [" ".join(words[start : start + 900]) for start in range(0, 300, 3)]
    fingerprints = list(map(plain_simhash, texts))
    groups = [{doc_id} for doc_id in range(len(texts))]
    for i, j in np.ndindex(len(texts), len(texts)):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)
    actual = collect_by_key(
        near_duplicate_groups(create_documents_df(spark, texts), shard_rows=8)
    )
    assert {key: (value % 2**64, *rest) for key, (value, *rest) in actual.items()} == {
        doc_id: (fingerprints[doc_id], min(group), len(group))
        for doc_id, group in enumerate(groups)
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (5, a),
        (3, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (9, None),
        (8, ""),
    ]
    documents = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"identity": lit(0), "fingerprint": lit("clash")}
    )
    expected = sorted([(3, a.upper()), (7, b), (7, c), (8, "")]) + [(None, d)]
    assert collect_sorted_rows(drop_near_duplicates(documents)) == [
        (*row, 0, "clash") for row in expected
    ]
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
