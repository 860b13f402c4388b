"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the pair search, so a large group of exact duplicates costs no
more than one document. Document text is shuffled only when dropping rows from a corpus whose
duplicate set is too large to broadcast.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, min_by, struct, xxhash64

from tiescope.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from tiescope.llm.texts import NON_BLANK, apply_text_udf, split_words
from tiescope.llm.vantage import SHARD_ROWS, find_pairs_within_distance
from tiescope.operators.components import connected_components
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import materialize, store

SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Text is tokenized on
    ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words`` words forms a single
    shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each row of ``documents``.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest non-null key. Texts
    without words all have fingerprint 0 and therefore share a component. Long texts are not truncated.
    Empty input produces empty output, and only the ``key`` and ``text`` columns are read.
    """
    fingerprints = materialize(
        documents.select(key, simhash(text, shingle_words)).toDF(
            "doc_id", "fingerprint"
        )
    )
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(doc_id) AS least"), expr("count(*) AS size")
        )
    )
    edges = materialize(
        find_pairs_within_distance(fingerprint_stats, max_distance, shard_rows)
    )
    component_labels = connected_components(edges).selectExpr(
        "id AS fingerprint", "component"
    )
    duplicates = fingerprint_stats.join(component_labels, "fingerprint", "left").filter(
        "size > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_aggs = (
        expr("min(least) AS component_id"),
        expr("sum(size) AS component_size"),
    )
    components = store(duplicates.groupBy("component").agg(*component_aggs))
    assignments = lookup_join(
        duplicates.select("fingerprint", "component"),
        components.frame,
        "component",
        size=components.size,
    )
    component_lookup = store(assignments.drop("component"))
    return lookup_join(
        fingerprints,
        component_lookup.frame,
        "fingerprint",
        "left",
        size=component_lookup.size,
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row from each near-duplicate group.

    The row with the smallest key is kept, with null keys sorted last. Ties are broken by a hash of the
    text, then by a hash of the whole row. All input columns pass through unchanged, regardless of
    their names.
    """
    dedup_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(col(text).cast("string")).alias("text"),
    )
    groups = near_duplicate_groups(
        documents, shingle_words, max_distance, dedup_key, text
    )
    members = groups.filter("component_size > 1").selectExpr(
        "doc_id AS identity", "doc_id = component_id AS repeated"
    )
    duplicate_keys = store(
        members.groupBy("identity", "repeated")
        .count()
        .filter("count > 1 OR NOT repeated")
        .drop("count")
    )
    keyed_rows = documents.select(
        struct("*").alias("document"), dedup_key.alias("identity")
    )
    deduplicated = lookup_join(
        keyed_rows,
        duplicate_keys.frame.select("identity"),
        "identity",
        "left_anti",
        size=duplicate_keys.size,
    )
    tied_keys = store(duplicate_keys.frame.filter("repeated").select("identity"))
    if tied_keys.rows:
        tied_rows = lookup_join(
            keyed_rows, tied_keys.frame, "identity", "left_semi", size=tied_keys.size
        )
        representative = min_by(
            "document", xxhash64(col("document").cast("string"))
        ).alias("document")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("identity").agg(representative)
        )
    return deduplicated.select("document.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, NON_BLANK)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    word_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.offsets[word_indices]
    stops = (
        words.offsets[
            word_indices + shingle_lengths[element_row_indices(shingle_counts)]
        ]
        - 1
    )
    shingles = map(
        words.joined.tobytes().__getitem__, map(slice, starts.data, stops.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
        np.uint64,
        len(word_indices),
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    row_offsets = lengths_to_offsets(shingle_counts)
    for bit in range(64):
        fingerprints |= (
            2 * row_sums(hashes >> bit & 1, row_offsets) > shingle_counts
        ).astype(np.int64) << bit
    return pa.array(fingerprints)
