"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share their hash functions, and slot ``i`` of the table holds bit
``i`` of every filter. ANDing an n-gram's slots therefore gives a bitmask of all languages that
contain it. A text is assigned the language with the most hits, after correcting for each filter's
false positive rate.

N-grams are extracted from lowercased alphabetic words padded with a space on each side. For CJK
scripts, single characters are also used as n-grams. Words are deduplicated within each slice of
texts, so each is looked up only once.

The filters are split into fixed-size shards whose number grows with the n-gram count. If all shards fit
within the broadcast limit, they are broadcast. Otherwise, the texts' distinct n-grams are shuffled to the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sha2, struct, unhex

from tiescope.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
    mix64,
)
from tiescope.llm.texts import (
    SPACE,
    to_byte_buffer,
    iter_with_memory_release,
    split_words,
    text_slices,
    whole_text,
    with_text_metrics,
    make_translation_table,
)
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import MaterializedTable, scratch_scope, store
from tiescope.plans.sizes import can_broadcast

UNDETERMINED = "und"
# Per-language statistics are collected to the driver. Exceeding this limit suggests the wrong column was passed.
MAX_LANGUAGES = 1024
_NUM_HASHES = 3
_BITS_PER_GRAM = 10
# A shard has at most 2 ** _SHARD_BITS slots. A hash's low bits select the first slot and the rest select the shard.
_SHARD_BITS = 22
# The code point at which the CJK scripts begin.
_LARGE_SCRIPTS_START = 0x2E80
# A prediction is confident if its score exceeds this fraction of the language's expected coverage
# and is this many standard deviations above the score expected from false positives alone.
_USUAL_SCORE_PART, _MIN_DEVIATIONS = 0.3, 3
_PREDICTION_SCHEMA = "lang_pred STRING, lang_score DOUBLE, lang_known BOOLEAN"
_LETTERS = make_translation_table(rb"[\x00-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, split into ``shard_count`` shards of ``shard_slots`` slots each.

    ``shards`` stores them as ``shard, number, bits`` rows, where ``number`` is an index into ``languages``.
    If they are small enough to broadcast, they are also stored in bit ``number % 8`` of ``table[number // 8, slot]``.

    ``false_positives`` is each filter's false positive rate, and ``coverages`` is the fraction of an
    unseen text's n-grams that the filter is expected to contain.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    shard_count: int
    shard_slots: int
    shards: MaterializedTable | None
    table: np.ndarray | None
    false_positives: np.ndarray
    coverages: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the language bitmask of each hashed n-gram, in the same layout as ``table``."""
        slots = _hash_to_slots(ngrams, self.shard_slots)
        if self.shard_count > 1:
            slots += ((ngrams >> _SHARD_BITS) % self.shard_count).view(
                np.int64
            ) * self.shard_slots
        return _lookup_language_masks(self.table, slots)


def fit_language_filters(
    examples_df: DataFrame,
    orders: Sequence[int] = (2, 3, 4, 5),
    min_count: int = 1,
    min_ratio: float = 0.25,
    text: Column | str = "text",
    language: Column | str = "lang",
    max_shard_slots: int = 1 << _SHARD_BITS,
) -> LanguageFilters:
    """Fit the filters on all rows that have a language label and at least one letter.

    A language's filter includes every n-gram that occurs at least ``min_count`` times in that language,
    regardless of corpus size. N-grams whose relative frequency is below ``min_ratio`` of that in another
    language are excluded, since they come from quotations and boilerplate. Coverage is a leave-one-out
    estimate of the fraction of the language's n-grams in the filter (Good, 1953). Rows are not deduplicated.
    """
    labeled_df = (
        examples_df.select(language, whole_text(text))
        .toDF("lang", "text")
        .selectExpr("string(lang) AS lang", "text")
    )
    count_ngrams = partial(_count_grams, orders=orders)
    partial_counts_df = labeled_df.dropna().mapInArrow(
        count_ngrams, "lang STRING, gram BIGINT, n BIGINT"
    )
    with scratch_scope() as scope:
        counts = store(
            partial_counts_df.groupBy("lang", "gram").agg(expr("sum(n) AS n"))
        )
        totals = store(counts.frame.groupBy("lang").agg(expr("sum(n) AS total")))
        if totals.rows > MAX_LANGUAGES:
            raise ValueError(
                f"{totals.rows} languages are more than the {MAX_LANGUAGES} that the filters can hold"
            )
        frequencies_df = lookup_join(
            counts.frame, totals.frame, "lang", size=totals.size
        ).selectExpr("*", "n / total AS share")
        ratios_df = frequencies_df.withColumn(
            "ratio", col("share") / F.max("share").over(Window.partitionBy("gram"))
        )
        filtered_df = ratios_df.filter(
            (col("n") >= min_count) & (col("ratio") >= min_ratio)
        )
        profiles = store(filtered_df.drop("ratio", "share"))
        filters = _build_filters(
            profiles.frame, tuple(orders), min_count, max_shard_slots
        )
        scope.keep(filters.shards)
    return filters


def identify_languages(
    documents_df: DataFrame, filters: LanguageFilters, text: Column | str = "text"
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``lang_score`` and ``lang_known``.

    ``lang_score`` is the fraction of the text's n-grams found in the predicted language. ``lang_known`` is
    true if the score is close enough to that language's expected coverage and significantly above chance,
    so languages with many rare n-grams have a lower threshold.

    Ties are broken by language sort order. Texts that are null or contain no letters get ``und``, 0 and
    false, as do all texts if the filters contain no languages. Long texts are not truncated. Duplicate rows
    are preserved, empty input produces no rows, and existing columns with these names are overwritten.
    """
    if filters.table is None:
        return _identify_by_shuffle(documents_df, filters, whole_text(text))
    return with_text_metrics(
        documents_df,
        text,
        partial(_identify_batch, filters=replace(filters, shards=None)),
        _PREDICTION_SCHEMA,
    )


def _build_filters(
    profiles_df: DataFrame,
    orders: tuple[int, ...],
    min_count: int,
    max_shard_slots: int,
) -> LanguageFilters:
    """Build each language's shards on the executors, and merge them into a bit-sliced table if it can be broadcast."""
    coverage = expr(f"sum(if(n > {min_count}, n, 0)) / max(total) AS coverage")
    language_stats = sorted(
        profiles_df.groupBy("lang").agg(expr("count(*) AS grams"), coverage).collect()
    )
    languages = [row.lang for row in language_stats]
    required_slots = _BITS_PER_GRAM * max(
        (row.grams for row in language_stats), default=1
    )
    shard_slots = 1 << math.ceil(math.log2(min(required_slots, max_shard_slots)))
    shard_count = -(-required_slots // shard_slots)

    def build_shard(profile: pa.Table) -> pa.Table:
        bits = np.zeros(shard_slots, bool)
        language_index = languages.index(profile["lang"][0].as_py())
        bits[
            _hash_to_slots(profile["gram"].to_numpy().view(np.uint64), shard_slots)
        ] = True
        columns = {
            "number": [language_index],
            "bits": [np.packbits(bits).tobytes()],
            "ones": [bits.sum()],
        }
        return pa.table({"shard": profile["shard"][:1], **columns})

    grouped = profiles_df.select("lang", "gram", _shard_column(shard_count)).groupBy(
        "lang", "shard"
    )
    shards = store(
        grouped.applyInArrow(
            build_shard, "shard BIGINT, number BIGINT, bits BINARY, ones BIGINT"
        )
    )
    set_bit_counts = np.array(
        [
            total
            for _, total in sorted(shards.frame.groupBy("number").sum("ones").collect())
        ]
    )
    table = None
    if can_broadcast(
        profiles_df.sparkSession, -(-len(languages) // 8) * shard_count * shard_slots
    ):
        table = _build_bit_sliced_table(
            shards.frame.toArrow(), len(languages), shard_count, shard_slots
        )
    fp_rates = (set_bit_counts / (shard_count * shard_slots)) ** _NUM_HASHES
    coverages = np.array([row.coverage for row in language_stats])
    return LanguageFilters(
        tuple(languages),
        orders,
        shard_count,
        shard_slots,
        shards,
        table,
        fp_rates,
        coverages,
    )


def _shard_column(count: int) -> Column:
    return expr(f"shiftrightunsigned(gram, {_SHARD_BITS}) % {count} AS shard")


def _build_bit_sliced_table(
    shards: pa.Table, num_languages: int, count: int, shard_slots: int
) -> np.ndarray:
    """Build the bit-sliced table for all ``count`` shards, or for any single shard when ``count`` is 1."""
    table = np.zeros((-(-num_languages // 8), count, shard_slots), np.uint8)
    for row in shards.to_pylist():
        plane, bit = divmod(row["number"], 8)
        table[plane, row["shard"] % count] |= (
            np.unpackbits(np.frombuffer(row["bits"], np.uint8)) << bit
        )
    return table.reshape(len(table), count * shard_slots)


def _hash_to_slots(ngrams: np.ndarray, shard_slots: int) -> np.ndarray:
    """Map hashed n-grams to slots using double hashing. ``shard_slots`` must be a power of two."""
    base_hash = ngrams.view(np.int64)
    step = ngrams.view(np.int64) >> 40 | 1
    return np.stack(
        [base_hash + i * step & shard_slots - 1 for i in range(_NUM_HASHES)]
    )


def _lookup_language_masks(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.bitwise_and.reduce(
        [table.take(hash_slots, axis=1) for hash_slots in slots]
    )


def _identify_by_shuffle(
    documents_df: DataFrame, filters: LanguageFilters, text: Column
) -> DataFrame:
    """Predict languages by shuffling distinct n-grams to their shards and aggregating hits per distinct text."""
    keyed_df = documents_df.select(struct("*"), unhex(sha2(text, 224)), text).toDF(
        "row", "digest", "text"
    )
    predict = partial(_predict_from_hit_lists, filters=replace(filters, shards=None))
    with scratch_scope() as scope:
        distinct_texts_df = keyed_df.drop("row").dropDuplicates(["digest"])
        extract_ngrams = partial(_list_grams, orders=filters.orders)
        ngram_counts = store(
            distinct_texts_df.mapInArrow(
                extract_ngrams, "digest BINARY, gram BIGINT, n BIGINT"
            )
        )
        ngram_languages = store(
            _lookup_gram_languages(
                store(ngram_counts.frame.select("gram").distinct()), filters
            )
        )
        matched_df = lookup_join(
            ngram_counts.frame, ngram_languages.frame, "gram", size=ngram_languages.size
        )
        hits_df = (
            matched_df.withColumn("number", explode("numbers"))
            .groupBy("digest", "number")
            .agg(expr("sum(n) AS n"))
        )
        hit_lists_df = hits_df.groupBy("digest").agg(
            collect_list(struct("number", "n")).alias("hits")
        )
        predictions = scope.keep(
            store(
                hit_lists_df.mapInArrow(predict, f"digest BINARY, {_PREDICTION_SCHEMA}")
            )
        )
    defaults = {"lang_pred": UNDETERMINED, "lang_score": 0.0, "lang_known": False}
    result_df = lookup_join(
        keyed_df.drop("text"),
        predictions.frame,
        "digest",
        "left",
        size=predictions.size,
    ).fillna(defaults)
    return result_df.select(
        *(
            col("row")[name].alias(name)
            for name in documents_df.drop(*defaults).columns
        ),
        *defaults,
    )


def _lookup_gram_languages(
    ngrams: MaterializedTable, filters: LanguageFilters
) -> DataFrame:
    """Return ``gram, numbers``: the indices of the languages whose filters contain each n-gram.

    Every list also ends with the sentinel index ``len(filters.languages)``, used to count a text's total n-grams.
    """
    num_languages = len(filters.languages)
    shard_slots = filters.shard_slots

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        masks = _lookup_language_masks(
            _build_bit_sliced_table(shard, num_languages, 1, shard_slots),
            _hash_to_slots(queries["gram"].to_numpy().view(np.uint64), shard_slots),
        )
        membership = np.insert(
            np.unpackbits(masks, axis=0, count=num_languages, bitorder="little"),
            num_languages,
            1,
            axis=0,
        ).T
        language_indices = pa.ListArray.from_arrays(
            lengths_to_offsets(membership.sum(axis=1)).astype(np.int32),
            membership.nonzero()[1],
        )
        return pa.table({"gram": queries["gram"], "numbers": language_indices})

    # When there are many lookups per shard, salt the n-grams and replicate the shards across several tasks.
    num_replicas = ngrams.rows * (num_languages + 16) // (filters.shard_count << 26) + 1
    salted_ngrams_df = ngrams.frame.select(
        "gram",
        _shard_column(filters.shard_count),
        expr(f"pmod(hash(gram), {num_replicas}) AS copy"),
    )
    replicated_shards_df = filters.shards.frame.withColumn(
        "copy", expr(f"explode(sequence(0, {num_replicas - 1}))")
    )
    cogrouped = salted_ngrams_df.groupBy("shard", "copy").cogroup(
        replicated_shards_df.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(probe_shard, "gram BIGINT, numbers ARRAY<BIGINT>")


def _word_grams(
    vocabulary: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams and the n-gram count per word, for each n-gram order."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    padded = pc.binary_join_element_wise("", pc.ascii_trim(normalized, " "), "", " ")
    code_points = np.frombuffer(
        to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_indices = element_row_indices(pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    has_letter = np.zeros(len(code_points) + 1, bool)
    for order in range(1, max(orders) + 1):
        last_chars = code_points[order - 1 :]
        hashes = mix64(hashes[:-1] + last_chars)
        has_letter = has_letter[:-1] | (last_chars != SPACE)
        if order in orders or order == 1:
            within_word = word_indices[: len(last_chars)] == word_indices[order - 1 :]
            is_valid = (
                has_letter & within_word
                if order in orders
                else last_chars >= _LARGE_SCRIPTS_START
            )
            yield hashes[is_valid], np.bincount(
                word_indices[: len(last_chars)][is_valid], minlength=len(vocabulary)
            )


def _count_grams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = pa.table(
                {"gram": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)}
            )
            for row_slice in text_slices(texts):
                codes, vocabulary = split_words(texts[row_slice], _LETTERS).encoded()
                word_counts = np.bincount(codes)
                partial_counts = [
                    pa.table(
                        {
                            "gram": ngrams.view(np.int64),
                            "n": np.repeat(word_counts, counts),
                        }
                    )
                    for ngrams, counts in _word_grams(vocabulary, orders)
                ]
                grouped = pa.concat_tables([totals, *partial_counts]).group_by(
                    "gram", use_threads=False
                )
                totals = grouped.aggregate([("n", "sum")]).rename_columns(
                    {"n_sum": "n"}
                )
            yield from totals.add_column(
                0, "lang", pa.repeat(language, len(totals))
            ).to_batches()


def _identify_batch(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    words = split_words(texts, _LETTERS)
    codes, vocabulary = words.encoded()
    masks_by_order = [
        (filters.masks(ngrams), lengths_to_offsets(counts))
        for ngrams, counts in _word_grams(vocabulary, filters.orders)
    ]
    totals = row_sums(
        sum(np.diff(offsets) for _, offsets in masks_by_order)[codes], words.bounds
    )

    def count_hits(language_index: int) -> np.ndarray:
        hits_per_word = sum(
            row_sums(masks[language_index // 8] >> language_index % 8 & 1, offsets)
            for masks, offsets in masks_by_order
        )
        return row_sums(hits_per_word[codes], words.bounds)

    return _predict_from_hits(
        map(count_hits, range(len(filters.languages))), totals, filters
    )


def _list_grams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for row_slice in text_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], _LETTERS)
            codes, vocabulary = words.encoded()
            for ngrams, counts in _word_grams(vocabulary, orders):
                text_ngrams = ngrams[
                    concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
                ].view(np.int64)
                occurrences = pa.table(
                    {
                        "row": np.repeat(
                            element_row_indices(words.counts), counts[codes]
                        ),
                        "gram": text_ngrams,
                    }
                )
                ngram_counts = occurrences.group_by(
                    ["row", "gram"], use_threads=False
                ).aggregate([([], "count_all")])
                columns = [
                    batch["digest"][row_slice].take(ngram_counts["row"]),
                    ngram_counts["gram"],
                    ngram_counts["count_all"],
                ]
                yield from pa.table(columns, ["digest", "gram", "n"]).to_batches()


def _predict_from_hit_lists(
    batches: Iterator[pa.RecordBatch], filters: LanguageFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, (language_indices, hits) = (
            np.zeros((len(filters.languages) + 1, len(batch))),
            batch["hits"].flatten().flatten(),
        )
        counts[
            language_indices.to_numpy(), batch["hits"].value_parent_indices().to_numpy()
        ] = hits.to_numpy()
        predictions = pa.RecordBatch.from_struct_array(
            _predict_from_hits(counts[:-1], counts[-1], filters)
        )
        yield predictions.add_column(0, "digest", batch["digest"])


def _predict_from_hits(
    hits: Iterable[np.ndarray], totals: np.ndarray, filters: LanguageFilters
) -> pa.StructArray:
    """Predict each text's language from its per-language filter ``hits`` and its n-gram count in ``totals``."""
    best_indices = np.zeros(len(totals), np.int64)
    best_scores = np.full(len(totals), -np.inf)
    sample_sizes = np.maximum(totals, 1)
    for label_index, (language_hits, fp_rate) in enumerate(
        zip(hits, filters.false_positives), 1
    ):
        scores = (language_hits / sample_sizes - fp_rate) / (1 - fp_rate)
        is_better = (scores > best_scores) & (totals > 0)
        best_indices[is_better], best_scores[is_better] = label_index, scores[is_better]
    fp_rates, coverages = (
        np.append(0, values)[best_indices]
        for values in (filters.false_positives, filters.coverages)
    )
    thresholds = np.maximum(
        _USUAL_SCORE_PART * coverages,
        _MIN_DEVIATIONS * np.sqrt(fp_rates / (1 - fp_rates) / sample_sizes),
    )
    predictions = [
        pa.array([UNDETERMINED, *filters.languages]).take(best_indices),
        np.clip(best_scores, 0, 1),
        best_scores > thresholds,
    ]
    return pa.StructArray.from_arrays(
        predictions, ["lang_pred", "lang_score", "lang_known"]
    )
