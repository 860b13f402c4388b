"""Detect secrets in text, using regex rules for known formats and character-level models for the rest.

One Markov model is trained on random strings and another on ordinary identifiers. Any long run of
characters from the key alphabet is a candidate, and is reported if it is much more likely under
the first model than under the second.

All processing of texts and samples uses built-in Spark functions. The alphabet is fixed, so the two
models reduce to one lookup table of at most 68^3 log-ratios, regardless of the number of samples. The
table is embedded in the query plan, so a scan is a single projection with no join or shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    base64,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    elt,
    explode,
    expr,
    flatten,
    floor,
    get,
    initcap,
    instr,
    left,
    lit,
    ln,
    log2,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rint,
    sequence,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tiescope.llm.texts import whole_text

RANDOM = "random"
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_"
# A character's code is its 1-based index in the alphabet. Code 0 marks the start of a string.
_NUM_CHAR_CODES = len(ALPHABET) + 1
_ALPHABET_PATTERN = f"[{re.escape(ALPHABET)}]"
_MAX_ORDER = 2
_MIN_DISTINCT_CHARS = 6
# Smoothing: a context's maximum weight, and the count at which it gets half of that. Lower orders get the rest.
_TRUST, _PRIOR_SIGHTINGS = 0.8, 50
# Log-ratios are stored as integer thousandths so that sums are exact.
_LOG_RATIO_SCALE = 1000
_MODEL_NAMES = ("random", "ordinary")
# Common key encodings: hexadecimal and base 32, 36, 62 and 64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    ALPHABET[:62],
    ALPHABET[:62] + "-_",
    ALPHABET[:64],
)


class Rule(NamedTuple):
    """A regex rule. The secret is the last group of ``pattern``, which must end the match.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` are dropped but still consume input.
    """

    kind: str
    pattern: str
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", "(AKIA[A-Z0-9]{14,})"),
    Rule("hex", "([0-9a-f]{16,})"),
)


@dataclass(frozen=True)
class SecretModel:
    """Log-ratios in thousandths, indexed by the encoded n-gram of a character and the ``order`` preceding it."""

    order: int
    evidence: tuple[int, ...]


def scan_secrets(
    documents: DataFrame,
    model: SecretModel | None = None,
    rules: Sequence[Rule] = RULES,
    min_length: int = 16,
    min_log_ratio: float = 8.0,
    text: Column | str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end, log_ratio, match_start`` structs.

    Offsets are zero-based code points and ``end`` is exclusive. The secret begins at ``start``, and the
    rule's full match (e.g. ``token = ...``) at ``match_start``. Each of the ``rules`` reports its own kind.
    The kind ``random`` covers runs of at least ``min_length`` characters from ``ALPHABET`` whose
    ``log_ratio``, the natural log-likelihood ratio of random string to identifier, is at least
    ``min_log_ratio``. Runs with fewer than six distinct characters, such as separator lines, are
    excluded. If ``model`` is not given, one is trained on ``generate_training_samples(documents)``.

    Spans of different kinds may overlap. The array is sorted by start, then by rule, with ``random`` last.
    Null and empty texts give an empty array, and long texts are scanned in full in roughly linear time.
    Rows are scanned independently, so duplicates are preserved and empty input gives empty output.
    An existing ``secrets`` column is replaced.
    """
    model = model or fit_secret_model(generate_training_samples(documents, text))
    all_rules = [
        *rules,
        Rule(RANDOM, f"(?<!{_ALPHABET_PATTERN})({_ALPHABET_PATTERN}{{{min_length},}})"),
    ]

    def score_match(match: Column) -> Column:
        kind = get(lit([rule.kind for rule in all_rules]), match["rule"])
        distinct_chars = F.filter(
            split(lit(ALPHABET), ""), lambda char: contains(match["value"], char)
        )
        ratio = log_ratio(match["value"], model)
        is_varied = array_size(distinct_chars) >= _MIN_DISTINCT_CHARS
        span = _make_struct(
            kind=kind,
            start=match["start"],
            end=match["end"],
            log_ratio=ratio,
            varied=is_varied,
        )
        return span.withField("match_start", match["match_start"])

    def is_secret(span: Column) -> Column:
        return (span["kind"] != RANDOM) | (
            span["varied"] & (span["log_ratio"] >= min_log_ratio)
        )

    def find_matches(full_text: Column) -> Column:
        return concat(
            *(
                _find_rule_matches(full_text, rule, index)
                for index, rule in enumerate(all_rules)
            )
        )

    spans = F.filter(
        transform(sort_array(_bind_once(whole_text(text), find_matches)), score_match),
        is_secret,
    )
    return documents.withColumn(
        "secrets", transform(spans, lambda span: span.dropFields("varied"))
    )


def redact_secrets(
    scanned: DataFrame, mask: str = "[SECRET]", text: str = "text"
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``mask`` in the text column.

    Overlapping or adjacent secrets share one mask. Texts with no secrets, including null and empty ones, are
    unchanged, and long texts are redacted in full. All rows and other columns are preserved, so the offsets
    in ``secrets`` still refer to the original text.
    """

    def should_keep_gap(gap: Column, index: Column) -> Column:
        return (
            (gap["start"] < gap["end"])
            | (index == 0)
            | (index == array_size("secrets"))
        )

    def redact(full_text: Column) -> Column:
        # With starts and ends sorted independently, each gap between secrets runs from one end to the next start.
        ends = concat(array(lit(0)), sort_array("secrets.end"))
        starts = concat(sort_array("secrets.start"), array(F.length(full_text)))
        gaps = F.filter(
            zip_with(
                ends, starts, lambda end, start: _make_struct(start=end, end=start)
            ),
            should_keep_gap,
        )
        return array_join(
            _bind_once(gaps, lambda spans: _extract_substrings(full_text, spans)), mask
        )

    redacted = when(array_size("secrets") > 0, _bind_once(whole_text(text), redact))
    return scanned.withColumn(text, redacted.otherwise(col(text)))


def log_ratio(value: Column | str, model: SecretModel) -> Column:
    """Return the natural log-likelihood ratio of ``value`` being a random string rather than an identifier."""
    # A character array takes many times the memory of its string, so split long values one chunk at a time.
    chunks = regexp_extract_all(value, lit("(?s).{1,4096}"), 0)
    initial_state = expr("struct(0 AS cell, 0L AS total)")

    def sum_log_ratios(log_ratios: Column) -> Column:
        def update_state(state: Column, char: Column) -> Column:
            ngram_id = (state["cell"] * _NUM_CHAR_CODES + _encode_char(char)) % len(
                model.evidence
            )
            return _make_struct(
                cell=ngram_id, total=state["total"] + get(log_ratios, ngram_id)
            )

        return aggregate(
            chunks,
            initial_state,
            lambda state, chunk: aggregate(split(chunk, ""), state, update_state),
        )

    lookup_table = split(lit(",".join(map(str, model.evidence))), ",").cast(
        "ARRAY<INT>"
    )
    return _bind_once(lookup_table, sum_log_ratios)["total"] / _LOG_RATIO_SCALE


def fit_secret_model(samples: DataFrame, order: int = 1) -> SecretModel:
    """Fit the model on all ``sample, secret`` rows, using contexts of up to ``order`` characters.

    Rows containing a null are skipped, duplicates are counted each time, and characters outside ``ALPHABET``
    contribute nothing. With no training data, every log-ratio is 0. Order 2 discriminates better on
    identifiers that resemble the training data, while order 1 generalizes better to other styles.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}, not {order}")
    all_ngrams = samples.sparkSession.range(_NUM_CHAR_CODES ** (order + 1)).toDF("cell")
    ngram_counts = all_ngrams.join(
        _count_ngrams(samples, order), "cell", "left"
    ).fillna(0)
    probs = dict.fromkeys(_MODEL_NAMES, lit(1 / len(ALPHABET)))
    for context_length in range(order + 1):
        ngram_window = Window.partitionBy(
            expr(f"cell % {_NUM_CHAR_CODES ** (context_length + 1)}")
        )
        context_window = Window.partitionBy(
            expr(f"cell DIV {_NUM_CHAR_CODES} % {_NUM_CHAR_CODES**context_length}")
        )
        for name in _MODEL_NAMES:
            ngram_count = F.sum(name).over(ngram_window)
            context_count = F.sum(name).over(context_window)
            backoff_weight = (1 - _TRUST) * context_count + _PRIOR_SIGHTINGS
            probs[name] = (_TRUST * ngram_count + backoff_weight * probs[name]) / (
                context_count + _PRIOR_SIGHTINGS
            )
    scaled_log_ratio = when(
        col("cell") % _NUM_CHAR_CODES > 0,
        rint(_LOG_RATIO_SCALE * ln(probs["random"] / probs["ordinary"])),
    )
    entries = ngram_counts.select(
        struct("cell", scaled_log_ratio.otherwise(0).cast("int").alias("units")).alias(
            "entry"
        )
    )
    return SecretModel(
        order, tuple(entries.agg(sort_array(collect_list("entry"))["units"]).first()[0])
    )


def generate_training_samples(
    documents: DataFrame, text: Column | str = "text"
) -> DataFrame:
    """Generate synthetic ``sample, secret`` training rows from an unlabelled corpus.

    Each distinct plain word yields one sample per class. The negative sample is an identifier built from the
    word in one of several naming styles. The positive sample is the word's hash in one of the key alphabets.
    """
    word_pattern = (
        f"(?<!{_ALPHABET_PATTERN})[A-Za-z][a-z]{{3,31}}+(?!{_ALPHABET_PATTERN})"
    )
    words = documents.select(
        explode(regexp_extract_all(whole_text(text), lit(word_pattern), 0)).alias(
            "word"
        )
    )
    word = col("word")
    lower = F.lower("word")
    upper = F.upper("word")
    identifiers = [
        word,
        concat(word, initcap(word)),
        concat_ws("_", upper, upper),
        *(concat_ws(separator, word, lower) for separator in "_-/"),
        concat_ws("-", word, pmod(F.hash(word), lit(100_000))),
    ]
    word_hash = base64(unhex(left(md5(word), lit(24))))
    keys = [
        translate(word_hash, ALPHABET[:64], (alphabet * 4)[:64])
        for alphabet in _KEY_ALPHABETS
    ]
    sample_pair = stack(
        lit(2),
        _choose_by_hash(identifiers, word),
        lit(False),
        _choose_by_hash(keys, word),
        lit(True),
    )
    return words.distinct().select(sample_pair.alias("sample", "secret"))


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return elt((pmod(xxhash64(seed), lit(len(choices))) + 1).cast("int"), *choices)


def _make_struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _encode_char(char: Column) -> Column:
    return instr(lit(ALPHABET), char)


def _count_ngrams(samples: DataFrame, order: int) -> DataFrame:
    """Count character n-grams of length ``order + 1`` per class, returning ``cell, random, ordinary``."""
    # Cast to binary for constant-time slicing; a string would be scanned from its start for every substring.
    padded_bytes = concat(
        lit(" " * order), regexp_replace("sample", f"[^{re.escape(ALPHABET)}]", " ")
    ).cast("binary")
    padded_samples = samples.filter("sample <> '' AND secret IS NOT NULL").select(
        padded_bytes.alias("bytes"), "secret"
    )
    positions = padded_samples.selectExpr(
        "*", f"explode(sequence(1, length(bytes) - {order})) AS place"
    )
    by_ngram = positions.groupBy(
        expr(f"string(substring(bytes, place, {order + 1})) AS gram")
    )
    counts = by_ngram.agg(
        expr("count_if(secret) AS random"), expr("count_if(NOT secret) AS ordinary")
    )
    ngram_id = sum(
        _encode_char(substring("gram", order + 1 - lag, 1)) * _NUM_CHAR_CODES**lag
        for lag in range(order + 1)
    )
    return counts.select(ngram_id.alias("cell"), *_MODEL_NAMES).filter(
        col("cell") % _NUM_CHAR_CODES > 0
    )


def _find_rule_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return an array of ``start, rule, end, value, match_start``. Only matching texts are rescanned for offsets."""

    def match_lengths(pattern: str) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0), lambda match: F.length(match)
        )

    def build_match(value: Column, full_span: Column) -> Column:
        match_start = full_span["start"]
        end = full_span["end"]
        return _make_struct(
            start=end - F.length(value),
            rule=lit(rule_index),
            end=end,
            value=value,
            match_start=match_start,
        )

    def add_offsets(values: Column) -> Column:
        ends = _prefix_sums(match_lengths(rf"\G(?s:.*?)(?:{rule.pattern})"))
        full_spans = zip_with(
            ends,
            match_lengths(rule.pattern),
            lambda end, length: _make_struct(start=end - length, end=end),
        )
        return zip_with(
            values,
            when(array_size(values) > 0, full_spans).otherwise(array()),
            build_match,
        )

    matches = _bind_once(regexp_extract_all(text, lit(rule.pattern), 1), add_offsets)
    return F.filter(
        matches, lambda match: match["end"] - match["start"] >= rule.min_length
    )


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array by recursive doubling, since each append would copy the array."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return _bind_once(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), floor(log2(array_size(values)))), values, scan_step
        ),
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substrings for sorted spans starting at 0. Uses bisection, since slicing scans from the start."""

    def bisect_parts(parts: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")

        def split_part(part: Column, index: Column) -> Column:
            split_offset = (
                get(spans, (2 * index + 1) * stride)["start"]
                - get(spans, 2 * index * stride)["start"]
            )
            halves = array(left(part, split_offset), substr(part, split_offset + 1))
            return when(split_offset.isNotNull(), halves).otherwise(array(part))

        return flatten(transform(parts, split_part))

    parts = aggregate(
        sequence(floor(log2(array_size(spans))), lit(0), lit(-1)),
        array(text),
        bisect_parts,
    )
    return zip_with(
        parts, spans, lambda part, span: left(part, span["end"] - span["start"])
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
