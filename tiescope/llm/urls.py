"""Rule-based URL filtering that falls back to character n-gram language models when no rule matches.

One Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character from
the longest context in which it was seen at least twice, and backs off to shorter contexts with the
remaining probability mass (Witten and Bell, 1991). A URL's score is its per-character log-likelihood
ratio under the two models, which Platt scaling converts to a probability (Platt, 1999).

URLs are processed only with built-in Spark functions. The backoff is computed once per distinct
n-gram, so the per-character rows go through a single join regardless of model size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    lit,
    ln,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import MaterializedTable, materialize, scratch_scope, store

ALLOW, BLOCK = "allow", "block"
_MODEL_NAMES = ("accepted", "rejected")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Start and end markers for a URL, and the base probability of an unseen character.
_START, _END, _UNSEEN = "\x02", "\x03", 1 / 256
# Hold out one in five labelled URLs from training for calibration.
_HOLDOUT_PREDICATE = "pmod(xxhash64(url), 5) = 0"
_NEWTON_STEPS = 50
_DEFAULT_ORDER = 4
# N-grams seen only once are pruned and back off to shorter contexts.
_MIN_NGRAM_COUNT = 2


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """N-gram models for accepted and rejected URLs, with their calibration parameters.

    Each model computes ``P(char | context) = own[context + char] + passed[context] * P(char | shorter context)``.
    ``weights`` has one row per ``key`` and ``role``, with a weight column for each model. The role is
    ``own`` for an n-gram probability or ``passed`` for a backoff weight.
    """

    order: int
    weights: MaterializedTable
    slope: float = 1.0
    intercept: float = 0.0


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host part."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def filter_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Classify each row's URL, adding the columns ``host, path, rule, verdict, log_ratio, probability``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null
    and the URL is allowed when the model's acceptance ``probability`` is at least ``threshold``.
    If ``model`` is omitted, one is trained on the URLs that match a rule.

    Null URLs are treated as empty, and long URLs are never truncated. Duplicate rows are preserved,
    empty input produces empty output, and existing columns with these names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    parsed_df = df.select(
        struct("*"), coalesce(url, lit("")), url_host(url), url_path(url)
    )
    with_rule_df = _with_digest(
        parsed_df.toDF("row", "url", "host", "path")
    ).withColumn("fit", _match_longest_rule(rules))
    distinct_urls = store(
        with_rule_df.select(
            "url", (col("fit.verdict") == ALLOW).alias("accepted")
        ).distinct()
    )
    base_model = model or _fit_ngram_models(distinct_urls.frame, _DEFAULT_ORDER)
    log_ratios = _compute_log_ratios(distinct_urls.frame, base_model)
    model = model or _calibrate_model(base_model, log_ratios.frame)
    distinct_urls.discard()
    probability = 1 / (1 + exp(-(model.slope * col("log_ratio") + model.intercept)))
    verdict = coalesce(
        "fit.verdict", when(probability >= threshold, ALLOW).otherwise(BLOCK)
    )
    new_cols = {name: col(name) for name in ("host", "path")} | {
        "rule": col("fit.rule"),
        "verdict": verdict,
    }
    new_cols |= {"log_ratio": col("log_ratio"), "probability": probability}
    passthrough_cols = {
        name: col("row")[name] for name in df.columns if name.lower() not in new_cols
    }
    scored_df = lookup_join(
        with_rule_df, log_ratios.frame, "digest", size=log_ratios.size
    )
    return scored_df.select(
        *(column.alias(name) for name, column in (passthrough_cols | new_cols).items())
    )


def fit_url_model(examples: DataFrame, order: int = _DEFAULT_ORDER) -> UrlModel:
    """Train and calibrate a model on ``url, accepted`` rows, dropping duplicates and rows with nulls.

    Contexts have up to ``order`` characters. An n-gram is kept if it occurs at least twice in either
    class, regardless of the number of URLs, so the weight table grows with the diversity of the input.
    With no training data, every URL gets probability 0.5.
    """
    labelled = store(examples.select("url", "accepted").dropna().distinct())
    model = _fit_ngram_models(labelled.frame, order)
    log_ratios = _compute_log_ratios(labelled.frame.filter(_HOLDOUT_PREDICATE), model)
    calibrated_model = _calibrate_model(model, log_ratios.frame)
    labelled.discard()
    log_ratios.discard()
    return calibrated_model


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``rule, verdict`` struct for the longest rule matching ``host`` and ``path``, or null if none does."""
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"))


def _with_digest(urls: DataFrame) -> DataFrame:
    """Add a hash of the URL as a compact join key, so long URLs are not copied to every exploded n-gram row."""
    return urls.withColumn("digest", unhex(sha2("url", 224)))


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``url`` into one ``gram`` per character and end marker, each with ``order`` characters of context."""
    padded = concat(lit(_START * order), _ascii_lower(col("url")), lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return urls.withColumn("gram", explode(ngrams)).drop("url")


def _fit_ngram_models(urls: DataFrame, order: int) -> UrlModel:
    """Fit both n-gram models on the labelled URLs, excluding the holdout set."""
    full_ngrams = _explode_ngrams(
        urls.filter(f"accepted IS NOT NULL AND NOT {_HOLDOUT_PREDICATE}"), order
    ).groupBy("gram")
    full_ngrams = full_ngrams.agg(
        expr("count_if(accepted) AS accepted"),
        expr("count_if(NOT accepted) AS rejected"),
    )
    suffixes_df = full_ngrams.withColumn(
        "gram",
        expr(f"explode(transform(sequence(1, {order + 1}), n -> right(gram, n)))"),
    )
    counts_df = suffixes_df.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in _MODEL_NAMES)
    )
    is_common = " OR ".join(f"{name} >= {_MIN_NGRAM_COUNT}" for name in _MODEL_NAMES)
    flagged_df = counts_df.selectExpr(
        "*", "left(gram, length(gram) - 1) AS context", f"{is_common} AS common"
    )
    # Each context has one row per next character. Its Witten-Bell denominator is its total count
    # plus the number of distinct next characters.
    context_window = "OVER (PARTITION BY context)"
    weight_exprs = []
    for name in _MODEL_NAMES:
        denominator = f"greatest(sum({name} + int({name} > 0)) {context_window}, 1)"
        common_count = f"sum(if(common, {name}, 0)) {context_window}"
        weight_exprs += [
            f"{name} / {denominator} AS {name}_own",
            f"({denominator} - {common_count}) / {denominator} AS {name}_rest",
        ]
    weights_df = flagged_df.selectExpr(
        "*",
        f"gram = min(if(common, gram, NULL)) {context_window} AS is_first",
        *weight_exprs,
    )
    unpivoted_df = weights_df.selectExpr(
        "stack(2, common, 'own', gram, accepted_own, rejected_own, is_first, 'passed', context, accepted_rest,"
        " rejected_rest) AS (kept, role, key, accepted, rejected)"
    )
    return UrlModel(order, store(unpivoted_df.filter("kept").drop("kept")))


def _score_ngrams(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``gram, evidence``: the log-likelihood ratio of the last character of each distinct n-gram."""
    lengths_df = ngrams.selectExpr(
        "gram", f"explode(sequence(0, {model.order})) AS length"
    )
    context = f"substring(gram, {model.order + 1} - length, length)"
    keys_df = lengths_df.selectExpr(
        "*",
        f"stack(2, 'own', right(gram, length + 1), 'passed', {context}) AS (role, key)",
    )
    weights_df = lookup_join(
        keys_df, model.weights.frame, ["role", "key"], "left", size=model.weights.size
    )

    def get_weight(name: str, role: str, length: int, default: int) -> Column:
        return expr(
            f"coalesce(max({name}) FILTER (WHERE role = '{role}' AND length = {length}), {default})"
        )

    probs = dict.fromkeys(_MODEL_NAMES, lit(_UNSEEN))
    for length, name in product(range(model.order + 1), _MODEL_NAMES):
        probs[name] = (
            get_weight(name, "own", length, 0)
            + get_weight(name, "passed", length, 1) * probs[name]
        )
    # Decimal sums are exact, so a URL's log ratio does not depend on row order.
    log_ratio = ln(probs["accepted"] / probs["rejected"]).cast("DECIMAL(14, 9)")
    return weights_df.groupBy("gram").agg(log_ratio.alias("evidence"))


def _compute_log_ratios(urls: DataFrame, model: UrlModel) -> MaterializedTable:
    """Score distinct ``url, accepted`` rows, returning ``digest, accepted, held_back, log_ratio``."""
    ngrams_df = _explode_ngrams(
        _with_digest(urls).withColumn("held_back", expr(_HOLDOUT_PREDICATE)),
        model.order,
    )
    with scratch_scope() as scope:
        ngram_scores = store(
            _score_ngrams(materialize(ngrams_df.select("gram").distinct()), model)
        )
        scored_df = lookup_join(
            ngrams_df, ngram_scores.frame, "gram", size=ngram_scores.size
        )
        mean_log_ratio = expr("double(sum(evidence)) / count(*) AS log_ratio")
        return scope.keep(
            store(
                scored_df.groupBy("digest", "accepted", "held_back").agg(mean_log_ratio)
            )
        )


def _calibrate_model(model: UrlModel, log_ratios: DataFrame) -> UrlModel:
    # Per-character log-probabilities are above -250, so fewer than 50,000 bins are collected to the driver.
    bins = log_ratios.filter("held_back AND accepted IS NOT NULL").groupBy(
        F.round("log_ratio", 2)
    )
    counts_df = bins.agg(count_if("accepted"), count_if(~col("accepted")))
    slope, intercept = _fit_platt_scaling(sorted(map(tuple, counts_df.collect())))
    return replace(model, slope=slope, intercept=intercept)


def _fit_platt_scaling(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit the logistic slope and intercept to (log ratio, accepted count, rejected count) bins by Newton's method.

    Targets are smoothed away from 0 and 1 so the slope stays finite when the classes are perfectly separable.
    """
    total_accepted, total_rejected = (
        sum(counts[column] for counts in bins) for column in (1, 2)
    )
    pos_target = (total_accepted + 1) / (total_accepted + 2)
    neg_target = 1 / (total_rejected + 2)
    slope = intercept = 0.0
    for _ in range(_NEWTON_STEPS):
        grad_intercept = grad_slope = hess_cross = 0.0
        hess_intercept = hess_slope = 1e-3
        for ratio, accepted, rejected in bins:
            prob = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            error = accepted * (pos_target - prob) + rejected * (neg_target - prob)
            weight = (accepted + rejected) * prob * (1 - prob)
            grad_intercept = grad_intercept + error
            grad_slope = grad_slope + error * ratio
            hess_intercept = hess_intercept + weight
            hess_cross = hess_cross + weight * ratio
            hess_slope += weight * ratio * ratio
        determinant = hess_intercept * hess_slope - hess_cross * hess_cross
        slope += (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept += (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return slope, intercept
