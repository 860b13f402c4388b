"""All URLs in this module are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import lower
from tests.support import (
    collect_by_key,
    frame,
    get_executed_plan,
    get_shuffle_file_sizes,
)
from tiescope.llm.queries import URL_RULES
from tiescope.llm.urls import ALLOW, BLOCK, Rule, filter_urls, fit_url_model

EXAMPLES_SCHEMA = "url STRING, accepted BOOLEAN"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    stems = {
        True: ["news", "wiki", "library", "garden", "😀é"],
        False: ["casino", "pills", "xx-bet", "promo", "wiki"],
    }
    labels = [rng.random() < 0.7 for _ in range(count)]
    return {
        f"https://{'.'.join(rng.choices(stems[label], k=3))}.test/{rng.randrange(999)}": label
        for label in labels
    }


def fit_witten_bell(urls, order):
    ngram_counts = defaultdict(Counter)
    for padded in ("\x02" * order + url + "\x03" for url in urls):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                ngram_counts[padded[pos - length : pos]][padded[pos]] += 1
    return ngram_counts


def mean_log_likelihood(url, class_counts, other_counts, order):
    padded = "\x02" * order + lower(url) + "\x03"
    total = 0
    for pos in range(order, len(padded)):
        prob = 1 / 256
        for context in (padded[pos - length : pos] for length in range(order + 1)):
            frequent = Counter(
                {
                    char: n
                    for char, n in class_counts[context].items()
                    if max(n, other_counts[context][char]) >= 2
                }
            )
            denominator = (
                class_counts[context].total() + len(class_counts[context]) or 1
            )
            prob = (
                frequent[padded[pos]] + (denominator - frequent.total()) * prob
            ) / denominator
        total += math.log(prob)
    return total / (len(padded) - order)


def test_log_ratios_match_reference_model_and_classify_unseen_urls(spark):
    examples_df = frame(
        spark,
        [*generate_labelled_urls(0, 600).items(), (None, True), ("x", None)] * 2,
        EXAMPLES_SCHEMA,
    )
    model = fit_url_model(examples_df)
    unseen_urls = generate_labelled_urls(1, 200)
    scored_df = filter_urls(
        frame(spark, unseen_urls.items(), EXAMPLES_SCHEMA), [], model
    )
    train_rows = (
        examples_df.dropna().distinct().where("pmod(xxhash64(url), 5) <> 0").collect()
    )
    allow_lm, block_lm = (
        fit_witten_bell([url for url, label in train_rows if label == target], 4)
        for target in (True, False)
    )
    expected = {
        url: mean_log_likelihood(url, allow_lm, block_lm, 4)
        - mean_log_likelihood(url, block_lm, allow_lm, 4)
        for url in unseen_urls
    }
    assert collect_by_key(scored_df.select("url", "log_ratio")) == pytest.approx(
        expected, abs=1e-8
    )
    metrics_df = scored_df.selectExpr(
        "int(accepted = (verdict = 'allow'))", "probability - int(accepted)"
    )
    accuracy, bias = metrics_df.groupBy().avg().first()
    assert accuracy > 0.97 and abs(bias) < 0.03
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scored_df))


def test_rare_high_order_ngrams_are_not_pruned_in_large_crawl(spark):
    crawl = {
        f"{url}/{'page/' * 400}": label
        for url, label in generate_labelled_urls(0, 600).items()
    }
    crawl |= {f"https://qjz-vfq.test/{i}": False for i in range(4)}
    examples_df = frame(spark, crawl.items(), EXAMPLES_SCHEMA)
    url = "https://qjz-vfq.test/9"
    scored_df = filter_urls(
        frame(spark, [(url, False)], EXAMPLES_SCHEMA), [], fit_url_model(examples_df)
    )
    train_rows = examples_df.where("pmod(xxhash64(url), 5) <> 0").collect()
    allow_lm, block_lm = (
        fit_witten_bell([url for url, label in train_rows if label == target], 4)
        for target in (True, False)
    )
    expected = mean_log_likelihood(url, allow_lm, block_lm, 4) - mean_log_likelihood(
        url, block_lm, allow_lm, 4
    )
    assert scored_df.first().log_ratio == pytest.approx(expected, abs=1e-8)


def test_characters_are_shuffled_once_when_model_cannot_be_broadcast(
    spark, no_broadcast
):
    crawl = generate_labelled_urls(0, 2500)
    rules = [Rule(ALLOW, "news.test", "/"), Rule(BLOCK, "casino.test", "/")]
    start_job_id = spark.sparkContext._jsc.sc().dagScheduler().nextJobId()
    files_before = get_shuffle_file_sizes(spark)
    scored_rows = filter_urls(
        frame(spark, crawl.items(), EXAMPLES_SCHEMA), rules
    ).collect()
    assert spark.sparkContext._jsc.sc().dagScheduler().nextJobId() - start_job_id <= 45
    assert sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in files_before
    ) < 30 * sum(map(len, crawl))
    train_urls = {
        row.url
        for row in frame(spark, crawl.items(), EXAMPLES_SCHEMA)
        .where("pmod(xxhash64(url), 5) <> 0")
        .collect()
    }
    train_rows = [row for row in scored_rows if row.rule and row.url in train_urls]
    allow_lm, block_lm = (
        fit_witten_bell([row.url for row in train_rows if row.verdict == target], 4)
        for target in (ALLOW, BLOCK)
    )
    for row in scored_rows[::25]:
        expected = mean_log_likelihood(
            row.url, allow_lm, block_lm, 4
        ) - mean_log_likelihood(row.url, block_lm, allow_lm, 4)
        assert row.log_ratio == pytest.approx(expected, abs=1e-8)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.org/en/12?x=/": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://a.com?q=http://b.com/fr/": ("a.com", "", None),
        "http://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/"),
        "http://a.net/" + "long" * 50_000: ("a.net", "/" + "long" * 50_000, None),
        "example.com/fr/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls_df = frame(
        spark,
        [(url, "clash", 1) for url in cases] * 2,
        "url STRING, Host STRING, `a.b` INT",
    )
    scored_df = filter_urls(urls_df, URL_RULES)
    assert scored_df.columns == [
        "url",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "probability",
    ]
    assert collect_by_key(scored_df.groupBy("url", "host", "path", "rule").count()) == {
        url: (*cases[url], 2) for url in cases
    }
    assert scored_df.where(col("verdict").isin(ALLOW, BLOCK)).count() == 2 * len(cases)


def test_conflicting_rules_block_and_empty_model_allows(spark):
    model = fit_url_model(frame(spark, [], EXAMPLES_SCHEMA))
    urls_df = frame(spark, [("http://a.test/",), ("http://b.test/",)], "url STRING")
    scored_df = filter_urls(
        urls_df, [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "a.test", "/")], model
    )
    assert collect_by_key(scored_df.select("host", "verdict", "probability")) == {
        "a.test": (BLOCK, 0.5),
        "b.test": (ALLOW, 0.5),
    }
    assert filter_urls(urls_df.limit(0), URL_RULES, model).count() == 0
