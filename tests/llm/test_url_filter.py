"""Test URL rule matching on edge cases, and the character n-gram models against a pure-Python reference."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    with_conflicting_columns,
    make_words,
)
from tests.support.rows import make_df, collect_by_key
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlSettings,
    fit_sigmoid,
    classify_urls,
)

PAGES_SCHEMA = "page_id long, url string"


def pages(spark, urls):
    return make_df(spark, PAGES_SCHEMA, list(enumerate(urls)))


def reference_witten_bell(training_urls, order):
    """Fit a Witten-Bell model and return a function computing a URL's mean log-probability per character."""

    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [
            ([padded[pos - n : pos] for n in range(order + 1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for url in training_urls for ngram in extract_ngrams(url)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1

    def estimate_probability(contexts, character):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return probability

    return lambda url: sum(
        math.log(estimate_probability(*ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://a.com/x?q=/en/": ("a.com", "/x", "com/", ALLOW),
        "HTTP://Shop.EXAMPLE.com/en/A#b": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "ftp://net/es/\n://b.com/": ("net", "/es/\n://b.com/", "net/es/", BLOCK),
        "http://x.net/fr/"
        + "😀" * 100_000: ("x.net", "/fr/" + "😀" * 100_000, "net/fr/", BLOCK),
        "http://a.com": ("a.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "http://a.net?/es/": ("a.net", "", None),
        "a.com/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = [*expected] * 2
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, urls), "host", "verdict", "url_score"),
        URL_RULES,
    )
    rows = collect_by_key(classified_df, "page_id")
    for page_id, url in enumerate(urls):
        row = rows[page_id]
        expected_fields = expected[url]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected_fields)
        ] == expected_fields
        assert (
            row["verdict"] == rows[page_id % len(expected)]["verdict"] in (ALLOW, BLOCK)
        )
    assert_conflicting_columns_preserved(classified_df)
    assert not any(
        marker in get_executed_plan(classified_df)
        for marker in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("broadcast_grams", [200_000, 300])
def test_scores_match_log_likelihood_ratio_and_generalise_to_unmatched_hosts(
    spark, broadcast_grams
):
    # Synthetic URLs: those in one generated language are blocked, and those in another are allowed.
    def make_urls(lang, domain, count):
        return [
            f"https://{a}.{domain}/{b}/{c}"
            for a, b, c in (make_words(3, f"{domain}{n}", lang) for n in range(count))
        ]

    allowed = make_urls("en", "example.com", 150)
    blocked = make_urls("de", "example.net", 150)
    unmatched = make_urls("en", "example.org", 40) + make_urls("de", "example.org", 40)
    rules = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "net", "/")]
    settings = UrlSettings(max_order=3, min_count=1, broadcast_grams=broadcast_grams)
    classified_df = classify_urls(
        pages(spark, unmatched + allowed + blocked), rules, settings
    )
    rows = collect_by_key(
        classified_df.withColumn("held_out", pmod(xxhash64("url"), 5) == 0), "url"
    )

    allow_model, block_model = (
        reference_witten_bell([url for url in urls if not rows[url]["held_out"]], 3)
        for urls in (allowed, blocked)
    )
    assert [row["score"] for row in rows.values()] == pytest.approx(
        [block_model(url) - allow_model(url) for url in rows], abs=1e-8
    )
    verdicts = [rows[url]["verdict"] for url in unmatched]
    assert verdicts[:40].count(ALLOW) + verdicts[40:].count(BLOCK) >= 76


def test_allows_all_urls_when_none_match_a_rule(spark):
    assert [
        row["verdict"]
        for row in classify_urls(pages(spark, ["x", None]), URL_RULES).collect()
    ] == [ALLOW] * 2
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []


def test_calibration_recovers_known_sigmoid_parameters():
    rng, bins = random.Random(1), []
    for step in range(-30, 30):
        n_blocked = sum(
            rng.random() < 1 / (1 + math.exp(1 - 2 * step / 10)) for _ in range(500)
        )
        bins.append((step / 10, 500 - n_blocked, n_blocked))
    assert fit_sigmoid(bins) == pytest.approx((2, -1), abs=0.1)
    slope, intercept = fit_sigmoid([(1.0, 10**9, 0), (3.0, 0, 5)])
    assert slope + intercept < 0 < 3 * slope + intercept
    assert all(map(math.isfinite, fit_sigmoid([(2.5, 10**12, 10**11)])))
