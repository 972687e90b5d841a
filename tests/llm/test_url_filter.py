"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blottermap.llm import queries
from blottermap.llm.queries import URL_RULES
from blottermap.llm.url_filter import filter_urls
from blottermap.llm.url_models import (
    CALIBRATION_FOLDS,
    END,
    START,
    UNSEEN_PROBABILITY,
    fit_url_model,
    fit_platt_scaling,
)
from tests.llm.samples import collect_multiset, table

SCHEMA = "page_id long, url string"
LONG_PATH = "/es/" + "a😀" * 50_000

# Expected host, path and matching rule for each URL.
URLS = {
    "https://shop.com/x?y=/en/": ("shop.com", "/x", "com/"),
    "http://Example.COM/en/a#b": ("example.com", "/en/a", "example.com/en/"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/"),
    "http://example.com?to=http://b.com/": ("example.com", "", None),
    "x://ÉA.net/fr/\nb": ("Éa.net", "/fr/\nb", "net/fr/"),
    "http://a.net/es": ("a.net", "/es", None),
    "http://a.telecom/": ("a.telecom", "/", None),
    f"://net{LONG_PATH}": ("net", LONG_PATH, "net/es/"),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def labelled_urls(n: int, seed: int, tld: str) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    topics = {
        True: ["casino", "pills", "bonus", "xxx", "cheap"],
        False: ["news", "wiki", "school", "library", "maps"],
    }
    labels = [rng.random() < 0.3 for _ in range(n)]
    return [
        (
            f"http://{'-'.join(rng.sample(topics[label], 2))}.{tld}/{rng.randrange(999)}",
            label,
        )
        for label in labels
    ]


def reference_log_likelihood(
    url: str, training_urls: list[str], max_context: int
) -> float:
    """Compute the mean log probability per character directly from the Witten-Bell definition."""

    def extract_contexts(text: str) -> list[tuple[list[str], str]]:
        padded = START * max_context + text + END
        return [
            ([padded[i - n : i] for n in range(max_context + 1)], padded[i])
            for i in range(max_context, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    total = 0.0
    for contexts, character in (
        pair for text in training_urls for pair in extract_contexts(text)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    for contexts, character in extract_contexts(url):
        probability = UNSEEN_PROBABILITY
        for counts in filter(None, (next_char_counts[context] for context in contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    pages = [*enumerate(URLS), (None, None), (None, None)]
    rows = filter_urls(table(spark, pages, SCHEMA), URL_RULES).collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(
        (page_id, *URLS[url]) for page_id, url in pages
    )
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.reject_probability <= 1
        for row in rows
    )


def test_log_likelihood_ratio_matches_reference(spark):
    labelled_df = table(
        spark, labelled_urls(60, 0, "com") * 2, "url string, is_rejected boolean"
    )
    training = set(
        collect_multiset(
            labelled_df.filter(F.xxhash64("url") % CALIBRATION_FOLDS != 0),
            "url",
            "is_rejected",
        )
    )
    rejected, accepted = (
        [url for url, label in training if label == target] for target in (True, False)
    )
    urls = ["http://casino-news.com/1", "ftp://😀é", ""]
    model = fit_url_model(labelled_df, longest_context=3)
    scored_df = model.score(table(spark, [*enumerate(urls)], "row_no long, url string"))
    expected = [
        reference_log_likelihood(url, rejected, 3)
        - reference_log_likelihood(url, accepted, 3)
        for url in urls
    ]
    assert [row.log_ratio for row in sorted(scored_df.collect())] == pytest.approx(
        expected
    )


def test_size_limited_model_classifies_urls_without_matching_rule(spark):
    labelled_df = table(
        spark, labelled_urls(600, 1, "com"), "url string, is_rejected boolean"
    )
    model = fit_url_model(labelled_df, max_grams=2_000)
    assert 0 < model.contexts.count() <= model.grams.count() <= 2_000
    held_out = labelled_urls(300, 2, "org")
    pages_df = table(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)], SCHEMA
    )
    rows = filter_urls(pages_df, URL_RULES, model).collect()
    assert sum(
        (row.verdict == "block") == held_out[row.page_id][1] for row in rows
    ) >= 0.97 * len(held_out)


def test_rare_blocked_host_stays_blocked_when_unrelated_urls_are_added(spark):
    rules = {"com/": "allow", "net/": "block", "wikinews.com/": "block"}
    rare_urls = [f"http://wikinews.com/{index}" for index in range(8)]
    mirror_df = table(spark, [(0, "http://wikinews.org/1")], SCHEMA)
    hosts = ["a" * 30 + ".com", "b" * 30 + ".net"]
    for n_unrelated in (100, 40_000):
        unrelated = [
            (f"http://{hosts[n % 2]}/{n}", n % 2 == 1) for n in range(n_unrelated)
        ]
        labelled_df = table(
            spark,
            [*((url, True) for url in rare_urls), *unrelated],
            "url string, is_rejected boolean",
        )
        model = fit_url_model(labelled_df)
        assert model.grams.filter("gram = 'kinew' and own_rejected > 0").count() == 1
        (row,) = filter_urls(mirror_df, rules, model).collect()
        assert (row.rule, row.verdict) == (None, "block")


def test_log_likelihood_ratio_is_unchanged_without_broadcast(spark, monkeypatch):
    model = fit_url_model(
        table(spark, labelled_urls(60, 0, "com"), "url string, is_rejected boolean")
    )
    urls_df = table(
        spark,
        [*enumerate(["http://casino-news.com/1", "ftp://😀é", None])],
        "row_no long, url string",
    )
    expected = {row.row_no: row.log_ratio for row in model.score(urls_df).collect()}
    monkeypatch.setattr("blottermap.llm.url_models.MAX_BROADCAST_WINDOWS", 0)
    assert {
        row.row_no: row.log_ratio for row in model.score(urls_df).collect()
    } == pytest.approx(expected)


def test_platt_scaling_recovers_known_coefficients():
    probs = {
        score: 1 / (1 + math.exp(1 - 3 * score)) for score in (-1, -0.5, 0, 0.5, 1)
    }
    histogram = [
        (s, label, 1e6 * (p if label else 1 - p))
        for s, p in probs.items()
        for label in (True, False)
    ]
    assert fit_platt_scaling(histogram) == pytest.approx((3, -1), abs=1e-3)
    assert fit_platt_scaling([]) == pytest.approx((1, 0))


def test_allows_all_urls_when_none_match_a_rule(spark):
    assert [
        row.verdict
        for row in filter_urls(
            table(spark, [(1, "http://a.org/")], SCHEMA), {}
        ).collect()
    ] == ["allow"]


def test_handles_empty_input_and_rejects_malformed_rule(spark):
    assert filter_urls(table(spark, [], SCHEMA), URL_RULES).collect() == []
    with pytest.raises(ValueError, match="host and a path"):
        filter_urls(table(spark, [], SCHEMA), {"com": "allow"})


def test_query_predictions_agree_with_rules_on_sample_data(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    matches = [
        (row.reject_probability > 0.5) == (row.verdict == "block")
        for row in rows
        if row.rule
    ]
    assert len(rows) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    assert sum(matches) >= 0.8 * len(matches)
