"""Tests for URL rule matching and for the n-gram language models on held-out URLs. All URLs are synthetic."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import with_clashing_columns
from twinledger.llm.queries import URL_RULES
from twinledger.llm.urls import NGRAM_ORDER, filter_urls, train_url_model


def pages(spark, urls: list):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )


def test_parses_host_and_path_and_matches_longest_rule(spark):
    cases = {
        "https://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/a\nb#c://com/": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.com?x/": ("É.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = sorted(filter_urls(pages(spark, [*cases, *cases]), URL_RULES).collect())
    for row, expected in zip(actual, [*cases.values()] * 2, strict=True):
        assert (row.host, row.path, row.rule, row.verdict)[: len(expected)] == expected
        assert row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1


def generate_urls(words: list[str], domain: str, count: int) -> list[str]:
    rng = random.Random(domain)
    return [
        f"https://{rng.choice(words)}.{domain}/{'-'.join(rng.choices(words, k=3))}/{i}"
        for i in range(count)
    ]


GOOD = "library science garden recipes history".split()
BAD = "casino jackpot xxbets pills winbig".split()


def test_unmatched_urls_are_classified_like_similar_rule_matched_urls(spark):
    urls = (
        generate_urls(GOOD, "test", 50)
        + generate_urls(BAD, "test", 50)
        + generate_urls(GOOD, "ok", 300)
        + generate_urls(BAD, "no", 300)
    )
    unmatched_rows = sorted(
        filter_urls(pages(spark, urls), {"ok/": "allow", "no/": "block"})
        .filter("rule IS NULL")
        .collect()
    )
    assert [row.verdict for row in unmatched_rows] == ["allow"] * 50 + ["block"] * 50


def log_likelihood(training_urls: list[str], url: str) -> float:
    def add_boundary_markers(text: str) -> str:
        return "\x02" * NGRAM_ORDER + text + "\x03"

    counts_by_context = defaultdict(Counter)
    for text in map(add_boundary_markers, training_urls):
        for i in range(NGRAM_ORDER, len(text)):
            for order in range(NGRAM_ORDER + 1):
                counts_by_context[text[i - order : i]][text[i]] += 1
    text, total = add_boundary_markers(url), 0
    for i in range(NGRAM_ORDER, len(text)):
        probability = 1 / 256
        for char_counts in filter(
            None,
            (
                counts_by_context[text[i - order : i]]
                for order in range(NGRAM_ORDER + 1)
            ),
        ):
            probability = (char_counts[text[i]] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def assert_witten_bell(spark, labeled_rows: list[tuple], urls: list[str]):
    labeled_df = spark.createDataFrame(labeled_rows, "url string, verdict string")
    training_rows = labeled_df.filter("pmod(xxhash64(url), 5) <> 0").collect()
    allowed_urls, blocked_urls = (
        [url for url, label in training_rows if label == verdict]
        for verdict in ("allow", "block")
    )
    model = train_url_model(labeled_df)
    actual = [
        row.likelihood_ratio
        for row in sorted(model.with_ratios(pages(spark, urls)).collect())
    ]
    assert actual == pytest.approx(
        [
            log_likelihood(blocked_urls, url) - log_likelihood(allowed_urls, url)
            for url in urls
        ]
    )
    return model


def test_likelihood_ratios_match_witten_bell_smoothing_with_low_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("twinledger.llm.urls._BROADCAST_GRAMS", 20)
    labeled_rows = [(url, "allow") for url in generate_urls(GOOD, "ok", 60)] + [
        (url, "block") for url in generate_urls(BAD, "no", 40)
    ]
    assert_witten_bell(
        spark,
        labeled_rows,
        [
            "https://garden.no/jackpot-zzz/7",
            "",
            "",
            *(url for url, _ in labeled_rows[::10]),
        ],
    )


def test_model_with_over_a_million_ngrams_retains_rare_ngrams(spark):
    rng = random.Random(1)
    alphabet = string.ascii_lowercase + string.digits
    urls = [
        f"https://a.test/{''.join(rng.choices(alphabet, k=500))}" for _ in range(1000)
    ]
    model = assert_witten_bell(
        spark,
        list(zip(urls, ["allow", "block"] * 500, strict=True)),
        ["".join(urls[:10:2])],
    )
    assert model.counts.count() > 1_000_000


def test_handles_empty_training_set(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []
    (row,) = filter_urls(pages(spark, ["http://a.test/"]), {}).collect()
    assert (row.rule, row.verdict, row.block_probability) == (None, "allow", 0.5)
