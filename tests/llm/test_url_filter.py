"""Tests for URL rules against a reference implementation, and for host reputation on synthetic crawls."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import collect, frame, table
from tests.support.compare import assert_rows
from tomekin.llm.queries import URL_RULES
from tomekin.llm.url_filter import UrlRule, classify_urls

URLS_SCHEMA = pa.schema({"url": pa.string()})
OUTCOMES_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "http://",
    "http://example.com",
    "http://example.com?/en/",
    "http://example.com/en",
    "http://Example.COM/en/x#y?z",
    "http://example.com/EN/x",
    "http://a.www.example.com/en/x",
    "http://awww.example.com/en/x",
    "http://notexample.com/en/x",
    "http://example.com:80/en/x",
    "x://net/es/?u=http://example.com/en/",
    "x://net/es/?u=http://example.com/en/",
    "http://İÄ.NET/fr/a\nb",
    "http://planet/es/" + "x" * 100_000,
]


def make_outcome_rows(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"http://{host}/page", True)] * n_bad + [
        (f"http://{host}/page", False)
    ] * n_good


def run_url_filter(spark, urls, outcomes, *columns, **options):
    pages_df = frame(spark, [(url,) for url in urls], URLS_SCHEMA).withColumn(
        "Verdict", lit("old")
    )
    return collect(
        classify_urls(
            pages_df, spark.createDataFrame(table(outcomes, OUTCOMES_SCHEMA)), **options
        ),
        *columns,
    )


def test_longest_matching_rule_applies_and_unlabeled_urls_default_to_allow(spark):
    expected = [
        (url, *plain.parse_and_match_url(url, URL_RULES)) for url in EDGE_CASE_URLS
    ]
    actual = run_url_filter(
        spark,
        EDGE_CASE_URLS,
        [],
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        rules=URL_RULES,
    )
    assert_rows(actual, [(*row[:-1], row[-1] or "allow") for row in expected])
    with pytest.raises(ValueError):
        UrlRule("deny", "com")


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    outcomes = [(None, True), ("http://h0.good0.org/", None)]
    for i in range(6):
        outcomes += make_outcome_rows(f"h{i}.spam.co.uk", 19, 1) + make_outcome_rows(
            f"www.good{i}.co.uk", 1, 19
        )
        outcomes += [
            row
            for host in range(4)
            for row in make_outcome_rows(f"h{host}.good{i}.org", 1, 19)
        ]
    outcomes += (
        make_outcome_rows("unlucky.good0.org", 1, 0)
        + make_outcome_rows("hacked.good1.org", 80, 2)
        + make_outcome_rows("10.0.0.1", 90, 0)
    )
    expected = {
        "http://h0.spam.co.uk/": "block",
        "http://unseen.spam.co.uk/": "block",
        "http://h0.spam.co.uk/allowed/": "allow",
        "http://unseen.good0.co.uk/": "allow",
        "http://unlucky.good0.org/": "allow",
        "http://user@HACKED.good1.org.:8080/": "block",
        "http://h0.good1.org/": "allow",
        "http://10.0.0.1/": "block",
        "http://11.0.0.1/": "allow",
        "http://unknown.example/": "allow",
    }
    rules = [UrlRule("allow", "spam.co.uk", "/allowed/")]
    assert (
        dict(
            run_url_filter(
                spark, list(expected), outcomes, "url", "verdict", rules=rules
            )
        )
        == expected
    )


def test_public_suffix_list_determines_host_grouping(spark):
    suffixes_df = spark.createDataFrame(
        [("com.tr",), ("*.ck",), ("!www.ck",), ("com.tr",), (None,)], "suffix string"
    )
    outcomes = [
        row
        for n in range(12)
        for host in "ab"
        for row in make_outcome_rows(f"{host}.good{n}.org", 1, 19)
    ]
    for domain in ("spam.com.tr", "spam.co.ck", "www.ck"):
        outcomes += [
            row
            for host in "abc"
            for row in make_outcome_rows(f"{host}.{domain}", 19, 1)
        ]
    outcomes += [
        row
        for domain in ("com.tr", "co.ck")
        for n in range(6)
        for row in make_outcome_rows(f"ok{n}.{domain}", 1, 19)
    ]
    expected = dict.fromkeys(
        ["new.spam.com.tr", "new.spam.co.ck", "new.www.ck"], "block"
    )
    expected |= dict.fromkeys(["new.com.tr", "new.co.ck"], "allow")
    urls = [f"http://{host}/" for host in expected]
    assert (
        dict(
            run_url_filter(
                spark, urls, outcomes, "host", "verdict", suffixes=suffixes_df
            )
        )
        == expected
    )


def test_lower_bound_without_labels_is_symmetric_prior_quantile(spark):
    ((mean, lower_bound),) = run_url_filter(
        spark, ["http://a.example/"], [], "bad_rate", "bad_rate_low"
    )
    # The 5th percentile of Beta(5, 5) is 0.25137.
    assert (mean, lower_bound) == pytest.approx((0.5, 0.25137), abs=1e-4)


def test_shrinkage_reduces_error_and_lower_bound_covers_true_rate(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain, domain_rate in enumerate(rng.beta(2, 4, 60)):
        for i, rate in enumerate(rng.beta(20 * domain_rate, 20 * (1 - domain_rate), 8)):
            host, n_bad = f"h{i}.d{domain}.com", int(rng.binomial(6, rate))
            true_rates[host], raw_rates[host] = rate, n_bad / 6
            outcomes += make_outcome_rows(host, n_bad, 6 - n_bad)
    estimates = run_url_filter(
        spark,
        [f"http://{host}/" for host in true_rates],
        outcomes,
        "host",
        "bad_rate",
        "bad_rate_low",
    )
    mse = np.mean([(mean - true_rates[host]) ** 2 for host, mean, _ in estimates])
    assert mse < 0.4 * np.mean(
        [(raw_rates[host] - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        np.mean([lower_bound <= true_rates[host] for host, _, lower_bound in estimates])
        > 0.88
    )
