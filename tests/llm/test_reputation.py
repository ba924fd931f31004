"""Tests for URL rules on worked examples, and reputation on synthetic hosts with known rates."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ebbline.llm.beta import beta_quantile
from ebbline.llm.jobs import url_verdicts
from ebbline.llm.reputation import host_reputation, classify_urls
from ebbline.llm.urls import ALLOW, UrlRule, host_name, suffix_and_domain
from ebbline.sources.literals import literal_table
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

URL_RULE_CASES = [
    ("http://a.COM/x?y#z", "a.com", "/x", "com/", "allow"),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://É.net/fr/\n://b/", "É.net", "/fr/\n://b/", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://a.com?/x", "a.com", "", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("a.com/x", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from each host's (bad, total) page counts."""
    rows = [
        (f"http://{host}/{i}", i < num_bad)
        for host, (num_bad, total) in host_counts.items()
        for i in range(total)
    ]
    return literal_table(spark, rows, "url string, is_bad boolean")


def test_beta_quantile_inverts_binomial_tail():
    a = np.array([1, 2, 30, 1, 400])
    b = np.array([1, 7, 3, 200, 500])
    for x, alpha, n in zip(
        beta_quantile(0.05, a * 1.0, b * 1.0), a.tolist(), (a + b - 1).tolist()
    ):
        tail = sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(alpha, n + 1)
        )
        assert tail == pytest.approx(0.05, abs=1e-6)
    extreme_quantiles = beta_quantile(
        0.05, np.array([0.5, 1e-9, 2e8]), np.array([0.5, 5.0, 8e8])
    )
    assert extreme_quantiles == pytest.approx(
        [math.sin(math.pi / 40) ** 2, 0, 0.2 - 2.08e-5], abs=1e-7
    )


def test_extracts_suffix_and_registered_domain_from_host(spark):
    expected = [
        ("ann@www.shop.co.uk.:8080", "co.uk", "shop.co.uk"),
        ("a.b.example.org", "org", "example.org"),
        ("192.0.2.7:80", "", "192.0.2.7"),
        ("localhost", "localhost", "localhost"),
    ]
    hosts_df = literal_table(spark, [row[:1] for row in expected], "host string")
    assert_same_rows(
        hosts_df.select("host", *suffix_and_domain(host_name(col("host")))), expected
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, rates = np.random.default_rng(1), {}
    for domain, mean in enumerate(rng.beta(2, 5, 60)):
        for host, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 10)):
            rates[f"h{host}.d{domain}.{('org', 'net')[domain % 2]}"] = rate
    sample_sizes = dict(zip(rates, rng.integers(1, 25, len(rates)).tolist()))
    host_counts = {
        host: (int(rng.binomial(n, rates[host])), n) for host, n in sample_sizes.items()
    }
    reputation = host_reputation(make_labelled_pages(spark, host_counts)).toPandas()
    true_rates = reputation["name"].map(rates)
    raw_mse = ((reputation.n_bad / reputation.n_labelled - true_rates) ** 2).mean()
    assert ((reputation.bad_rate - true_rates) ** 2).mean() < raw_mse / 3
    assert 0.92 <= (reputation.bad_rate_low <= true_rates).mean() <= 0.98


@pytest.mark.parametrize(
    "own_record, verdict", [((0, 0), "block"), ((2, 300), "allow")]
)
def test_host_inherits_domain_reputation_until_it_has_enough_labels(
    spark, own_record, verdict
):
    host_counts = {f"www.site{i}.org": (i % 3, 30) for i in range(20)}
    host_counts |= {f"h{i}.farm.org": (27, 30) for i in range(6)}
    host_counts |= {"new.farm.org": own_record, "unlucky.site1.org": (1, 1)}
    expected = {
        "h1.farm.org/": "block",
        "new.farm.org/": verdict,
        "h1.farm.org/vetted/1": "allow",
        "unlucky.site1.org/": "allow",
        "unseen.elsewhere.net/": "allow",
    }
    rows = [(url, f"http://{url}") for url in expected]
    pages_df = literal_table(spark, rows, "page_id string, url string")
    rules = [UrlRule(ALLOW, "farm.org", "/vetted/")]
    classified_df = classify_urls(
        pages_df, make_labelled_pages(spark, host_counts), rules
    )
    assert_same_rows(classified_df.select("page_id", "verdict"), expected.items())


def test_applies_longest_matching_rule_and_joins_labels_to_pages_by_text(
    spark, make_corpus
):
    texts = [generate_text(seed, 60) for seed in range(60)]
    hosts = ["spam.junk.info"] * 20 + [f"www.good{i % 8}.s{i % 4}" for i in range(40)]
    article_pages = [
        (100 + i, f"http://{host}/", f"<article><h1>Title</h1><p>{text}</article>")
        for i, (host, text) in enumerate(zip(hosts, texts))
    ]
    rule_case_pages = [
        (page_id, url, None) for page_id, (url, *_) in enumerate(URL_RULE_CASES)
    ]
    data_dir = make_corpus(
        pages=[*article_pages, *rule_case_pages, rule_case_pages[0], (None, None, "")],
        documents=[*enumerate(texts), (60, None), (None, texts[0])],
        labels=[
            *((doc_id, int(doc_id >= 20), None) for doc_id in range(60)),
            (60, 0, 1),
            (None, 0, 0),
        ],
    )
    expected = [(page_id, *rest) for page_id, (_, *rest) in enumerate(URL_RULE_CASES)]
    expected += [expected[0], (None, "", "", None, "allow")]
    for i, host in enumerate(hosts):
        expected.append((100 + i, host, "/", None, "allow" if i >= 20 else "block"))
    assert_same_rows(
        [row[:5] for row in url_verdicts(spark, data_dir).collect()], expected
    )


def test_empty_input_returns_no_verdicts(spark, make_corpus):
    assert (
        url_verdicts(spark, make_corpus(pages=[], documents=[], labels=[])).collect()
        == []
    )
