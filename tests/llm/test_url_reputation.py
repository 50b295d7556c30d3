"""Test that rules take precedence and host reputations shrink towards the domain prior. All URLs are synthetic."""

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table, with_clashing_columns
from tillhouse.llm.url_reputation import (
    compute_host_reputation,
    classify_urls,
    create_rules_df,
)

PAGES = "page_id long, url string"
OUTCOMES = "page_id long, bad boolean"
LABELLED = "host string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("block", "net/"),
        ("allow", "example.net/en/"),
        ("allow", "a.test/x"),
        ("block", "a.test/x"),
    ]
    rules += [("block", None), (None, "org/"), ("block", "net/")]
    long_path = "/" + "x" * 300_000
    cases = {
        "https://WWW.Example.NET/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/a\nb": ("net", "/a\nb", "net/", "block"),
        "x?y://É.org/http://b.net/": ("É.org", "/http://b.net/", None, "allow"),
        f"http://a.test{long_path}": ("a.test", long_path, "a.test/x", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    pages_df = with_clashing_columns(table(spark, rows, PAGES))
    classified_df = classify_urls(
        pages_df, table(spark, [], OUTCOMES), create_rules_df(spark, rules)
    )
    assert_rows(
        classified_df.select(*classified_df.columns[:5]),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_hosts_with_few_labels_shrink_towards_domain_reputation(spark, small_hot_keys):
    hosts = {
        f"h{host}.fine{domain}.co.uk": (30, 1)
        for domain in range(8)
        for host in range(3)
    }
    hosts |= {f"h{host}.spam.co.uk": (30, 28) for host in range(4)}
    hosts |= {
        "unlucky.fine0.co.uk": (1, 1),
        "lucky.spam.co.uk": (1, 0),
        "me@new.spam.co.uk.:81": (0, 0),
    }
    hosts |= {"unknown.co.uk": (0, 0), "10.0.0.1": (400, 390), "11.0.0.1": (30, 0)}
    pages = [
        (host, None if page == n else page < n_bad)
        for host, (n, n_bad) in hosts.items()
        for page in range(n + 1)
    ]
    urls_df = table(
        spark, [(i, f"http://{host}/") for i, (host, _) in enumerate(pages)], PAGES
    )
    outcomes_df = table(
        spark,
        [(i, is_bad) for i, (_, is_bad) in enumerate(pages)] * 2 + [(None, True)],
        OUTCOMES,
    )
    classified_df = classify_urls(
        urls_df, outcomes_df, create_rules_df(spark, [("allow", "h0.spam.co.uk/")])
    )
    blocked = {host for host in hosts if "spam" in host or host == "10.0.0.1"} - {
        "h0.spam.co.uk"
    }
    expected = [
        (host, "block" if host in blocked else "allow", *hosts[host])
        for host, _ in pages
    ]
    assert_rows(
        classified_df.select("host", "verdict", "n_labelled", "n_bad"), expected
    )


def test_fitted_prior_approximates_true_prior(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(2, 6, 1500)
    sizes = rng.integers(1, 20, 1500)
    n_bad = rng.binomial(sizes, rates)
    pages = [
        (f"h{host:04}.example.com", bool(i < n_bad[host]))
        for host in range(1500)
        for i in range(sizes[host])
    ]
    *_, means, bounds = map(
        np.array,
        zip(
            *sorted(
                collect_rows(compute_host_reputation(table(spark, pages, LABELLED)))
            )
        ),
    )
    assert means == pytest.approx((n_bad + 2) / (sizes + 8), abs=0.03)
    assert 0.88 < (rates > bounds).mean() < 0.99


def test_empty_input(spark):
    assert_rows(
        classify_urls(
            table(spark, [], PAGES),
            table(spark, [], OUTCOMES),
            create_rules_df(spark, []),
        ),
        [],
    )
