"""Tests for URL rule matching and hierarchical host reputation. All hosts are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest

from railweave.llm.queries import ALLOWED_URLS, BLOCKED_URLS, url_verdicts
from railweave.llm.url_filter import (
    compute_host_reputation,
    classify_urls,
    build_url_rules,
)
from tests.llm.corpus import read_stored_rows, table

PAGES_SCHEMA = "page_id long, url string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def make_host_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple[str, bool]]:
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 200_000
    expected = {
        "https://WWW.Example.ORG/en/12?q=/a#b": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "http://a.net/bc": ("a.net", "/bc", "a.net/", "allow"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = build_url_rules(
        spark,
        [*ALLOWED_URLS, "a.net/", "both.test/"],
        [*BLOCKED_URLS, "net/bc", "both.test/"],
    )
    pages = table(
        spark,
        [*enumerate(expected), (None, ""), (None, "")],
        PAGES_SCHEMA,
        clashing="host rule verdict",
    )
    actual = classify_urls(
        pages, table(spark, [(None, None)], OUTCOMES_SCHEMA), rules
    ).collect()
    assert len(actual) == len(expected) + 2
    assert sorted(row[:5] for row in actual if row.page_id is not None) == [
        (page_id, *values) for page_id, values in enumerate(expected.values())
    ]


def test_reputation_is_shared_within_domain_and_requires_enough_samples(spark):
    outcomes = [
        row
        for site in range(30)
        for host in "ab"
        for row in make_host_outcomes(f"{host}.site{site}.co.uk", site % 3, 20)
    ]
    outcomes += (
        make_host_outcomes("a.spam.co.uk", 400, 20)
        + make_host_outcomes("b.spam.co.uk", 38, 2)
        + make_host_outcomes("unlucky.co.uk", 1, 0)
    )
    verdicts = {
        "a.spam.co.uk/": "block",
        "new.spam.co.uk:8080/": "block",
        "a.spam.co.uk/appeal/": "allow",
        "unlucky.co.uk/": "allow",
        "new.site1.co.uk/": "allow",
        "192.0.2.1/": "allow",
    }
    urls = [*verdicts, *["a.spam.co.uk/"] * 400]
    pages = table(
        spark,
        [(page_id, f"http://{url}") for page_id, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    rules = build_url_rules(spark, allow=["spam.co.uk/appeal/"])
    actual = sorted(
        classify_urls(pages, table(spark, outcomes, OUTCOMES_SCHEMA), rules).collect()
    )
    assert [row.verdict for row in actual] == [verdicts[url] for url in urls]
    assert [actual[1].domain, actual[5].domain] == ["spam.co.uk", "192.0.2.1"]


def test_posterior_approximates_posterior_under_true_prior(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(20, rng.beta(4, 8, size=1500)).tolist()
    rows = [
        row
        for host, n_bad in enumerate(bad_counts)
        for row in make_host_outcomes(f"h{host}.a.test", n_bad, 20 - n_bad)
    ]
    outcomes = table(spark, rows, OUTCOMES_SCHEMA)
    actual = {
        row.host: row for row in compute_host_reputation(outcomes, outcomes).collect()
    }
    for host, n_bad in enumerate(bad_counts[:20]):
        posterior = rng.beta(4 + n_bad, 8 + 20 - n_bad, size=50_000)
        expected = posterior.mean(), np.quantile(posterior, 0.05)
        assert actual[f"h{host}.a.test"][-2:] == pytest.approx(expected, abs=0.02)


def test_posterior_matches_reference_three_level_shrinkage(spark):
    rng, host_counts = np.random.default_rng(1), {}
    for suffix, domain, host in np.ndindex(3, 4, 5):
        bad_rate = rng.beta(1 + suffix + domain, 6 - domain)
        host_counts[f"h{host}.d{domain}.s{suffix}"] = rng.multinomial(
            rng.integers(1, 30), [bad_rate, 1 - bad_rate]
        )
    posterior = {"": sum(host_counts.values()) + 0.5}
    for depth in (1, 2, 3):
        children_by_parent = defaultdict(lambda: defaultdict(int))
        for host, counts in host_counts.items():
            name = ".".join(host.split(".")[-depth:])
            children_by_parent[name.partition(".")[2]][name] += counts
        excess_variance = variance_scale = 0
        for children in children_by_parent.values():
            n_bad, n_good = np.array(list(children.values())).T
            n = n_bad + n_good
            bad_rate = n_bad.sum() / (n_bad + n_good).sum()
            dof = len(children) - 1
            excess_variance += n @ (n_bad / n - bad_rate) ** 2 - dof * bad_rate * (
                1 - bad_rate
            )
            variance_scale += (
                bad_rate * (1 - bad_rate) * (n.sum() - n @ n / n.sum() - dof)
            )
        prior_strength = np.clip(variance_scale / excess_variance - 1, 1, 200)
        for parent, children in children_by_parent.items():
            for name, counts in children.items():
                leave_one_out = posterior[parent] - counts
                posterior[name] = counts + leave_one_out * prior_strength / (
                    prior_strength + leave_one_out.sum() + 1
                )
    outcomes = table(
        spark,
        [
            row
            for host, counts in host_counts.items()
            for row in make_host_outcomes(host, *counts)
        ],
        OUTCOMES_SCHEMA,
    )
    actual = {
        row.host: row.bad_share
        for row in compute_host_reputation(outcomes, outcomes).collect()
    }
    assert actual == pytest.approx(
        {host: posterior[host][0] / posterior[host].sum() for host in host_counts}
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA),
            table(spark, [], OUTCOMES_SCHEMA),
            build_url_rules(spark),
        ).collect()
        == []
    )


def test_verdicts_match_reference_on_stored_pages(spark, medium_dir):
    actual = {row.page_id: row for row in url_verdicts(spark, medium_dir).collect()}
    pages = read_stored_rows(medium_dir, "pages", "page_id", "url")
    assert len(actual) == len(pages)
    for page_id, url in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        rules = (rule.split("/", 1) for rule in (*ALLOWED_URLS, *BLOCKED_URLS))
        matches = [
            f"{suffix}/{prefix}"
            for suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(f"/{prefix}")
        ]
        rule = max(matches, key=len, default=None)
        is_blocked = (
            rule in BLOCKED_URLS if rule else actual[page_id].bad_share_bound > 0.5
        )
        assert actual[page_id][1:5] == (
            host,
            path,
            rule,
            "block" if is_blocked else "allow",
        )
