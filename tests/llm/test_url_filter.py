"""Tests for the URL rule trie against brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import UrlRule, apply_url_rules
from tests.llm.support import assert_extra_columns_preserved, to_multiset, table

PAGE_SCHEMA = "url string, verdict int"


@pytest.mark.parametrize("max_trie_entries", [10_000, 150])
def test_applies_longest_matching_rule(spark, max_trie_entries):
    rng = random.Random(1)

    def make_host_and_path(max_segments):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        path = "".join(
            rng.choices(["/", "/x", "/xy", "/y"], k=rng.randint(0, max_segments))
        )
        return host, path

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *make_host_and_path(3))
        for _ in range(80)
    ]
    urls = [make_host_and_path(4) for _ in range(1500)]

    def reference_match(host, path):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host), len(r.path), r.verdict),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "block")
        )

    pages = table(
        spark, [(f"https://{host}{path}", 0) for host, path in urls], PAGE_SCHEMA
    )
    result = apply_url_rules(pages, rules, "block", max_trie_entries)
    assert result.columns == [*pages.columns, "host", "path", "rule"]
    expected = Counter((*url, *reference_match(*url)) for url in urls)
    assert to_multiset(result, "host", "path", "rule", "verdict") == expected


def test_handles_edge_case_urls(spark):
    deep_path = "/es/" + "x/" * 100_000
    cases = [
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "http://")
        ],
        (
            "http://A.Example.COM/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "s://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None, "allow"),
        (f"://net{deep_path}", "net", deep_path, "net/es/", "block"),
    ]
    pages = table(spark, [(case[0], 0) for case in cases], PAGE_SCHEMA)
    result = apply_url_rules(pages, map(UrlRule.parse, URL_RULES))
    assert_extra_columns_preserved(result)
    assert to_multiset(result, "url", "host", "path", "rule", "verdict") == Counter(
        cases
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        table(spark, [], PAGE_SCHEMA), [UrlRule("block", "com")]
    ).isEmpty()
    result = apply_url_rules(table(spark, [("http://a.com/", 0)], PAGE_SCHEMA), [])
    assert set(to_multiset(result, "rule", "verdict")) == {(None, "allow")}


@pytest.mark.parametrize(
    "line", ["deny example.com", "block /path", "block example.com/a?b"]
)
def test_rejects_malformed_rules(line):
    with pytest.raises(ValueError, match="Invalid"):
        UrlRule.parse(line)
