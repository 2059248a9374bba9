"""Tests for rule-based and keyword-based URL filtering. All URLs are synthetic."""

import re

import pytest

from streetpulse.llm import queries
from streetpulse.llm.url_filter import UrlFilter
from tests.compare import assert_same, collect_records
from tests.llm.corpus import ascii_lower, read


def by_all_rules(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def apply_url_policy(spark, policy: UrlFilter, urls: list) -> list:
    pages_df = spark.createDataFrame(
        [(url, "mine") for url in urls], "url string, host string"
    ).coalesce(1)
    return collect_records(
        pages_df.select(policy.judge("url").alias("judgement")).select("judgement.*")
    )


def test_url_verdicts_match_reference(spark, tables):
    verdicts = queries.url_verdicts(spark, tables).toArrow()
    expected = [
        (page_id, *by_all_rules(url))
        for page_id, url in read(tables, "pages", "page_id", "url")
    ]
    assert_same(verdicts.select(["page_id", "host", "path", "rule"]), expected)
    for page in collect_records(verdicts):
        assert page.verdict == queries.URL_RULES.get(
            page.rule, "block" if "-" in page.host else "allow"
        )


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "x://org",
        "x://notorg/",
        "x://Éa.ORG/\n?b",
        "x://org?/",
    ]
    urls += [
        "x://a.example.org/en/12#/es/",
        "x://badexample.org/es/",
        "x://example.org:80/es/",
        "a://b/c://com/de/",
    ]
    urls += [
        "x://porn.com/fr/",
        "x://porn.com/fr/",
        "x://" + "a." * 200_000 + "com/de/" + "b" * 200_000,
    ]
    actual = apply_url_policy(spark, UrlFilter(queries.URL_RULES), urls)
    assert [row[:3] for row in actual] == list(map(by_all_rules, urls))
    assert all(
        row.verdict == queries.URL_RULES.get(row.rule, "allow") for row in actual
    )


def test_blocks_on_one_strict_term_or_several_distinct_soft_terms(spark):
    expected = {
        "http://XXX.example.net/xxx1": ("block", 2, 0, 0),
        "http://example.net/?q=%70orn": ("block", 1, 0, 0),
        "http://essex.example.net/alphabets/specialist/xxxl": ("allow", 0, 0, 0),
        "http://casino.example.net/casino/casino": ("allow", 0, 1, 2),
        "http://example.net/free-cheap-flights": ("allow", 0, 2, 2),
        "http://example.net/win_free_cash": ("block", 0, 3, 3),
        "bets24-bonus": ("block", 0, 2, 3),
    }
    assert [
        row[3:7] for row in apply_url_policy(spark, UrlFilter(), list(expected))
    ] == list(expected.values())


def test_longer_host_breaks_rule_ties_and_empty_vocabulary_is_allowed(spark):
    policy = UrlFilter({"net/ab": "allow", "a.net/": "block"}, frozenset(), {})
    assert [
        row.rule
        for row in apply_url_policy(spark, policy, ["x://a.net/ab", "x://b.net/ab"])
    ] == ["a.net/", "net/ab"]
    assert apply_url_policy(spark, policy, []) == []


def test_rejects_rule_with_invalid_verdict():
    with pytest.raises(ValueError, match="must say"):
        UrlFilter({"net/": "maybe"})
