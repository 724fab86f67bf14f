"""Test URL classification: explicit rules against hand-written cases, mined rules against brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reelatlas.llm.queries import URL_RULES, url_verdicts
from reelatlas.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_rules,
    mine_block_rules,
)
from tests.support import collect_sorted_rows


def generate_labelled_urls(seed, n):
    """Yield (url, tokens, blocked) tuples. The whole "bets" site and the "get" section of "shop" are blocked."""
    rng = random.Random(seed)
    for _ in range(n):
        suffix = rng.choice(["org", "io"])
        site = rng.choice(["news", "shop", "wiki", "bets"])
        section = rng.choice(["en", "get", "help"])
        extension = rng.choice(["html", "zip"])
        tokens = {
            f"suffix={suffix}",
            "domain=example",
            f"site={site}",
            f"section={section}",
            f"extension={extension}",
        }
        url = f"https://{site}.example.{suffix}/{section}/{rng.randrange(999)}.{extension}"
        yield url, tokens | {"name=0"}, site == "bets" or (site, section) == (
            "shop",
            "get",
        )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, blocked) for url, _, blocked in generate_labelled_urls(0, 1000)] + [
        ("https://bets.example.org/", None)
    ]
    return mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean"), min_support=0.03
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in generate_labelled_urls(0, 1000):
        itemsets = [
            itemset
            for size in range(1, 7)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    rules = {
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 30 and n >= 0.95 * total_counts[tokens]
    }
    minimal_rules = {
        tokens
        for tokens in rules
        if not rules & set(combinations(tokens, len(tokens) - 1))
    }
    assert minimal_rules == {("site=bets",), ("section=get", "site=shop")}
    assert {(tuple(row.tokens), row.support) for row in mined.collect()} == {
        (t, blocked_counts[t] / 1000) for t in minimal_rules
    }


def test_classifies_unseen_urls_without_shuffle_or_python_udfs(spark, mined):
    holdout_rows = [
        (url, blocked) for url, _, blocked in generate_labelled_urls(1, 300)
    ]
    classified_df = classify_urls(
        spark.createDataFrame(holdout_rows, "url string, blocked boolean"),
        URL_RULES,
        mined,
    )
    assert collect_sorted_rows(classified_df, "url", "verdict") == sorted(
        (url, "block" if blocked else "allow") for url, blocked in holdout_rows
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("SortMergeJoin", "NestedLoop", "Python", "Arrow")
    )


def test_longest_matching_explicit_rule_takes_precedence(spark, mined):
    long_host = "a." * 20_000 + "org"
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        ("http://com/", "com", "/", "com/", "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://a.com?q=/en/", "a.com", "", None, "allow"),
        (
            "HTTP://M.Example.COM/en/X?a#b",
            "m.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://x.www.example.com/en/#/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            "x://É.net/fr/http://b.com/\n",
            "É.net",
            "/fr/http://b.com/\n",
            "net/fr/",
            "block",
        ),
        ("http://bets.example.com/de/", "bets.example.com", "/de/", "com/", "allow"),
        ("http://bets.example.net/de/", "bets.example.net", "/de/", None, "block"),
        (
            f"http://{long_host}" + "/b" * 20_000,
            long_host,
            "/b" * 20_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, case[0], "own") for n, case in enumerate(cases)]
    pages_df = spark.createDataFrame(rows, "n int, url string, key string")
    actual = collect_sorted_rows(
        classify_urls(pages_df, URL_RULES, mined),
        "n",
        "key",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(n, "own", *case) for n, case in enumerate(cases)]


def test_rules_mined_from_labelled_urls_classify_unmatched_urls(spark):
    explicit_rules = [
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "bets.example.org", "/"),
    ]
    urls = [url for url, _, _ in generate_labelled_urls(2, 600)]
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    unmatched_df = classify_urls(
        pages_df,
        explicit_rules,
        mine_block_rules(label_by_rules(pages_df, explicit_rules)),
    ).where("rule IS NULL")
    expected = sorted(
        (url, BLOCK if "//bets." in url else ALLOW) for url in urls if ".io/" in url
    )
    assert collect_sorted_rows(unmatched_df, "url", "verdict") == expected


def test_rules_mined_from_sample_pages_agree_with_explicit_rules(spark, medium_dir):
    matched_pdf = url_verdicts(spark, medium_dir).where("rule IS NOT NULL").toPandas()
    assert (
        matched_pdf.mined_rule.notna() == (matched_pdf.verdict == "block")
    ).mean() > 0.85
    assert (
        matched_pdf[matched_pdf.mined_rule.notna()].verdict == "block"
    ).mean() > 0.95
