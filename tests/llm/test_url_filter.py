"""Tests for URL rules and the template fallback for unmatched URLs. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from aeromart.llm.queries import URL_RULES, url_verdicts
from aeromart.llm.url_filter import TreeSettings, UrlRule, classify_urls, weak_label
from tests.llm.support import (
    random_words,
    plan_uses_python,
    table,
    with_colliding_columns,
)

SCHEMA = "url string, is_bad boolean"
SHALLOW_TREE_SETTINGS = TreeSettings(depth=2)

URL_PARSE_CASES = {
    "http://WWW.Example.ORG/es/1?x=/en/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "ftp://com/de/x://y": ("com", "/de/x://y", "com/de/", "block"),
    "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://a.net" + "/deep" * 50_000: ("a.net", "/deep" * 50_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_preserves_all_rows(spark):
    pages_df = with_colliding_columns(
        table(spark, [(url, None) for url in URL_PARSE_CASES] * 2, SCHEMA)
    )
    results = classify_urls(
        pages_df, F.col("is_bad"), URL_RULES, settings=SHALLOW_TREE_SETTINGS
    ).collect()
    assert len(results) == 2 * len(URL_PARSE_CASES)
    for row in results:
        assert (row.host, row.path, row.rule, row.verdict) == URL_PARSE_CASES[row.url]
        assert (row.purity, row.salt, row["a.b"]) == (0, "salt", "a.b")


def test_templates_generalise_merge_and_classify_unlabelled_urls(spark, as_if_huge):
    def make_section_rows(name: str, num_bad: int, num_good: int) -> list[tuple]:
        labels = [True] * num_bad + [False] * num_good + [None]
        return list(
            zip(
                [f"http://a.test/{name}/{slug}" for slug in random_words(1, 99)], labels
            )
        )

    rows = [
        *make_section_rows("news", 3, 57),
        *make_section_rows("blog", 2, 28),
        *make_section_rows("promo", 29, 1),
        *[
            (f"http://b.test/item/{number}.html", number > 0 or None)
            for number in range(40)
        ],
        ("http://c.test/promo/lone", True),
    ]
    results = classify_urls(
        table(spark, rows, SCHEMA), F.col("is_bad"), settings=SHALLOW_TREE_SETTINGS
    ).collect()
    eval_rows = [row for row in results if row.is_bad is None or row.host == "c.test"]
    assert {
        (row.host, row.path.split("/")[1]): (row.template, row.verdict)
        for row in eval_rows
    } == {
        ("a.test", "news"): ("/~news/*", "allow"),
        ("a.test", "blog"): ("/~news/*", "allow"),
        ("a.test", "promo"): ("/promo/*", "block"),
        ("b.test", "item"): ("/item/{n}.html", "block"),
        ("c.test", "promo"): ("/*/*", "allow"),
    }
    host_prior = (34 + 5 * 74 / 165) / 125
    promo_row = next(row for row in eval_rows if row.template == "/promo/*")
    assert promo_row.purity == pytest.approx((29 + 5 * host_prior) / 35)


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(table(spark, [], SCHEMA), F.col("is_bad")).isEmpty()


def test_weak_labels_use_rules_url_keywords_and_content_quality(spark):
    cases = [
        ("http://casino.org/x", "$$$", False),
        ("http://big-casino.net/", None, True),
        ("http://roads.net/", "<p>plain words</p><script>$$$$$$$$</script>", False),
        ("http://a.net/", "<p>buy$$$ now!!</p>", True),
        (None, None, None),
    ]
    pages_df = table(spark, cases, "url string, html string, expected boolean")
    labels = pages_df.select(
        weak_label(pages_df.url, pages_df.html, URL_RULES), "expected"
    ).collect()
    assert all(label == expected for label, expected in labels)


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "org", "/")


def test_query_blocks_spam_hosts_without_a_matching_rule(spark, medium):
    verdicts_df = url_verdicts(spark, medium)
    blocked_hosts = {
        row.host
        for row in verdicts_df.collect()
        if not row.rule and row.verdict == "block"
    }
    assert blocked_hosts and all("-" in host for host in blocked_hosts)
    assert not plan_uses_python(verdicts_df)
