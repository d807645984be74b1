"""Tests for URL rules and the exactness of the Bloom filter cascade. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from kithspark.llm.bloom import build_cascade
from kithspark.llm.url_filter import classify_urls
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset, final_plan

RULES = {"org/": "allow", "example.org/es/": "block", "bad.example/ok": "allow"}
CASES = [
    (
        "https://WWW.Example.org/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("http://listed.org/", "listed.org", "/", "org/", "allow"),
    ("http://a.b.bad.example/x://y", "a.b.bad.example", "/x://y", None, "block"),
    ("http://a.b.bad.example/x://y", "a.b.bad.example", "/x://y", None, "block"),
    ("http://me@bad.example.:80/", "me@bad.example.:80", "/", None, "block"),
    ("http://bad.example/okay", "bad.example", "/okay", "bad.example/ok", "allow"),
    ("http://notbad.example/\n", "notbad.example", "/\n", None, "allow"),
    (
        "://" + "É." * 5000 + "bad.example",
        "É." * 5000 + "bad.example",
        "",
        None,
        "block",
    ),
    ("://" + "x." * 200 + "test", "x." * 200 + "test", "", None, "block"),
    ("bad.example/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_blocklist_df(spark, *domains):
    return create_small_df(spark, [(domain,) for domain in domains], "domain string")


@pytest.mark.parametrize("max_bytes", [1000, 0])
def test_rules_override_blocklist_with_or_without_cascade(spark, max_bytes):
    pages = create_small_df(
        spark,
        [(case[0], "mine", 1) for case in CASES],
        "url string, key string, host int",
    )
    blocklist = make_blocklist_df(
        spark,
        " BAD.example",
        "bad.example",
        "listed.org",
        "x." * 150 + "test",
        "",
        None,
    )
    classified = classify_urls(pages, blocklist, RULES, max_bytes)
    actual = classified.select("key", "url", "host", "path", "rule", "verdict")
    assert as_multiset(actual) == as_multiset(("mine", *case) for case in CASES)
    assert ("Join" in final_plan(actual)) == (max_bytes == 0)


@pytest.mark.parametrize("max_bytes", [1000, 0])
def test_blocklist_entry_with_path_matches_page_and_subpaths(spark, max_bytes):
    entries = [("Mixed.example", "/spam/"), ("mixed.example", "/a/1.html")]
    entries += [("bad.example", "/"), (None, "/x")]
    expected = [
        ("http://mixed.example/spam", True),
        ("https://MIXED.example:443/spam//?q=1", True),
        ("http://mixed.example/spam/" + "deep/" * 3000, True),
        ("http://mixed.example/a/1.html#top", True),
        ("http://www.bad.example/any", True),
        ("http://mixed.example/spammer", False),
        ("http://mixed.example/Spam", False),
        ("http://mixed.example/a", False),
        ("http://mixed.example/", False),
        ("http://blog.mixed.example/spam", False),
        (":///x", False),
        (None, False),
    ]
    pages = create_small_df(spark, [(url,) for url, _ in expected], "url string")
    classified = classify_urls(
        pages,
        create_small_df(spark, entries, "domain string, path string"),
        {},
        max_bytes,
    )
    assert as_multiset(classified.select("url", "is_listed")) == as_multiset(expected)


@pytest.mark.parametrize("urls", [[], [("http://a.example/",)]])
def test_empty_rules_and_blocklist_allow_all_urls(spark, urls):
    classified = classify_urls(
        create_small_df(spark, urls, "url string"), make_blocklist_df(spark), {}
    )
    assert [row.verdict for row in classified.collect()] == ["allow"] * len(urls)


def test_cascade_is_exact_on_its_universe_within_size_limit(spark):
    universe = spark.range(200_000).selectExpr(
        "concat('host', id) AS key", "id % 10 = 0 AS is_listed"
    )
    cascade = build_cascade(universe, max_bytes=40_000)
    assert len(cascade.levels) > 2
    assert universe.filter(
        cascade.contains(F.col("key")) != F.col("is_listed")
    ).isEmpty()
