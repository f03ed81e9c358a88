"""Tests for URL parsing, allow/block rules and host reputation. All URLs are made up."""

import re

from nichemap.llm.queries import URL_RULES
from nichemap.llm.urls import UrlRule, estimate_host_reputation, classify_urls
from tests.llm.corpora import by_id

CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("http://", "", "", None, "allow"),
    (
        "https://WWW.Example.ORG/es/A?x=/#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
    ("ftp://com/de/x\ny#z", "com", "/de/x\ny", "com/de/", "block"),
    ("http://Ä.com/fr/", "Ä.com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "http://a.com/DE/" + "x" * 100_000,
        "a.com",
        "/DE/" + "x" * 100_000,
        None,
        "allow",
    ),
]


def make_pages_df(spark, rows):
    page_rows = [
        (page_id, url, is_bad, "mine", "mine")
        for page_id, (url, is_bad) in enumerate(rows)
    ]
    return spark.createDataFrame(
        page_rows, "page_id long, url string, bad boolean, verdict string, site string"
    )


def test_parses_urls_and_applies_rules_without_python_udfs(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(case[0], None) for case in CASES * 2]), URL_RULES
    )
    rows = (
        classified_df.orderBy("page_id")
        .select("url", "host", "path", "rule", "verdict", "site")
        .collect()
    )
    assert [tuple(row) for row in rows] == [(*case, "mine") for case in CASES * 2]
    assert not re.search(
        "Python|Arrow|Pandas",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_reputation_propagates_to_unlabelled_hosts_and_rules_take_precedence(
    spark, no_broadcasts
):
    rows = [(f"http://h{n % 3}.good{n % 20}.com/{n}", n % 11 == 0) for n in range(1200)]
    rows += [(f"http://h{n % 4}.spam.com/{n}", n % 13 > 0) for n in range(200)]
    expected = {
        "http://new.spam.com/": "block",
        "http://someone@h1.spam.com.:8080/": "block",
        "http://h1.spam.com/press/1": "allow",
        "http://new.good1.com/": "allow",
        "http://unknown.net/": "allow",
        "http://ab.org/c/d": "block",
    }
    rules = [
        UrlRule("allow", "spam.com", "/press/"),
        UrlRule("allow", "ab.org", "/"),
        UrlRule("block", "org", "/c/d"),
    ]
    rows += [("http://unlucky.good2.com/", True), *((url, None) for url in expected)]
    verdicts = {
        url: row["verdict"]
        for url, row in by_id(
            classify_urls(make_pages_df(spark, rows), rules), "url"
        ).items()
    }
    assert {url: verdicts[url] for url in expected} == expected
    assert {verdict for url, verdict in verdicts.items() if "good" in url} == {"allow"}


def test_registered_domains(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "www.shop.com": ("shop.com", "com"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.7": ("192.0.2.7", ""),
    }
    reputation_df = estimate_host_reputation(
        spark.createDataFrame(
            [(host, True) for host in expected], "host string, bad boolean"
        )
    )
    assert {
        row.host: (row.domain, row.suffix) for row in reputation_df.collect()
    } == expected


def test_empty_table(spark):
    assert classify_urls(make_pages_df(spark, [])).collect() == []
