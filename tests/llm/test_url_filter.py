import pytest

from roostline.llm.url_filter import ALLOW, BLOCK, Rule, canonical, declared_links, judge_urls
from pyspark.sql import functions as F

RULES = [Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "bad.org", "/"), Rule(ALLOW, "good.org", "/")]
SCHEMA = "page_id long, url string, html string, rule string"


def verdicts(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], SCHEMA)
    found = judge_urls(pages, spark.createDataFrame(list(links), "url string, target string"), RULES)
    return [tuple(r)[1:] for r in sorted(found.collect())]


def test_longest_rule_wins_on_host_and_path(spark):
    assert verdicts(spark, ["http://A.Example.NET/en/x?q#f", "http://example.net/de/", "http://example.net", "http://xnet/en/", "a://b.net/c://d", None, "no url"]) == [
        ("a.example.net", "/en/x", "example.net/en/", ALLOW),
        ("example.net", "/de/", "net/", BLOCK),
        ("example.net", "", None, ALLOW),
        ("xnet", "/en/", None, ALLOW),
        ("b.net", "/c://d", "net/", BLOCK),
        ("", "", None, ALLOW),
        ("", "", None, ALLOW),
    ]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://one.com/", "http://two.com/", "http://three.com/", "http://bad.org/a", "http://good.org/b", "http://one.com/"]
    links = [(urls[0], "http://hop.com/"), ("http://hop.com/", urls[3]), (urls[1], urls[3] + "x"), (urls[2], urls[4]), (urls[2], urls[3] + "y"), (None, urls[4])]
    assert [v[-1] for v in verdicts(spark, urls, links)] == [BLOCK, BLOCK, ALLOW, BLOCK, ALLOW, BLOCK]


@pytest.mark.parametrize("html, target", [
    ("<link rel='canonical' href='http://b.com/x'>", "http://b.com/x"),
    ('<LINK href="/y" rel=canonical>', "http://a.com/y"),
    ('<meta http-equiv="refresh" content="0; url=http://c.com/">', "http://c.com/"),
    ("<a href='http://d.com/'>", None),
    (None, None),
])
def test_links_declared_in_html(spark, html, target):
    pages = spark.createDataFrame([(1, "http://a.com/p", html, None)], SCHEMA)
    assert [r.target for r in declared_links(pages).collect()] == ([target] if target else [])


def test_ways_to_write_a_url_have_one_form(spark):
    urls = ["http://www.a.com/x/", "https://m.A.com/x.html#top", "https://a.com/x?utm_source=feed&ref=1", "https://a.com/x?ref=1&page=2", None]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical(F.col("url"))).collect()
    assert [r[0] for r in found] == ["https://a.com/x"] * 3 + ["https://a.com/x?page=2", None]


def test_no_pages(spark):
    assert verdicts(spark, []) == []
