"""URL filtering by host and path rules that also reach the aliases of a URL.

URLs that redirect to each other, or name the same canonical URL, are one page.
Connected components over these links carry a block from one URL to all its
aliases, unless a rule explicitly allows one of them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline.llm.components import connected_components

ALLOW = "allow"
BLOCK = "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or end, with A-Z lower-cased."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the ways to write a URL: https, no ``www.`` or ``m.``, tracking parameters, fragment or page suffix."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?|/index\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(url.contains("://"), F.concat(F.lit("https://"), host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def declared_links(pages: DataFrame) -> DataFrame:
    """(url, target): where the HTML of a page redirects, and the canonical URL that it declares."""
    attribute = r"""["']?([^"'\s>]+)"""
    patterns = (
        rf"""(?is)<link\b[^>]*?\brel=["']?canonical\b[^>]*?\bhref={attribute}""",
        rf"""(?is)<link\b[^>]*?\bhref={attribute}[^>]*?\brel=["']?canonical\b""",
        rf"""(?is)<meta\b[^>]*?\bhttp-equiv=["']?refresh\b[^>]*?\burl={attribute}""",
    )
    found = F.explode(F.array(*[F.regexp_extract("html", pattern, 1) for pattern in patterns])).alias("target")
    site = F.regexp_extract("url", "^(.*?://[^/?#]*)", 1)
    absolute = F.when(F.col("target").startswith("/"), F.concat(site, "target")).otherwise(F.col("target"))
    return pages.where("html is not null").select("url", found).select("url", absolute.alias("target")).where(F.col("target").contains("://"))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest rule that fits each URL, if any; of equally long ones, an allowing one."""
    labels = F.split(host_of(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = urls.select("url", path_of(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host"))
    fits = split.join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == ALLOW).alias("allows"), rule.alias("rule"), "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict), one row per row of ``pages``.

    ``links`` has (url, target) for redirects and canonical links; either end
    may lie outside ``pages``. A URL that a rule fits takes that rule's verdict.
    Any other is blocked if a rule blocks one of its aliases and none allows
    one, and allowed otherwise. A null URL, or one without ``://``, has an empty
    host and path and is allowed. Other columns are ignored.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules], "verdict string, host string, path string")
    own = pages.select("url", F.col("url").alias("target"))
    aliases = connected_components(links.select("url", "target").unionAll(own), "url", "target").withColumnRenamed("node", "url")
    judged = aliases.join(matched_rules(aliases.select("url"), table), "url", "left")
    has = lambda verdict: F.coalesce(F.bool_or(F.col("verdict") == verdict), F.lit(False))
    spread = judged.groupBy("component").agg((has(BLOCK) & ~has(ALLOW)).alias("blocked"))
    verdicts = judged.join(spread, "component").select("url", "rule", F.coalesce("verdict", F.when(F.col("blocked"), BLOCK)).alias("verdict"))
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    )
