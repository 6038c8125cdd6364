"""URL filters whose decisions hold for every alias of an address.

Rules name a host and a path prefix; the longest that fits decides. Redirects
and canonical links are edges of a graph over addresses. A page that no
rule fits takes the decision of its connected component: allowed if any alias is
explicitly allowed, else blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.components import connected_components
from quartier.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Links in a page that name its own address or where it moved.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^\s"'>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^\s"'>]+)"""
#: The address that a page's relative links start from, if it is not the page's own.
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^\s"'>]+)"""
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def exact_address(url: Column) -> Column:
    """What a url asks its host for: the host in lower case and no fragment, but the query as it is."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    return F.concat(F.translate(F.regexp_extract(whole, r"(?s)^(.*?://[^/?]*)", 1), UPPER, LOWER), F.regexp_replace(whole, r"(?s)^.*?://[^/?]*", ""))


def plain_address(url: Column) -> Column:
    """One spelling for an address: no scheme, mobile or www host, tracking query, fragment, ``.html`` or last slash."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m|amp)\.(?=.*\.)", "")
    path = F.regexp_replace(path_of(url), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)(\?[^#]*)", 1), TRACKING, ""), r"[?&]+$", "")
    return F.concat(host, path, query)


def resolved(base: Column, target: Column) -> Column:
    """The address that a link to ``target`` leads to from ``base``, as browsers read it, without ``.`` and ``..`` in its path."""
    path = path_of(base)
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    whole = (
        F.when(target.rlike(SCHEME), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.rlike(r"^(?:#|$)"), F.concat(F.regexp_extract(base, r"(?s)^([^#]*)", 1), target))
        .otherwise(F.concat(site, F.regexp_extract(path, r"(?s)^(.*/)", 1), F.when(path.contains("/"), "").otherwise("/"), target)))
    parts = F.split(F.regexp_replace(path_of(whole), r"(/\.\.?)$", "$1/"), "/", -1)
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(part)))))
    return F.when(path_of(whole).contains("/."), F.concat(
        F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(kept, "/"), F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1))).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of the canonical links and redirects that pages (url, html) declare, relative ones in full."""
    targets = F.filter(F.array(*(F.regexp_extract("html", p, 1) for p in (CANONICAL, REFRESH))), lambda t: t != "")
    declared = pages.where("url is not null").where(F.col("html").rlike(CANONICAL) | F.col("html").rlike(REFRESH)).select(
        F.col("url").alias("from_url"), resolved(F.col("url"), F.regexp_extract("html", BASE, 1)).alias("base"), F.explode(targets).alias("target"))
    return declared.select("from_url", resolved(F.col("base"), F.col("target")).alias("to_url")).where(F.col("to_url").rlike(SCHEME + "//"))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, address: Callable[[Column], Column] = exact_address) -> DataFrame:
    """One row for each distinct url: url, host, path, rule, verdict (``allow`` or ``block``).

    ``urls`` has a column url; ``rules`` (host, path, action) fit their host and its
    subdomains where the path starts with theirs, and the longest wins, ``block``
    before ``allow`` among equals; ``rule`` shows it as host and path. ``links``
    (from_url, to_url) join aliases. Urls of one ``address`` are the same page; ``plain_address``
    also takes mobile hosts, tracking queries and the like for spellings of one address, which is a guess. A null url is a row with empty host and path,
    no rule and no aliases. Other columns are ignored.
    """
    found = urls.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = stored(_with_rule(found, rules), "urls")
    node = lambda c: F.when(F.col(c).contains("://"), F.xxhash64(address(F.col(c))))
    groups = connected_components(links.select(node("from_url").alias("a"), node("to_url").alias("b")))
    placed = stored(ruled.withColumn("node", node("url")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node"), "aliases")
    shared = placed.where("component is not null and action is not null").groupBy("component").agg(
        F.when(F.bool_or(F.col("action") == "allow"), "allow").otherwise("block").alias("of_aliases"))
    return placed.join(shared, "component", "left").select(
        "url", "host", "path", "rule", F.coalesce("action", "of_aliases", F.lit("allow")).alias("verdict"))


def _with_rule(found: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each suffix of the host among the rules and keep the longest rule whose path fits."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    r = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action").distinct()
    fitting = (
        found.select("url", "path", F.explode(suffixes).alias("rule_host")).join(r, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url").agg(F.max(F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("length"), "action", F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    )
    return found.join(fitting, "url", "left").select("url", "host", "path", "best.rule", "best.action")
