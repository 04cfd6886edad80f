"""Allow and block rules for URLs, carried over to aliases by redirects and canonical links."""

from __future__ import annotations

import html as markup
import string
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.llm.storage import stored
from tablelab.sources.tables import read_table

#: (host, path, verdict)
DEFAULT_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                 ("com", "/fr/", "allow"), ("com", "/de/", "block")]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
#: Holds every match of the three above: none of them goes beyond a ``>``.
_TAGS = r"(?i)<(?:link|meta|base)\b[^>]*"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def plain_url(url: Column) -> Column:
    """One form for URLs that always lead to the same page.

    Scheme and host are lower-cased, a default port, the fragment and ``utm_``
    parameters are dropped, and an empty path is ``/``.  Texts without ``://`` only lose the latter two.
    """
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace(url, "(?s)#.*$", ""), r"(?<=[?&])utm_[^&]*(&|$)", ""), "[?&]$", "")
    server = F.regexp_extract(url, "(?s)^[^/?#]*://[^/?#]*", 0)
    rest = F.substring(url, F.length(server) + 1, F.length(url))
    plain = F.regexp_replace(F.regexp_replace(F.lower(server), "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.when(server == "", url).otherwise(F.concat(plain, F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest))))


def absolute_url(url: str, base: str, target: str) -> str | None:
    """Where ``target``, as written in the HTML of the page ``url`` with the base address ``base``, leads; None without a host."""
    target = markup.unescape(target)
    try:
        target = urljoin(urljoin(url, markup.unescape(base)), target)
    except ValueError:  # a malformed host, which nothing can be resolved against
        pass
    return target if "://" in target else None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` of the redirects and canonical links that pages declare.

    Targets are absolute: relative ones are resolved against the page's base
    address.  A URL is also linked to its own :func:`plain_url`, and targets
    are given in that form.
    """
    @F.pandas_udf("string")
    def resolved(url, base, target):
        return type(url)([absolute_url(u, b, t) if t else None for u, b, t in zip(url, base, target)], dtype=object)

    url = F.col(url_col)
    tags = F.array_join(F.regexp_extract_all(html_col, F.lit(_TAGS), F.lit(0)), ">")
    canonical, refresh = (resolved("url", F.regexp_extract("tags", _BASE, 1), F.regexp_extract("tags", link, 1)) for link in (_CANONICAL, _REFRESH))
    # A filter on addresses that aren't exploded yet would be moved ahead and work them out again.
    return (pages.where(url.isNotNull()).select(url.alias("url"), tags.alias("tags"))
            .select("url", plain_url(F.col("url")).alias("plain"), plain_url(canonical).alias("canonical"), plain_url(refresh).alias("refresh"))
            .select("url", F.explode(F.array("plain", "canonical", "refresh")).alias("target"))
            .where("target IS NOT NULL AND target != url"))


def matched_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule ``(id, rule, verdict)`` that fits each ``(id, host, path)``.

    A rule fits its host and all its subdomains if the path starts with the
    rule's.  Of equally long ones the first in order of the text wins, and allow before
    block.  Each row is looked up under every parent domain of its host.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = pages.select("id", "path", F.explode(parents).alias("host")).join(rules, "host").where(F.startswith("path", "prefix"))
    text = F.concat("host", "prefix")
    return (found.groupBy("id").agg(F.min(F.struct((-F.length(text)).alias("n"), text.alias("rule"), "verdict")).alias("m"))
            .select("id", "m.rule", "m.verdict"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every page.

    ``links`` holds pairs of URLs that lead to the same page; ``rules`` has
    ``(host, prefix, verdict)``.  A page's own rule decides.  Without one, the
    page is allowed if a rule allows any of its aliases, blocked if a rule
    blocks one, and allowed otherwise.  Null URLs have an empty host and path
    and are allowed.  Aliases are found as connected components, so decisions
    pass along chains of any length; targets that are no pages count as well.
    """
    urls = stored(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "urls")
    linked = connected_components(links)
    nodes = linked.select(F.col("node").alias("id"), host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path"))
    judged = matched_rules(nodes, rules)
    group = (linked.join(judged, linked.node == judged.id).groupBy("component").agg(F.min("verdict").alias("shared")))
    passed = linked.join(group, "component").select(F.col("node").alias("url"), "shared")
    parts = urls.select("id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = matched_rules(parts.select(F.struct("host", "path").alias("id"), "host", "path").distinct(), rules)
    own = own.select(F.col("id.host").alias("host"), F.col("id.path").alias("path"), "rule", "verdict")
    return (parts.join(own, ["host", "path"], "left").join(passed, "url", "left")
            .select("id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page, under the default rules and the links that pages declare."""
    pages = read_table(spark, base, "pages", ["page_id", "url", "html"])
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, prefix string, verdict string")
    return judge_urls(pages, page_links(pages), rules).withColumnRenamed("id", "page_id")
