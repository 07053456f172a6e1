"""Allow and block URLs by rules, and carry blocks over to other addresses of the same page.

Redirects and canonical links say that two addresses are one page. They are edges of a graph
whose connected components are alias groups. A URL with a rule of its own keeps that verdict.
Any other takes its group's: allowed if a rule allows a member, else blocked if one is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import read, saved

#: verdict, host, start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\srel\s*=\s*["']?canonical["'\s/>])[^>]*?\shref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\shttp-equiv\s*=\s*["']?refresh["'\s/>])[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

#: How an ampersand is written in an attribute.
_AMPERSAND = "&(?:amp|AMP|#0*38|#[xX]0*26);"


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text from the first ``://`` to the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _node(url: Column) -> Column:
    """An address without scheme and fragment, as a hash; null where there is no host."""
    query = F.regexp_extract(url, _PARTS, 3)
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), path_of(url), query))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct ``(size, verdict, rule)``, or null.

    A rule fits its host and all hosts below it, if the path starts with the rule's. Of two
    rules with the same host and path, the one that allows wins.
    """
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(
        F.lit(len(h + p)).alias("size"), F.lit(verdict == "allow").alias("allows"), F.lit(h + p).alias("rule")))
        for verdict, h, p in rules]
    return F.array_max(F.array(*fits))


def _absolute(link: Column, url: Column) -> Column:
    """The address that ``link`` names on the page at ``url``."""
    site = F.concat(F.lit("http://"), host_of(url))
    return (F.when(link == "", None)
            .when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.regexp_replace(path_of(url), r"[^/]*$", ""), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` addresses of canonical links and of refresh redirects in ``html``."""
    links = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.select("url", F.explode(links).alias("link")).where("link != ''")
    found = found.withColumn("link", F.regexp_replace("link", _AMPERSAND, "&"))
    return found.select(F.col("url").alias("source"), _absolute(F.col("link"), F.col("url")).alias("target"))


def filter_urls(pages: DataFrame, links: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on each row of ``pages`` by ``rules`` and the alias groups of ``links``.

    ``pages`` has ``page_id`` and ``url``; ``links`` has ``source`` and ``target``, addresses of the same
    page. ``rules`` is a policy of up to some thousand entries, compiled into the plan. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, one row per input row.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    Links with a null or such an end are left out. Repeated rows are judged alike.
    """
    ends = saved(links.select("source", "target").where("source is not null and target is not null"), "page-links")
    edges = ends.select(_node(F.col("source")).alias("a"), _node(F.col("target")).alias("b"))
    groups = components(edges)
    judged = ends.select(F.explode(F.array("source", "target")).alias("url")).select(
        _node(F.col("url")).alias("node"), rule_for(host_of(F.col("url")), path_of(F.col("url")), rules)["allows"].alias("allows"))
    decided = judged.where("allows is not null").join(groups, "node").groupBy("root").agg(F.max("allows").alias("group_allows"))
    aliases = groups.join(decided, "root").select(F.col("node").alias("other"), "group_allows")

    url = F.col("url")
    own = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), _node(url).alias("node"))
    own = own.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    allows = F.coalesce("found.allows", "group_allows", F.lit(True))
    return own.join(aliases, own.node == aliases["other"], "left").select(
        "page_id", "host", "path", "found.rule", F.when(allows, "allow").otherwise("block").alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page, with the links that the pages themselves declare."""
    pages = read(spark, root, "pages")
    return filter_urls(pages, page_links(pages))
