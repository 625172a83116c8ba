"""URL filtering by allow and block rules that hold for redirects and aliases too, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.llm.components import connected

#: (verdict, rule); a rule is a host and the start of a path.
Rule = tuple[str, str]

_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"""(?is)\brel\s*=\s*["']?canonical\b"""
_REFRESH = r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""
_TARGET = r"""(?is)\b(?:href\s*=|url\s*=)\s*["']?([^"'\s>]+)"""

_BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(size, rule, verdict), or null.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Rules are looked up by the endings of the host, so a row's work
    doesn't grow with their number.  The list is part of the query plan and
    thus meant for rules that people write.
    """
    parts = sorted((r.partition("/")[0].lower(), "/" + r.partition("/")[2], r, v) for v, r in rules)
    entries = []
    for name, own in groupby(parts, key=lambda p: p[0]):
        fits = [F.struct(F.lit(len(r)).alias("size"), F.lit(p).alias("path"), F.lit(r).alias("rule"), F.lit(v).alias("verdict"))
                for _, p, r, v in own]
        entries += [F.lit(name), F.array(*fits)]
    by_host = F.create_map(*entries)
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = F.flatten(F.filter(F.transform(endings, lambda e: F.try_element_at(by_host, e)), lambda r: r.isNotNull()))
    return F.array_max(F.filter(found, lambda r: F.startswith(path, r["path"])))


def without_dots(path: Column) -> Column:
    """The path without ``.`` and ``..`` segments."""
    parts = F.split(path, "/")
    step = lambda kept, part: (F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
                               .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), step)
    folder = F.when(F.element_at(parts, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(F.contains(path, F.lit("/.")), F.concat(F.lit("/"), F.array_join(F.concat(kept, folder), "/"))).otherwise(path)


def resolve(target: Column, base: Column) -> Column:
    """The absolute url that ``target`` means on a page at ``base``; null if either is none."""
    site = F.regexp_extract(base, r"(?s)^([^/?#]+://[^/?#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(url_path(base), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    return (
        F.when(F.regexp_like(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), F.when(F.contains(target, F.lit("://")), target))
        .when((target == "") | (site == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(site, "^([^/]*)", 1), target))
        .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_replace(base, "(?s)#.*", ""), target))
        .when(F.startswith(target, F.lit("?")), F.concat(site, url_path(base), target))
        .otherwise(F.concat(site, without_dots(F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and meta refresh in the pages' html.

    Relative targets are resolved against the page's ``base`` element, if it has one, and its url.
    """
    tags = F.filter(F.regexp_extract_all("html", F.lit(_TAG), F.lit(0)),
                    lambda t: F.regexp_like(t, F.lit(_CANONICAL)) | F.regexp_like(t, F.lit(_REFRESH)))
    return (
        pages.where(F.regexp_like("html", F.lit("(?i)canonical|refresh")))
        .select("url", F.regexp_extract("html", _BASE, 1).alias("base"), F.explode(tags).alias("tag"))
        .select("url", F.coalesce(resolve(F.col("base"), F.col("url")), "url").alias("base"),
                F.replace(F.regexp_extract("tag", _TARGET, 1), F.lit("&amp;"), F.lit("&")).alias("target"))
        .select("url", resolve(F.col("target"), F.col("base")).alias("target"))
        .where("target is not null")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """Allow or block every page's url, following redirects and canonical links between urls.

    A url's own longest rule decides first.  A url without one shares the
    fate of its aliases, that is, of all urls it is connected with over
    ``links`` (url, target) in either direction: allowed if a rule allows
    any of them, else blocked if a rule blocks any, else ``default``.

    Returns page_id, host, path, rule (null if none fits) and verdict, one
    row per input row; null urls have an empty host and path.  Without
    ``links``, those in the pages' html are used.  Urls are compared
    without their fragment.
    """
    bare = lambda c: F.regexp_replace(c, "(?s)#.*", "")
    links = page_links(pages) if links is None else links
    edges = links.select(bare("url").alias("url"), bare("target").alias("target"))
    alias = connected(edges, "url", "target")
    members = alias.union(alias.select("root", "root").distinct())
    rule = lambda url: matching_rule(url_host(url), url_path(url), rules)
    fates = members.groupBy("root").agg(F.min(rule(F.col("node"))["verdict"]).alias("fate"))  # allow < block
    inherited = members.join(fates.where("fate is not null"), "root").select(F.col("node").alias("_url"), "fate")

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          bare("url").alias("_url"), rule(F.col("url")).alias("own"))
    return judged.join(inherited, "_url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "fate", F.lit(default)).alias("verdict"))
