"""URL filtering by host and path rules, carried over to redirect aliases.

A page whose address fits a rule gets the longest rule's verdict.  A page
without a rule may still be a known address under another name: redirects
and canonical links join addresses into components, and a component that
holds a blocked address is blocked, unless one of its addresses is
explicitly allowed.  Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?i)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)"""
REFRESH_TAG = r"""(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def label(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as struct (rule, verdict), null if none fits.

    Rules of equal length: allow before block, then by name.  The rules are
    a hand-kept list, each one branch of the expression.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.label), r.verdict, r.label))
    branches = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.label).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*branches, nothing)


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    # a path that ends in a dot step names a folder
    steps = F.when(last.isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    taken = F.aggregate(
        F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0))), F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def address(url: Column) -> Column:
    """One spelling for all that a server takes for the same address.

    The scheme and host lose their capitals, an empty path becomes ``/``, dot
    steps are taken, and the fragment, which never reaches a server, goes.
    """
    before = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path, query = url_path(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    whole = F.concat(F.translate(before, UPPER, LOWER), F.when(path == "", "/").otherwise(without_dots(path)), query)
    return F.when(before == "", url).otherwise(whole)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Alias edges (source, target) that pages state: canonical links and refresh redirects.

    Relative targets are resolved against the page's address.  Pages with a
    null address or text, or without such a tag outside comments, give no edge.
    """
    shown = F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")
    href = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
    moved = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
    targets = F.array(
        F.regexp_extract(F.regexp_extract(shown, CANONICAL_TAG, 1), href, 1),
        F.regexp_extract(F.regexp_extract(shown, REFRESH_TAG, 1), moved, 1),
    )
    found = pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).filter("target != ''")
    to, base = F.replace("target", F.lit("&amp;"), F.lit("&")), F.col("source")
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*[^?#]*)", 1), r"(?<!/)/[^/]*$", "")
    whole = (
        F.when(F.contains(to, F.lit("://")), to)
        .when(F.startswith(to, F.lit("//")), F.concat(scheme, to))
        .when(F.startswith(to, F.lit("/")), F.concat(origin, to))
        .when(F.startswith(to, F.lit("?")), F.concat(origin, url_path(base), to))
        .otherwise(F.concat_ws("/", folder, to))
    )
    return found.select(address(base).alias("source"), address(whole).alias("target"))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame, scratch: Scratch, url: str = "url"
) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``links`` (source, target) are redirects and canonical links between
    addresses.  A page without a rule takes its component's verdict: allow
    if any member address is allowed by a rule, else block if any is
    blocked, else allow.  Null, malformed and repeated addresses are judged
    like any other; existing columns of the new names are replaced.
    """
    own = matching_rule(url_host(F.col(url)), url_path(F.col(url)), rules)
    members = connected_components(links, scratch)
    named = members.withColumn(
        "decision", matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    )
    # 'allow' sorts before 'block', so the smallest decision is the one that wins
    decided = named.groupBy("component").agg(F.min("decision").alias("decision")).filter("decision is not null")
    aliases = members.join(decided, "component").select(
        F.col("node").alias("__address"), F.col("decision").alias("__inherited")
    )
    judged = pages.withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url)), "__own": own, "__address": address(F.col(url))}
    ).join(aliases, "__address", "left")
    return judged.withColumns(
        {"rule": F.col("__own.rule"), "verdict": F.coalesce("__own.verdict", "__inherited", F.lit("allow"))}
    ).drop("__own", "__address", "__inherited")
