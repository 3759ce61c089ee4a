"""Filtering web pages by rules on their address and by the links between hosts.

Rules judge the addresses they fit.  For the other pages their host decides:
trust spreads along links from hosts with allowed pages, and distrust spreads
against the links from hosts with blocked pages, since a host answers for what
it links to.  Trust is a personalised PageRank, divided among the hosts that a
host links to.  Distrust is averaged over a host's own links, so it stays the
same however many others link to a blocked host.  Both are computed by joining
host links with the ranks of the round before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Links with a host of their own; others stay on the page's host.
LINKS = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (host and path together) that fits, or null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def spread(links: DataFrame, seeds: DataFrame, damping: float, exact: float) -> DataFrame:
    """(host, rank): what spreads from ``seeds`` (host, seed) over ``links`` (from, to, share).

    A host's rank is (1 - damping) times its seed, plus damping times what its
    neighbours pass on.  It has settled when no host's rank grew by more than ``exact`` in a round.
    """
    start = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))
    ranks, grown = start, 0.0 if links.isEmpty() else 1.0
    while grown > exact:
        passed = (ranks.join(links, ranks["host"] == links["from"])
                  .select(F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")))
        before = ranks.withColumnRenamed("rank", "before")
        ranks = staged(start.unionByName(passed).groupBy("host").agg(F.sum("rank").alias("rank")), "links")
        grown = ranks.join(before, "host", "left").agg(F.max(F.col("rank") - F.coalesce("before", F.lit(0.0)))).first()[0] or 0.0
    return ranks


def shares(links: DataFrame) -> DataFrame:
    """Links from ``source`` to ``target``, each with its share of the source's links."""
    total = links.groupBy("source").agg(F.sum("links").alias("total"))
    return staged(links.join(total, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share")), "links")


def judge(pages: DataFrame, rules: dict[str, str], damping: float = 0.85, exact: float = 1e-4,
          threshold: float = 0.5) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): host, path, rule, verdict, trust, distrust.

    ``rules`` maps host and path (``example.org/a/``) to ``allow`` or
    ``block``; the longest that fits decides.  Other pages are blocked if their
    host's distrust exceeds its trust and reaches ``threshold`` times what a
    host with only blocked pages has from itself; else they are allowed.  A
    host's seed is the share of its pages that rules block (or allow), in which
    repeated rows count each time.  Null
    addresses and those without ``://`` have an empty host, which has no links.
    """
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    blocking = [name for name, verdict in rules.items() if verdict == "block"]
    ruling = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    known = (pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
             .withColumn("rule", rule).withColumn("ruling", ruling))
    share = lambda verdict: F.avg(F.when(F.col("ruling") == verdict, 1.0).otherwise(0.0))
    seeds = staged(known.where("host <> ''").groupBy("host").agg(share("allow").alias("allow"), share("block").alias("block")), "links")
    target = F.explode(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1)))
    links = pages.select(host(F.col("url")).alias("source"), target.alias("target")).withColumn("target", F.translate("target", UPPER, LOWER))
    links = shares(staged(links.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links")), "links"))
    trust = spread(links.selectExpr("source as from", "target as to", "share"), seeds.select("host", F.col("allow").alias("seed")), damping, exact)
    distrust = spread(links.selectExpr("target as from", "source as to", "share"), seeds.select("host", F.col("block").alias("seed")), damping, exact)
    hosts = staged(trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full"), "links")
    trusted, distrusted = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    bad = (distrusted > trusted) & (distrusted >= threshold * (1 - damping))
    return known.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        trusted.alias("trust"), distrusted.alias("distrust"))
