"""Verdicts on web pages by their address: rules first, and for all others what the host's neighbours say.

Trust starts at the hosts of allowed pages and follows the links; distrust starts at the hosts of
blocked pages and goes against them, as who links to bad hosts is suspect. Both are personalised
PageRanks over one weighted edge for each pair of hosts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quench.llm.common import quoted
from quench.operators.joins import fits_broadcast, heavy_keys, join_unique
from quench.session import store

#: An address of another host in a link of a page.
LINK = r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^\s"'<>]+)"""
#: Rounds of propagation between two written tables.
ROUNDS_A_TABLE = 4


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return _part(url, 2)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)``: the addresses that each page links to, where they name a host."""
    link = F.explode(F.regexp_extract_all(F.col(quoted(html_col)), F.lit(LINK), F.lit(1)))
    found = pages.select(F.col(quoted(url_col)).alias("source"), link.alias("target"))
    return found.withColumn("target", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).otherwise(F.col("target")))


def host_edges(links: DataFrame) -> DataFrame:
    """``(source, target, links)``: how many links lead from one host to another."""
    hosts = links.select(host_of(F.col("source")).alias("source"), host_of(F.col("target")).alias("target"))
    return hosts.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, NULL where none does.

    ``rules`` has columns ``rule``, a host and a path such as ``example.org/en/``, and ``verdict``.
    A rule fits its host and all subdomains where the path starts with the rule's. Of equally long
    rules the first by name counts. The rules that fit one host's name are held in one list.
    """
    listed = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct((-F.length("rule")).alias("order"), F.col("rule").alias("name"), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "verdict").alias("r"),
    )
    by_domain = listed.groupBy("domain").agg(F.collect_set("r").alias("found"))
    names = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    asked = pages.select("host").distinct().select("host", F.explode(domains).alias("domain"))
    matched = join_unique(asked, by_domain, "domain", fits_broadcast(by_domain)).where("found is not null")
    by_host = store(matched.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("_found")), "host-rules")
    joined = join_unique(pages, by_host, "host", fits_broadcast(by_host))
    first = F.get(F.filter("_found", lambda r: F.col("path").startswith(r.path)), F.lit(0))
    return joined.withColumn("_found", first).select(*pages.columns, F.col("_found.name").alias("rule"), F.col("_found.verdict").alias("verdict"))


def spread_mass(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Personalised PageRank: ``(node, mass)`` of all nodes that the seeds' mass reaches.

    ``edges`` has ``source``, ``target`` and ``share``, the part of the source's mass that goes
    this way; ``seeds`` has ``node`` and ``mass``. What arrives at a node without edges ends there.
    """
    small = fits_broadcast(edges.select("target").distinct().union(seeds.select("node")).withColumn("mass", F.lit(0.0)))
    heavy = [] if small else heavy_keys(edges, "source")
    start = seeds.select("node", (F.col("mass") * (1 - damping)).alias("mass"))
    mass = start
    for done in range(1, rounds + 1):
        sent = join_unique(edges, mass.withColumnRenamed("node", "source"), "source", small, heavy).where("mass is not null")
        moved = sent.select(F.col("target").alias("node"), (F.col("mass") * F.col("share") * damping).alias("mass"))
        mass = moved.unionByName(start).groupBy("node").agg(F.sum("mass").alias("mass"))
        if done % ROUNDS_A_TABLE == 0 or done == rounds:
            mass = store(mass, "host-mass")
    return mass


def rate_hosts(edges: DataFrame, seeds: DataFrame, **options) -> DataFrame:
    """``(host, trust, distrust)`` from ``host_edges`` and ``(host, allowed, blocked)``, the pages of each host that rules decide."""
    # Both walks are one: a node is a host with the way that its mass goes.
    ways = (("trust", "source", "target", "allowed"), ("distrust", "target", "source", "blocked"))
    both, starts = [], []
    for way, start, end, count in ways:
        out = edges.groupBy(start).agg(F.sum("links").alias("_all"))
        shared = join_unique(edges, out, start, fits_broadcast(out))
        node = [F.concat(F.lit(way + " "), c).alias(n) for c, n in ((start, "source"), (end, "target"))]
        both.append(shared.select(*node, (F.col("links") / F.col("_all")).alias("share")))
        total = seeds.agg(F.sum(count)).first()[0] or 1
        starts.append(seeds.where(F.col(count) > 0).select(F.concat(F.lit(way + " "), "host").alias("node"), (F.col(count) / total).alias("mass")))
    mass = spread_mass(store(both[0].union(both[1]), "host-edges"), store(starts[0].union(starts[1]), "host-seeds"), **options)
    own = F.substring_index("node", " ", 1)
    sums = [F.sum(F.when(own == way, F.col("mass")).otherwise(0.0)).alias(way) for way, *_ in ways]
    return mass.groupBy(F.expr("substr(node, instr(node, ' ') + 1)").alias("host")).agg(*sums)


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url", **options) -> DataFrame:
    """Per page: its id, ``host``, ``path``, ``rule`` and ``verdict``, which is ``allow`` or ``block``.

    The longest rule that fits decides (see ``match_rules``). Without one, a host is blocked if more
    than ``threshold`` of the trust and distrust that reach it is distrust, and allowed if nothing
    reaches it. ``links`` has columns ``source`` and ``target``, addresses of pages; those within a
    host, repeated ones aside, count by their number. A NULL address, or one without ``://``, has an
    empty host and path and is allowed; repeated rows are judged alike; no pages give an empty table.
    """
    url = F.col(quoted(url_col))
    split = pages.select(F.col(quoted(id_col)).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = store(match_rules(split, rules), "ruled-pages")
    seeds = ruled.groupBy("host").agg(*(F.count_if(F.col("verdict") == v).alias(n) for v, n in (("allow", "allowed"), ("block", "blocked"))))
    rated = rate_hosts(store(host_edges(links), "links"), seeds.where("host <> ''"), **options)
    bad = store(rated.where(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("_rated")), "bad-hosts")
    judged = join_unique(ruled, bad, "host", fits_broadcast(bad))
    verdict = F.coalesce("verdict", "_rated", F.lit("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
