"""Page verdicts against a plain matching of rules and a plain propagation over the links."""

import collections
import random
import re

import pytest

from quench.llm.urls import host_edges, judge_pages, page_links

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/fr": "block"}


def plain_split(url):
    before, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(host, path):
    fitting = []
    for rule in RULES:
        domain, _, rest = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest):
            fitting.append((-len(rule), rule))
    return min(fitting)[1] if fitting else None


def plain_verdicts(pages, links, rounds=6, damping=0.85):
    rules = {p: plain_rule(*plain_split(u)) for p, u in pages}
    edges = collections.Counter()
    for a, b in links:
        a, b = plain_split(a)[0], plain_split(b)[0]
        if a and b and a != b:
            edges[a, b] += 1
    reached = {}
    for way, verdict in ((1, "allow"), (-1, "block")):
        seeds = collections.Counter(plain_split(u)[0] for p, u in pages if RULES.get(rules[p]) == verdict)
        total, out = sum(seeds.values()), collections.Counter()
        turned = {pair[::way]: n for pair, n in edges.items()}
        for (a, _), n in turned.items():
            out[a] += n
        start = {h: (1 - damping) * n / total for h, n in seeds.items()}
        mass = start
        for _ in range(rounds):
            arrived = collections.defaultdict(float, start)
            for (a, b), n in turned.items():
                arrived[b] += damping * mass.get(a, 0) * n / out[a]
            mass = arrived
        reached[verdict] = mass
    found = {}
    for p, u in pages:
        host = plain_split(u)[0]
        bad, good = reached["block"].get(host, 0), reached["allow"].get(host, 0)
        found[p] = RULES[rules[p]] if rules[p] else "block" if bad > 0.5 * (good + bad) else "allow"
    return {p: (*plain_split(u), rules[p], found[p]) for p, u in pages}


@pytest.mark.parametrize("limit", [None, 0])
def test_page_verdicts(spark, monkeypatch, limit):
    if limit == 0:  # all joins by shuffle
        monkeypatch.setattr("quench.llm.urls.fits_broadcast", lambda table: False)
    rng = random.Random(1)
    hosts = ["a.net", "Example.NET", "x.example.com", "a.org", "b.a.org", "c.io", "d.io", "e.io", "f.io", "net", "anet", "g.io:80", "é.io"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/fr/x', '/en/1?q=/de/', '/de/#top', '?a://b.net/', '/EN/'])}" for _ in range(120)]
    pages = list(enumerate([None, "", "no address", "://", "x://y\n/z", *urls, *urls[:20]]))
    links = [(a, b) for a, b in zip(rng.choices(urls, k=60), rng.choices(urls, k=60))] + [(None, urls[0]), (urls[1], None), (urls[2], "x")]
    table = spark.createDataFrame([(p, u, "z", "z") for p, u in pages], "page_id long, url string, verdict string, host string")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    found = judge_pages(table, spark.createDataFrame(links, "source string, target string"), rules, rounds=6).collect()
    assert len(found) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in found} == plain_verdicts(pages, links)


def test_links_and_empty_tables(spark):
    html = """<a href="http://B.org/x">b</a> <A class=x HREF='//c.org'>c</A> <a href="/own">own</a> <a href=https://b.org>b</a> <a href="http://a.org/">a</a>"""
    pages = spark.createDataFrame([("http://a.org/", html), ("http://a.org/2", None), (None, html)], "url string, html string")
    found = sorted(map(tuple, host_edges(page_links(pages)).collect()))
    assert found == [("a.org", "b.org", 2), ("a.org", "c.org", 1)]
    none = pages.selectExpr("1L AS page_id", "url").where("false")
    links = spark.createDataFrame([], "source string, target string")
    assert judge_pages(none, links, spark.createDataFrame([], "rule string, verdict string")).count() == 0
    alone = judge_pages(pages.selectExpr("1L AS page_id", "url"), links, spark.createDataFrame([], "rule string, verdict string"))
    assert {r.verdict for r in alone.collect()} == {"allow"}
