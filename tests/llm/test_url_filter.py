import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import url_filter

URLS = [None, "", "no scheme", "http://", "http://A.Example.NET", "https://a.example.net/En?x=/en/", "HTTP://É.org/fr/x#y",
        "x://y://z/q", "http://h?p://q/r", "http://example.com/de/#", "ftp://u:p@Host:80/a/b?c", "http://a\nb/c\nd?e", "//host/path"]


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), re.match(r"[^?#]*", rest[len(host):])[0]


def test_host_and_path(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string")
    got = rows.select(url_filter.host(F.col("url")), url_filter.path(F.col("url"))).collect()
    assert list(map(tuple, got)) == list(map(plain_parts, URLS))


@pytest.mark.parametrize("host, path, rule", [
    ("example.net", "/en/a", "example.net/en/"), ("a.example.net", "/en", "net/"), ("example.net", "", None),
    ("anexample.net", "/en/", "net/"), ("x.org", "/fr/", "org/fr/"), ("x.org", "/de/", None), ("net", "/", "net/"), ("", "", None),
])
def test_longest_rule_wins(spark, host, path, rule):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    assert spark.range(1).select(url_filter.fitting_rule(F.lit(host), F.lit(path), rules)).first()[0] == rule


def test_links_spread_trust_and_distrust(spark):
    link = lambda *hosts: "".join(f'<a class=x HREF="https://{h}/p?q">x</a> <a href="/own">' for h in hosts)
    pages = [(1, "http://good.org/", link("Friend.com"), None), (2, "http://friend.com/", link("friend.com", "far.com"), None),
             (3, "http://bad.net/", "", None), (4, "http://farm.com/", link("bad.net"), None), (5, "http://owner.com/", link("farm.com"), None),
             (6, "http://far.com/", None, None), (7, None, link("bad.net"), None), (7, "http://alone.com", "", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, rule string")
    got = {r.host: r for r in url_filter.judge(table, {"good.org/": "allow", "bad.net/": "block"}, damping=0.5).collect()}
    assert {h: r.verdict for h, r in got.items()} == {
        "good.org": "allow", "friend.com": "allow", "far.com": "allow", "bad.net": "block", "farm.com": "block", "owner.com": "allow",
        "": "allow", "alone.com": "allow"}
    assert [got[h].trust for h in ("good.org", "friend.com", "far.com")] == [0.5, 0.25, 0.125]
    assert [got[h].distrust for h in ("bad.net", "farm.com", "owner.com")] == [0.5, 0.25, 0.125]
    assert url_filter.judge(table.where("false"), {"net/": "block"}).isEmpty()


def test_distrust_does_not_depend_on_other_links_to_a_blocked_host(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    pages = [(0, "http://bad.net/", ""), (1, "http://mixed.com/", link("bad.net", "one.com", "two.com"))]
    pages += [(k, f"http://farm{k}.com/", link("bad.net")) for k in range(2, 30)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge(table, {"bad.net/": "block"}).collect()}
    assert got == {k: "allow" if k == 1 else "block" for k in range(30)}


def test_ranks_settle(spark):
    """Against solving the equations directly, with a long ring of hosts among the links."""
    drawn, count = np.random.default_rng(5), 30
    links = np.zeros((count, count))
    links[np.arange(20), (np.arange(20) + 1) % 20] = 1
    links[drawn.integers(0, count, 40), drawn.integers(0, count, 40)] += 1
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    seeds = (drawn.random(count) < 0.2).astype(float)
    table = spark.createDataFrame([(f"h{i}", f"h{j}", float(share[i, j])) for i, j in zip(*np.nonzero(share))], "from string, to string, share double")
    start = spark.createDataFrame([(f"h{i}", float(s)) for i, s in enumerate(seeds)], "host string, seed double")
    got = {r.host: r["rank"] for r in url_filter.spread(table, start, 0.85, 1e-4).collect()}
    want = np.linalg.solve(np.eye(count) - 0.85 * share.T, 0.15 * seeds)
    assert [got[f"h{i}"] for i in range(count)] == pytest.approx(want.tolist(), abs=2e-3)
