"""URL rules and host scores against direct computation on links made up for the test."""

import pytest

from lifetide.llm import host_trust
from lifetide.llm.host_trust import Rule


def ranked(edges, seeds, damping, rounds):
    total = sum(seeds.values())
    start = {h: w / total for h, w in seeds.items()}
    score = dict(start)
    for _ in range(rounds):
        following = {h: (1 - damping) * s for h, s in start.items()}
        for (a, b), n in edges.items():
            out = sum(m for (x, _), m in edges.items() if x == a)
            following[b] = following.get(b, 0) + damping * score.get(a, 0) * n / out
        score = following
    return score


def test_scores_equal_a_direct_computation(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 5, ("d", "c"): 1}
    seeds = {"a": 3.0, "d": 1.0}
    got = host_trust.propagate(
        spark.createDataFrame([("k", a, b, n) for (a, b), n in edges.items()], "kind string, origin string, host string, links long"),
        spark.createDataFrame([("k", h, w) for h, w in seeds.items()], "kind string, host string, weight double"), 0.7, 12)
    assert {r.host: r.score for r in got.collect()} == pytest.approx(ranked(edges, seeds, 0.7, 12))


def test_rules_and_links_decide(spark):
    rules = (Rule("allow", "good.org"), Rule("block", "bad.net"), Rule("allow", "ok.bad.net", "/x/"))
    urls = [
        "http://Good.ORG/a?b#c", "https://s.good.org/", "http://good.org", "http://bad.net/x/", "http://ok.bad.net/x/1", "http://ok.bad.net/y",
        "http://friend.org/1", "http://farm.org/1", "http://alone.org/1", None, "no address", "x://notgood.org/a\nb", "http://friend.org/1",
    ]
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, trust string")
    links = spark.createDataFrame([("http://good.org/", "http://friend.org/"), ("http://farm.org/1", "http://bad.net/x/"), ("http://farm.org/1", None)], "source string, target string")
    got = {r.page_id: r for r in host_trust.judge_pages(pages, links, rules).collect()}
    assert len(got) == len(urls)
    assert [got[i].rule for i in range(6)] == ["good.org/", "good.org/", None, "bad.net/", "ok.bad.net/x/", "bad.net/"]
    assert [got[i].verdict for i in range(13)] == ["allow", "allow", "allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path) == ("good.org", "/a") and (got[10].host, got[10].path) == ("", "") and got[11].path == "/a\nb"
    assert host_trust.judge_pages(pages.limit(0), links.limit(0), rules).count() == 0


def test_links_of_pages(spark):
    html = """<p><a class="x" href="http://a.org/1?x=1">A</a><A HREF='https://b.org'>B</A><a href="/own">o</a><link href="http://c.org/">"""
    pages = spark.createDataFrame([("http://s.org/", html), ("http://t.org/", None)], "url string, html string")
    assert [tuple(r) for r in host_trust.page_links(pages).collect()] == [("http://s.org/", "http://a.org/1?x=1"), ("http://s.org/", "https://b.org")]


def test_only_links_in_pages_connect_hosts(spark, tmp_path):
    """Page numbers say nothing: 2 and 3 are judged by whom they link to."""
    rows = [
        (1, "http://a.net/es/1", "<p>no links</p>"), (2, "http://b.org/1", '<a href="/own">o</a>'),
        (3, "http://c.org/1", '<a href="http://a.net/es/1">A</a>'), (4, "http://d.org/1", None),
        (5, "http://a.net/en/1", "another path of a host with a blocked one"),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r.verdict for r in host_trust.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}
