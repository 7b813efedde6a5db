"""URL filtering by rules, and by the company that hosts keep.

A short list of rules settles part of the pages. For the others, trust spreads from
the hosts that rules allow along their links, and distrust from the hosts that rules
block against the direction of links, since who links to a bad host is suspect. Both
are personalised PageRanks over the graph of hosts, computed side by side. A host is
suspect for its neighbours only: that a rule blocks one of its paths says nothing of the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.runtime import keep
from lifetide.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, lower-cased, up to the path; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    found = [
        F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: len(r.name), reverse=True)
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<name:string,verdict:string>"))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The absolute links of pages as (source, target) addresses; relative ones stay on their host."""
    targets = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col(url).alias("source"), F.explode(targets).alias("target"))


def host_edges(links: DataFrame) -> DataFrame:
    """Links between different hosts, counted."""
    return (
        links.select(host_of(F.col("source")).alias("source"), host_of(F.col("target")).alias("target"))
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target").agg(F.count("*").alias("links"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.7, rounds: int = 12) -> DataFrame:
    """Personalised PageRank of each ``kind`` of seeds, as (kind, host, score, received).

    received is the part of the score that came over links. edges: (kind, origin, host, links), seeds: (kind, host, weight). Weights are scaled
    to a sum of 1 for each kind. What a host without links holds ends there. After
    ``rounds`` steps a share of ``damping ** rounds`` is still under way.
    """
    out = edges.groupBy("kind", "origin").agg(F.sum("links").alias("all_links"))
    steps = keep(edges.join(out, ["kind", "origin"]).select("kind", "origin", "host", (damping * F.col("links") / F.col("all_links")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score"))
    start = start.checkpoint()
    base, scores = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"), F.lit(0.0).alias("received")), start
    for n in range(1, rounds + 1):
        moved = steps.join(scores.select("kind", F.col("host").alias("origin"), "score"), ["kind", "origin"])
        moved = moved.select("kind", "host", (F.col("share") * F.col("score")).alias("score")).withColumn("received", F.col("score"))
        scores = moved.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("received").alias("received"))
        if n % 4 == 0 or n == rounds:
            scores = scores.checkpoint()  # a lost executor then costs four steps at most
    steps.unpersist()
    return scores


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 1.0) -> DataFrame:
    """A verdict for the ``url`` of every page.

    Adds host, path, rule (the longest that fits, else null), trust, distrust and
    verdict: the rule's, or block if the distrust that other hosts pass on exceeds
    ``threshold`` times the host's trust, else allow. A host seeds either by the share of
    its pages that rules allow or block. Hosts that neither reaches, and pages without a host, are
    allowed. links: (source, target) addresses. Keeps all rows, repeated ones too;
    the added names replace columns of the table that have them.
    """
    added = ("host", "path", "rule", "trust", "distrust", "verdict")
    own = [c for c in pages.columns if c.lower() not in added]
    parts = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.count_if(F.col("rule.verdict") == verdict) / F.count("*")
    seeds = (
        judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
        .unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0")
    )
    edges = keep(host_edges(links))
    both = reduce(DataFrame.unionByName, [
        edges.select(F.lit("trust").alias("kind"), F.col("source").alias("origin"), F.col("target").alias("host"), "links"),
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("origin"), F.col("source").alias("host"), "links"),
    ])
    total = lambda kind, column: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0.0)).alias(kind)
    hosts = propagate(both, seeds).groupBy("host").agg(total("trust", "score"), total("distrust", "received"))
    edges.unpersist()
    found = judged.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return found.select(
        *own, "host", "path", F.col("rule.name").alias("rule"), "trust", "distrust",
        F.coalesce("rule.verdict", by_host).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict for every page, by the rules and the links that the pages hold."""
    pages = read_table(spark, folder, "pages")
    judged = judge_pages(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
