"""Judging pages by url rules and, where none fits, by the company their host keeps.

Hosts form a graph: links between their pages, and each host with the domain above
it. Trust flows from hosts whose pages the rules allow along the edges, distrust
from hosts whose pages they block against them (who links to a bad host is
suspicious), each as a personalised PageRank. A host with more distrust than trust
is blocked.

Edges are counted per pair of hosts before they are joined, so a host with many
pages costs no more than its distinct neighbours.

Defined cases: a url that is null or has no ``://`` has an empty host and path and
is allowed; null html has no links; repeated pages are each judged; hosts without
any score are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import stage

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
STEPS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(prefix))
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(node, to, weight) between different hosts, from links and from domains."""
    hosts = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    links = hosts.select("host", F.translate("to", UPPER, LOWER).alias("to"))
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = pages.select("host", above.alias("to")).distinct().where("to <> ''")
    down = up.select(F.col("to").alias("host"), F.col("host").alias("to"))
    every = links.unionByName(up).unionByName(down).where("host <> to")
    return every.groupBy(F.col("host").alias("node"), "to").agg(F.count("*").cast("double").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(node, score): personalised PageRank from ``seeds`` (node, seed)."""
    total = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    shares = stage(edges.join(total, "node").select("node", "to", (F.col("weight") / F.col("total")).alias("share")), "host-shares")
    score = seeds.withColumnRenamed("seed", "score")
    base = seeds.select("node", ((1 - DAMPING) * F.col("seed")).alias("score"))
    for step in range(STEPS):
        passed = shares.join(score, "node").select(F.col("to").alias("node"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        score = passed.unionByName(base).groupBy("node").agg(F.sum("score").alias("score"))
        if step % 5 == 4:
            score = stage(score, "host-scores")
    return score


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of each page with columns page_id, url and html."""
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    edges = stage(host_edges(split), "host-edges")
    ruled = split.drop("html").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_verdict = ruled.where("found is not null").groupBy(F.col("host").alias("node"), "found.verdict").agg(F.count("*").alias("n"))
    all_pages = by_verdict.groupBy("verdict").agg(F.sum("n").alias("total"))
    seeds = by_verdict.join(all_pages, "verdict").select("node", "verdict", (F.col("n") / F.col("total")).alias("seed"))
    of = lambda verdict: seeds.where(F.col("verdict") == verdict).select("node", "seed")
    back = edges.select(F.col("to").alias("node"), F.col("node").alias("to"), "weight")
    trust = spread(edges, of("allow")).select(F.col("node").alias("host"), F.col("score").alias("trust"))
    distrust = spread(back, of("block")).select(F.col("node").alias("host"), F.col("score").alias("distrust"))
    scores = trust.join(distrust, "host", "full")
    judged = ruled.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
    method = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", method).alias("verdict")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict, "trust", "distrust")


def url_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page, and the rule or host scores behind it."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"))
