"""Judge urls by host and path rules, and hosts without a rule by their links.

A rule names a host with all its subdomains and the beginning of a path; the
longest fitting rule decides. Elsewhere the links between hosts decide: trust
flows from hosts with allowed pages along their links, as in personalised
PageRank, and distrust flows from blocked hosts back to those that link to them,
as in PageRank over the reversed links.
Both flow until they have settled. A host is blocked if its distrust outweighs
its trust.

Defined results for odd input: a NULL url, or one without ``://``, has an empty
host and path, fits no rule and is allowed, as is every host that neither flow
reaches; repeated rows are judged alike; a NULL page has no links; an empty
table gives an empty result. Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.sources.sinks import scratch_folder, write_and_reload

#: (verdict, host and beginning of the path)
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Scores have settled when the rounds between two stored results change none of them by more than this share.
TOLERANCE = 1e-5
#: Scores are stored every so many rounds, which keeps the plan short.
STORED_ROUNDS = 5
#: Share of a score that follows links; the rest returns to the seeds.
DAMPING = 0.85
#: A host is blocked if at least this share of its trust and distrust is distrust.
MAX_DISTRUST_SHARE = 0.5
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _on_host(host: Column, name: str) -> Column:
    return (host == name) | host.endswith(f".{name}")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    fits = [(_on_host(host, text.partition("/")[0]) & path.startswith("/" + text.partition("/")[2]), text, verdict)
            for verdict, text in ordered]
    return (F.coalesce(*(F.when(fit, F.lit(text)) for fit, text, _ in fits)),
            F.coalesce(*(F.when(fit, F.lit(verdict)) for fit, _, verdict in fits)))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and how many there are."""
    found = F.explode(F.regexp_extract_all("html", F.lit(r"(?is)<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)"), 1))
    return (pages.select(url_host(F.col("url")).alias("source"), found.alias("link"))
            .select("source", url_host(F.col("link")).alias("target"))
            .where("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust by links, once settled: ``kind``, ``host`` and ``score``.

    ``links`` comes from :func:`host_links`; ``seeds`` has ``kind`` (trust or distrust) and ``host``. A host hands its
    trust on to those it links to, and its distrust back to those that link to it, each by their share of these links.
    The change is measured relative to each score, since verdicts compare the scores of one host; so distant hosts with
    small scores settle too.
    """
    spark = links.sparkSession
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "n"))
    total = ways.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    edges = write_and_reload(spark, ways.join(total, ["kind", "host"]).select(
        "kind", "host", "target", (F.col("n") / F.col("total")).alias("share")), scratch_folder(spark, "host-links"))
    # A blocked host is distrusted fully; a trusted one starts with what a random reader returns to it.
    home = write_and_reload(spark, seeds.select("kind", "host", F.when(F.col("kind") == "trust", 1 - DAMPING)
                                                .otherwise(1.0).alias("score")), scratch_folder(spark, "host-seeds"))
    scores, change = home, 1.0
    while change > tolerance:
        stored = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        for turn in range(STORED_ROUNDS):
            moved = edges.join(scores, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
            parts, sums = moved.unionByName(home), [F.sum("score").alias("score")]
            if turn == STORED_ROUNDS - 1:
                parts = parts.withColumn("before", F.lit(0.0)).unionByName(stored)
                sums.append(F.sum("before").alias("before"))
            scores = parts.groupBy("kind", "host").agg(*sums)
        scores = write_and_reload(spark, scores, scratch_folder(spark, "host-scores"))
        change = scores.where("score > 0").agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
        scores = scores.drop("before")
    return scores


def judge_hosts(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``host`` and its trust and distrust, for the hosts that links or rules reach."""
    hosts = (pages.select(url_host(F.col("url")).alias("host")).where("host <> ''")
             .union(links.select("target")).distinct())

    def named(verdict: str, whole: bool) -> Column:
        """Hosts that a rule of this verdict names; with ``whole``, only rules for all paths."""
        names = [text.partition("/")[0] for v, text in rules
                 if v == verdict and not (whole and text.partition("/")[2])]
        return reduce(Column.__or__, (_on_host(F.col("host"), name) for name in names), F.lit(False))

    # A rule for one section says little about the host; only rules for whole hosts spread distrust.
    kind = F.when(named("block", True), "distrust").when(named("allow", False), "trust")
    seeds = hosts.withColumn("kind", kind).where("kind IS NOT NULL")
    return spread(links, seeds).groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, links: DataFrame | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``links`` are those between hosts, as :func:`host_links` returns them; by default they are read from the pages.
    """
    spark = pages.sparkSession
    # Stored, so that the pages' texts are read once.
    links = write_and_reload(spark, host_links(pages) if links is None else links, scratch_folder(spark, "host-counts"))
    hosts = write_and_reload(spark, judge_hosts(pages, links, rules), scratch_folder(spark, "host-verdicts"))
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    bad = F.col("distrust") >= MAX_DISTRUST_SHARE * (F.col("trust") + F.col("distrust"))
    return rows.join(hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bad & (F.col("distrust") > 0), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
