"""Url filter: explicit rules first, then trust that spreads over links between hosts.

Trust flows along links from hosts that the rules allow, and distrust flows against
them from hosts that the rules block, as a site that links to bad ones is suspect
itself. Both are personalised PageRank vectors over the same edge table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def _ascii_lower(x: Column) -> Column:
    return F.translate(x, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for a null one and one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def best_rule(host: Column, path: Column, rules: list[UrlRule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # longer rules go outside, so they win
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` once per pair of different hosts, from absolute links in ``html``."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(links)).alias("target"))
    return found.withColumn("target", _ascii_lower(F.col("target"))).where("source != target AND source != ''").distinct()


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
              max_steps: int = 50, steps_per_write: int = 4) -> DataFrame:
    """``(kind, host, received)``: personalised PageRank that links bring to each host.

    ``edges`` has ``kind``, ``source`` and ``target``; ``seeds`` has ``kind``, ``host`` and ``mass``, which add up
    to 1 per kind. ``received`` leaves out a seed's own mass. Steps end once what still
    moves is below ``tolerance`` of all mass; damping bounds their number.
    """
    fanout = edges.groupBy("kind", "source").agg(F.count("*").alias("fanout"))
    links = cut_lineage(edges.join(fanout, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (damping / F.col("fanout")).alias("weight")))
    moving, parts = seeds.select("kind", "host", "mass"), []
    for step in range(1, max_steps + 1):
        moving = (moving.join(links, ["kind", "host"]).groupBy("kind", F.col("target").alias("host"))
                  .agg(F.sum(F.col("mass") * F.col("weight")).alias("mass")))
        if step % steps_per_write == 0 or step == 1:
            moving = cut_lineage(moving)
        parts.append(moving)
        if (step % steps_per_write == 0 or step == 1) and (moving.agg(F.sum("mass")).first()[0] or 0) < tolerance:
            break
    total = parts[0]
    for part in parts[1:]:
        total = total.unionAll(part)
    return total.groupBy("kind", "host").agg(F.sum("mass").alias("received"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], threshold: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)``, one row per page.

    The longest rule that fits a url decides. Any other url follows its host: it is blocked if
    distrust makes up over ``threshold`` of the trust and distrust that links bring to
    the host. What a rule says about a host's own pages doesn't count there, as it names the
    pages it means. A host that no link path joins to a seed is allowed. Null urls have an
    empty host and are allowed; null html has no links. Repeated rows are judged alike, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = best_rule(F.col("host"), F.col("path"), rules)
    ruled = split.drop("html").withColumns({"rule": rule, "said": verdict})
    edges = cut_lineage(host_links(split))
    allowed = F.avg((F.coalesce("said", F.lit("")) == "allow").cast("double"))
    blocked = F.avg((F.coalesce("said", F.lit("")) == "block").cast("double"))
    hosts = ruled.groupBy("host").agg(allowed.alias("trust"), blocked.alias("distrust"))
    long = cut_lineage(hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "mass")).where("mass > 0"))
    totals = {r["kind"]: r["total"] for r in long.groupBy("kind").agg(F.sum("mass").alias("total")).collect()}
    total = F.when(F.col("kind") == "trust", totals.get("trust", 1.0)).otherwise(totals.get("distrust", 1.0))
    both = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("source"), F.col("target").alias("target")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target")))).alias("e")).select("e.*")
    received = propagate(both, long.withColumn("mass", F.col("mass") / total))
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("received"))), F.lit(0.0)).alias(kind)
    scores = received.groupBy(F.col("host").alias("scored_host")).agg(amount("trust"), amount("distrust"))
    suspect = F.coalesce(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")), F.lit(False))
    return ruled.join(scores, F.col("host") == F.col("scored_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
