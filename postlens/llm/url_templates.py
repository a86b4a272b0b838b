"""URL filter: curated rules first, then templates of paths learned for each host.

The paths of a host form a tree of segments. Segments that vary (numbers, identifiers) become
wildcards at once. Then, level by level, branches that differ in one segment only and whose
labelled pages are bad at a similar rate are merged into one wildcard branch, which also takes in
branches without labels. A template is rejected when its smoothed share of bad pages is high. It is
smoothed towards the share of the same template over all hosts, which alone judges a template
without labels on its host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.session import shared_dir
from postlens.sources.tables import read_table

ANY = "*"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of ``url``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), upper, lower)).withColumn(
        "path", F.regexp_extract(url, parts, 2)
    )


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, or null."""
    named, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        named = F.when(rule.fits(), rule.name).otherwise(named)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return pages.select("*", named.alias("rule"), verdict.alias("rule_verdict"))


def template_of(path: Column) -> Column:
    """Segments of ``path`` with the varying ones as wildcards: long hexadecimal names with a digit, and numbers."""
    name = r"^(?=[^.]*\d)[0-9a-fA-F-]{8,}(?=$|\.)"
    return F.transform(F.split(path, "/"), lambda s: F.regexp_replace(F.regexp_replace(s, name, ANY), r"\d+", ANY))


def _with_any(segments: str, place: int) -> Column:
    return F.transform(segments, lambda s, i: F.when(i == place, ANY).otherwise(s))


def reject_templates(
    labelled: DataFrame, prior_pages: float = 4.0, purity: float = 0.8, distance: float = 2.0
) -> DataFrame:
    """``host, template, rejected, purity`` for ``labelled(host, template, bad)``.

    ``bad`` is 1, 0 or null for pages without a label. Branches are merged at every level
    where labelled paths of a host differ. Two rates are similar if they are within ``distance`` standard
    errors. A branch starts from the bad share of its templates over all hosts, and that from the bad
    share of all labelled pages, each counted as ``prior_pages`` pages. Templates without a
    label on any host are not rejected.
    """
    counts = labelled.groupBy("host", "template").agg(
        F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    tree = counts.withColumn("merged", F.col("template")).checkpoint()
    # Only labelled templates of one host and one length can agree, and only where their segments differ.
    segments = tree.where("known > 0").select("host", F.size("template").alias("length"), F.posexplode("template").alias("place", "segment"))
    differ = segments.groupBy("host", "length", "place").agg((F.min("segment") != F.max("segment")).alias("differ")).where("differ")
    for place in sorted(r.place for r in differ.select("place").distinct().collect()):
        level = place + 1
        rest = _with_any("merged", place)
        nodes = tree.groupBy("host", "merged").agg(F.sum("known").alias("n"), F.sum("bad").alias("b"))
        nodes = nodes.where(F.size("merged") >= level).withColumn("parent", rest)
        siblings = Window.partitionBy("host", "parent")
        rate = F.sum("b").over(siblings) / F.sum("n").over(siblings)
        error = F.sqrt((rate * (1 - rate) + 0.01) / F.col("n"))
        similar = F.when(F.col("n") > 0, F.abs(F.col("b") / F.col("n") - rate) <= distance * error)
        nodes = nodes.withColumn("similar", similar)
        # One labelled branch says nothing about its siblings; two that agree do.
        agreeing = F.count(F.when(F.col("similar"), 1)).over(siblings)
        moves = nodes.withColumn("agreeing", agreeing).where("agreeing > 1 and coalesce(similar, true)")
        moves = moves.select("host", "merged", "parent")
        tree = tree.join(moves, ["host", "merged"], "left").select(
            "host", "template", "known", "bad", F.coalesce("parent", "merged").alias("merged")
        ).checkpoint()  # keeps the plan short
    prior = counts.agg((F.sum("bad") / F.sum("known")).alias("prior"))
    everywhere = tree.groupBy("template").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
    branches = tree.join(everywhere, "template").groupBy("host", "merged").agg(
        *[F.sum(c).alias(c) for c in ("known", "bad", "all_known", "all_bad")]
    )
    usual = (F.col("all_bad") + prior_pages * F.coalesce("prior", F.lit(0.0))) / (F.col("all_known") + prior_pages)
    share = (F.col("bad") + prior_pages * usual) / (F.col("known") + prior_pages)
    judged = branches.join(F.broadcast(prior)).withColumn("purity", share)
    judged = judged.withColumn("rejected", (F.col("all_known") > 0) & (F.col("purity") >= purity))
    return tree.drop("known", "bad").join(judged.select("host", "merged", "purity", "rejected"), ["host", "merged"])


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every row of ``pages``.

    A rule's verdict holds where one fits. Pages decided by rules are the labelled ones, from which
    templates are judged; a page no template rejects is allowed. Null urls and those without
    ``://`` have an empty host and path. Other columns are ignored; repeated rows stay.
    """
    shared_dir(pages.sparkSession)
    rows = with_rule(with_address(pages.select("page_id", "url")), rules).withColumn("template", template_of(F.col("path")))
    bad = F.when(F.col("rule_verdict") == "block", 1).when(F.col("rule_verdict") == "allow", 0)
    judged = reject_templates(rows.select("host", "template", bad.alias("bad")))
    method = F.when(F.coalesce("rejected", F.lit(False)), "block").otherwise("allow")
    return rows.join(judged, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", method).alias("verdict"), F.array_join("merged", "/").alias("template"), "purity"
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page's address."""
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.com", "/de/"),
        Rule("allow", "org", "/fr/"),
    ]
    return filter_urls(read_table(spark, tables_dir, "pages"), rules)
