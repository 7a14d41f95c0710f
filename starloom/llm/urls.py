"""Allowing or blocking pages by their address.

Stated rules come first; the longest that fits decides. Where none fits, the
address is judged by its path template. The templates of a host form a tree
over path segments, as deep as labels tell pages apart. Segments with digits
count as one branch, and sibling branches whose pages are labelled alike become
a wildcard; a branch that differs significantly keeps its name. A template is blocked if most of its
labelled pages are bad, the host's few labels being evened out by the share of
bad pages overall.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: A branch keeps its name if it differs from its siblings by what would be this many standard errors.
DIFFERENT = 3.0
#: Labelled pages that the overall share of bad pages counts as, in every template.
SMOOTHING = 10
MAX_BAD_SHARE = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else NULL. A rule also fits all subdomains."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _shape(path: Column) -> Column:
    """The path segments, with ``#`` for those that hold a digit."""
    found = F.filter(F.split(path, "/"), lambda segment: segment != "")
    return F.concat_ws("/", F.transform(found, lambda segment: F.when(segment.rlike(r"\d"), "#").otherwise(segment)))


def _fit(bad: Column, labelled: Column) -> Column:
    """Log-likelihood of so many bad pages at their own share."""
    good = labelled - bad
    return (F.when(bad > 0, bad * F.log(bad / labelled)).otherwise(0)
            + F.when(good > 0, good * F.log(good / labelled)).otherwise(0))


def template_shares(shapes: DataFrame) -> DataFrame:
    """``shapes`` with its smoothed share of bad pages, ``_share``, taken over the ``template`` it falls into.

    ``shapes`` has one row for each ``host`` and path ``_shape``, with the
    number of ``labelled`` and ``bad`` pages.
    """
    total = shapes.agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).first()
    overall = total["bad"] / total["labelled"] if total["labelled"] else 0.0
    segments = F.split("_shape", "/")
    shapes = shapes.withColumn("template", F.col("host"))
    level = 0
    while True:
        # Below a template whose labels are all equal no branch can differ.
        depth = F.max(F.when((F.col("labelled") > 0) & (F.col("_shape") != ""), F.size(segments)))
        mixed = (shapes.groupBy("template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("x"), depth.alias("depth"))
                 .where((F.col("x") > 0) & (F.col("x") < F.col("n")) & (F.col("depth") > level)))
        if mixed.isEmpty():
            break
        shapes = shapes.withColumn("_segment", F.coalesce(F.get(segments, F.lit(level)), F.lit("")))
        branches = shapes.groupBy("template", "_segment").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("x"))
        siblings = branches.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("x").alias("all_x"))
        n, x, all_n, all_x = map(F.col, ("n", "x", "all_n", "all_x"))
        apart = 2 * (_fit(x, n) + _fit(all_x - x, all_n - n) - _fit(all_x, all_n))
        names = branches.join(siblings, "template").select(
            "template", "_segment", F.when(apart > DIFFERENT ** 2, F.col("_segment")).otherwise("*").alias("_name"))
        shapes = (shapes.join(names, ["template", "_segment"])
                  .withColumn("template", F.concat_ws("/", "template", "_name")).drop("_segment", "_name").checkpoint())
        level += 1
    shares = shapes.groupBy("template").agg(
        ((F.sum("bad") + SMOOTHING * F.lit(overall)) / (F.sum("labelled") + SMOOTHING)).alias("_share"))
    # Wildcards at the end stand for any number of segments.
    return shapes.join(shares, "template").select(
        "host", "_shape", "_share", F.regexp_replace("template", r"(/\*)*$", "").alias("_named")).select(
        "host", "_shape", "_share", F.concat("_named", F.lit("/*")).alias("template"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, the ``template`` and the ``verdict``.

    ``pages`` has a column ``bad``: 1 or 0 for labelled pages, NULL for others.
    An address that is NULL or has no ``://`` has an empty host and path and is
    judged with the others of that kind. Without labels all is allowed that no
    rule blocks.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    split = pages.withColumns({"host": host, "path": path})
    split = split.withColumn("_shape", _shape(F.col("path")))
    shapes = split.groupBy("host", "_shape").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).checkpoint()
    judged = split.join(template_shares(shapes), ["host", "_shape"])
    rule, stated = rule_for(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("_share") > MAX_BAD_SHARE, "block").otherwise("allow")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(stated, learnt)}).drop("_share", "_shape")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of each row of ``pages``.

    A page's address ends in the number of the document it shows. The page is
    bad if that document is labelled as toxic or of low quality.
    """
    labels = (spark.read.parquet(f"{root}/labels.parquet").groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)).alias("bad")))
    number = F.regexp_extract(path_of(F.col("url")), r"(\d{1,18})[^/\d]*/?$", 1)
    pages = (spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
             .withColumn("_doc", number.try_cast("long")).join(labels, "_doc", "left"))
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
