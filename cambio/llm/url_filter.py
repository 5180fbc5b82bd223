"""URL filtering by fixed host and path rules, extended by a learned tree of path templates.

Each host has a tree of templates over the segments of its paths.  Level by level, to the end
of the longest path:

* segments that are plainly identifiers (numbers, hashes, dates, file names with them) and
  rare ones become wildcards;
* branches whose labelled urls are mostly accepted, or mostly rejected, beyond doubt are
  statistically alike and merge into one branch each;
* other frequent segments stay branches of their own.

A template is rejected when its share of rejected labels, smoothed towards acceptance,
exceeds a threshold.  Hosts and templates without labels are therefore allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import read
from cambio.session import stage

#: ``(host, path prefix) -> verdict``, written as one text.  A rule fits its host and all
#: subdomains; the longest that fits decides.
RULES: list[tuple[str, str]] = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: Urls that a segment needs to stay a branch of its own.
MIN_URLS = 20
#: Labels of which a template's smoothed purity always includes as many accepted ones.
PRIOR_LABELS = 2.0
#: Smoothed share of rejected labels above which a template is rejected.
REJECT_SHARE = 0.8
#: Standard errors by which a branch must differ from an even share to merge by its labels.
SURE = 2.0
#: Urls that a branch needs for its labels to be sure of anything.
LEAST_URLS = int(SURE**2) + 1

_IDENTIFIER = r"^[^a-zA-Z]*[0-9][^a-zA-Z]*(\.[a-zA-Z0-9]+)?$|^(?=.*[0-9])[0-9a-fA-F-]{8,}(\.[a-zA-Z0-9]+)?$"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls where none does."""
    rule = verdict = None
    for says, text in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    return (rule, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def templates(urls: DataFrame, min_urls: int = MIN_URLS) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``rejected`` (true, false or null).

    Only counts per branch are joined back, one level at a time.  Rows leave the tree at the
    end of their path, or where so few urls are left on their branch that all further
    segments can only become wildcards.
    """
    left = urls.withColumn("_segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    left, done = stage(left, "url_segments"), []
    while not left.isEmpty():
        segment = F.get("_segments", F.lit(0))
        # A null segment is the end of the path, which is a branch like any other.
        named = left.withColumn(
            "_segment",
            F.when(segment.isNull(), "").when(segment.rlike(_IDENTIFIER), "*").otherwise(segment),
        )
        key = ["host", "template", "_segment"]
        labels, bad = F.count("rejected"), F.sum(F.col("rejected").cast("int"))
        share = F.coalesce(F.col("_bad") / F.nullif(F.col("_labels"), F.lit(0)), F.lit(0.5))
        doubt = F.lit(SURE / 2) / F.sqrt(F.greatest(F.col("_labels"), F.lit(1)))
        branches = (
            named.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_urls"), labels.alias("_labels"), bad.alias("_bad"))
            .select(
                *key,
                "_urls",
                F.when(F.col("_segment").isin("", "*"), F.col("_segment"))
                .when(share - doubt > 0.5, "{rejected}")
                .when(share + doubt < 0.5, "{accepted}")
                .when(F.col("_urls") >= min_urls, F.col("_segment"))
                .otherwise("*")
                .alias("_branch"),
            )
        )
        sizes = branches.groupBy("host", "template", "_branch").agg(F.sum("_urls").alias("_together"))
        branches = branches.drop("_urls").join(sizes, ["host", "template", "_branch"])
        # From a branch that is too small on, every segment is a wildcard up to the path's end.
        small = F.col("_together") < min(min_urls, LEAST_URLS)
        rest = F.slice("_segments", 2, F.greatest(F.size("_segments") - 1, F.lit(0)))
        wild = F.concat(F.repeat(F.lit("/*"), F.size(rest)), F.lit("/"))
        ended = F.col("_segment") == ""
        level = stage(
            named.join(branches, key)
            .withColumn("template", F.concat("template", F.lit("/"), "_branch", F.when(small & ~ended, wild).otherwise("")))
            .withColumn("_segments", F.when(small | ended, F.lit(None)).otherwise(rest))
            .drop("_segment", "_branch", "_together"),
            "url_templates",
        )
        done.append(level.where(F.col("_segments").isNull()).drop("_segments"))
        left = level.where(F.col("_segments").isNotNull())
    out = done[0] if done else left.drop("_segments")
    for level in done[1:]:
        out = out.unionByName(level)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, template, fitting rule and verdict of every page.

    ``pages`` has ``page_id`` and ``url``.  The urls that rules decide are the labels from
    which templates are judged.  A url that is null or has no ``://`` has an empty host and
    path and is allowed.  Repeated rows are returned as often as they came.
    """
    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
    )
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled")).withColumn(
        "rejected", F.col("ruled") == "block"
    )
    tree = templates(urls)
    purity = (F.coalesce(F.sum(F.col("rejected").cast("int")), F.lit(0))) / (
        F.count("rejected") + F.lit(PRIOR_LABELS)
    )
    judged = tree.groupBy("host", "template").agg(purity.alias("rejected_share"))
    return tree.join(judged, ["host", "template"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "ruled", F.when(F.col("rejected_share") > REJECT_SHARE, "block").otherwise("allow")
        ).alias("verdict"),
        "template",
        "rejected_share",
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read(spark, data_dir, "pages"))
