"""Judge urls by rules and, where no rule fits, by templates of their host's paths.

The paths of a host form a tree of segments.  Segments that vary from page to page become a
wildcard, which leaves one template for each kind of page: numbers, long codes, and whatever
else stands in a place with many different values.  Pages with a known verdict label the
templates.  Branches whose share of good pages does not differ significantly from that of the
host as a whole are merged with it.  A template without labelled pages is judged by those of the
same template on other hosts, or by its host if there are none.  A template is rejected if its
purity, the share of good pages smoothed towards that of all labelled pages, is below one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.llm.tables import saved

ALLOW, BLOCK = "allow", "block"
#: Segments that tell pages apart by themselves: with a digit, or long.
VARIABLE = "[^/]*[0-9][^/]*|[^/]{25,}"
#: Segments kept apart below a host; what lies deeper is one wildcard.
DEPTH = 3
#: Different values in one place of the tree from which on the place is a wildcard.
FAN_OUT = 50
#: Labelled pages that the overall share of good pages counts for in a template's purity.
SMOOTHING = 10.0
#: Standard errors between a branch and its host from which on the branch stands alone.
SIGNIFICANT = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; both empty if it has no ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]],
                 ) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule (verdict, host and path) fits its host and all subdomains if the path starts with
    the rule's."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, pattern in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, pattern).otherwise(rule)
        verdict = F.when(fits, action).otherwise(verdict)
    return rule, verdict


def host_templates(pages: DataFrame) -> DataFrame:
    """Templates of each host from rows (host, path, verdict): host, shape (the path with its
    variable segments as wildcards), template, good and bad labelled pages."""
    label = [F.count(F.when(F.col("verdict") == v, 1)).alias(n)
             for v, n in ((ALLOW, "good"), (BLOCK, "bad"))]
    tree = saved(pages.groupBy("host", path_shape(F.col("path")).alias("shape")).agg(*label)
                 .withColumn("template", F.split("shape", "/")), "url-shapes")
    for level in range(2, DEPTH + 1):  # the first element is the empty text before the root
        above, here = F.slice("template", 1, level - 1), F.get("template", F.lit(level - 1))
        busy = (tree.select("host", above.alias("above"), here.alias("here")).distinct()
                .groupBy("host", "above").agg(F.count("here").alias("values"))
                .where(F.col("values") > FAN_OUT).drop("values"))
        tree = (tree.withColumn("above", above)
                .join(busy.withColumn("busy", F.lit(True)), ["host", "above"], "left")
                .withColumn("template", F.when(
                    F.col("busy") & here.isNotNull(),
                    F.concat("above", F.array(F.lit("*")),
                             F.slice("template", F.lit(level + 1), F.size("template"))))
                    .otherwise(F.col("template"))).drop("above", "busy"))
    return tree.withColumn("template", F.array_join("template", "/"))


def path_shape(path: Column) -> Column:
    """A path with each variable segment, and all beyond DEPTH segments, as a wildcard."""
    shape = F.regexp_replace(path, f"(?<=/)(?:{VARIABLE})(?=/|$)", "*")
    return F.regexp_replace(shape, f"^((?:[^/]*/){{{DEPTH}}}[^/]*)/(?s:.*)$", "$1/*")


def template_verdicts(templates: DataFrame) -> DataFrame:
    """The verdict for each (host, shape) of :func:`host_templates`."""
    branch = templates.groupBy("host", "template").agg(F.sum("good").alias("good"),
                                                       F.sum("bad").alias("bad"))
    hosts = branch.groupBy("host").agg(F.sum("good").alias("host_good"),
                                       F.sum("bad").alias("host_bad"))
    # What a template without labels of its own has here comes from other hosts.
    elsewhere = branch.groupBy("template").agg(
        F.sum("good").alias("path_good"), F.sum(F.col("good") + F.col("bad")).alias("path_n")
    ).where("path_n > 0")
    overall = hosts.agg(((F.sum("host_good") + 1) / (F.sum("host_good") + F.sum("host_bad") + 2))
                        .alias("share"))
    n, host_n = F.col("good") + F.col("bad"), F.col("host_good") + F.col("host_bad")
    share = (F.col("host_good") + SMOOTHING * F.col("share")) / (host_n + SMOOTHING)
    apart = F.abs(F.col("good") - n * share) > SIGNIFICANT * F.sqrt(n * share * (1 - share))
    by_path = (n == 0) & F.col("path_n").isNotNull()
    good = (F.when(apart, F.col("good")).when(by_path, F.col("path_good"))
            .otherwise(F.col("host_good")))
    all_ = F.when(apart, n).when(by_path, F.col("path_n")).otherwise(host_n)
    purity = (good + SMOOTHING * F.col("share")) / (all_ + SMOOTHING)
    judged = branch.join(elsewhere, "template", "left").join(hosts, "host").join(
        F.broadcast(overall)).select(
        "host", "template", F.when(purity < 0.5, BLOCK).otherwise(ALLOW).alias("judged"))
    return templates.select("host", "shape", "template").join(judged, ["host", "template"]
                                                              ).select("host", "shape", "judged")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per page: page_id, host, path, rule (null if none fits) and verdict.

    Pages that a rule decides are the labels of the templates.  Null urls and urls without
    ``://`` have an empty host and path and share one template.  Repeated rows stay; columns
    other than page_id and url are not used.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    known = saved(parts.withColumns({"rule": rule, "verdict": verdict,
                                     "shape": path_shape(F.col("path"))}), "urls")
    judged = template_verdicts(host_templates(known))
    return known.join(judged, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))
