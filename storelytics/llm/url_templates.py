"""Filter urls by domain rules, and by how good the pages of a path template are.

Sites lay out their pages in templates: /en/8724.html and /en/9211/ are the same
kind of page. Per host, paths form a tree of segments. A position whose values
hardly repeat is variable and becomes a wildcard; branches whose share of good
pages is statistically the same are merged. A template is rejected if few of its
labelled pages are good, smoothed so that little evidence rejects nothing. Pages
of other templates and hosts have no say in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.session import materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a domain with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: A value on fewer pages, or on under this share of its branch's pages, is part of a wildcard.
MIN_PAGES, MIN_SHARE = 3, 0.05
#: Branches are merged if their purities differ by under so many standard errors.
MERGE_ERRORS = 2.0
MIN_PURITY = 0.3
#: As if this many pages more were known in each template, at a purity that is not rejected.
PRIOR_PAGES, PRIOR_PURITY = 10.0, 0.5


def url_parts(url: str | Column = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The text of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, rule.text).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, labels: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, template, rule and verdict of every page.

    ``labels`` (page_id, good 0 or 1) says which pages are known. Without it, the
    pages that a rule decides are the known ones. A rule's verdict stands; other
    pages get the verdict of their template. Returns a row per input row: page_id,
    host, path, template, purity, rule, verdict (allow or block). An empty table
    gives an empty result. Page ids that are labelled twice count with their mean.
    """
    host, path = url_parts()
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.text, rule.verdict)]) if rules else None
    read = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    decided = F.try_element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string")
    read = read.withColumn("decided", decided)
    if labels is None:
        read = read.withColumn("good", (F.col("decided") == "allow").cast("double"))
    else:
        known = labels.groupBy(F.col("page_id").alias("_page")).agg(F.avg("good").alias("good"))
        read = read.join(known, F.col("page_id") == F.col("_page"), "left").drop("_page")
    templated = with_templates(materialize(read.withColumn("segments", _segments(F.col("path")))))
    purity = (
        templated.groupBy("host", "template")
        .agg(F.count("good").alias("known"), F.sum(F.coalesce("good", F.lit(0.0))).alias("good_pages"))
        .select(
            F.col("host").alias("_host"),
            F.col("template").alias("_template"),
            ((F.col("good_pages") + PRIOR_PAGES * PRIOR_PURITY) / (F.col("known") + PRIOR_PAGES)).alias("purity"),
        )
    )
    same = (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template"))
    by_template = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return templated.join(purity, same).select(
        "page_id", "host", "path", "template", "purity", "rule", F.coalesce("decided", by_template).alias("verdict")
    )


def _segments(path: Column) -> Column:
    """The segments of a path, without what stands before its first slash."""
    parts = F.split(path, "/")
    return F.slice(parts, 2, F.size(parts))


def with_templates(pages: DataFrame) -> DataFrame:
    """Replace ``segments`` by ``template``, the page's branch in its host's tree.

    The tree grows a level at a time, until no path has segments left. Of each
    branch, counts of its values decide which are kept and which fall under the
    wildcard; a kept value whose purity is that of the wildcard's pages is merged
    into it.
    """
    pages, settled = pages.withColumn("template", F.lit("")), []
    for level in count():
        value = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        counts = pages.groupBy("host", "template", value.alias("value")).agg(
            F.count(F.lit(1)).alias("pages"), F.count("good").alias("known"), F.sum("good").alias("good")
        )
        rare = (F.col("value") != "") & (F.col("pages") < F.greatest(F.lit(MIN_PAGES), F.col("all") * MIN_SHARE))
        totals = counts.groupBy("host", "template").agg(F.sum("pages").alias("all"))
        counts = counts.join(totals, ["host", "template"])
        others = counts.where(rare).groupBy("host", "template").agg(
            F.sum("known").alias("o_known"), F.sum("good").alias("o_good")
        )
        # The two-proportion test; with no labelled pages on a side nothing tells the branches apart.
        pooled = (F.col("good") + F.col("o_good")) / (F.col("known") + F.col("o_known"))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("known") + 1 / F.col("o_known")))
        apart = F.abs(F.col("good") / F.col("known") - F.col("o_good") / F.col("o_known")) > MERGE_ERRORS * error
        alike = F.when(F.col("known") * F.col("o_known") > 0, ~apart)
        kept = (
            counts.where(~rare)
            .join(others, ["host", "template"], "left")
            .where(~F.coalesce(alike, F.lit(False)))
            .select(F.col("host").alias("_host"), F.col("template").alias("_template"), F.col("value").alias("_value"))
        )
        same = (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")) & (value == F.col("_value"))
        step = F.when(value == "", "").otherwise(F.concat(F.lit("/"), F.coalesce("_value", F.lit("*"))))
        # Branches of fewer pages keep no value at any depth, so their pages are settled at once.
        large = totals.where(F.col("all") >= MIN_PAGES).select(
            F.col("host").alias("_of"), F.col("template").alias("_branch"), F.lit(True).alias("_large")
        )
        in_large = (F.col("host") == F.col("_of")) & (F.col("template") == F.col("_branch"))
        rest = F.filter(F.slice("segments", level + 1, F.size("segments")), lambda segment: segment != "")
        grown = materialize(
            pages.join(kept, same, "left")
            .join(large, in_large, "left")
            .withColumn("template", F.concat("template", F.when(F.col("_large"), step).otherwise(F.repeat(F.lit("/*"), F.size(rest)))))
            .withColumn("_open", F.coalesce("_large", F.lit(False)) & (F.size("segments") > level + 1))
            .drop("_host", "_template", "_value", "_of", "_branch", "_large")
        )
        settled.append(grown.where("not _open"))
        pages = grown.where("_open")
        if not pages.take(1):
            return reduce(DataFrame.unionAll, settled).drop("segments", "_open")
