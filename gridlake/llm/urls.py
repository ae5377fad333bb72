"""Filter URLs by host rules and by a tree of path templates learned from judged pages.

Every host has a tree of path templates: numbers and long codes become wildcards, and
below each branch the segments with a small share of its pages are merged, so that pages
made by one program fall on one branch. Only siblings with similar shares of blocked pages
are merged, and those without judged pages only with each other. Branches of several hosts that have the same template and similar shares of
blocked pages are merged, which lends evidence to hosts with few judged pages. A branch
is rejected if its share of blocked pages, smoothed towards the share of its template,
exceeds a limit. Templates without judged pages are allowed.

Pages that a rule decides are the judged pages; the tree decides the rest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import spread_join, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Path segments that grow the tree one by one; the rest of a longer path counts as one more.
LEVELS = 8


class Rule(NamedTuple):
    """Decides the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Section rules of the crawl; of several that fit a page, the longest decides.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query or fragment; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shape(segment: Column) -> Column:
    """A segment with its digits, or a long code, replaced by a wildcard."""
    return F.when(segment.rlike("^[0-9a-fA-F-]{16,}$"), "*").otherwise(F.regexp_replace(segment, "[0-9]+", "*"))


def _grown(paths: DataFrame, level: int, least_share: float) -> DataFrame:
    """``paths`` with ``branch`` led on by the segment at ``level``, or by what that is merged into."""
    paths = paths.withColumn("segment", F.get("shape", F.lit(level)))
    nodes = paths.where("segment is not null").groupBy("host", "branch", "segment")
    nodes = nodes.agg(*[F.sum(c).alias(c) for c in ("pages", "judged", "blocked")])
    parents = nodes.groupBy("host", "branch").agg(F.sum("pages").alias("all_pages"))
    nodes = spread_join(nodes, parents, ["host", "branch"], F.col("segment"), parts=8)
    share = F.try_divide("blocked", "judged")
    alike = F.when(share.isNull(), "{other}").when(share > 0.75, "{blocked}").when(share < 0.25, "{allowed}").otherwise("{mixed}")
    name = F.when(F.col("pages") >= F.col("all_pages") * least_share, F.col("segment")).otherwise(alike)
    nodes = nodes.select("host", "branch", "segment", name.alias("name"))
    found = spread_join(paths, nodes, ["host", "branch", "segment"], F.col("shape"), "left", parts=8)
    return found.withColumn("branch", F.concat_ws("/", "branch", "name")).drop("segment", "name")


def with_templates(pages: DataFrame, least_share: float = 0.02) -> DataFrame:
    """``pages`` (key, host, path, verdict, ...) with ``template``, the branch of the host's tree.

    A segment with ``least_share`` of the pages below its parent branch has a branch of its
    own. The others are merged by their judged pages into ``{blocked}``, ``{allowed}`` and
    ``{mixed}``, or into ``{other}`` if they have none.
    """
    shaped = pages.withColumn("shape", F.transform(F.split("path", "/", LEVELS + 2), _shape))
    paths = shaped.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    paths = written(paths.withColumn("branch", F.get("shape", F.lit(0))), "paths")
    for level in range(1, paths.agg(F.max(F.size("shape"))).first()[0] or 0):
        paths = written(_grown(paths, level, least_share), "path-branches")
    templates = paths.select("host", "shape", F.col("branch").alias("template"))
    return spread_join(shaped, templates, ["host", "shape"], F.col("key"), parts=8).drop("shape")


def branch_verdicts(judged: DataFrame, weight: float = 5.0, most_blocked: float = 0.5, like: float = 2.0) -> DataFrame:
    """The verdict for each branch (host, template) of ``judged`` (host, template, verdict).

    ``verdict`` is allow, block or null for pages without a judgement. The share of blocked
    pages of a template over all hosts is smoothed with ``weight`` allowed pages, so without
    evidence nothing is blocked. A branch whose own share lies within ``like`` standard
    errors of its template's is merged with it; other branches keep their own counts,
    smoothed with the template's share as ``weight`` pages.
    """
    blocked = F.count_if(F.col("verdict") == "block")
    branches = judged.groupBy("host", "template").agg(blocked.alias("b"), F.count("verdict").alias("n"))
    templates = branches.groupBy("template").agg((F.sum("b") / (F.sum("n") + weight)).alias("share"))
    # Nearly every host has the template of its first page.
    found = spread_join(branches, templates, ["template"], F.col("host"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.greatest(F.col("n"), F.lit(1)))
    merged = (F.col("n") == 0) | (F.abs(F.col("b") / F.greatest(F.col("n"), F.lit(1)) - F.col("share")) <= like * error)
    own = (F.col("b") + F.col("share") * weight) / (F.col("n") + weight)
    purity = F.when(merged, F.col("share")).otherwise(own)
    return found.select("host", "template", F.when(purity > most_blocked, "block").otherwise("allow").alias("branch_verdict"))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id") -> DataFrame:
    """The verdict on every page by its URL: key, host, path, rule, verdict, template.

    Null URLs and URLs without ``://`` have an empty host and path; no rule fits them and
    they form a branch of their own.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select("key", "host", "path", "found.*")
    pages = with_templates(pages)
    found = spread_join(pages, branch_verdicts(pages), ["host", "template"], F.col("key"), "left")
    return found.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "branch_verdict").alias("verdict"), "template")
