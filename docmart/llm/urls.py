"""URL filtering by host rules and by path templates learnt per host.

The paths of each host form a tree of segments. Segments that vary (ids, titles) become a wildcard, and so do
labelled sibling branches that have about the same share of blocked pages. Each leaf is a path template. Templates whose
labelled pages are mostly blocked are rejected, which extends the labels to unlabelled pages of the same kind.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.sources.store import TableStore

_URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict on the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        of_host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return of_host & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for NULL and where ``://`` is missing."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def first_rule(rules: list[HostRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else NULL; at equal length the last by name."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        name, verdict = F.when(rule.fits(), rule.name).otherwise(name), F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return name, verdict


def path_templates(paths: DataFrame, store: TableStore, *, min_variety: float = 0.2, confidence: float = 0.95) -> DataFrame:
    """``(host, path, template)`` for the distinct rows of ``paths(host, path, pages, labelled, blocked)``.

    The tree is walked one level at a time. The segments below a node are compared with each other, those that end
    a path apart from those that go on:

    - One whose blocked share differs from that of its labelled siblings by Hoeffding's bound at ``confidence`` or
      more keeps its name.
    - Where there are over ``min_variety`` distinct segments per path, they vary and become ``*``, except those with
      over ``1 / min_variety`` times the usual number of paths. Segments without labels join labelled ones only if
      so many of these are there that their share is known to within a half.
    - Elsewhere only labelled segments become ``*``; one without labels has nothing to compare and stays apart.

    A named segment with a single path isn't divided further; its template ends in ``/**``. Levels at which all paths
    of a node go on alike are passed in one step, so there are only as many rounds as levels with branches. Every
    level is aggregated with partial sums and written, so the largest host isn't gathered.
    """
    node = ["host", "template", "last"]
    width = math.sqrt(math.log(2 / (1 - confidence)) / 2)
    rest = paths.select("host", "path", "labelled", "blocked", F.lit("").alias("template"),
                        F.split(F.regexp_replace("path", "^/", ""), "/", -1).alias("segments"))
    done, level = [], 0
    while not (rest := store.publish(f"paths_{level}", rest)).isEmpty():
        # What the first and the last of a node's paths in order have in common, all of them have.
        ends = rest.groupBy("host", "template").agg(F.min("segments").alias("low"), F.max("segments").alias("high"), F.min(F.size("segments")).alias("shortest"))
        differ = F.array_position(F.transform(F.sequence(F.lit(0), F.col("shortest") - 1), lambda i: F.get("low", i) == F.get("high", i)), False).cast("int")
        shared = store.publish(f"shared_{level}", ends.select("host", "template", F.when(differ == 0, F.col("shortest")).otherwise(differ).alias("at")))
        rest = store.publish(f"branches_{level}", rest.join(shared, ["host", "template"]).select(
            "host", "path", "labelled", "blocked", F.concat_ws("/", F.array("template"), F.slice("segments", F.lit(1), F.col("at") - 1)).alias("template"),
            F.slice("segments", F.col("at"), F.size("segments")).alias("segments"))
            .withColumns({"segment": F.get("segments", F.lit(0)), "last": F.size("segments") == 1}))
        parts = store.publish(f"segments_{level}", rest.groupBy(*node, "segment").agg(
            F.count("*").alias("paths"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
        nodes = store.publish(f"nodes_{level}", parts.groupBy(*node).agg(
            F.sum("paths").alias("all_paths"), F.count("*").alias("all_segments"), F.count_if(F.col("labelled") > 0).alias("told"),
            F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")))
        others, others_blocked = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
        apart = F.abs(F.try_divide("blocked", "labelled") - F.try_divide(others_blocked, others))
        bound = width * (F.sqrt(F.try_divide(F.lit(1.0), "labelled")) + F.sqrt(F.try_divide(F.lit(1.0), others)))
        variety = F.col("all_segments") / F.col("all_paths")
        usual = F.col("paths") * variety * min_variety <= 1
        comparable = (F.col("labelled") > 0) | (F.col("told") == 0) | (F.col("told") > (2 * width) ** 2)
        merged = F.when(apart >= bound, False).when(variety > min_variety, usual & comparable).otherwise(
            F.coalesce(apart < bound, F.lit(False)))
        single = ~F.col("last") & ~F.col("merged") & (F.col("paths") == 1)
        named = parts.join(nodes, node).withColumn("merged", merged).select(
            *node, "segment", F.when(F.col("merged"), "*").when(single, F.concat("segment", F.lit("/**"))).otherwise(
                F.col("segment")).alias("name"), (F.col("last") | single).alias("done"))
        walked = store.publish(f"named_{level}", rest.join(named, [*node, "segment"]).select(
            "host", "path", "labelled", "blocked", F.concat("template", F.lit("/"), "name").alias("template"), "segments", "done"))
        done.append(walked.where("done").select("host", "path", "template"))
        rest = walked.where("not done").withColumn("segments", F.slice("segments", F.lit(2), F.size("segments"))).drop("done")
        level += 1
    out = paths.select("host", "path", F.lit("").alias("template")).limit(0)
    for part in done:
        out = out.unionByName(part)
    return out


def judge_urls(pages: DataFrame, rules: list[HostRule], *, max_blocked: float = 0.5, smoothing: float = 2.0,
               min_variety: float = 0.2, store: TableStore | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Each row's id, ``host``, ``path``, ``rule``, ``template``, ``blocked_share`` and ``verdict``.

    Where a rule fits, the longest one decides. Its verdicts are also the labels of the path templates. Any
    other page is blocked if its template's blocked share is over ``max_blocked``; that share counts
    ``smoothing`` further pages with the blocked share of all labelled pages, or half of ``max_blocked`` if that
    is less, so a template without labels is allowed. A URL that is NULL or has no ``://`` has an empty host and
    path, and is judged with the others like it. Repeated rows and NULL ids stay; other columns are not read.
    """
    store = store or TableStore.for_run(pages.sparkSession)
    host, path = split_url(F.col(url_col))
    rule, verdict = first_rule(rules)
    split = pages.select(id_col, host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    paths = store.publish("paths", split.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == BLOCK).alias("blocked")))
    templates = path_templates(paths, store, min_variety=min_variety)
    labelled, blocked = paths.agg(F.sum("labelled"), F.sum("blocked")).first()
    usual = min((blocked or 0) / max(1, labelled or 0), max_blocked / 2)
    known = paths.join(templates, ["host", "path"])
    shares = store.publish("template_shares", known.groupBy("host", "template").agg(
        ((F.sum("blocked") + smoothing * usual) / (F.sum("labelled") + smoothing)).alias("blocked_share")))
    by_path = store.publish("path_shares", known.join(shares, ["host", "template"]).select(
        "host", "path", "template", "blocked_share"))
    learnt = F.when(F.col("blocked_share") > max_blocked, BLOCK).otherwise(ALLOW)
    return split.join(by_path, ["host", "path"]).select(
        id_col, "host", "path", "rule", "template", "blocked_share", F.coalesce("ruled", learnt).alias("verdict"))
