"""Which web pages to keep, judged by their addresses.

Given rules name a host and the beginning of a path and come first. For the other
addresses, combinations of address parts are mined from labelled pages with FP-growth:
a combination that is frequent among labelled pages and nearly always means a page to
block becomes a rule. Mined rules are found through an index from their rarest part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCKED = " blocked"  # an item that no address part equals
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class PathRule:
    """Holds for a host with all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def parts_of(url: Column) -> Column:
    """Distinct parts of an address: host labels as ``label.``, path and query words."""
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(x, F.lit(".")))
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    words = F.filter(F.split(F.lower(rest), r"[^\p{L}\p{N}_-]+"), lambda x: x != "")
    return F.array_distinct(F.concat(host, words))


def fitting_rule(host: Column, path: Column, rules: tuple[PathRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits).cast("array<struct<length: int, rule: string, verdict: string>>"))


def mine_rules(pages: DataFrame, labels: DataFrame, least_pages: int = 20,
               confidence: float = 0.8) -> DataFrame:
    """Combinations of address parts that mean a blocked page: ``parts``, ``alike``, ``rarest``,
    ``support`` (labelled pages with all parts) and ``confidence``.

    ``labels`` has ``page_id`` and ``blocked``; nulls are left out. All labelled pages
    count. A combination needs ``least_pages`` blocked pages. If a part of it does as
    well alone, the smaller combination is kept. Parts that stand on exactly the same
    labelled pages are mined as one, since their combinations would double with each of
    them; ``alike`` lists for each of ``parts`` those that may take its place. A combination
    has one row for each part that may stand for its rarest.
    """
    marks = labels.where("page_id IS NOT NULL AND blocked IS NOT NULL").groupBy("page_id").agg(
        F.max("blocked").alias("blocked"))
    marked = stored(pages.select("page_id", "url").distinct().join(marks, "page_id")
                    .select(F.xxhash64("page_id", "url").alias("page"), "blocked", parts_of(F.col("url")).alias("parts")), "url-parts")
    parts = marked.select("page", "blocked", F.explode(F.array_distinct("parts")).alias("part"))
    # Sums of two hashes tell sets of pages apart.
    same = [F.sum(F.xxhash64(F.lit(k), "page").cast("decimal(20,0)")).alias(f"sum{k}") for k in (0, 1)]
    often = stored(parts.groupBy("part").agg(F.count_if("blocked").alias("hits"), F.count("*").alias("n"), *same)
                   .where(F.col("hits") >= least_pages), "url-parts-often")
    classes = stored(often.groupBy("n", "sum0", "sum1").agg(F.min("part").alias("item"), F.collect_list("part").alias("alike"))
                     .select("item", "alike", "n"), "url-part-classes")
    baskets = stored(parts.join(classes.select(F.col("item").alias("part")), "part").groupBy("page", "blocked")
                     .agg(F.collect_list("part").alias("items"))
                     .select(F.when(F.col("blocked"), F.array_append("items", BLOCKED))
                             .otherwise(F.col("items")).alias("items")), "url-baskets")
    n = max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least_pages / n), minConfidence=1.0).fit(baskets)
    sets = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "url-part-sets")
    blocked = sets.where(F.array_contains("items", BLOCKED) & (F.size("items") > 1)).select(
        F.array_remove("items", BLOCKED).alias("items"), F.col("freq").alias("hits"))
    rules = (blocked.join(sets, "items").where(F.col("hits") >= confidence * F.col("freq"))
             .select(F.col("items").alias("parts"), F.col("freq").alias("support"),
                     (F.col("hits") / F.col("freq")).alias("confidence")))
    members = (rules.select("parts", F.explode("parts").alias("item")).join(classes, "item")
               .groupBy("parts").agg(F.collect_list("alike").alias("alike"),
                                     F.min_by("alike", F.struct("n", "item")).alias("rarest")))
    lesser = rules.select(F.explode("parts").alias("part"), F.col("parts").alias("whole")).join(
        rules.where(F.size("parts") == 1).select(F.col("parts")[0].alias("part")), "part").where(
        F.size("whole") > 1).select(F.col("whole").alias("parts")).distinct()
    return stored(rules.join(members, "parts").join(lesser, "parts", "left_anti")
                  .withColumn("rarest", F.explode("rarest")), "url-rules")


def judge_urls(pages: DataFrame, rules: tuple[PathRule, ...], mined: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``parts`` for every row.

    ``rule`` names the given rule that decided, else null. ``parts`` is the mined
    combination that blocked the page, else null; without either a page is allowed.
    Null addresses are allowed. Each distinct address is looked up once.
    """
    urls = pages.select("url").where("url IS NOT NULL").distinct().withColumn("own", parts_of(F.col("url")))
    hits = (urls.withColumn("rarest", F.explode("own")).join(mined, "rarest")
            .where(F.forall("alike", lambda some: F.arrays_overlap(some, "own")))
            .groupBy("url").agg(F.max_by("parts", F.struct("confidence", "support", "parts")).alias("parts")))
    judged = (pages.select("page_id", "url").join(hits, "url", "left")
              .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("given", fitting_rule(F.col("host"), F.col("path"), rules)))
    found = F.when(F.col("given").isNull(), F.col("parts"))
    return judged.select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(found.isNotNull(), "block").otherwise("allow")).alias("verdict"),
        found.alias("parts"))
