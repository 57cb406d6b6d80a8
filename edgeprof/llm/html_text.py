"""The main text of web pages by a maximum-scoring run of tokens.

A page is a row of tags and words. Words score above zero and tags below, so the run
with the highest sum is where words are dense; one linear scan finds it. What a tag
costs is learned from pages that mark their article: tags that mostly stand outside of
articles cost most. Parts that are never main text (menus, adverts, forms, comments)
count against a run and are left out of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    # A tag ends before the next one starts, so tags that are never closed cost no long searches.
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][^\s/<>]*)[^<>]*>"
    r"|<[!?][^<>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
NEVER_TAGS = set("nav footer aside form button select menu dialog head".split())
NEVER_NAMES = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    cookie cookies consent notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs footer
    comment comments disqus replies respond newsletter subscribe share sharing social related popup modal
    contentinfo complementary search alert dialog""".split())
# Words that may stand beside those without changing what a name says.
PLAIN_NAMES = set("""area bar block body bottom box buttons card center col column container content entry feed form
    group header holder icons inner item items large left link links list main media module outer page panel post posts
    right row section site slot small text thread title top unit view widget wrap wrapper""".split())
ARTICLE = "article"
LEAST_COST, UNKNOWN_COST, MOST_COST = 0.05, 1.0, 3.0  # in words


def is_never_text(tag: str, rest: str, in_article: bool) -> bool:
    """Whether an element is no main text by its kind or its names."""
    if tag in NEVER_TAGS or tag == "header" and not in_article:
        return True
    if tag in (ARTICLE, "body", "html", "main") or "=" not in rest:
        return False
    names = [set(re.split(r"[^a-z]+", name)) - {""} for m in NAMED.finditer(rest)
             for name in m[1].lower().strip("\"'").split()]
    return (any(words & NEVER_NAMES and words <= NEVER_NAMES | PLAIN_NAMES for words in names)
            or {"header"} in names and not in_article)


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(tag, text, in an article, never main text) for each tag or piece of text."""
    article, skipped, depth = 0, "", 0  # the element being left out, and how often it is open
    within = 0  # articles that are open inside of it
    for m in TOKEN.finditer(page):
        text = m["text"]
        if text is not None:
            yield "", text, article > 0, depth > 0
            continue
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        closes = bool(m["close"] or m["close2"])
        if tag == ARTICLE and closes and not within:
            article, depth = max(0, article - 1), 0
        if depth:
            within += (tag == ARTICLE) * (-1 if closes else 1)
            depth += (tag == skipped) * (-1 if closes else 1)
            yield tag, "", article > 0, True
            continue
        # An article inside an article is a reader's comment or a pointer to another one.
        nested = tag == ARTICLE and article > 0
        if not closes and tag not in VOID and (nested or is_never_text(tag, m["rest"] or "", article > 0)):
            skipped, depth, within = tag, 1, int(nested)
        yield tag, "", article > 0, depth > 0
        if tag == ARTICLE and not closes and not nested:
            article += 1


def tag_costs(pages: DataFrame, most: int = 1000) -> dict[str, float]:
    """What each tag costs, from all pages that mark an article.

    A tag costs more the larger its share outside of articles is. Parts that are never
    main text don't count. The ``most`` frequent tags are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outside: Counter = Counter()
        every: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for tag, _, inside, never in tokens(page):
                    if tag and not never:
                        every[tag] += 1
                        outside[tag] += not inside
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.string()), pa.array([outside[t] for t in every], pa.int64()),
             pa.array(list(every.values()), pa.int64())], names=["tag", "outside", "n"])

    labelled = pages.where(F.lower("html").contains("<article")).select("html")
    rows = (map_batches(labelled, count, "tag string, outside long, n long")
            .groupBy("tag").agg(F.sum("outside").alias("outside"), F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "tag").limit(most).collect())
    return {r.tag: LEAST_COST + MOST_COST * r.outside / r.n for r in rows}


def main_text(page: str, costs: dict[str, float]) -> str:
    """The text of the best run: character references decoded, white space made one
    space, blocks joined by one space. Nothing inside the run is dropped but parts that
    are never main text. On a page that marks an article, words outside count against."""
    found = list(tokens(page))
    marked = any(inside for _, _, inside, _ in found)
    best, start, end, total, since = 0.0, 0, 0, 0.0, 0
    for k, (tag, text, inside, never) in enumerate(found):
        if tag:
            total -= LEAST_COST if inside or never else costs.get(tag, UNKNOWN_COST)
        elif inside or not never and not marked:
            total += 0 if never else len(text.split())
        else:
            total -= len(text.split())
        if total <= 0:
            total, since = 0.0, k + 1
        elif total > best:
            best, start, end = total, since, k + 1
    pieces = [html.unescape(text) if not tag else "" if tag in INLINE else " "
              for tag, text, _, never in found[start:end] if not never]
    return " ".join("".join(pieces).split())


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row; empty where there is none.

    Null pages count as empty. Repeated rows stay.
    """
    costs = tag_costs(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, costs) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    return map_batches(given, extract, "page_id long, url string, text string")
