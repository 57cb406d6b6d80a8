"""Web page, address, vector and chat operators on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeprof.llm import vector_search, web_queries
from edgeprof.llm.chat import format_conversations, read_turns, unescape
from edgeprof.llm.common import read
from edgeprof.llm.html_text import extract_texts, main_text, tag_costs
from edgeprof.llm.urls import PathRule, judge_urls, mine_rules
from edgeprof.llm.vector_search import top_products


def test_given_rules_and_mined_ones(spark):
    pages = [(k, f"https://casino-{k % 2}.example.org/play/{k}") for k in range(60)]
    pages += [(k, f"http://news.example.org/{k}/play") for k in range(100, 160)]
    odd = {200: "HTTP://Sub.Example.COM/en/x?y#z", 201: "x.net", 202: None, 203: "ftp://a.net", 204: "http://É.net/es/?",
           205: "http://notnet/es/", 206: "http://www.example.com/en/1", 207: "http://net/es/", 208: "http://casino-1.example.org/new",
           209: "http://a.com"}
    pages = spark.createDataFrame([*pages, *odd.items()], "page_id long, url string")
    labels = spark.createDataFrame([(k, k < 100) for k in [*range(50), *range(100, 150)]] + [(None, True), (1, None)],
                                   "page_id long, blocked boolean")
    mined = mine_rules(pages, labels, least_pages=20, confidence=0.9)
    found = {r.page_id: r for r in judge_urls(pages, web_queries.ADDRESS_RULES, mined).collect()}
    assert len(found) == 130
    assert all(found[k].verdict == ("block" if k < 100 else "allow") for k in found if k < 200)
    assert {k: tuple(found[k])[1:5] for k in odd} == {
        200: ("sub.example.com", "/en/x", "example.com/en/", "block"), 201: ("", "", None, "allow"),
        202: ("", "", None, "allow"), 203: ("a.net", "", None, "allow"), 204: ("É.net", "/es/", "net/es/", "block"),
        205: ("notnet", "/es/", None, "allow"), 206: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        207: ("net", "/es/", "net/es/", "block"), 208: ("casino-1.example.org", "/new", None, "block"),
        209: ("a.com", "", None, "allow")}


def test_mined_verdicts_equal_all_combinations(spark):
    from itertools import combinations

    from edgeprof.llm.urls import parts_of
    rng = np.random.default_rng(4)
    rows = []
    for k in range(500):
        a, b, c = (int(x) for x in rng.integers(0, 3, 3))
        rows.append((k, f"http://h{a}.org/twin{a}/p{b}/q{c}", bool(a == b == 1 or c == 2 and a == 0 and rng.random() < 0.9)))
    rows += [(900, "http://x.net/twin1/p1", None), (901, "http://h1.org/p1", None), (902, "http://h1.org/p2", None)]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "page_id long, blocked boolean")
    own = {r.page_id: frozenset(r.parts) for r in pages.select("page_id", parts_of(F.col("url")).alias("parts")).collect()}
    counts = {}
    for key, _, blocked in rows[:500]:
        for size in range(1, len(own[key]) + 1):
            for some in combinations(sorted(own[key]), size):
                hits, n = counts.get(some, (0, 0))
                counts[some] = hits + blocked, n + 1
    rules = [set(s) for s, (hits, n) in counts.items() if hits >= 10 and hits >= 0.8 * n]
    judged = judge_urls(pages, (), mine_rules(pages, labels, least_pages=10, confidence=0.8)).collect()
    found = {r.page_id: r.verdict == "block" for r in judged}
    assert found == {k: any(rule <= parts for rule in rules) for k, parts in own.items()}
    assert {found[900], found[901]} == {True} and not found[902]


def test_equal_addresses_with_many_parts(spark):
    import time
    address = "http://a.b.example.org/" + "/".join(f"part{k}" for k in range(40))
    pages = spark.createDataFrame([(k, address) for k in range(30)] + [(99, "http://z.net/part7")], "page_id long, url string")
    start = time.time()
    mined = mine_rules(pages, pages.where("page_id < 30").selectExpr("page_id", "true AS blocked"))
    assert {r.verdict for r in judge_urls(pages, (), mined).collect()} == {"block"}
    assert time.time() - start < 60


def test_addresses_without_pages_or_labels(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    mined = mine_rules(none, spark.createDataFrame([], "page_id long, blocked boolean"))
    assert judge_urls(none, (PathRule("allow", "com", "/"),), mined).count() == 0


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (1500, 6))
    vectors[::3] = vectors[0]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5001, [1, None]), (5002, [3])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in top_products(table, table.where("vec_id % 50 = 0"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    vectors = np.vstack([vectors, [3, 0, 0, 0, 0, 0]])
    ids = [*range(1500), 5002]
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids) if i != query)[:5]
        assert found[query] == {k: (-s, i) for k, (s, i) in enumerate(best, 1)}
    assert set(found) == set(range(0, 1500, 50))


def test_queries_and_vectors_spread_over_many_tasks(spark, monkeypatch):
    for name, size in dict(BLOCK=100, BLOCKS_IN_GROUP=4, QUERIES_AT_ONCE=5, BATCHES_IN_TASK=2).items():
        monkeypatch.setattr(vector_search, name, size)
    test_nearest_vectors_equal_all_products(spark)


def test_a_repeated_query_is_searched_once(spark):
    table = spark.createDataFrame([(0, [1]), (0, [1]), (1, [2]), (2, [1])], "vec_id long, vector array<long>")
    found = top_products(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2), (0, 2, 2, 1)]


def test_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert top_products(table.limit(0), table.limit(0)).count() == 0


# Made-up turns, some with control strings of chat templates as text.
TURNS = [(1, 1, "assistant", "b\U0001F600"), (1, 0, "user", "a<|turn|>x</s>\n"), (1, 1, "assistant", "b\U0001F600"),
         (2, None, None, None), (3, 0, "assistant", "<\\|turn|> <\\\\/s> [INST] [\\/INST] \\ </s"),
         (3, 1, "tool\n\\n</s>", ""), (None, 0, "assistant", "end"), (4, 0, "system", "x" * 300_000)]


@pytest.mark.parametrize("batch", ["1", "10000"])
def test_conversations_come_back(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == 5
    for r in rows:
        own = sorted((t for t in TURNS if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1]))
        assert read_turns(r.formatted) == [(t[2] or "", t[3] or "") for t in own] and r.n_turns == len(own)
        held = r.formatted.encode()
        assert [unescape(held[a:b].decode()) for a, b in zip(r.loss_starts, r.loss_ends)] == [
            t[3] for t in own if t[2] == "assistant"]
        assert r.formatted.count("</s>") == r.formatted.count("<|turn|>") == len(own)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home words here</a></li></ul></nav><div class="cookie-notice">We use cookies a lot here</div>
%s<h1>Big  news</h1><p>Fish &amp; ch<b>ip</b>s<br>are&nbsp;good &lt;b&gt;</p><script>var x = "</p>";</script>
<div class="ad">Buy now</div><!-- <p>no</p> --><p>Second <a href='x>y'>linked part</a> of it.<form><input> name</form></p>
<section id="comments"><p>First! Great read thanks</p></section>%s<aside>See also</aside><footer>&copy; us</footer>"""
TEXT = "Big news Fish & chips are good <b> Second linked part of it."


def test_main_text(spark):
    pages = [(0, "u", PAGE % ("<article>", "</article>")), (1, "u", PAGE % ("<div id='main'>", "</div>")),
             (2, None, None), (3, "u", ""), (4, "u", "plain words only"), (0, "u", PAGE % ("<article>", "</article>")),
             (5, "u", "<nav>only menu</nav>"), (6, "u", "<article>" + "<p>word</p>" * 50_000 + "</article>")]
    rows = extract_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in rows) == [
        (0, TEXT), (0, TEXT), (1, TEXT), (2, ""), (3, ""), (4, "plain words only"), (5, ""), (6, " ".join(["word"] * 50_000))]


def test_given_pages_keep_whole_articles(spark, sf_small):
    import html
    import re
    pages = {r.page_id: r.html for r in read(spark, sf_small, "pages").collect()}
    for r in web_queries.page_texts(spark, sf_small).collect():
        inner = re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id])[1]
        inner = re.sub(r"</?b>", "", inner)
        assert r.text == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner)).split()) and r.n_chars == len(r.text)


def test_words_outscore_tags_without_learned_costs():
    assert main_text("<p>a</p><ul><li><li><li></ul><p>one two three four five six</p>", {}) == "one two three four five six"


def test_names_that_only_sound_like_adverts_cost_no_text():
    page = ("<article><p>One two.</p><div class='social-science'>Three four.</div><div class='ad-slot top'>Buy</div>"
            "<div id='share-price'>Five</div><div class=\"post-comments\">First!</div> six</article>")
    assert main_text(page, {}) == "One two. Three four. Five six"


def test_comments_marked_as_articles_stay_out():
    comment = "<article class='c'><header>Ann</header><p>Great read, many thanks for all of it</p></article>"
    page = "<article><p>Main text here</p>%s<p>and its end</p></article><footer>us</footer>"
    assert main_text(page % (comment * 2), {}) == "Main text here and its end"
    assert main_text(page % f"<section id='comments'>{comment * 3}</section>", {}) == "Main text here and its end"


def test_tags_that_never_close_take_linear_time():
    import time
    start = time.process_time()
    for piece in ("<a ", "<a x='1' ", "<!", "</b ", "<a <b> "):
        main_text("<p>words</p>" + piece * (300_000 // len(piece)), {})
    assert time.process_time() - start < 20


def test_the_article_is_found_without_its_tag(spark, sf_small):
    pages = read(spark, sf_small, "pages").where("html IS NOT NULL")
    plain = pages.withColumn("html", F.regexp_replace("html", "(?i)(</?)article\\b[^>]*>", "$1div>"))
    assert plain.where("html LIKE '%<article%'").count() == 0
    costs = tag_costs(pages)
    tagged = {r.page_id: main_text(r.html, costs) for r in pages.collect()}
    assert {r.page_id: main_text(r.html, costs) for r in plain.collect()} == tagged and any(tagged.values())
