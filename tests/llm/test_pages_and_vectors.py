"""URL verdicts, page texts, neighbours, conversations and the pipeline on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epipanel.llm.html_template import main_text, main_texts
from epipanel.llm.neighbours import nearest_vectors
from epipanel.llm.queries import url_filter
from epipanel.llm.quotations import link_quotations, split_levels
from epipanel.llm.url_filters import best_split, segment_names, url_verdicts


def test_url_rules_and_names(spark):
    urls = {
        "https://Shop.Example.NET/en/1?x": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net/x#y": ("a.net", "/x", "net/", "block"), "http://planet/x": ("planet", "/x", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"), "https://cheappills.example.org/en/": ("cheappills.example.org", "/en/", None, "block"),
        "https://daily-news.example.org/fr/": ("daily-news.example.org", "/fr/", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    texts = spark.createDataFrame([("The daily news of the planet",), (None,)], "text string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(pages, texts).collect()}
    assert found == urls


def test_names_are_split_alike_by_small_and_large_tables(spark):
    names = spark.createDataFrame([("seolinkspam",)], "name string")
    for rows in (1, 20_000):
        texts = spark.range(rows).select(F.repeat(F.lit("the "), 1000).alias("text"))
        assert segment_names(names, texts, ["seo", "link", "spam"]).first().words == ["seo", "link", "spam"]


def test_words_are_counted_in_whole_pages(spark, scratch):
    html = "<title>The house</title><style>farm {}</style><p>An old farmhouse"
    pages = spark.createDataFrame([(1, "https://farmhouse.example.org/", html)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert url_filter(spark, scratch).first().verdict == "allow"


def test_likeliest_split():
    name = "thesearch"
    words = {(0, 3): 50, (0, 5): 5, (3, 6): 20, (5, 4): 1}
    assert best_split(name, words, 1000) == ["the", "search"]


def test_page_text_without_template(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>t{i}</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='side-bar ad'>Buy {i}</div>"
            f"<div id=content><h2>Our fixed heading</h2><p>Text &amp; more\n {i}<br>here<p>Second {i}</div><div class=comments>Nice {i}</div><footer>f{i}</footer></body></html>"
        )
    rows = [(i, f"http://a.example/{i}", page(i), "x") for i in range(8)]
    rows += [(100, None, None, "x"), (101, "http://b.example/", "", "x"), (102, "http://b.example/", "<p>a <b>b</b> < c", "x"), (102, "http://b.example/", "<article>A<aside>no</aside></article><p>z", "x")]
    found = [(r.page_id, r.text) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, _x string")).collect()]
    assert sorted(found, key=str) == sorted(
        [*[(i, f"Text & more {i} here\nSecond {i}") for i in range(8)], (100, ""), (101, ""), (102, "a b < c"), (102, "A")], key=str
    )


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><p>A", "A"), ("<main class='comments-open'><p>A</p></main>", "A"), ("<div class='social-science'><p>A</div>", "A"),
    ("<form id=page><div class=menu>m</div><p>Article</form>", "Article"), ("<div class=widget><p>A</div>", "A"),
    ("<div class='post-comments'>c</div><p>A<div class='ad-300'>x</div>", "A"), ("<div class=related><article>t</article></div><article>A</article>", "A"),
    ("<p data-x='hidden'>A<p hidden>b", "A"), ("<p title='5 > 4'>A</p><p class=\"x>B</p>", "A\nB"),
])
def test_names_never_hide_the_article(html, text):
    assert main_text(html) == text


def test_template_alone_finds_the_text(spark):
    # Made-up pages whose tags and classes say nothing; a paragraph and a heading of the article stand on every page.
    def page(i: int, k: int) -> str:
        own = f"<h2>Story {i}</h2><p>It begins {i}.</p><h3>Background</h3><p>The same on all pages.</p><p>It ends {i}.</p>"
        box = f"<article>{own}<p>Always here.</p></article>" if k else own
        return f"<div><p>Start</p><p>Contact</p></div><div>{box}</div><div><p>All rights reserved</p></div>"

    rows = [(i, f"http://{k}.example/{i}", page(i, k)) for i in range(7) for k in (0, 1)]
    rows += [(100 + i, "http://0.example/copy", page(0, 0)) for i in range(30)]  # copies do not make a template
    found = {(r.page_id, r.url[7]): r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Story {0}\nIt begins {0}.\nBackground\nThe same on all pages.\nIt ends {0}."
    for i in range(7):
        assert found[i, "0"] == story.format(i)
        assert found[i, "1"] == story.format(i) + "\nAlways here."
    assert all(found[100 + i, "0"] == story.format(0) for i in range(30))


@pytest.mark.parametrize("piece", ["<a \"", "<a \"'>", "</b>", "<script ", "<!--", "<div>", "<i></b>", "&"])
def test_long_broken_pages_take_linear_time(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(piece * n)
        return time.process_time() - start

    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)  # quadratic time would be 100 times as long


@pytest.mark.parametrize("stretch", [1.0, 1.5])
def test_neighbours_match_brute_force(spark, stretch):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.filter("vec_id % 20 = 0"), 20, stretch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    wide, hits = vectors.astype(np.float64), 0
    assert sorted(found) == list(range(0, 700, 20))
    for q, ids in found.items():
        score = (wide * wide[q]).sum(axis=1)
        nearest = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:20]
        hits += len(set(nearest) & set(ids))
        assert len(ids) == 20 and (stretch > 1 or ids == nearest)
    assert hits >= 0.9 * 20 * len(found)


def test_ties_and_one_long_vector(spark):
    draw = np.random.default_rng(5)
    small = draw.integers(-2, 3, size=(2000, 6)).astype(np.float32)
    unit = draw.normal(size=(2000, 6))
    unit = (unit / np.linalg.norm(unit, axis=1)[:, None]).astype(np.float32)
    unit[77] *= 1e8
    for vectors in (small, unit):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        found = nearest_vectors(table, table.filter("vec_id % 100 = 0"), 20, 1.0).orderBy("query_id", "rank").collect()
        wide, valid = vectors.astype(np.float64), (vectors != 0).any(axis=1)
        for q in range(0, 2000, 100):
            order = np.lexsort((np.arange(2000), -(wide * wide[q]).sum(axis=1)))
            expected = [i for i in order if i != q and valid[i]][:20] if valid[q] else []
            assert [r.vec_id for r in found if r.query_id == q] == expected


def test_quoted_mail_becomes_conversations(spark):
    # A made-up exchange; the last message answers the second one.
    rows = [
        (1, 10, "Shall we meet?"), (2, 20, "Yes, at noon.\n\nOn Monday, A wrote:\n> Shall we   meet?"),
        (3, 30, "Fine.\n> Yes, at noon.\n>\n> On Monday, A wrote:\n> > Shall we meet?"), (4, 40, "Where?\n> yes, AT noon."),
        (5, 5, "> Shall we meet?"), (6, None, None), (None, 7, "Shall we meet?"),
    ]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 2, 5: None, 6: None, None: None}
    assert [(found[i].thread_id, found[i].depth) for i in (1, 2, 3, 4, 5)] == [(1, 0), (1, 1), (1, 2), (1, 2), (5, 0)]
    assert [found[i].text for i in (2, 3, 5)] == ["Yes, at noon.", "Fine.", ""]
    assert split_levels("a\n>> b\n> c") == ["a", "c", "b"]


def test_replies_answer_the_latest_equal_message(spark):
    # Made-up mail: every conversation starts alike, and the id 2 occurs again.
    rows = [(10 * c + t, 100 * c + t, text) for c in range(1, 60) for t, text in enumerate(["Hello", "Hi\n> Hello", "Bye\n> Hi\n> > Hello"])]
    rows += [(2, 1, "First"), (3, 2, "Second\n> First"), (2, 3, "Third\n> Second\n> > First")]
    found = {(r.message_id, r.sent): r for r in link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert len(found) == len(rows)
    for c in range(1, 60):
        threads = [(found[10 * c + t, 100 * c + t].parent_id, found[10 * c + t, 100 * c + t].thread_id) for t in range(3)]
        assert threads == [(None, 10 * c), (10 * c, 10 * c), (10 * c + 1, 10 * c)]
    assert [found[k].parent_id for k in ((2, 1), (3, 2), (2, 3))] == [None, 2, 3]


def test_partial_quotes_are_linked(spark):
    # Made-up mail: each reply quotes a part of one message, or parts of several.
    first = "The hall is booked. Bring chairs.\n\nWho can cook for\ntwenty people? Thanks."
    rows = [
        (1, 10, first), (2, 20, "Is there parking? Thanks."), (3, 30, "I can.\n> Who can cook for twenty\n> people?"),
        (4, 40, "> Bring chairs.\nHow many?\n\nA wrote:\n> Thanks.\nWelcome."), (5, 50, "Me too.\n> twenty people? Thanks."),
        (6, 60, "Great!\n> I can.\n> > people?"), (7, 70, "Soup?\n>>> Who can cook for twenty people?"), (8, 80, "Yes.\n> Is there parking?\n> Bring chairs. Who can cook for"),
        (9, 90, "No.\n> nothing like it"),
    ]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 3, 7: 1, 8: 1, 9: None}
    assert found[6].thread_id == 1 and found[6].depth == 2 and found[4].text == "How many?\n\nWelcome."


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, path), name)
        assert docs.columns == before.columns and docs.count() > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert tokens.count() == docs.count() and tokens.filter("not intact").isEmpty()
