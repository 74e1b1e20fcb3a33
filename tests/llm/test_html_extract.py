"""Blocks of odd markup, and article text of pages whose layout the model has not seen."""

import random
import re
import time
from html import unescape

import pytest

from paylake.llm.html_extract import Blocks, Crf, anonymous, extract_main_text, labelled_pages, train

#: A made-up page in a common layout.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<div id="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<header class="site-header"><a href="/">Home</a> <a href="/b">Blog</a></header>
<div class="content"><h1>Rivers &amp; lakes</h1><p>The river   rose for three days,
and nobody had seen it that high before.</p><script>var a = "<p>no</p>";</script><p>By Friday it fell again.</p></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten best boats</a></li><li><a href="/2">Fishing</a></li></ul></aside>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>Great article, thank you for writing it.</p></div></section>
<form class="newsletter"><label>Mail</label><input><button>Subscribe</button></form>
<footer>&copy; 2024 River news</footer></body></html>"""


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_blocks():
    texts = lambda html: [b[0] for b in Blocks(html).found]
    assert texts("a<p>b <b>c</b>\n d<p>e&eacute;&#33;<br>f<div>g</div>h") == ["a", "b c d", "eé! f", "g", "h"]
    assert texts("<script>x</script><style>y</style><!-- z --><p>t</p><script>var t='</p>'") == ["t"]
    assert texts("") == texts("<p>") == texts("   ") == []
    assert texts("<ul><li>a<li>b</ul></div></p>c <") == ["a", "b", "c <"]


def test_pages_without_head_and_body_tags_keep_their_text():
    texts = lambda html: [b[0] for b in Blocks(html).found]
    assert texts("<head><title>T</title><meta charset=x><p>a<p>b") == ["a", "b"]
    assert texts("<html><head><title>T</title>\n<style>s</style>\nplain words<div>b</div>") == ["plain words", "b"]
    assert texts("<title>T</title><p>a") == ["a"]


def test_icons_scripts_and_formulas_do_not_split_a_paragraph():
    texts = lambda html: [b[0] for b in Blocks(html).found]
    assert texts("<p>a <script>x()</script>b <svg><path/><text>n</text></svg>c <img src=i> d <x-note>e</x-note></p>") == ["a b c d e"]
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math>"
    assert texts(f"<p>So {formula} holds.</p>") == ["So x=2 holds."]


@pytest.mark.parametrize("html", [
    "<div>" * 200_000, "<font>x" * 140_000, "<!--" * 250_000, "<p><div>" + "<font>" * 80_000 + "<div></div>" * 45_000, "<?" * 500_000,
    "".join(f"<div class=n{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}>x" for i in range(55_000)),
])
def test_a_megabyte_of_open_tags_takes_seconds(html):
    start = time.process_time()
    Blocks(html)
    assert time.process_time() - start < 5


def test_an_unseen_layout(spark, model):
    df = spark.createDataFrame([(1, PAGE, "u"), (2, None, None), (3, "", ""), (4, "<nav><a>x</a></nav>", "")], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df, model).collect()}
    assert found[1] == "Rivers & lakes\n\nThe river rose for three days, and nobody had seen it that high before.\n\nBy Friday it fell again."
    assert found[2] == found[3] == found[4] == ""
    assert extract_main_text(df.limit(0), model).collect() == []


def test_held_out_layouts(model):
    pages = [Blocks(h).found for h in labelled_pages(["Some words that were not seen.", "More of them, here.", "Why not?"], 300, seed=99)]
    right = [a == b[3] for p in pages for a, b in zip(model.decode(p), p)]
    assert sum(right) / len(right) > 0.93


def article(html):
    parts = [" ".join(unescape(re.sub("<[^>]+>", "", x)).split()) for x in re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1])]
    return "\n\n".join(x for x in parts if x)


def test_every_article_of_a_table(spark, data_root, model):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages, model).collect()}
    assert sum(got[r["page_id"]] == article(r["html"]) for r in pages.collect()) / len(got) > 0.99


def test_articles_without_telling_names(spark, data_root, model):
    pages = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    rng = random.Random(7)
    hidden = spark.createDataFrame([(i, anonymous(html, rng)) for i, html in pages], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(hidden, model).collect()}
    assert sum(got[i] == article(html) for i, html in pages) / len(pages) >= 0.95


def test_training_learns_the_transitions():
    pages = [[("x", frozenset(), 0, i > 1) for i in range(4)] for _ in range(5)]
    assert Crf.fit(pages).decode(pages[0])[-1]
