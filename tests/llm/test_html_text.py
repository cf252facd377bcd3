"""Main texts of web pages: parsing, the joint choice of nodes, and what is
found on pages of unseen layouts."""

import itertools

import numpy as np
import pytest

from statevec.llm import html_text
from statevec.llm.html_layouts import MARK, Layouts
from statevec.llm.html_tree import features, parse

# a made-up page
PAGE = """<!doctype html><html><head><title>T &amp; T</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Daily Page</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this page better. <a href="#">Accept</a></p></div>
<div id="content"><h1>Storm  reaches&nbsp;the coast</h1><script>var t = "</p>";</script>
<p>Waves of six metres were seen on Monday &mdash; the highest since 1990, said the harbour office.
<p>Ships stay in port until Wednesday, and <b>ferries</b> don't run. People are asked to keep away from the piers.</p>
<div class="ad"><p>Buy rain coats now! <a href="/x">Shop</a></p></div>
<p>The storm is to move north on Tuesday night, with less wind but more rain in the hills.</p></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/c">Ten soups for cold days</a></li><li><a href="/d">Who won the cup</a></li></ul></aside>
<section id="comments"><h3>Comments</h3><div class="comment"><b>Ann</b><p>We saw it from our window, it was frightening.</p><a href="#">Reply</a></div></section>
<form class="newsletter"><label>Your address</label><input><button>Subscribe</button></form>
<footer>&copy; Daily Page <a href="/i">Imprint</a></footer></body></html>"""
TEXT = [
    "Storm reaches the coast",
    "Waves of six metres were seen on Monday — the highest since 1990, said the harbour office.",
    "Ships stay in port until Wednesday, and ferries don't run. People are asked to keep away from the piers.",
    "The storm is to move north on Tuesday night, with less wind but more rain in the hills.",
]


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def forest(pages):
    return html_text.train(pages)


@pytest.mark.parametrize("html, texts", [
    ("", []), ("just text", ["just text"]), ("a < b & c &lt; d &#x41;&amp", ["a < b & c < d A&"]),
    ("<p>one<p>two<br>lines<div>three</div>four", ["one", "two lines", "three", "four"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]), ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
    ("x<!-- <p>no</p> -->y<script>'<p>'</script>z<style>a{}</STYLE >w", ["xyzw"]), ("a<!-- open", ["a"]), ("a<script>open", ["a"]),
    ('<p title="a>b">c</p><p title="open>d</p>', ["c", "d"]), ("</div></p><b>a</b>b</x>", ["ab"]), ("a <", ["a <"]), ("<p", []),
])
def test_parsing(html, texts):
    assert [x.text for x in parse(html).nodes if x.text] == texts


def test_large_and_deep_pages_are_read_in_proportion():
    deep = parse("<div>" * 3000 + "x" + "</section>" * 3000)
    assert len(deep.nodes) == 3002 and features([deep]).shape[0] == 3002
    assert len(parse("<p>word " * 50_000).nodes) == 50_001


def test_choice_is_the_likeliest_without_contradictions():
    page = parse("<div><div><p>a</p><p>b</p></div><p>c</p></div><p>d</p>")
    parent = [x.parent for x in page.nodes]
    for chance in np.random.default_rng(1).uniform(0, 1, (300, len(parent))):
        likely = lambda kept: sum(np.log(c if k else 1 - c) for k, c in zip(kept, chance))
        right = [k for k in itertools.product((False, True), repeat=len(parent)) if all(i == 0 or k[parent[i]] or not k[i] for i in range(len(k)))]
        best = max(right, key=lambda k: likely((True, *k[1:])) if k[0] else -np.inf)
        found = html_text.choose(page, chance)
        assert found.tolist()[1:] == list(best)[1:] or not found[0]


def test_article_of_a_page_with_all_sorts_around_it(forest):
    assert html_text.main_texts([PAGE], forest) == ["\n\n".join(TEXT)]


def test_layouts_that_were_not_learnt_from(pages, forest):
    right = many = 0
    for row in pages.orderBy("page_id").limit(200).collect():
        texts = [x.text for x in parse(row.html).nodes if x.text]
        made = Layouts(texts, f"held out {row.page_id}").page()
        want = [x.text.replace(MARK, "") for x in parse(made).nodes if MARK in x.text]
        right += html_text.main_texts([made.replace(MARK, "")], forest) == ["\n\n".join(want)]
        many += 1
    assert right >= 0.75 * many


def test_odd_pages_keep_their_rows(spark, forest):
    rows = [(1, None, "u"), (1, "", "u"), (None, "<p></p>", None), (2, "<nav>menu</nav>", "v"), (3, PAGE, "w"), (3, PAGE, "w")]
    frame = spark.createDataFrame([(*r, "clash", 7) for r in rows], "page_id long, html string, url string, text string, id int")
    found = html_text.extract(frame, forest)
    assert found.columns == ["page_id", "url", "id", "text"]
    assert sorted((str(r.page_id), r.text.count("\n\n")) for r in found.collect()) == [("1", 0), ("1", 0), ("2", 0), ("3", 3), ("3", 3), ("None", 0)]
    none = frame.limit(0)
    assert html_text.extract(none, html_text.train(none)).count() == 0
