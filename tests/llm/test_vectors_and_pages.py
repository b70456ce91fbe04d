"""Vector search against brute force and text extraction from made-up pages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.llm import nearest_neighbours
from fundcast.llm.html_extraction import extract, main_text


def _search(spark, rows, k=20):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    found = nearest_neighbours.search(table, F.col("id") % 20 == 0, k=k).orderBy("query_id", "rank").collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    return by_query


def test_search_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype("float32")
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5001, None, "x"), (5002, [0.0] * 16, "x"), (5003, [float("nan")] * 16, "x"), (5004, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    found = _search(spark, rows)
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert len(found[query]) == 20
        assert [s for _, s in found[query]] == pytest.approx([scores[i] for i, _ in found[query]], abs=1e-12)
        assert found[query] == sorted(found[query], key=lambda x: (-x[1], x[0]))
        hits += len({*order} & {i for i, _ in found[query]})
    assert hits / (150 * 20) >= 0.9


def test_search_of_few_or_no_vectors(spark):
    found = _search(spark, [(0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (2, [0.5, 0.1], ""), (1, [0.5, 0.0], "")])
    assert found == {0: [(1, 0.5), (2, 0.5)]}
    assert _search(spark, []) == {}


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site">Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, many, many cookies, and say so at length here.</p></div>
<div id="wrap"><div class="post-content"><h1>Title &amp; more</h1>
<p>First, a paragraph,   with <b>bold</b>, commas,<br>and a
line break.<p>Second &lt;one&gt;, not closed, and long enough to count as text of the article.
<ul><li>item one<li>item two</ul>{extra}</div>
<div class="sidebar"><p>Links, links, links, and yet more links, all in a row of words.</p></div>
<div id="comments"><p>I, a reader, disagree, strongly, with all of this, and say so.</p></div></div>
<form><p>Your name, please</p></form><footer>&copy; nobody</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE.replace("{extra}", "<p>End.</p>")).split("\n") == [
        "Title & more", "First, a paragraph, with bold, commas, and a line break.",
        "Second <one>, not closed, and long enough to count as text of the article.", "item one", "item two", "End.",
    ]


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_what_stands_beside_the_text_is_kept(wrapper):
    body = wrapper.format("<p>A long text, with commas, and words, and more of them, so that it scores.</p>" * 5)
    page = f"""<body><nav><a href="/">Home</a></nav><main><h1>Title</h1>{body}<p>Short end.</p><ul><li>one<li>two</ul>
    <section><h2>More</h2><p>A note.</p></section><ul><li><a href="/a">Other page</a><li><a href="/b">Next page</a></ul>
    <div class="related"><p>Read this too.</p></div></main><footer>nobody</footer></body>"""
    lines = main_text(page).split("\n")
    assert [x for x in lines if not x.startswith("A long")][:6] == ["Title", "Short end.", "one", "two", "More", "A note."]
    assert "Home" not in lines and "Read this too." not in lines and "nobody" not in lines


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<nav>x</nav>") == ""
    assert main_text("just text") == "just text"
    deep = "<div>" * 3000 + "<p>deep, down</p>"
    assert main_text(deep) == "deep, down"
    long = main_text("<article>" + "<p>word, word</p>" * 20_000 + "</article>")
    assert long.count("\n") == 19_999
    pages = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "<p>x</p>", "b")], "page_id long, html string, text string")
    assert sorted(r["text"] for r in extract(pages).select("text").collect()) == ["", "", "x"]
    assert extract(pages.limit(0)).count() == 0


# Made-up pages.
@pytest.mark.parametrize("page, wanted", [
    ("<body><article><h1>T</h1>{text}</article><div class=copyright>(c) X</div><div class=gdpr>We use cookies</div><div>Your choice</div></body>", ["T", 0]),
    ("<body><article>{text}</article><section id=responses><p>I agree, all of it, yes.</p></section><article><p>The next, other, page.</p></article></body>", [0]),
    ("<main><h1>T</h1><div>{text}</div><ol class=commentlist><li>First, of course!</li></ol><p>End.</p><div>We use cookies</div></main>", ["T", 0, "End."]),
    ("<main><div>{text}</div><section><h2>More</h2><p>Short.</p></section><ul><li>one</li></ul></main>", [0, "More", "Short.", "one"]),
    ("<article>{text}<div class=share-price>Up 3 to 12</div><section id=related-work><p>Others did.</p></section></article>", [0, "Up 3 to 12", "Others did."]),
    ("<article>{text}<div class=share-buttons>Tell all</div><div id=related-reading><a href=x>Next page</a></div></article>", [0]),
    ("<article>{text}<div class='entry-content share'>Kept</div><div class='comment-content'>Me too</div></article>", [0, "Kept"]),
])
def test_what_belongs_to_an_article(page, wanted):
    text = "Long text, with commas, and more of it, " * 10 + "to its end."
    assert main_text(page.replace("{text}", f"<p>{text}</p>")).split("\n") == [text if w == 0 else w for w in wanted]
