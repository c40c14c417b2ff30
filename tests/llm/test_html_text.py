"""Main texts of pages made up for the tests."""

import pytest

from tarmac.llm.html_text import main_text, page_texts

LONG = "Rivers carry sand, clay, and silt down to the sea, where the current slows and all of it sinks to the ground."
MENU = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='main-menu'><a href='/a'>Away, far, wide, off</a></div>"

PAGES = {
    "plain": (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>Sand</h1><p>{LONG}</p></article>"
              "<footer>&copy; us</footer></body></html>", f"Sand {LONG}"),
    "parts": (f"<body><header><h1>Daily, daily, daily</h1></header><div id='content'><h2>A</h2><p>{LONG}<p>{LONG}</div></body>",
              f"A {LONG} {LONG}"),
    "white space and references": ("<article><p>a&amp;b &lt;i&gt;\n\t <b>c</b>d&nbsp;e<br>f</p>  <p>&#233;</p></article>",
                                   "a&b <i> cd e f é"),
    "unclosed": (f"<article><h1>One<p><b>{LONG}<br><p>Two<ul><li>x<li>y</ul></article><div class=ad>Buy", f"One {LONG} Two x y"),
    "boxes inside": (f"<article><header><h1>H</h1></header><p>{LONG}</p><aside>No</aside><div class='share-buttons'>No</div>"
                     "<form><p>No<input></form><div hidden>No</div><ul><li><a href='#'>No, no</a></ul><p>Last.</p>"
                     f"<script>var a='</p>';</script><section id='comments'><p>{LONG * 5}</p></section></article>", f"H {LONG} Last."),
    "comments outside": (f"<main><div class='post with-sidebar'><p>{LONG}</p></div><div class='userComments'><p>{LONG * 9}</p></div></main>",
                         LONG),
    "neighbours": (f"<body><div><p>{LONG * 4}</p></div><p>Short, but near.</p><div><a href='#'>{LONG}</a></div></body>",
                   f"{LONG * 4} Short, but near."),
    "cut short": (f"<article><p>{LONG}</p><p>An end with<di", f"{LONG} An end with"),
    "bare": ("just words", "just words"),
    "only a menu": (MENU, ""),
    "empty": ("", ""), "null": (None, ""), "deep": ("<div>" * 20000 + "x", "x"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_page_texts(spark):
    rows = [(i, "u", page, "own") for i, (page, _) in enumerate(PAGES.values())]
    table = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")
    out = page_texts(table)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    found = sorted(tuple(r) for r in out.collect())
    assert found == sorted((i, "u", text, len(text)) for i, (_, text) in [(0, PAGES["plain"]), *enumerate(PAGES.values())])
    assert page_texts(table.limit(0)).count() == 0
