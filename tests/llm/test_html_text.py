"""Main text of made-up pages with everything around it that articles come with."""

from __future__ import annotations

import pytest

from fieldvalue.llm.html_text import extract_text, main_text

LONG = "Once upon a time, there was a long paragraph, with commas, that reads like prose and goes on for quite a while."

CASES = {
    "plain article": (f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href=/a>Menu</a></li></ul></nav>"
                      f"<!-- x --><div class=\"ad\">Buy!</div><article><h1>Head &amp; more</h1><p><b>First<br><p>{LONG}</p><p>Short.</p></article>"
                      "<footer>&copy; 2020</footer></body></html>", f"Head & more\nFirst\n{LONG}\nShort."),
    "no article element": (f"<body><div id=top-menu>Menu</div><div class=wrap><div class=content><h2>H</h2><p>{LONG}<p>{LONG}<ul><li>One<li>Two</ul></div>"
                           "<div class='sidebar'><p>Side, side, side</p></div></div><div class=\"cookie-notice\">We use cookies</div>", f"H\n{LONG}\n{LONG}\nOne\nTwo"),
    "comments, forms, asides": (f"<main><header><h1>Title</h1></header><section><p>{LONG}</p></section><section><p>End.</p></section><aside>no</aside>"
                                "<form><p>Mail</p><input></form><section id=comments><p>Great, post!</p></section></main>", f"Title\n{LONG}\nEnd."),
    "links and entities": ("<article><p>See <a href='x>y'>this\n  page</a>&nbsp;&#8211;&#x41;&lt;b&gt; now</p>tail  text<table><tr><td>a<td>b</table></article>",
                           "See this page –A<b> now\ntail text\na\nb"),
    "two articles": (f"<main><article><p>{LONG}</p><p>{LONG}</p></article><aside>Ad</aside><article><p>{LONG}</p></article>"
                     "<article><a href=/b>More, and more</a></article></main>", f"{LONG}\n{LONG}\n{LONG}"),
    "cut off": (f"<article><p>{LONG}</p><p>Unfinished &am", f"{LONG}\nUnfinished &am"),
    "hidden": ("<article><p hidden>no</p><p style='display: none'>no</p><p>yes</p></article>", "yes"),
    "text only": ("just words", "just words"),
    "named after its sidebar": (f"<div id='content' class='has-sidebar'><p>{LONG}</p><div class=sidebar>Side</div></div>", LONG),
    "layout around the article": (f"<div class='layout with-sidebar'><article><p>{LONG}</p></article><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    "menu around everything": (f"<div class='menu'><article><p>{LONG}</p></article></div><div class='menu'><p>Home</p></div>", LONG),
    "heading in a named box": (f"<article><div class='article-header'><h1>Head</h1></div><p>{LONG}</p></article>", f"Head\n{LONG}"),
    "heading without an article": (f"<div class=post><div class='postHeader'><h1>Head</h1></div><p>{LONG}</p></div>", f"Head\n{LONG}"),
    "more comments than text": (f"<div class=post><p>{LONG}</p></div><div id=comments>{f'<article><p>{LONG}</p></article>' * 9}</div>", LONG),
    "stray quotes": (f"""<article><p class="a""><b title='>'>{LONG}</b></p><p class='x'' id="y">End</p></article>""", f"{LONG}\nEnd"),
    "nothing": ("<html><body><nav>a</nav></body></html>", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    page, text = CASES[name]
    assert main_text(page) == text


def test_table_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "<div>" * 20_000 + "deep", None), (4, "<p>a" * 20_000, "y")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, url string, text string")
    got = sorted((r.page_id, r.text) for r in extract_text(docs).collect())
    assert got[:4] == [(1, ""), (2, ""), (2, ""), (3, "deep")] and got[4][1].count("a") == 20_000
    assert extract_text(docs.limit(0)).collect() == []
