"""Article text of small pages written for the test."""

from __future__ import annotations

import pytest

from fixturelens.llm.main_text import extract_main_text, main_text

LONG = "This sentence is long enough to count as the body of an article, with no links. " * 3

PAGES = {
    "": "",
    "just text &amp; more": "just text & more",
    # A marked article among page furniture, with unclosed and void tags.
    f"""<html><head><title>T</title><script>var a="</p><p>no";</script><style>p{{}}</style></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Head&nbsp;line</h1></header>
    <p><b>Bold<br>start<p>wo<i>rd</i>s &eacute; &#8364;<img src=x><ul><li>one<li>two</ul>
    <form>Sign <input> up</form><div id="comments"><p>{LONG}</div></article>
    <aside>{LONG}</aside><footer>&copy; me</footer></body></html>""":
        "Head line Bold start words é € one two",
    # No marked article: density decides.
    f"""<body><div><a href=1>one</a> <a href=2>two</a> <a href=3>three</a></div>
    <div class=post><h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>
    <div><ul><li><a href=4>Older posts of this site</a></li><li><a href=5>x</a></li></ul></div>""":
        " ".join(f"Title {LONG} {LONG} End.".split()),
    # Names with a furniture word, and a form, around the whole article.
    f"""<body><p>Tagline</p><div class="content has-sidebar"><article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>
    </article><div class="sidebar"><p>{LONG}</div></div>""": " ".join(f"Title {LONG} {LONG}".split()),
    f"""<body><form action=/><div class="post share"><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>
    <div class="share">Tell others</div></div></form>""": " ".join(f"Title {LONG} {LONG}".split()),
    # A marked element with unnamed links and teasers beside the article.
    f"""<body><main><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>
    <ul><li><a href=1>Another page of this site</a><li><a href=2>And one more</a></ul>
    <div><div><a href=3>Third page</a><p>What it says.</p></div><div><a href=4>Fourth</a><p>More.</p></div></div>
    </main>""": " ".join(f"Title {LONG} {LONG}".split()),
    # Parts of a marked article that hold a link, and names that only sound like furniture.
    f"""<body><article><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div>
    <section><h2>Later</h2><p>{LONG[:170]} <a href=1>The source</a></p></section>
    <table><tr><td>One cell with a few words<td><a href=2>Two</a><tr><td>Three more words here<td>4</table>
    <ul><li>An item that says something<li>Another with <a href=3>a link</a><li>The last one of them</ul>
    <section id="social-policy"><p>{LONG}</p></section><div class="comment-list"><p>{LONG}</p></div>
    <div class="user-comments"><p>{LONG}</p></div></article>""": " ".join(
        f"""Title {LONG} {LONG} Later {LONG[:170]} The source One cell with a few words Two Three more words
        here 4 An item that says something Another with a link The last one of them {LONG}""".split()),
    "<div>" * 3000 + "deep": "deep",
}


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_article_without_the_rest(html):
    assert main_text(html) == PAGES[html]


def test_every_page_has_a_row(spark):
    rows = [(k, f"u{k}", html) for k, html in enumerate(PAGES)]
    rows += [(None, None, None), (1, "u1", "x <!-- y"), (90, "u", f"<p>{'long ' * 100_000}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = extract_main_text(pages.selectExpr("*", "1 as text", "2 as n_chars")).collect()
    assert sorted((r["page_id"] or -1, r["url"] or "", r["text"]) for r in got) == sorted(
        (k or -1, url or "", main_text(html)) for k, url, html in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert extract_main_text(pages.where("false")).collect() == []
