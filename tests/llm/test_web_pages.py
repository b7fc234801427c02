"""Articles come out whole and page furniture stays behind."""

from __future__ import annotations

import html
import re
import tracemalloc

from orderhouse.llm.web_pages import extract_text, main_text, page_text_report
from tests.llm.tables import write_tables

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var x="</p>";</script>
<body><header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, always.</div>
<div class="ad">Buy this, now. Really, do.</div><article><header><h1>Title</h1></header><p>One &amp; two,
  three<br>four.<p><b>Five</b>, <a href=x>six</a>.<ul><li>a<li>b</ul><form><label>Name</label></form><blockquote>Said &lt;so&gt;</blockquote>
<section class="comments"><p>First! I think, therefore, I comment.</p></section></article>
<aside>More, to read. Here, and there.</aside><footer>&copy; me</footer></html>"""


def test_marked_article():
    assert main_text(PAGE) == "Title\nOne & two, three four.\nFive, six.\na\nb\nSaid <so>"


def test_plain_divs():
    body = "".join(f"<p>Sentence {i}, with some words, goes on and on until it ends.</p>" for i in range(5))
    links = "".join(f"<div><a href=x>Link {i}</a></div>" for i in range(9))
    text = main_text(f"<body><div>{links}</div><div><h1>Head</h1>{body}</div><div>Imprint</div>")
    assert text.startswith("Head\nSentence 0") and text.count("\n") == 5


def test_title_and_short_blocks_in_divs_of_their_own():
    long = "".join(f"<p>Sentence {i}, with some words, goes on and on, and on, until at last it comes to its end.</p>" for i in range(5))
    menu = "<div><a href=x>Link one</a></div><div><a href=y>Link two</a></div>"
    for title in ("<h1>Title</h1>", "<div><h1>Title</h1></div>", "<div><h1><a href=x>Title</a></h1></div>", "<div><h2>Title</h2></div>"):
        for start, end in (("<div>", "</div>"), ("", "")):
            page = f"<body><div>{menu}</div>{start}{title}<div>In short</div>{menu}<div>{long}</div>{end}<div>Imprint</div>"
            lines = main_text(page).split("\n")
            assert lines[:2] == ["Title", "In short"] and len(lines) == 7 and lines[2].startswith("Sentence 0"), page
    lines = main_text(f"<body><div><h1>Title</h1><div>{long}</div><p>The end.</p></div><div>Imprint</div>").split("\n")
    assert lines[0] == "Title" and lines[-1] == "The end." and len(lines) == 7


def test_wrapped_article():
    """Names and forms around the article, or ids made from its headings, do not hide it."""
    long = "".join(f"<p>Sentence {i}, with some words, goes on and on until it ends.</p>" for i in range(5))
    inner = f'<h1>Head</h1>{long}<h2 id="related-work">Related work</h2><section id="navigation-systems"><p>Maps, and more.</p></section>'
    side = '<div class="sidebar"><p>Read this, too.</p></div><form><label>Search</label></form><nav>Menu</nav>'
    want = main_text(f"<body><article>{inner}</article>")
    assert want.startswith("Head\nSentence 0") and want.endswith("ends.\nRelated work\nMaps, and more.")
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ("<form id=page>", "</form>"), ('<div class="widget">', "</div>")):
        assert main_text(f"<body>{start}{side}<article>{inner}</article>{end}<div>Imprint</div>") == want
        assert main_text(f"<body>{start}{side}<div><h1>Head</h1>{long}</div>{end}").count("\n") == 5
    thread = f'<div class="comments-area">{long * 3}</div>'
    assert main_text(f"<body><div><h1>Head</h1>{long}</div>{thread}").count("\n") == 5
    assert main_text('<div class="ad">Buy this, now.</div><form><label>Name</label></form>') == ""


def test_furniture_within_the_article():
    """Comments, notices, sidebars and teasers stay out wherever they stand and however they are marked."""
    long = "".join(f"<p>Sentence {i}, with some words, goes on and on until it ends.</p>" for i in range(5))
    inner = f'<h1>Head</h1>{long}<h2 id="comments">Comments</h2><section id="related-work"><p>Others, too.</p></section>'
    want = main_text(f"<article>{inner}</article>")
    assert want.endswith("ends.\nComments\nOthers, too.")
    thread = "<p>First! I think, therefore, I comment.</p>" * 9
    extras = (f'<section id="comments">{thread}</section>', f'<div id="comments">{thread}</div>', f'<article class="comment">{thread}</article>',
              '<div id="cookie-notice">We use cookies, always.</div>', '<div id="sidebar"><p>Read this, too.</p></div>')
    for extra in extras:
        for tag in ("article", "main"):
            assert main_text(f"<body><{tag}>{inner}{extra}</{tag}>") == want, extra
            assert main_text(f"<body><{tag}>{inner}</{tag}>{extra}") == want, extra
        assert main_text(f"<body><div><h1>Head</h1>{long}</div>{extra}").count("\n") == 5, extra
    teaser = "<section><h2>More stories</h2><article><h3>Else</h3><p>Elsewhere, too.</p></article></section>"
    assert main_text(f"<body><main><article>{inner}</article>{teaser}</main>") == want
    assert main_text(f"<body><article>{inner}</article>{teaser}") == want


def test_deep_pages_take_little_memory():
    tracemalloc.start()
    assert main_text("<div>" * 50_000 + "deep, at last." + "</div></b>" * 50_000) == "deep, at last."
    assert main_text("<div>a, b. " * 20_000).count("\n") == 19_999
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()


def test_real_pages_equal_their_articles(spark, sf01):
    """The test pages mark their article; a plain cut of it must give the same text."""
    rows = page_text_report(spark, sf01).join(
        spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "html"), "page_id").collect()
    assert len(rows) == 250
    for r in rows:
        inner = re.search(r"<article>(.*?)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b.replace("<br>", " "))).split())
                  for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_odd_pages(spark, tmp_path):
    pages = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "just text &amp more"), (4, "u", "<p>" * 3000 + "deep</p"),
             (5, "u", "<nav>only menu</nav>"), (None, "u", "<article>x" + " y" * 100000)]
    write_tables(spark, tmp_path, pages=("page_id long, url string, html string, text int", [(*p, 1) for p in pages]))
    got = {(r.page_id, r.text[:20]) for r in page_text_report(spark, str(tmp_path)).collect()}
    assert {(1, ""), (2, ""), (3, "just text & more"), (5, ""), (None, "x y y y y y y y y y ")} < got
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(none).count() == 0
