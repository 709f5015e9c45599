"""Main text of pages in several designs. All pages are made up for the test."""

import pytest

from runnel.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, kept int"


def texts(spark, pages, **options):
    rows = [(i, url, html, "x", 1) for i, (url, html) in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(4), **options)
    return [r.text for r in sorted(got.collect(), key=lambda r: r.page_id)]


def blog(i):
    """A page with an article element and all kinds of other parts around and in it."""
    return f"""<html><head><title>T{i}</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
    <header><h1>The site</h1></header><nav><a href="/">Home {i}</a></nav><div id="cookie-banner">We use cookies {i}.</div>
    <main><article class="post comments-open"><header><h1>Title&nbsp;{i}</h1></header><p>First <b>bold</b>
    line<br>goes on &amp; on.<p>Second &lt;{i}&gt;<div class="adBox">Buy {i}</div><form>Name <input></form>
    <ul><li>one<li>two {i}</ul><section class="comments"><article><p>Nice {i}!</p></article></section></article></main>
    <aside>Other {i}</aside><footer>(c) {i}</footer></body></html>"""


def shop(i):
    """A page without an article element: text that all pages share is the site's own."""
    return f"""<body><div class=top>Welcome to the shop</div><div class="links"><a href=1>Item {i}</a> | <a href=2>Item {i + 1}</a></div>
    <div class="content post-{i}"><h2>Product {i}</h2><div>Made of wood number {i}</div><div>Costs {i} coins</div></div>
    <div class=end>Call us at any time</div></body>"""


@pytest.mark.parametrize("broadcast", [html_text.BROADCAST, 0])
def test_articles_are_read_without_what_surrounds_them(spark, broadcast):
    pages = [("https://Blog.example/%d" % i, blog(i)) for i in range(20)] + [("http://shop.example?p=%d" % i, shop(i)) for i in range(9)]
    want = [f"Title {i}\nFirst bold line goes on & on.\nSecond <{i}>\none\ntwo {i}" for i in range(20)]
    want += [f"Product {i}\nMade of wood number {i}\nCosts {i} coins" for i in range(9)]
    assert texts(spark, pages, broadcast=broadcast) == want


def test_odd_pages(spark):
    long = "word " * 300_000
    pages = [
        (None, None), ("http://a.example", ""), ("no host", "just &eacute; text"), ("http://b.example", "<article><p>cut <b>off"),
        ("http://c.example", f"<article><p>{long}</article>"), ("http://d.example", "</div></p><article></div>kept</article></article> <p>"),
        ("http://e.example", "<body><p>a copy</p></body>"), ("http://e.example", "<body><p>a copy</p></body>"),
        ("http://f.example", "<div>" * 3000 + "deep"),
    ]
    assert texts(spark, pages) == ["", "", "just é text", "cut off", long.strip(), "kept", "a copy", "a copy", "deep"]
    assert texts(spark, pages[:0]) == []


def test_a_wrapper_has_optional_and_repeated_groups(spark):
    pages = ["<h1>a</h1><p>b</p>", "<h1>a</h1><p>b</p><p>c</p><hr><table></table>", "<h1>a</h1><p>b</p><ul></ul><p>d</p>"]
    rows = spark.createDataFrame([(i, "http://a.example", html, "x", 1) for i, html in enumerate(pages)], SCHEMA)
    wrappers = html_text.host_wrappers(html_text.infer_slots(rows)).collect()
    assert [(r.host, r.wrapper) for r in wrappers] == [("a.example", "<h1>#text</>(<p>#text</>?<ul></>?)+(<table></>)?")]
