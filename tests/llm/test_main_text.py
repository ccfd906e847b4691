"""Articles of pages that the tests build, and of the pages table."""

from __future__ import annotations

import html
import re
import time

import pytest

from sylvan.llm.main_text import Page, extract_main_text

SCHEMA = "page_id long, url string, html string, text int, host string, nodes string"


def extracted(spark, pages):
    """Texts by page; the columns after html clash with names that the operator uses."""
    rows = [(i, url, source, 1, "x", "y") for i, (url, source) in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.page_id for r in got) == list(range(len(pages))) and all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in got)
    return {r.page_id: r.text for r in got}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pages_keep_their_whole_article(spark, sf001, scale):
    pages = spark.read.parquet(f"{sf001.replace('sf0.001', scale)}/pages.parquet")
    sources = {r.page_id: r.html for r in pages.collect()}
    got = extract_main_text(pages).collect()
    assert len(got) == len(sources)
    for r in got:
        article = re.search("<article>(.*?)</article>", sources[r.page_id], re.DOTALL)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)


def test_site_tree_finds_articles_without_telling_names(spark):
    def page(i):
        article = "".join(f"<p>Sentence {i} of part {k}, on its own.</p>" for k in range(2 + i % 5))
        return f"<body><div><ul><li>Home<li>News</ul></div><div>We use small files. OK</div><div><h2>Story {i}</h2>{article}</div><div>All rights reserved</div></body>"

    # A third of the pages are copies of one, which must not cost them their text.
    pages = [("https://a.example/x", page(i if i % 3 else 0)) for i in range(60)]
    got = extracted(spark, pages)
    for i in range(60):
        n = i if i % 3 else 0
        assert got[i] == "\n".join([f"Story {n}", *(f"Sentence {n} of part {k}, on its own." for k in range(2 + n % 5))])


def test_asides_go_and_the_article_stays(spark):
    source = """<html><body class="page with-sidebar"><header><h2>Site</h2></header><form action="/"><div id="cookie-notice">Cookies?</div>
      <main><article class="post"><header><h1>Title &amp; more</h1></header><p>One   <b>bold</b>word<br>next &lt;line&gt;<p>Two
      <script>if (a < b) document.write("</p>")</script><style>p{}</style><table><tr><td>a<td>b</table><ul><li>x<li>y</ul>
      <div class="share">Share this</div><blockquote>Quote</blockquote></article><section class="comments"><article>First!</article></section></main>
      <aside>More</aside></form><footer>&copy; A</footer><!-- <p>no</p> --></body></html>"""
    assert extracted(spark, [("http://b.example", source)])[0] == "Title & more\nOne boldword next <line>\nTwo\na\nb\nx\ny\nQuote"


def test_odd_pages(spark):
    odd = [(None, None), ("", ""), ("no host", "plain text &amp a < b"), ("http://c.example/", "<p>open <i>end"), ("http://c.example/", "<nav>only a menu</nav>"),
           ("http://c.example/", "<p title='a>b'>quoted</p><p class=x>cut off <a hre"), (None, "</p></div>ends</table>"), ("http://c.example/", "<script>never closed <p>text"),
           ("http://c.example/", "word " * 200_000)]
    got = extracted(spark, odd)
    assert [got[i] for i in range(8)] == ["", "", "plain text & a < b", "open end", "", "quoted\ncut off", "ends", ""]
    assert len(got[8]) == 999_999
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("part", ["<div>", "<a ", "<button>x", "</section>", "<li>", "<!-", "<a title=\"", "<table><td>"])
def test_broken_markup_takes_no_longer(part):
    began = time.perf_counter()
    Page(part * 50_000).main_text({})
    assert time.perf_counter() - began < 20
