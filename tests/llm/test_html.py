"""Main text of made-up pages, tidy and broken."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import html

PAGES = {
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>Big  news</h1><p>One &amp; two.<p>Three<br>four<b>five</b></article><footer>&copy; me</footer></body>": "Big news One & two. Three fourfive",
    "<article><p>Text<div class='ad-slot'>Buy!</div><p>more<form>Name <input></form><aside>Side</aside><ul><li>a<li>b</ul></article><div class=comments><p>First!</div>": "Text more a b",
    '<main><script>var a="</p><p>x";</script><p>Kept</p><div id="cookie-notice">Accept</div><div class="no-sidebar">Also kept</div></main>': "Kept Also kept",
    "<article><p>Cut in a tag <a href=\"/x": "Cut in a tag",
    "<article><p>Cut in a comment <!-- never closed <p>x": "Cut in a comment",
    "<article><h1>Title</h1><p><b>Bold start.<br><p>Next one.</article><footer>f": "Title Bold start. Next one.",
    "<div><a href=1>Start</a> <a href=2>News</a></div><div id=c><h2>Heading</h2><p>A long paragraph, with commas, and more. It goes on.</p><p>Short.</p></div><div><a href=3>Terms</a></div>": "Heading A long paragraph, with commas, and more. It goes on. Short.",
    "<article><p>Read this too.</article><div><p>The long text of this page is in plain elements, not in an article. It goes on, and on.</p><p>It has a second paragraph, as long as the first one, and more to say.</p></div>": "Read this too. The long text of this page is in plain elements, not in an article. It goes on, and on. It has a second paragraph, as long as the first one, and more to say.",
    "plain text only": "plain text only",
    "a < b and c > d": "a < b and c > d",
    "<article></article>": "",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_pages(page):
    assert html.main_text(page) == PAGES[page]


def test_column(spark):
    long = "<article>" + "<p>word &lt;3</p>" * 50_000 + "</article>"
    df = spark.createDataFrame([(1, None), (2, long), (2, long), (3, "<p>x")], "page_id int, html string")
    got = df.select("page_id", html.extract(F.col("html")).alias("text")).collect()
    assert [(r.page_id, len(r.text)) for r in got] == [(1, 0), (2, 8 * 50_000 - 1), (2, 8 * 50_000 - 1), (3, 1)]


def test_names_that_only_mention_an_aside():
    # Made-up pages.
    said = "The valley was quiet, and the river ran slowly. Nobody had come for years, as the old road was closed."
    for page in (
        f'<body><div class="layout-with-sidebar"><article><p>{said}</p></article><div class="sidebar">Latest news, all of it.</div></div>',
        f'<body><article data-id="search"><p>{said}</p></article>',
        f'<body><article><p title="a hidden valley">{said}</p></article>',
        f"<body><div>Our office is closed on Monday, and on Tuesday as well.</div><article><p>{said}</p></article>",
    ):
        assert html.main_text(page) == said
    assert html.main_text(f"<article><p>{said}</p><p hidden>Not shown.</p><p style='display: none'>Nor this.</p></article>") == said
