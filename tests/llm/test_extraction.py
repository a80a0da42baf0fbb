from riskframe.llm import extraction

ARTICLE = "<article><h1>Tïtle</h1><p><b>One &amp; two<br>three<p>Last&nbsp;\n block</p><ul><li>a<li>b</ul></article>"
SHELL = (
    '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
    '<div class="site-ad">Buy</div>{}<div id="comments"><article>Nice</article></div><footer>&copy; us</footer></body></html>'
)


def test_article_text_by_block():
    page = extraction.PageText().read(SHELL.format(ARTICLE))
    assert page.text() == "Tïtle\n\nOne & two three\n\nLast block\n\na\n\nb"


def test_unclosed_and_stray_tags():
    def read(html):
        return extraction.PageText().read(html).text()

    assert read("</div><p>a</b> b<div>c") == "a b\n\nc"
    assert read("<!-- x --><style>p{}</style>") == ""
    assert read("plain &lt;text") == "plain <text"


def test_recurring_subtrees_go_and_copied_articles_stay(spark):
    """Twelve pages of one host share an unmarked slogan; another host's articles are copies."""
    rows = [(i, "http://a.example/x", f"<div>Our slogan</div><div>Story <i>{i}</i></div>") for i in range(12)]
    rows += [(20 + i, "https://B.example?q", SHELL.format(ARTICLE)) for i in range(12)]
    rows += [(40, None, None), (41, "nowhere", "<p>x"), (41, "nowhere", "<p>x"), (42, "http://a.example", "word " * 50_000)]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.main_texts(pages).collect()}
    assert all(got[i][0] == f"Story {i}" for i in range(12))
    assert all(got[20 + i][0].startswith("Tïtle\n\nOne") for i in range(12))
    assert got[40] == ("", 0) and got[41] == ("x", 1) and got[42][1] == 249_999
    assert extraction.main_texts(pages.filter("false")).count() == 0


def test_notice_inside_articles_goes_and_copied_articles_stay(spark):
    """Made-up pages: every article of a host holds the same unmarked notice, and one article is copied many times."""
    page = "<nav>Home</nav><article><p>{}</p><div>Read <b>more</b> in our app</div><p>End {}</p></article>"
    rows = [(i, "http://a.example/x", page.format(f"Story {i}", i)) for i in range(10)]
    rows += [(10 + i, "http://a.example/y", page.format("Copied story", "x")) for i in range(30)]
    rows += [(50 + i, "http://b.example/", page.format("Only story", "x")) for i in range(30)]
    rows += [(90, "http://a.example/app", "<article><div>Read <b>more</b> in our app</div></article><p>Other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.main_texts(pages).collect()}
    assert all(got[i] == f"Story {i}\n\nEnd {i}" for i in range(10))
    assert all(got[10 + i] == "Copied story\n\nEnd x" for i in range(30))
    assert all(got[50 + i] == "Only story\n\nRead more in our app\n\nEnd x" for i in range(30))
    assert got[90] == "Read more in our app"


def test_names_never_empty_a_page():
    """Names that tell a page's state, or that wrap its only article, do not remove the article; menus and comments still go."""
    comments = '<div class="comments"><article>Nice</article></div>'
    for page in (
        '<div class="layout has-sidebar"><nav>Home</nav><article><p>Text</article><div class="sidebar">More</div></div>{}',
        '<div class="content no-sidebar"><article><p>Text</article></div>{}',
        '<article class="post comments-open"><p>Text</article>{}',
        '<div class="banner-layout"><div class="menu">Home</div><main><p>Text</main></div>{}',
        '<div id="promo"><aside>x</aside><article class="related-story"><p>Text</article></div>{}',
    ):
        assert extraction.PageText().read(page.format(comments)).text() == "Text", page
    assert extraction.PageText().read(f"<p>Text</p>{comments}").text() == "Text"
