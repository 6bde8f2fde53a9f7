import pytest

from logtally.llm.sitetree import blocks_of, extract_text

# Pages made up for these tests.
CASES = {
    "": [],
    "plain &amp; <b>bold</b>text": ["plain & boldtext"],
    "<p>a<p><b>b &lt;i&gt;<br>c</p><p>d&nbsp; e": ["a", "b <i> c", "d e"],
    "<title>t</title><script>x='</p>'</script><style>p{}</style><p>a</p><!-- <p>no</p> --><p>b": ["a", "b"],
    "<nav><p>x</nav><div class='ad'>x</div><div id=side-bar></div><form>x</form><p>a</p><footer>x</footer>": ["a"],
    "<ul><li>a<li>b<ul><li>c</ul></ul>": ["a", "b", "c"],
    "<p title='a > b'>x</p><p data=\"'>y": ["x", "y"],
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>t</article>": ["Title", "t"],
    "<article><h2 id=related-work>Related</h2><section id=search-methods class=form><p>a</section><div role=search>x</div></article>": ["Related", "a"],
    "<h2 id=share-prices>Prices</h2><section id=notice><p>a</section><section class=related>x</section>": ["Prices", "a"],
    "<article><p>a</p><section class='comments'><h3>Comments</h3><p>x</p></section><div class='ad-box'><p>x</p></div><div id=comments>x</div></article>": ["a"],
    "<main><header><h1>T</h1></header><div class=sidebar>x</div><article><p>a</article><div class=comments>x</div><div class='cookie notice'>x</div></main>": ["T", "a"],
    "<div hidden>x</div><div style='display: none'>x</div>a < b": ["a < b"],
}


@pytest.mark.parametrize("html", CASES)
def test_blocks(html):
    assert [b.text for b in blocks_of(html)] == CASES[html]


def test_what_a_site_repeats_is_left_out(spark):
    site = "<div class=top><span>All about</span> this site</div>"
    rows = [(i, f"http://A.org/{i}", f"{site}<div><p>Story {i}</p></div>", "x") for i in range(30)]
    rows += [(30, "http://b.org/", f"{site}<p>own</p>", None), (31, None, None, None), (32, None, "<p>x</p>", None), (None, "http://b.org/", "<article><p>a</p></article><p>b</p>", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = extract_text(pages)
    assert got.columns == [*pages.columns, "main_text"]
    texts = {r.page_id: r.main_text for r in got.collect()}
    assert texts == {i: f"Story {i}" for i in range(30)} | {30: "All about this site\n\nown", 31: "", 32: "x", None: "a"}
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_are_judged_like_the_rest_of_a_page(spark):
    notice = "<div class=box>Read our other stories</div>"
    teasers = "".join(f"<article><p>Short card {k}</p></article>" for k in range(3))
    rows = [(i, "http://a.org/", f"<article id=post-{i}>From our desk{notice}<p>Story {i}</p></article>") for i in range(30)]
    rows += [(i, "http://c.org/", "<article><p>The same page</p></article>") for i in range(60, 80)]
    rows += [(99, "http://d.org/", f"<div><p>A story that is longer</p></div>{teasers}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.main_text for r in extract_text(pages).collect()}
    assert texts.pop(99).startswith("A story that is longer")
    assert texts == {i: f"Story {i}" for i in range(30)} | {i: "The same page" for i in range(60, 80)}
