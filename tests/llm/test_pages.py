"""Main text of web pages.  All pages are made up."""

import html
import os
import re

from shopstream.llm import pages, queries


def texts(spark, rows, **options):
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in pages.main_text(docs, **options).collect()}


def test_site_template_goes_whatever_its_markup(spark):
    """Boxes without telling names recur on a host; on another host the same box is read once."""
    box = "<div class=x7><div><a href=/>Start</a> <a href=/n>News</a></div></div>"
    page = lambda k: f"<body>{box}<div><p>Story {k} is longer than all the rest of its page.</p><p>Shared passage.</p></div><div>Call us: 555</div>"
    rows = [(k, f"https://Site.example.com/{k}", page(k)) for k in range(6)] + [(9, "https://other.example.com/", page(9))]
    found = texts(spark, rows)
    assert {found[k] for k in range(6)} == {f"Story {k} is longer than all the rest of its page. Shared passage." for k in range(6)}
    assert found[9] == "Start News Story 9 is longer than all the rest of its page. Shared passage. Call us: 555"


def test_copied_articles_are_no_template(spark):
    """Thirty copies of one article, each with a menu of its own, count as one page."""
    article = "<div><section>First part.</section><section>The second and longest part of the article.</section></div>"
    rows = [(k, "http://copies.example.org/a", f"<nav>Menu {k}</nav>{article}") for k in range(30)]
    assert set(texts(spark, rows).values()) == {"First part. The second and longest part of the article."}


def test_markup_beside_the_article(spark):
    cases = {
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><article><header><h1>Title</h1></header>"
        "<p>One <b>two</b>three&nbsp;&amp; four<br>five</p><aside>More</aside><div class='comments'>Nice!</div></article><footer>F</footer>": "Title One twothree & four five",
        "<form action=/><main><p>Inside a form</p></main><input></form>": "Inside a form",
        "<body class=has-sidebar><div class='sidebar left'>Side</div><div class=no-sidebar>Text</div>": "Text",
        "<p>a<p>b\n\n c</p></p></div>": "a b c",
        "<div role=alert>Cookies!</div><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>": "x y 1 2",
        "just text &lt;b&gt; &copy 1 < 2": "just text <b> © 1 < 2",
        "<p>kept</p><script>never closed <p>code": "kept",
        "<!-- <p>hidden</p> --><p></p>": "",
        "": "",
    }
    rows = [(k, None if k % 2 else "no address", h) for k, h in enumerate(cases)] + [(99, None, None)]
    found = texts(spark, rows)
    assert [found[k] for k in range(len(cases))] == list(cases.values())
    assert found[99] == ""


def test_repeated_and_null_ids_long_pages_and_clashing_columns(spark):
    long = "<article><p>" + "word " * 200_000 + "</p></article>"
    docs = spark.createDataFrame([(1, "http://a.example/", "<p>x</p>", 5, "t")] * 3 + [(None, "http://a.example/", long, 5, "t")],
                                 "page_id long, url string, html string, page int, text string")
    found = sorted((len(r.text), r.page_id) for r in pages.main_text(docs).collect())
    assert found == [(1, 1)] * 3 + [(999_999, None)]
    assert pages.main_text(docs.where("page = 0")).collect() == []


def test_articles_of_the_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = {r.page_id: r for r in queries.page_texts(spark, folder).collect()}
    assert len(found) == len(rows)
    for r in rows:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        want = " ".join(html.unescape(re.sub("</?b>", "", re.sub("</?(h1|p|br)>", " ", article))).split())
        assert (found[r.page_id].text, found[r.page_id].n_chars, found[r.page_id].url) == (want, len(want), r.url)
