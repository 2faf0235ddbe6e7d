"""Main text of made-up pages, with layout known by name and layout known by repetition."""

import pytest

from pricelake.llm.html_text import main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Menu</a></ul></nav><div class="ad">Buy</div><!-- no -->
<article><h1>Head {0}</h1><p><b>Bold&amp;<i>er</i>{0}<br>next
 line<p>Last&nbsp;&eacute;<div class="box">Same on every page</div><section class="comments"><p>Me too</section></article>
<aside>Side</aside><form>Mail <input></form><footer>&copy; End</footer></body></html>"""


def test_blocks_of_one_page():
    assert [t for _, t in page_blocks(PAGE.format(1))] == [
        "Head 1", "Bold&er1", "next line", "Last é", "Same on every page"]
    assert [t for _, t in page_blocks("<div>a<span class='ad'>no</span>b</div>text")] == ["a", "b", "text"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p>") == []


@pytest.mark.parametrize("html, want", [
    ('<div class="content-sidebar-wrap"><article class="post no-sidebar"><div class="entry-header"><h1>Head</h1></div>'
     '<p>Body</article></div>', ["Head", "Body"]),
    ('<article class="post search"><div class="header">Head</div><p>Body<div class="share">no</div></article>', ["Head", "Body"]),
    ('<form id="form"><nav>no</nav><main>Body</main>no</form>', ["Body"]),
    ('<article>Body</article><div class="related"><article>no</article></div>', ["Body"]),
    ('<main>Body<div id="comments"><article>no</article></div></main>', ["Body"]),
    ('<p>Body</p><div class="Sidebar left">no</div><noscript><article>no</article></noscript>', ["Body"])])
def test_layout_names_leave_the_article(html, want):
    assert [t for _, t in page_blocks(html)] == want


def test_repeated_branches_go_unless_pages_are_copies(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(12)]
    rows += [(100 + i, "https://b.example/x", PAGE.format(7)) for i in range(12)]
    rows += [(200, None, "<p>x</p>"), (201, "no url", None), (201, "no url", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = sorted((r.page_id, r.text) for r in main_text(df).collect())
    body = "Head {0} Bold&er{0} next line Last é"
    assert got[:12] == [(i, body.format(i)) for i in range(12)]
    assert {t for i, t in got[12:24]} == {body.format(7) + " Same on every page"}
    assert got[24:] == [(200, "x"), (201, ""), (201, "")]
    assert main_text(df.limit(0)).collect() == []
