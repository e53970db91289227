"""Main texts of made-up pages."""

import pytest

from tidewater.llm.html_tree import parse
from tidewater.llm.page_text import extract_text, main_text

SCHEMA = "page_id long, url string, html string, text string"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain  text", "plain text"), ("<p>a<p>b<br>c</p>d", "a\nb c\nd"),
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p>x &lt; y&nbsp;!</article><p>after", "A & B\nx < y !"),
    ("<header>site</header><main><header><h1>Title</h1></header><p>one</p><aside>two</aside></main>", "Title\none"),
    ("<article><p>text<section id='comments'><p>me too</section><div class='ad-slot'>buy</div></article>", "text"),
    ("<body class='has-sidebar'><div>kept<script>var a = '</div><p>no';</script></div></body>", "kept"),
    ("<p>a <b>b<p>c</b> d<!-- > <p>x --> e</p><ul><li>f<li>g</ul><div title='a > b'>h</div><im", "a b\nc d e\nf\ng\nh"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2\n3"), ("<script>never closed", ""), ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert main_text(html, set())[0] == text


def test_equal_subtrees_have_equal_digests():
    one, other = parse("<div id='a'><p>same  text</p></div>"), parse("<i>x</i><div><p>same text</p></div>")
    assert one.digests[1] == other.digests[2] and one.digests[0] != other.digests[0]


def test_templates_of_a_host_are_deleted(spark):
    page = "<div>Home | About</div><div>Story {0} of the day</div><p>Text {0} with a licence line.</p><div>All rights reserved</div>"
    article = "<div>Top</div><article><p>Own words {0}, and some more of them</p><p>Free to share.</p><div>Read on</div></article>"
    rows = [(n, f"http://a.example/{n}", page.format(n), "x") for n in range(6)]
    rows += [(10 + n, f"https://me@B.example:80/{n}", article.format(n), "x") for n in range(6)]
    rows += [(20 + n, f"http://c.example/{n}", page.format(1), "x") for n in range(9)]  # copies of one page
    rows += [(30, None, page.format(1), "x"), (31, "http://a.example/z", None, "x"), (None, "no host", "<p>a", "x"), (0, *rows[0][1:])]
    found = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: (r["text"], r["n_templates"]) for r in found}
    for n in range(6):
        assert texts[n] == (f"Story {n} of the day\nText {n} with a licence line.", 2)
        assert texts[10 + n] == (f"Own words {n}, and some more of them\nFree to share.", 2)
    whole = "Home | About\nStory 1 of the day\nText 1 with a licence line.\nAll rights reserved"
    assert all(texts[n] == (whole, 0) for n in [*range(20, 29), 30])
    assert texts[31] == ("", 0) and texts[None] == ("a", 0)
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
