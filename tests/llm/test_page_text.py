"""Main text of pages: splitting into blocks, accuracy on layouts not trained on, and whole pages."""

import numpy as np
import pytest

from shopworks.llm.page_blocks import split_blocks
from shopworks.llm.page_text import BlockLabeller, labelled_pages, main_text

# Made up for the test: an article amid everything that is not part of it.
PAGE = """<!DOCTYPE html><html><head><title>Tea</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies to improve this site.</p></div>
<header><h2>The Daily Leaf</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Gardens</a></ul></nav>
<div class="sidebar"><h3>Popular</h3><p>Ten pots for small balconies</p></div>
<article><h1>How tea &amp; rain get&nbsp;on</h1><p>Tea likes
   rain,<br>but <b>not</b> <a href="/x">wet feet</a>.<div class="ad">Buy boots now.</div><p>So plant it high &lt; 2 m.</p></article>
<section id="comments"><h3>2 Comments</h3><p>Ann says: I planted mine low and it died.</p><p>Reply</p></section>
<form><p>Your email</p><button>Join</button></form><footer>&copy; The Daily Leaf</footer></body></html>"""
TEXT = "How tea & rain get on\nTea likes rain, but not wet feet.\nSo plant it high < 2 m."


@pytest.fixture(scope="module")
def labeller():
    return BlockLabeller().fit(*labelled_pages())


def test_blocks():
    assert [b.text for b in split_blocks("a <i>b</i>c<p>d<p>e <!-- <p>x --> f<ul><li>g<li>h</ul>i")] == ["a bc", "d", "e f", "g", "h", "i"]
    assert [b.text for b in split_blocks('<p title="a > b">x</p><p class="y>z</p> 1 < 2 <')] == ["x", "z", "1 < 2 <"]
    assert split_blocks('<div class="Side-Bar x2" id=top><p>a')[0].path == (("div", "side", "bar", "x", "top"), ("p",))
    assert split_blocks("<p><a href=x>abc</a> d")[0].linked == 3 / 5
    for broken in ("", "<", "<p", "<!--", "<script>never closed <p>x", "</p></p>", "&#0;&#xD800;<p>", "<p " + "a='" * 9000):
        assert all(b.text for b in split_blocks(broken))


def test_accuracy_on_pages_not_trained_on(labeller):
    pages, labels = labelled_pages(500, seed=77)
    right = np.concatenate(labeller.label(pages)) == np.concatenate(labels)
    assert right.mean() > 0.99


def test_whole_pages(spark, labeller):
    long = "<article>" + "<p>So it goes on.</p>" * 20_000 + "</article><footer>&copy; us</footer>"
    rows = [(1, "u", PAGE, "x", 1), (1, "u", PAGE, "x", 1), (2, None, None, "x", 1), (3, "u", "", "x", 1), (None, "u", "<footer>&copy; us</footer>", "x", 1), (4, "u", long, "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, `a.b` int")
    expected = [(1, "u", TEXT), (1, "u", TEXT), (2, None, ""), (3, "u", ""), (None, "u", ""), (4, "u", "\n".join(["So it goes on."] * 20_000))]
    found = main_text(pages, labeller).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(*x, len(x[2])) for x in expected], key=str)
    assert main_text(pages.limit(0), labeller).count() == 0
