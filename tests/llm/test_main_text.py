"""Main text of made-up web pages."""

import pytest

from chainmart.llm.main_text import extract_main_text, fit_weights, main_text, weights_from

ARTICLE = ("<h1>Caf&eacute;s &amp; bars</h1><p>The first <b>bo</b>ld\n  paragraph&#8217;s text.<p>A second one,<br>with <a href=x>a link</a>."
           "<ul><li>one</li><li>two</li></ul>{inside}<table><tr><td>1</td><td>2</td></tr></table><p><a href=y>See the guide</a></p>")
TEXT = "Cafés & bars The first bold paragraph’s text. A second one, with a link. one two 1 2 See the guide"
FURNITURE = ["<script>if (a < b) { s = '<p>no</p>'; }</script>", "<style>p { color: red }</style>", "<!-- a comment -->",
             "<div class='ad-slot'>Buy now and save</div>", "<form>Your name <input> <button>Send</button></form>",
             "<aside>Also in this issue</aside>", "<div style='display: none'>hidden words</div>"]
BEFORE = ("<header class='site-header'><h2>The site</h2></header><nav><ul><li><a>Home</a></li></ul></nav>"
          "<div id='cookieNotice'>We use cookies, as all do.</div><div><a>Home</a> | <a>About us</a></div>")
AFTER = ("<section id='comments'><h3>Comments</h3><article class='comment'><p>I liked this text very much, thank you.</p></article></section>"
         "<div class='right sidebar'>Most read today</div><footer>&copy; The site</footer>")


@pytest.mark.parametrize("begin, end", [("<article>", "</article>"), ("<main>", "</main>"), ("<div class='post'>", "</div>"), ("<div>", "</div>"), ("", "")])
def test_article_without_furniture(begin, end):
    page = f"<html><head><title>T</title></head><body class='with-sidebar'>{BEFORE}{begin}{ARTICLE.format(inside=''.join(FURNITURE))}{end}{AFTER}</body></html>"
    assert main_text(page, weights_from({})) == TEXT


def test_text_outside_a_marked_article_is_left_out():
    page = "<div>Words outside of it, quite a few of them</div><article><header><h1>Title</h1></header><p>Inside.</p></article><p>And after it.</p>"
    assert main_text(page, weights_from({})) == "Title Inside."


@pytest.mark.parametrize("page, text", [("", ""), ("plain text &lt; 5 & more", "plain text < 5 & more"), ("<nav>Home</nav>", ""),
                                        ("<p>cut off in the mid", "cut off in the mid"), ("</div></p>stray<p>", "stray"), ("<p>" + "long " * 300000, ("long " * 300000)[:-1])])
def test_odd_pages(page, text):
    assert main_text(page, weights_from({})) == text


def test_pages_keep_their_columns_and_repeats(spark):
    rows = [(1, "a", f"<body>{BEFORE}<article>{ARTICLE.format(inside='')}</article>{AFTER}", "x"), (None, None, None, None)] * 3
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    found = extract_main_text(pages, fit_weights(pages, one_in=1))
    assert found.columns == ["page_id", "url", "main_text"]
    assert sorted(found.collect(), key=str) == [(1, "a", TEXT)] * 3 + [(None, None, "")] * 3
    assert not extract_main_text(pages.limit(0), fit_weights(pages.limit(0))).head()


def test_weights_tell_link_lists_from_text(spark):
    # Made up: pages that mark their article, beside lists of links without any telling name.
    html = "<td><a>Home</a> <a>News</a></td><article><p>Some words of an article.</p></article><td><a>About</a></td>"
    weights = fit_weights(spark.createDataFrame([(html,)] * 40, "html string"), one_in=1)
    assert weights["p"] > 1 and weights["link td"] < -1
