import random
import time
from itertools import product

import pytest

from tierline.llm.html_text import extract_text, main_text, minimum_cut

# Pages made up for the tests
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body class="post-page"><header><a href="/">Home</a> The Daily</header><nav><ul><li><a href="/a">News</a></li></ul></nav>
<div id="cookie-notice">We use cookies. Accept them all, please, to read this page.</div>
<article><header><h1>A  &amp; B</h1></header><p>First <b>bold<br>line &lt;here&gt;&nbsp;ends.<p>Of.</p><!-- <p>hidden</p> -->
<div class="ad">Buy now, for a very low price, the best of all things.</div><ul><li>One</li><li>Two</li></ul>
<form>Your name <input name=n></form><section class="comments"><p>Great article, thank you so much for writing it!</p></section></article>
<aside>Read more about other things that we have written before.</aside><footer>&copy; 2020 The Daily. All rights reserved.</footer></body></html>"""
PLAIN = """<body><div class=top><a href=1>Home</a> <a href=2>News</a> <a href=3>Mail</a></div><div><div><h2>Title</h2>
<div>{0}</div><div>Short.</div><div>{0}</div></div></div><div><a href=4>Terms</a> | <a href=5>Privacy</a></div>""".format("A sentence of an article without any helpful markup. " * 6)


def test_article_without_its_surroundings():
    assert main_text(ARTICLE) == "A & B\nFirst bold line <here> ends.\nOf.\nOne\nTwo"


def test_page_without_semantic_markup():
    lines = main_text(PLAIN).split("\n")
    assert lines[0] == "Title" and lines[2] == "Short." and len(lines) == 4


@pytest.mark.parametrize("html, text", [
    ('<article class="post tag-social"><header class="entry-header"><h1>Title</h1></header><p>Words.</p></article>', "Title\nWords."),
    ('<div class="page has-sidebar"><div class="post-header"><h1>Title</h1></div><p>Some words of the text.</p></div>', "Title\nSome words of the text."),
    ('<div class="site-header"><p>A slogan for every day.</p></div><main class="content"><p>Words.</p></main>', "Words."),
    ('<main><p>Words.</p><article class="comment even"><p>I liked these words.</p></article></main>', "Words."),
    ('<main><p>One <svg class="icon"/> two <button>three.</p><p>Four.</p></main>', "One two three.\nFour."),
])
def test_common_ways_to_name_elements(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ('<form id="aspnetForm"><input type="hidden" name="state"><article><h1>Title</h1><p>Words.</p></article></form>', "Title\nWords."),
    ('<form><nav><a href="/">Home</a></nav><input name="q"><main><p>Words.</p><label>Your name</label> <input name="n"></main></form>', "Words."),
    (f'<form><input name="q"><div><p>{"A sentence of the text. " * 12}</p></div></form>', ("A sentence of the text. " * 12).strip()),
    ('<div class="layout-sidebar"><article><p>Words.</p></article></div>', "Words."),
    (f'<div id="layout-sidebar"><h1>Title</h1><p>{"A sentence of the text. " * 12}</p></div>', "Title\n" + ("A sentence of the text. " * 12).strip()),
    ('<article><p>Words of the page.</p></article><div class="related"><article><p>A teaser.</p></article></div>', "Words of the page."),
    ('<article><p>Words.</p></article><div id="comments"><article><p>A reader wrote more than the author.</p></article></div>', "Words."),
    ('<article><p>Words.</p></article><form><p>Get our news by mail, every single day.</p><input name="mail"><button>Go</button></form>', "Words."),
])
def test_wrappers_of_the_whole_page(html, text):
    assert main_text(f"<body>{html}</body>") == text


LONG = ("A sentence of the text. " * 12).strip()


@pytest.mark.parametrize("html, text", [
    ('<section id="related-work"><h2>Related work</h2><p>Few words.</p></section>', "Related work\nFew words."),
    ('<div class="section level2" id="search"><h2 id="menu">Menu</h2><p>Few words.</p></div>', "Menu\nFew words."),
    ('<section id="cookie-dough" aria-label="Cookie dough"><p>Mix it.</p></section>', "Mix it."),
    (f'<div class="notice"><h2>Notice</h2><p>{LONG}</p></div>', f"Notice\n{LONG}"),
    ('<div class="notice"><p>We have changed our terms.</p></div>', ""),
    (f'<div class="comments"><p>{LONG}</p></div>', ""),
    ('<div class="related-posts"><h3><a href="/a">One</a></h3><p>What the first is about.</p><h3><a href="/b">Two</a></h3><p>And the other.</p></div>', ""),
])
def test_names_inside_an_article(html, text):
    assert main_text(f"<article><h1>Title</h1><p>Words.</p>{html}</article>") == f"Title\nWords.\n{text}".strip()


@pytest.mark.parametrize("html, text", [
    ("Let <math><mi>x</mi></math> be", "Let x be"),
    ("<math><semantics><mrow><mi>a</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation encoding='t'>a=\\frac12</annotation></semantics></math>.", "a=1 2."),
    ('So <span><span><math><mi>y</mi></math></span><span class="katex-html" aria-hidden="true"><span>y</span></span></span> is', "So y is"),
])
def test_formulas_are_text(html, text):
    assert main_text(f"<article><p>{html}</p></article>") == text


@pytest.mark.parametrize("html", ["", " ", "<", "<p", "<p title='x>y", "</div></p>", "<!--", "<script>x", "<a><b><td>", "&#0;&#xFFFFFF;"])
def test_broken_pages(html):
    assert isinstance(main_text(html), str)


def test_cut_costs_as_little_as_the_best_labelling():
    pick = random.Random(10)

    def cost(side, gains, edges):
        return sum(max(g, 0) if not s else max(-g, 0) for s, g in zip(side, gains)) + sum(w for (i, j), w in edges.items() if side[i] != side[j])

    for _ in range(300):
        n = pick.randrange(1, 9)
        gains = [pick.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): pick.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if pick.random() < 0.6}
        best = min(cost(s, gains, edges) for s in product((False, True), repeat=n))
        assert cost(minimum_cut(gains, edges), gains, edges) == pytest.approx(best)


def test_table_with_clashing_columns(spark):
    rows = [(1, "u", ARTICLE, "old", 7), (2, None, None, None, None), (3, "u", "<p>" + "Long page. " * 100_000, "old", 1)]
    found = sorted(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")).collect())
    assert [r.text for r in found[:2]] == [main_text(ARTICLE), ""] and found[2].n_chars == 1_099_999
    assert found[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


# Made-up pages
SHORT = "<h1>Ferries</h1><p>They left at nine.</p><p>Nobody was late.</p><p class='share-price'>Shares rose.</p>"
SHORT_TEXT = "Ferries\nThey left at nine.\nNobody was late.\nShares rose."
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul>"


@pytest.mark.parametrize("page", [
    SHORT,
    f"<body>{LINKS}{SHORT}<footer>© 2020 Ferry Ltd.</footer></body>",
    f"<nav>{LINKS}</nav><div class='wrap'>{SHORT}</div>",
    f"<form action='/'><input name='q'><button>Go</button>{SHORT}</form>",
    f"<main>{SHORT}</main><div class='sidebar'><p>Read other news too.</p></div>",
    f"<table><tr><td>{LINKS}</td><td>{SHORT}</td></tr></table>",
])
def test_short_pages_without_an_article_keep_their_text(page):
    assert main_text(page) == SHORT_TEXT


def test_forms_alone_give_nothing():
    assert main_text("<form><label>Name <input name='a'></label><label>Password <input name='b'></label><p>Log in</p></form>") == ""


@pytest.mark.parametrize("piece", ["<canvas>x ", "<button>x ", "x < y ", "<b x ", "<a href=\"x ", "<b \">\" ", "<b '>\" ", "<!-- ", "<script ", "</p ", "<p>a"])
def test_broken_pages_take_linear_time(piece):
    began = time.process_time()
    main_text("<p>Text.</p>" + piece * (1_000_000 // len(piece)))
    main_text("<p>Text.</p>" + piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - began < 20
