"""Main text of small pages."""

import time

from tillroll.llm.html_text import blocks, main_text, page_texts

LONG = "The house on the hill was sold to a man who had been there in the years before the war, and it is his now."
MENU = "<nav><ul><li><a href='/a'>Start</a></li><li><a href='/b'>About us</a></li></ul></nav>"


def test_article_without_furniture():
    page = (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<!-- <p>no</p> --><div class='ad box'>Buy the best of the best.</div>"
        f"<article><h1>A &amp; B</h1><p>{LONG}<br>\n  Next&nbsp;line<p>Short.<aside>See also</aside><p class=notice>Closed!<p>Ti."
        f"<p><a href='x'>All in a link</a></p><script>var t='</p>';</script><div id='comments'><p>{LONG}</p></div></article>"
        f"<footer>&copy; {LONG}</footer>"
    )
    assert main_text(page).split("\n") == ["A & B", f"{LONG} Next line", "Short.", "Ti.", "All in a link"]


def test_short_blocks_follow_their_neighbours_without_an_article():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>Tiny</div><h2>Heading</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><div><a href=3>Three links here</a></div><p>Rest</p>"
    assert main_text(page).split("\n") == ["Heading", LONG, "Yes.", LONG]


def test_names_of_wrappers_dont_hide_the_text():
    comments = f"<div class='comment-list'><p>{LONG} No!</p></div>"
    notice = f"<div class='cookie-notice'>{LONG}</div>"
    for name in ("class='layout has-sidebar'", "id='no-comments'", "class=widget"):
        assert main_text(f"{MENU}<div {name}><h1>Title</h1><p>{LONG} Yes.</p><p>{LONG}</p>{comments}</div>{notice}") == f"Title\n{LONG} Yes.\n{LONG}"
        assert main_text(f"<div {name}><article><p>{LONG} Yes.</p></article></div><p>{LONG}</p>") == f"{LONG} Yes."
        assert main_text(f"<div {name}><article>Short.</article></div>") == "Short."
    assert main_text(f"<p>{LONG}</p><div id=comments><p>{LONG}</p><p>{LONG}</p></div><div class=site-footer>Imprint</div>") == LONG


SHORT = "".join(f"<p>Paragraph {i} says only a little, but it is of the page.</p>" for i in range(8))


def test_a_form_around_the_page_hides_nothing():
    page = f"<form action='/' method=post>{MENU}<h1>Title</h1><p>{LONG}</p><p>{LONG} Yes.</p></form>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG} Yes."
    assert main_text(f"<p>{LONG}</p><form><p>Your mail</p><p>{LONG}</p></form>") == LONG


def test_long_adverts_and_comments_beside_short_paragraphs():
    expected = [f"Paragraph {i} says only a little, but it is of the page." for i in range(8)]
    for name in ("class=advert", "id=comments", "class='comment-list'"):
        assert main_text(f"{MENU}{SHORT}<div {name}><p>{LONG}</p><p>{LONG}</p></div>").split("\n") == expected


def test_pages_in_other_languages():
    polish = "Dom na wzgórzu został sprzedany człowiekowi, który mieszkał tam przed wojną i teraz znowu należy do niego."
    japanese = "丘の上の家は戦争の前にそこに住んでいた男に売られ、今は彼のものです。" * 3
    for text in (polish, japanese):
        assert main_text(f"{MENU}<div><h1>A</h1><p>{text}</p></div><div><a href=x>{text}</a></div>") == f"A\n{text}"


def test_unbalanced_quotes_leak_no_markup():
    assert main_text(f"<article><p class=\"x>{LONG}</p><p id='y>Next</p></article>") == f"{LONG}\nNext"


def test_broken_pages_take_linear_time():
    begin = time.process_time()
    for piece in ("<a ", "<a '", '<a b="', "<!-- ", "<title>", "<button ", "</"):
        main_text(f"<p>{LONG}</p>" + piece * (1_000_000 // len(piece)))
        main_text(f"<p>{LONG}</p>" + piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - begin < 30


def test_odd_pages():
    assert main_text("") == main_text("<p></p>") == main_text("<article></article>") == main_text(MENU) == ""
    assert main_text("<article>Only this") == "Only this"
    assert main_text("<article><span class=ad>x <span>y</span> z</span>kept</article>") == "kept"
    assert main_text("<article>a < b <b>bold</b>ly &lt;p&gt; <script>never closed") == "a < b boldly <p>"
    assert len(blocks("<div>" * 50_000 + "x")) == 1
    assert main_text("<article>" + "<p>a b" * 30_000).count("\n") == 29_999


def test_tables(spark):
    rows = [(1, "u", "<article>é😀</article>", "x"), (1, "u", "<article>é😀</article>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == [(1, "u", "é😀", 2), (1, "u", "é😀", 2), (None, None, "", 0)]
    assert page_texts(pages.limit(0)).count() == 0
