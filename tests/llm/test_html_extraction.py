"""Main text of web pages; all pages are made up for the test."""

import tracemalloc

import pytest

from daybook.llm.html_extraction import extract_main_text, main_text

LONG = "The river rose in the night, and by morning the lower road was closed. People waited; nobody crossed."
MORE = "A second crew came from the next town, with pumps, sand and a boat. They worked until noon, then slept."


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("<nav><a href=x>Home</a></nav>", ""),
    (f"plain {LONG}", f"plain {LONG}"),
    (f"<body><nav><ul><li>Home<li>News</ul></nav><article><h1>Flood</h1><p>{LONG}<p><b>Short.<br><p>{MORE}</article><footer>(c)</footer>",
     f"Flood\n{LONG}\nShort.\n{MORE}"),
    (f"<body><div class='menu'>{LONG}</div><div id=content><h2>Flood</h2><p>{LONG}</p><p>Yes.</p><p>{MORE}</p></div>"
     f"<div class='user-comments'><p>{MORE} {MORE}</p></div><div>We use cookies.</div>", f"Flood\n{LONG}\nYes.\n{MORE}"),
    (f"<article><p>A &amp; B &eacute;  \n x {LONG}</p><script>var t='</p>';</script><aside><p>{MORE}</p></aside>"
     f"<form><p>{MORE}</p></form><!-- {MORE} --></article>", f"A & B é x {LONG}"),
    (f"<article><p>{LONG}</p></article><p>{MORE}</p>", LONG),
    (f"<body class='no-sidebar menu'><div class='with-sidebar'><p>{LONG}</p></div><div class=sidebar><p>{MORE}</p></div>", LONG),
    (f"<div class=widget><article><p>{LONG}</p><div class=ad><p>{MORE}</p></div></article></div><p>Bye.</p>", LONG),
    (f"<div><p>{LONG}</p></div><div class=comments><article><p>{MORE} {MORE}</p></article></div>", LONG),
    (f"<article><header class='entry-header'><h1>Flood</h1><p>{LONG}</p></header><figure><figcaption>{MORE}</figcaption></figure></article>",
     f"Flood\n{LONG}\n{MORE}"),
    (f"<article><h1>Flood</h1><div class=text><p>{LONG}</p></div><ul><li>Boats</ul></article><ul><li>Home</ul>", f"Flood\n{LONG}\nBoats"),
    (f"<body><article><h1>Flood</h1><p>{LONG}</p><ul><li>Boats<li>Sand</ul></article>", f"Flood\n{LONG}\nBoats\nSand"),
    (f"<body><ul><li>Home</ul><h1>Flood</h1><p>{LONG}</p><h2>Help</h2><ul><li>Boats</ul><p>{MORE}</p><ul><li>Contact</ul>",
     f"Flood\n{LONG}\nHelp\nBoats\n{MORE}"),
    (f"<article><p title=it's>{LONG}</p><p>It's</p><p class=\"a\"\">{MORE}</p></article>", f"{LONG}\nIt's\n{MORE}"),
    (f"<article><p data-id='ad' title='a > b'>{LONG}</p><p class=ad-free>{MORE}</p></article><p title='", f"{LONG}\n{MORE}"),
    *((f"<article><p>{LONG}</p><div class='{label}'><p>{MORE}</p></div></article>", LONG)
      for label in ("ad-slot", "comment-list", "comments-area", "sidebar-right", "site-navigation", "cookie-consent")),
    (f"<body class='page-with-sidebar'><div class='sidebar-right'><article><p>{LONG}</p></article></div>", LONG),
    (f"<main><h1>Flood</h1><article><p>{LONG}</p></article></main>", f"Flood\n{LONG}"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_page_with_unclosed_tags():
    page = "<article>" + f"<p><i>{LONG}<div>" * 3000
    assert main_text(page) == "\n".join([LONG] * 3000)


def test_rows_and_other_columns_stay(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, f"<article><p>{LONG}</article>", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_main_text(pages, name="main").select("page_id", "text", "main.text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "x", ""), (1, "x", ""), (None, "y", LONG)], key=str)
    assert extract_main_text(pages.limit(0), name="main").count() == 0


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<span class=ad>", "<a <b", "</p><section>", "<p title=\""])
def test_untidy_long_pages_take_little_memory(tag):
    tracemalloc.start()
    try:
        found = main_text(f"<article><p>{LONG}</p>" + tag * (1_000_000 // len(tag)))
        assert found == LONG
        assert tracemalloc.get_traced_memory()[1] < 500e6
    finally:
        tracemalloc.stop()
