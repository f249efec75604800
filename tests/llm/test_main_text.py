"""Main text of pages with misleading names, odd layouts and broken markup, all made up for the test."""

from __future__ import annotations

import time

import pytest

from starmart.llm.main_text import extract_main_text, extract_pages

FIRST = "A first paragraph of some length, with words in it."
LAST = "The last paragraph is also long, and it ends here."
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{LAST}</p>"
TEXT = f"Title\n{FIRST}\n{LAST}"
AROUND = '<nav><a href="/">Home</a></nav>', '<aside class="sidebar">More</aside><footer>End</footer>'


@pytest.mark.parametrize(
    "wrapped",
    [
        f'<div class="has-sidebar">{BODY}</div>',
        f'<div class="elementor-widget">{BODY}</div>',
        f'<article class="post share">{BODY}</article>',
        f'<form action="/"><div>{BODY}</div></form>',
        f'<div id="comments-layout"><article>{BODY}</article><div class="comments"><p>A reader says so.</p></div></div>',
    ],
)
def test_wrappers_with_misleading_names_stay(wrapped):
    assert extract_main_text(f"<html><body>{AROUND[0]}{wrapped}{AROUND[1]}</body></html>") == TEXT


def test_neighbours_of_the_densest_part_belong_to_it():
    page = f"<body><div><h1>Title</h1><p>{FIRST}</p><div><p>{FIRST}</p><p>{LAST}</p><p>{LAST}</p></div></div></body>"
    assert extract_main_text(page) == f"Title\n{FIRST}\n{FIRST}\n{LAST}\n{LAST}"


def test_long_comments_are_left_out():
    comments = "".join(f"<p>{LAST} {k}</p>" for k in range(20))
    assert extract_main_text(f'<body><div>{BODY}</div><div class="comments">{comments}</div></body>') == TEXT


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![CDATA[x]]>", "<!x>", "<?x>", "</>", "<!---->", "<![if !IE]>"])
def test_odd_markup_is_read_as_a_comment(odd):
    assert extract_main_text(f"<body><article>{odd}{BODY}</article></body>") == TEXT


@pytest.mark.parametrize(
    "broken", ["<a ", "<span>", "<div>", "<!--", "<![", '<a href="', "<p", "&amp", "</b>", "<b><i></b>", "<script>", "<a b='"]
)
def test_a_megabyte_of_broken_markup_is_read_quickly(broken):
    start = time.process_time()
    extract_main_text(f"<body><p>{FIRST}</p>" + broken * (1_000_000 // len(broken)))
    extract_main_text(f"<body><p>{FIRST}</p>" + broken * (1_000_000 // len(broken)) + ">")
    assert time.process_time() - start < 20


def test_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, BODY, "y")], "page_id long, html string, main_text string")
    assert {r.page_id: r.main_text for r in extract_pages(pages).collect()} == {1: "", 2: TEXT}
    assert extract_pages(pages.limit(0)).isEmpty()
