"""Tests for main text extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripeness.llm.html_extraction import extract_main_text, extract_page_text
from ripeness.llm.queries import page_texts
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_executed_plan, make_df, to_sorted_tuples

FIRST, SECOND, OTHER = (generate_text(seed, 70) for seed in range(3))
MEDIUM_SENTENCE = (
    "It is the kind of sentence that is too short to be trusted on its own in a page."
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'

EXTRACTION_CASES = {
    "short blocks between content stay": (
        f"{MENU_HTML}<p>{FIRST}<p>Yes.<p>{SECOND}{MENU_HTML}",
        [FIRST, "Yes.", SECOND],
    ),
    "short blocks beside a menu go": (
        f"{MENU_HTML}<p>Sign in<p>{FIRST}<div>Print</div>{MENU_HTML}",
        [FIRST],
    ),
    "a nearly good block needs one good neighbour": (
        f"<p>{FIRST}<p>{MEDIUM_SENTENCE}{MENU_HTML}<p>{MEDIUM_SENTENCE}",
        [FIRST, MEDIUM_SENTENCE],
    ),
    "nearly good blocks are the content if none is better": (
        f"{MENU_HTML}<p>{MEDIUM_SENTENCE}<p>Print",
        [MEDIUM_SENTENCE],
    ),
    "a heading goes with what follows": (
        f"<h2>Menu</h2>{MENU_HTML}<h1>Title</h1><p>Short.<p>{FIRST}",
        ["Title", "Short.", FIRST],
    ),
    "keywords without stop words go": (
        f"<p>{FIRST}<p>{'cheap pills ' * 8}<p>{SECOND}",
        [FIRST, SECOND],
    ),
    "prose that is one link goes": (
        f'<p>{FIRST}<p><a href="x">{OTHER}</a><p>{SECOND}',
        [FIRST, SECOND],
    ),
    "furniture goes even if it is prose": (
        f"<header>{OTHER}</header><div id=cookieNotice>{OTHER}</div><div>{FIRST}</div><aside><p>{OTHER}</aside>"
        f'<section class="user-comments"><p>{OTHER}</section><form><p>{OTHER}</form><footer>{OTHER}',
        [FIRST],
    ),
    "a layout class is no furniture": (
        f'<body class="sidebar"><div class="page-with-sidebar"><p>{FIRST}',
        [FIRST],
    ),
    "an article keeps its short and odd blocks": (
        f"<p>{OTHER}<article><header><h1>T</h1></header><p>a | b<div class=ad>Buy</div><p>End.</article><p>{OTHER}",
        ["T", "a | b", "End."],
    ),
    "labels between link lists go inside an article too": (
        f"<main><p>{FIRST}{MENU_HTML}<p>More{MENU_HTML}</main>",
        [FIRST],
    ),
    "a comment is no article": (
        f'<p>{FIRST}</p><div id="comments"><article>{OTHER}</article></div>',
        [FIRST],
    ),
    "scripts, styles, comments and hidden text are not text": (
        '<title>T</title><article>a<script>x="</p>"</script><style>p{}</style><!-- c --><b>b</b><i hidden>h</i>c',
        ["abc"],
    ),
    "references and white space": (
        "<article><p> a\n\t&amp;lt; &#233;&#x41;&nbsp;&copy<br>b<br> <br>c",
        ["a &lt; éA © b", "c"],
    ),
    "an unclosed list item ends at the next": (
        '<article><ul><li class="share">Share<li>Point</ul>',
        ["Point"],
    ),
    "unknown sections and stray end tags": (
        "</div><![if x]><article>a</span><![unknown[b]]></article>",
        ["a"],
    ),
    "a page cut off inside a tag": ('<article><p>a < b <a href="http://exa', ["a < b"]),
    "a form around the whole page is no furniture": (
        f"<form>{MENU_HTML}<h1>Title</h1><p>{FIRST}<div class=comments><p>{OTHER}</div><aside>{OTHER}</aside></form>",
        ["Title", FIRST],
    ),
    "nor is a wrapper that is named after its sidebar": (
        f"<div class=content-sidebar-wrap><article><h1>T</h1><p>{FIRST}</article><div class=sidebar><p>{OTHER}",
        ["T", FIRST],
    ),
    "nor an article open for comments": (
        '<article class="post comments-open"><h1>T</h1><p>End.',
        ["T", "End."],
    ),
    "furniture with a headline goes if there is content": (
        f"<form><h1>Join</h1><p>{OTHER}</form><p>{FIRST}",
        [FIRST],
    ),
    "a page without content does not fall back on its furniture": (
        f"<header><div class=banner><h1>Site</h1><p>{OTHER}</div></header><div class=cookies><p>{OTHER}</div>",
        [],
    ),
    "nothing but furniture": (f"<nav>{MENU_HTML}</nav>", []),
}


@pytest.mark.parametrize("case", EXTRACTION_CASES)
def test_extracts_expected_blocks(case):
    page, expected_blocks = EXTRACTION_CASES[case]
    assert extract_page_text(page) == "\n".join(expected_blocks)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- --> & &# ; = ' x p li td a script article br \n".split(
                " "
            )
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dump):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dump, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(page_texts(spark, sample_dump)) == sorted(expected)


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, nested_html),
        (None, "<main>🙂é"),
        (None, "<main>🙂é"),
    ]
    pages = with_clashing_columns(
        make_df(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    extracted = extract_main_text(pages)
    long_text = "\n".join([FIRST] * 3000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, long_text, len(long_text)),
        (None, "🙂é", 2),
        (None, "🙂é", 2),
    ]
    assert to_sorted_tuples(extracted, "page_id", "text", "n_chars") == expected
    assert_clashing_columns_survive(extracted)
    assert "Exchange" not in get_executed_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []
