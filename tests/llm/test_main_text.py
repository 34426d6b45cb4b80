"""Tests for main text extraction on synthetic HTML pages with different layouts."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.main_text import extract_main_text, extract_page_text
from tests.llm import corpora
from tests.support import assert_same_rows

TEXT_GENERATOR = corpora.TextGenerator(0)
FIRST, SECOND, THIRD = TEXT_GENERATOR.text(3, 50).split("\n")
ARTICLE_HTML = f"""
    <p>{FIRST}<h2>Fish &amp; chips</h2><ul><li>Salt<li>Vine<b>gar</b></ul>
    <p title="a > b">{SECOND}\n  <a href=/more>See&#32;more</a> <span hidden>unseen</span></p>
    <script>document.write("<p>Code</p>")</script><!-- <p>Draft</p> -->
    <blockquote><p>1 < 2</p></blockquote><table><tr><td>Cod<td>4&nbsp;€</table><P>{THIRD}<br>End</P>
"""
EXPECTED_TEXT = f"Title\n{FIRST}\nFish & chips\nSalt\nVinegar\n{SECOND} See more\n1 < 2\nCod\n4 €\n{THIRD}\nEnd"
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{TEXT_GENERATOR.words(4)}</a>" for i in range(60))
    + "</ul>"
)
BLURB = TEXT_GENERATOR.text(1, 30)
REMARKS = "".join(
    f"<div class=k9><p>{TEXT_GENERATOR.text(1, 60)}</p></div>" for _ in range(12)
)
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Title</h1><p>By me</p></header>
        {ARTICLE_HTML}<aside><p>{BLURB}</p></aside><div class="adSlot">{BLURB}</div><form><p>{BLURB}<input></form>
        <section id=comments><article><p>{TEXT_GENERATOR.text(30)}</p></article></section></article></main><footer>{BLURB}""",
    "named boxes": f"""<form><div class="page has-sidebar"><div class=cookie-bar>{BLURB}</div><div id=menu>{MENU_HTML}</div>
        <div class=post><h1>Title</h1><div class=when>Monday</div><div class=body>{ARTICLE_HTML}{MENU_HTML}</div></div>
        <div class=sidebar><p>{TEXT_GENERATOR.text(9)}</div></div></form>""",
    "meaningless names": f"""<div class=a1>{MENU_HTML}</div>
        <div class=b2><h1>Title</h1>{ARTICLE_HTML}<div class=z>{BLURB}</div></div>
        <div class=c3><h3>Have your say</h3>{REMARKS}</div><div class=d4><p>{BLURB}</div>""",
    "no names": f"<div><div>{MENU_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>{BLURB}</div></div><div>{BLURB}</div>",
    "layout table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td><p>{BLURB}<tr><td>{BLURB}</table>",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_without_boilerplate(design):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p { margin: 0 }</style></head>"
    assert (
        extract_page_text(f"{head}<body class='with-sidebar'>{PAGE_LAYOUTS[design]}")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><div>{FIRST}</div><div>Short</div><div>{THIRD}</div></div><div>{BLURB}",
        f"<table><tr><td>{BLURB}<tr><td>Title<br>{FIRST}<br>Short<br>{THIRD}<td>{BLURB}<tr><td>{BLURB}</table>",
        f"<article><h1>Title</h1><div class=a><div class=b><p>{FIRST}</div></div><p>Short<div class=c><p>{THIRD}",
    ],
    ids=["boxes", "line breaks", "nested parts"],
)
def test_extracts_paragraphs_without_sibling_p_tags(page):
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort\n{THIRD}"


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <!-- = " / p div a td li script h1 & &#0; x'.split() + [" "]
        ),
        max_size=60,
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    pages = [
        (None, ""),
        ("", ""),
        ("Bare text", "Bare text"),
        (f"<nav>{MENU_HTML}</nav><footer>{BLURB}", ""),
    ]
    pages += [
        ("<div>" * 20_000 + "Deep", "Deep"),
        ("<p>Many." * 50_000, "\n".join(["Many."] * 50_000)),
    ] * 2
    pages_df = spark.createDataFrame(pages, "html string, expected string").selectExpr(
        "*", "'old' AS text"
    )
    result = extract_main_text(corpora.with_conflicting_columns(pages_df)).collect()
    corpora.assert_extra_columns_preserved(result)
    assert len(result) == len(pages) and all(row.text == row.expected for row in result)


def test_main_texts_query(spark, sample_tables):
    expected = []
    for page_id, url, html in corpora.read_rows(sample_tables, "pages"):
        fragments = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_tables), expected)
