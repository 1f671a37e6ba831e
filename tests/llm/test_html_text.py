"""Tests for main-text extraction from HTML. All pages here are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import extract_main_text, extract_page_text
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import collect_multiset, with_conflicting_columns

FIRST = ("The river rose all night. " * 8).strip()
SECOND = ("By noon it fell. " * 9).strip()
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST}</p><h2>Later</h2><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Flood\n{FIRST}\nLater\nYes.\n{SECOND}"
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
COMMENT_TEXT = "I disagree with all of this at great length. " * 40
TAG_SOUP = "<p> </p> <a> </a> <li> <td> <div> </div> <nav> <h1> </h1> <input> x <"

LAYOUTS = {
    "semantic": f"""<header>The Daily</header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        </article><section id="comments"><article><p>{COMMENT_TEXT}</article></section></main>
        <aside>{COMMENT_TEXT}</aside><footer>All rights reserved</footer>""",
    "named": f"""<div class="cookie-notice">{COMMENT_TEXT}</div><div id="page"><div class="post">{ARTICLE_HTML}
        <div class="adSlot">Buy now</div><form><label>Mail <input></label></form></div>
        <div class="user_comments"><p>{COMMENT_TEXT}</div><div role="complementary">More</div></div>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>Sale today</div><div><div>{ARTICLE_HTML}</div>
        <div><b>Popular</b><ul>{NAV_LINKS_HTML}</ul></div></div><div>Imprint <a href="/">Home</a></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "layout remark": f'<div class="has-sidebar">{ARTICLE_HTML}<div class="sidebar">More</div></div>',
    "one large form": f"<form><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "sections": f"""<article><header><h1>Flood</h1></header><section><p>{FIRST}</section>
        <ul>{NAV_LINKS_HTML}</ul><section><h2>Later</h2><p>Yes.<p>{SECOND}</section>
        <footer>Filed under weather</footer></article>""",
    "split by an advert": f"""<ul>{NAV_LINKS_HTML}</ul><div><h1>Flood</h1><div><p>{FIRST}</div>
        <div class="ad">Buy</div><div><h2>Later</h2><p>Yes.<p>{SECOND}</div></div>""",
    "titled comments": f"""<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><div><p>{COMMENT_TEXT}</div>
        <div><p>{COMMENT_TEXT}</div></div>""",
    "wrapped comment title": f"""<main><div>{ARTICLE_HTML}</div><section><div><h2>Kommentare (1)</h2></div>
        <p>{COMMENT_TEXT}</section></main>""",
    "comments as microdata": f'<div>{ARTICLE_HTML}</div><div itemprop="comment"><p>{COMMENT_TEXT}</div>',
    "joined names": f"""<div>{ARTICLE_HTML}<ins class="adslot">Buy</ins></div>
        <ol class="commentlist"><li>{COMMENT_TEXT}</ol><div id="leftsidebar">{COMMENT_TEXT}</div>""",
    "comments with bylines": f"<div>{ARTICLE_HTML}</div>"
    + f"<div><b>Kim</b><p>{COMMENT_TEXT}</div>" * 2,
    "comments with links": f"<div>{ARTICLE_HTML}</div><ol>"
    + f"<li><p>{COMMENT_TEXT}<p><a>Answer</a>" * 3,
    "teasers": f"<main><div>{ARTICLE_HTML}</div>"
    + f"<div><h3><a>Drought</a></h3>{COMMENT_TEXT}</div>" * 2,
    "unnamed notice": f"<div><p>{COMMENT_TEXT}</p><button>Agree</button></div><div>{ARTICLE_HTML}</div>",
    "lead apart from the rest": f"""<div><div><h1>Flood</h1><p>{FIRST}</div>
        <div><h2>Later</h2><p>Yes.<p>{SECOND}</div></div><ul>{NAV_LINKS_HTML}</ul>""",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>a("</p><p>no")</script></head>'
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t<B>b</B>c&nbsp; <a href='x>y'>d</a></p>", "a bc d"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &nosuch;",
            "<p> &amp; éé © &nosuch;",
        ),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "� A"),
        ("<p><b>a<br><p>b<br/>c<!-- <p>d --></p>e", "a\nb\nc\ne"),
        ("<p>1 < 2 > 0</i></div>", "1 < 2 > 0"),
        ("<p>a<span hidden>b</span><i style='display: none'>c</i><svg/>d", "ad"),
        ("<p>a<SCRIPT>b</script\n>c<style>d", "ac"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<p>a<a href='", "a"),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 class="section-header">Damage</h2>', "Damage"),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
        (
            '<p class="tag-social category-ads has-comments">More rain.</p>',
            "More rain.",
        ),
        ('<p class="commentary address">More rain.</p>', "More rain."),
        (
            "<h2>Comments</h2><p>The mayor made none.</p>",
            "Comments\nThe mayor made none.",
        ),
    ],
)
def test_article_content_is_not_classified_as_boilerplate(markup, text):
    assert (
        extract_page_text(f"<ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}{markup}</div>")
        == f"{ARTICLE_TEXT}\n{text}"
    )


def test_keeps_article_section_titled_comments():
    page = (
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>None.</section></article>"
    )
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nComments\nNone."


@pytest.mark.parametrize(
    "opening", [f"<div>{ARTICLE_HTML}", f"<article><div>{ARTICLE_HTML}</div>"]
)
def test_interview_in_article_is_not_classified_as_comments(opening):
    page = opening + f"<div><b>Mayor</b><p>{SECOND}</div>" * 2
    assert extract_page_text(page) == ARTICLE_TEXT + f"\nMayor\n{SECOND}" * 2


def test_menu_and_body_with_byline_are_not_classified_as_comments():
    header = f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Flood</h1><p>{SECOND}</div>"
    page = f"{header}<div><p>By Kim<p>{FIRST}</div><div><ul>{NAV_LINKS_HTML}</ul></div>"
    assert extract_page_text(page) == f"Flood\n{SECOND}\nBy Kim\n{FIRST}"


def test_short_article_with_button_is_not_classified_as_notice():
    page = f"<div><h1>Flood</h1><p>{SECOND}</div><article><p>{FIRST}</p><button>Print</button>"
    assert extract_page_text(page) == f"Flood\n{SECOND}\n{FIRST}"


def test_keeps_lead_paragraph_before_long_section():
    section = f"<p>{FIRST}" * 12
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Flood</h1><p>{SECOND}</p><section>{section}</section></div>"
    assert extract_page_text(page) == f"Flood\n{SECOND}" + f"\n{FIRST}" * 12


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<ul>{NAV_LINKS_HTML}</ul><footer>All rights reserved</footer>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "repeated", ["<div>", "<b>", "</i>", "<a x='", "<!--", "<p><b>"]
)
def test_deeply_nested_or_malformed_markup_does_not_hit_recursion_limit(repeated):
    assert extract_page_text("text" + repeated * 50_000) == "text"


def test_extracts_text_from_nested_blockquotes_in_linear_time():
    assert extract_page_text("<blockquote>" * 50_000 + "text") == "text"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*TAG_SOUP.split(), FIRST])))
def test_arbitrary_tag_soup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_returns_text_for_every_input_row(spark):
    long_text = "\U0001f600 " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é"),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, html string")
    )
    pages_df = pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars")
    expected_texts = ["", "", "é", ARTICLE_TEXT, ARTICLE_TEXT, long_text.strip()]
    assert collect_multiset(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == Counter(
        (page_id, text, len(text))
        for (page_id, _), text in zip(rows, expected_texts, strict=True)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_element_from_each_page(spark, data_root):
    expected = {}
    for page in pq.read_table(f"{data_root}/sf0.1/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    result_df = queries.html_extraction(spark, f"{data_root}/sf0.1").select(
        "page_id", "text"
    )
    assert dict(result_df.collect()) == expected


def test_text_density_finds_article_without_semantic_markup(data_root):
    pages = pq.read_table(f"{data_root}/sf0.1/pages.parquet")["html"].to_pylist()
    semantic_tag_pattern = re.compile(r'(</?)(?:article|nav|footer|div class="ad")>')
    n_matching = sum(
        extract_page_text(semantic_tag_pattern.sub(r"\1div>", page))
        == extract_page_text(page)
        for page in pages
    )
    assert n_matching > 0.9 * len(pages)
