"""Tests for main-content extraction and boilerplate removal across page layouts. The pages are synthetic."""

import html
import random
import re

import pytest

from aquifer.llm import queries
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.html_extraction import extract_main_text, with_main_text
from aquifer.operators.columns import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, column

A, B, C = (
    f"{name} paragraph, which runs on for a while, has commas, and so looks like prose."
    for name in "ABC"
)
BOILERPLATE_TEXT = (
    "Noise, of which there is a lot, goes on, and on, and on, and on, and is longer than the article. "
    * 4
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = (
    "<ul>" + '<li><a href="/x">A link to another page, with a comma</a>' * 8 + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookieNotice"><p>{BOILERPLATE_TEXT}</div><div class="page has-sidebar"><div class="post">{BODY}</div>'
    f'<div class="right-sidebar"><p>{BOILERPLATE_TEXT}</div></div><section id="comments"><article><p>{BOILERPLATE_TEXT}</article></section>',
    "unnamed": f"<div><div>{LINKS}</div><div>{BODY}</div><div>All rights reserved.</div></div>",
    "unnamed comments": f"<div>{BODY}</div><div><h3>12 Comments</h3><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div>",
    "generated names": f'<div id="main"><div class="ad3f9">{BODY}</div><div class="c57"><p>About us</div><div>'
    + f"<div><b>Reader</b><p>{A}</p></div>" * 3,
    "wrapped": f"<div><div><p>{A}</div><div><p>{B}</div><div><p>{C}</div></div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<br>{C}<tr><td>Small print</table>",
    "split": f'<div class="x"><p>{A}</p><p>{B}</p></div><div class="ad">{BOILERPLATE_TEXT}</div><div class="x"><p>{C}</div>',
    "nested": f"<article><section><div><p>{A}</p></div></section><section><ul><li>{B}<li>{C}</ul></section></article>",
    "intruders": f'<article><p>{A}<script>x = "</p>"</script><span class="sponsored">Buy</span></p>{LINKS}<!-- no -->'
    f"<form><p>{BOILERPLATE_TEXT}<button>Go</button></form><p hidden>no<p>{B}<style>p{{}}</style>"
    f'<p style="display: none">no<p>{C}',
    "unclosed": f"<title>Title</title><div><p><b>{A}<br><p><i>{B}</b></span><p>{C}",
    "deep": "<div>" * 5000 + BODY,
    "split in wrappers": f'<div class="r1"><div class="x"><p>{A}<p>{B}</div></div><div>Buy now</div>'
    f'<div class="r2"><div class="x"><p>{C}</div></div>',
    "layout name": f'<div class="content sidebar-right">{BODY}</div><div class="sidebar content">About us</div>',
    "state name": f'<article class="comments-open">{BODY}</article><div class="comments"><p>{BOILERPLATE_TEXT}</div>',
    "site heading": f'<h1>Site</h1><div><a href="/">Home</a></div><div>{BODY}</div><div>About us</div>',
    "heading of a menu": f"<h3>More</h3>{LINKS}<article>{BODY}</article>",
    "rows": f'<div class="row"><div class="x">{BODY}</div></div><div class="row"><p>&copy; 2020 Site</div>',
    "loose notice": f"<p>We use cookies. {A}</p><div>{BODY}</div><p>Copyright 2020. {A}</p>",
    "page form": f"<form><div>{BODY}</div>{LINKS}</form>",
    "comment articles": f"<div>{BODY}</div><div>"
    + f"<article><p>{A} {B}</article>" * 2,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == f"{A} {B} {C}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Title</h1></header>{BODY}<footer>Tags</footer></article>",
        f'<div><h1 id="on-cookies">Title</h1><div>{BODY}</div></div>{LINKS}',
        f"<h1>Site</h1><p>Slogan</p><div><h1>Title</h1>{BODY}</div><div>About us</div>",
        f"<form>{LINKS}<div><h1>Title</h2>{BODY}</div></form>",
    ],
)
def test_includes_article_title(page):
    assert extract_main_text(page) == f"Title {A} {B} {C}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><p>First</p><blockquote>{BODY}</blockquote><p>Last</p></div>",
        f"<div><p>First</p><ul><li>{A}<li>{B}<li>{C}</ul><p>Last</p></div>",
        f"<section><h2>First</h2><div>{BODY}</div></section><section><div><p>Last</div></section>",
        f'<div class="x"><p>First<p>{A}<p>{B}</div><ul><li>{C}</ul><div>Buy now</div><div class="x"><p>Last</div>',
    ],
)
def test_includes_short_blocks_around_top_scoring_container(page):
    assert (
        extract_main_text(f"{LINKS}<div>{page}</div><div>About us</div>")
        == f"First {A} {B} {C} Last"
    )


def test_includes_lead_paragraph_after_title():
    page = f"<div><p>Sign in</p><h2>Title</h2><p>Lead</p><div>{BODY}</div></div>"
    assert extract_main_text(page) == f"Title Lead {A} {B} {C}"


def test_legal_notice_is_kept_only_inside_article():
    notice = "Copyright 2020, Some Company, all rights reserved, everywhere."
    assert (
        extract_main_text(f"{LINKS}<div><p>Hi<p>all</div><div><p>{notice}</div>")
        == "Hi all"
    )
    assert extract_main_text(f"<div>{BODY}<p>{notice}</div>") == f"{A} {B} {C} {notice}"


def test_decodes_entities_and_normalizes_whitespace_without_dropping_text():
    page = f'<article><p> a&amp;b\n\t&lt;p&gt; &#233;<b>t</b>&eacute; </p><p>.</p><p><a href="/">linked</a></p>{BODY}'
    assert extract_main_text(page) == f"a&b <p> été . linked {A} {B} {C}"


def test_score_tie_selects_first_container():
    assert extract_main_text(f"<article><p>{A}</article><article><p>{B}</article>") == A


def test_fuzzed_markup_returns_normalized_text():
    fragments = '< > </ <! <![ ]]> <!-- --> <? & &# " = a p div li td h2 svg script article nav class x, /'.split()
    fragments += [
        " ",
        "<p>",
        "</p>",
        "<h2>",
        "<a href>",
        "</a>",
        "<td>",
        "</div>",
        "</body>",
        "&#" + "9" * 5000,
    ]
    rng = random.Random(0)
    for _ in range(3000):
        text = extract_main_text("".join(rng.choices(fragments, k=25)))
        assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "bare": "bare",
        f"<p>{A}" * 20_000: " ".join([A] * 20_000),
    }
    pages_df = create_literal_df(
        spark, [*enumerate(expected_by_html), (0, None)], "page_id long, html string"
    )
    assert column(
        with_main_text(with_conflicting_columns(pages_df, "text")), "text", "page_id"
    ) == ["", *expected_by_html.values()]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in load_corpus_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
