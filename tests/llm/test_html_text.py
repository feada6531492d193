"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import assert_same_rows, generate_text, tuples_of
from wattmill.llm.html_text import extract_main_text, main_text
from wattmill.llm.queries import page_texts

TITLE = "A headline"
PARAGRAPHS = [
    generate_text(60, 1),
    "Short.",
    generate_text(45, 2),
    generate_text(80, 3),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(3, n)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{generate_text(150, n)}</p></article>" for n in range(20, 26)
)
NOTICE = f"<div>{generate_text(12, 'notice')}</div>"


def generate_comments(template):
    """Generate reader comments whose combined length far exceeds the article's."""
    return "".join(
        template.format(number=n, text=generate_text(150, 30 + n)) for n in range(1, 6)
    )


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article></main><aside>{COMMENTS_HTML}</aside>",
    "no names": f"<div>{LINKS}</div>{NOTICE}<div><div>{ARTICLE_HTML}</div><div>{LINKS}{NOTICE}</div></div>{NOTICE}",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>{generate_text(8, 'foot')}</table>",
    "headline apart": f"{LINKS}<div><h1>{TITLE}</h1><div>{BODY}</div>{LINKS}</div>",
    "own header": f"<article><header><h1>{TITLE}</h1></header><div>{BODY}</div><footer>Tags</footer></article>",
    "split by an advert": (
        f"<div><div><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<p>Short.</div><div class='ad-slot'>{generate_text(99, 'ad')}</div>"
        f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>{LINKS}"
    ),
    "longer comments": f"<div>{ARTICLE_HTML}</div><section id=readerComments>{COMMENTS_HTML}</section>",
    "comments under a heading": f"<div>{ARTICLE_HTML}<h3>5 Comments</h3>{generate_comments('<h4>Reader {number}</h4><p>{text}')}</div>",
    "comments with dates": (
        f"<div>{ARTICLE_HTML}</div><div>{generate_comments('<div class=x7><p>{text}<p>Kim, <time>2020-01-0{number}</time></div>')}</div>"
    ),
    "comments with profile links": (
        f"<article>{ARTICLE_HTML}<ol>{generate_comments('<li><div><a href=/u>reader{number}</a></div><p>{text}')}</ol></article>"
    ),
    "comments in microdata": f"<div>{ARTICLE_HTML}</div><div>{generate_comments('<div itemprop=comment><p>{text}</div>')}</div>",
    "wrapped in a form": f"<form><div class='with-sidebar'><div>{ARTICLE_HTML}{LINKS}</div><input value=x></div></form>",
    "filed under a topic": (
        f"<article class='post category-social tag-ads has-comments'>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>"
    ),
    "named for its layout": f"<div class='sidebar-layout'><div>{ARTICLE_HTML}</div></div><aside>{COMMENTS_HTML}</aside>",
    "custom elements": (
        f"<cookie-banner><p>{generate_text(400, 'cookies')}</p></cookie-banner>"
        f"<div>{ARTICLE_HTML}<share-bar>Tell a friend</share-bar></div><reader-comments>{COMMENTS_HTML}</reader-comments>"
    ),
    "inline adverts": f"<div>{ARTICLE_HTML}<span class=advert>Buy <b>now</b></span><a class='ad'><div>Sale</div></a></div>",
    "unclosed advert": f"<span class=ad>Buy now<div>{ARTICLE_HTML}</div>",
    "line breaks": f"{LINKS}<div>{'<br><br>'.join([TITLE, *PARAGRAPHS])}</div>{NOTICE}",
    "hidden parts": (
        f"<title>Tab</title><script>x = '<p>{generate_text(500, 'code')}</p>'</script><!-- <p>old</p> --><![bogus]>"
        f"<div>{ARTICLE_HTML}<p hidden>No<p style='display: none'>Never</p><button>Share</button><style>p {{}}</style></div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n") == [
        TITLE,
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "menu",
    ["", LINKS, f"<nav>{LINKS}</nav>"],
    ids=["no menu", "unnamed menu", "named menu"],
)
@pytest.mark.parametrize(
    "outer, inner",
    [("main", "section"), ("main", "div"), ("div", "section"), ("div", "div")],
)
@pytest.mark.parametrize("length", [10, 300])
def test_keeps_short_sections_next_to_long_section(menu, outer, inner, length):
    sizes = enumerate([1, length, 2, 1])
    sections = [
        f"<h2>Part {n}</h2>"
        + "".join(f"<p>{generate_text(60, f'{n} {k}')}" for k in range(size))
        for n, size in sizes
    ]
    article = "".join(f"<{inner}>{section}</{inner}>" for section in sections)
    assert main_text(f"{menu}<{outer}>{article}</{outer}>").split("\n") == list(
        filter(None, re.split("<[^>]*>", article))
    )


@pytest.mark.parametrize("opening", ["<p>{0}", "{0}", "{0}<br>{0}"])
def test_keeps_text_dense_intro_before_long_nested_body(opening):
    body = "".join(f"<p>{generate_text(60, n)}" for n in range(300))
    article = f"<div>{opening.format(generate_text(60, 'opening'))}</div><div><div>{body}</div></div>"
    page = f"{LINKS * 5}<div>{article}</div>{NOTICE}"
    assert main_text(page).split("\n") == list(
        filter(None, re.split("<[^>]*>", article))
    )


def test_excludes_short_paragraph_outside_main_element():
    page = f"{LINKS}<main>{ARTICLE_HTML}</main><div><p>{generate_text(10, 'small print')}</p></div>"
    assert main_text(page).split("\n") == [TITLE, *PARAGRAPHS]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><P>Fish &amp; <b>ch</b>ips,\n\t<a href="/x?a>b">caf&eacute;</a> &#x1F642; 1 < 2 &lt;p&gt;
        <p><i>Unclosed<ul><li>One<li>Two</ul></span></div>Loose <p></p><pre> a\n b </pre></article>"""
    assert (
        main_text(page)
        == "Fish & chips, café 🙂 1 < 2 <p>\nUnclosed\nOne\nTwo\nLoose\na b"
    )


def test_removes_inline_ad_without_splitting_sentence():
    assert (
        main_text("<p>The tide <span class='sponsored'>Buy boots</span> came in.</p>")
        == "The tide came in."
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = """<article><h2 id="related-work">Related work</h2><p>See <a class="related" href="/x">this</a> from
        <relative-time>today</relative-time>.<pre>x = 1 <span class="token comment"># one</span></pre></article>"""
    assert main_text(page) == "Related work\nSee this from today.\nx = 1 # one"


@pytest.mark.parametrize(
    "page",
    [
        f"<h1>A forum</h1>{generate_comments('<div><p>Reader {number} wrote:<p>{text}</div>')}",
        f"{ARTICLE_HTML}<ul>{generate_comments('<li><p>2020-01-0{number}<p>{text}')}</ul>{BODY}",
        f"{ARTICLE_HTML}{generate_comments('<section><h2><a href=/x>Part {number}</a></h2><p>{text}</section>')}",
        f"{ARTICLE_HTML}<h2>Comments on the method</h2>{BODY}",
        f"<h1>Comments</h1>{BODY}",
    ],
    ids=[
        "only posts",
        "timeline",
        "linked headings",
        "heading about comments",
        "headline",
    ],
)
def test_keeps_content_that_resembles_comments(page):
    assert main_text(f"<div>{page}</div>").split("\n") == list(
        filter(None, re.split("<[^>]*>", page))
    )


def test_layout_containers_starting_with_links_are_not_a_comment_thread():
    page = f"<p>{generate_text(20, 'notice')}</p><div>{LINKS}</div><div><p><a href=/>News</a>{BODY}</div><div>{LINKS}</div>"
    assert set(PARAGRAPHS) <= set(main_text(page).split("\n"))


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><span>" * 10_000 + "deep") == "deep"
    assert main_text("<p>Line.</b></li>" * 10_000).count("Line.") == 10_000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{LINKS}</nav>"),
        *[(3, "u", "Plain 🙂")] * 2,
    ]
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages_df = spark.createDataFrame([(*row, "other", "other") for row in rows], schema)
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "", 0),
        *[(3, "u", "Plain 🙂", 7)] * 2,
    ]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert tuples_of(extract_main_text(pages_df.limit(0))) == []


def test_extracts_article_blocks_from_sample_pages(spark, medium_tables):
    expected = []
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_tables), expected)
