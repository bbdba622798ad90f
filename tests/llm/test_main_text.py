"""Tests for main text extraction. All HTML pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from portcullis.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import corpus, generate_text
from tests.support import assert_rows_equal

CONTENT_BLOCKS = ["A title", generate_text(1, 60), "So.", generate_text(2, 40), "End."]
BODY_HTML = f"<h1>{CONTENT_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in CONTENT_BLOCKS[1:]
)
LINKS_HTML = "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(30))
BOILERPLATE_TEXT = generate_text(3, 25)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><div>{BOILERPLATE_TEXT}</div><article>{BODY_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{BOILERPLATE_TEXT}</div><div>{BODY_HTML}</div><div><p>{BOILERPLATE_TEXT}</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul></td><td>{BODY_HTML}</td><td>{BOILERPLATE_TEXT}</td></tr></table>",
        f"<header><h1>Site</h1></header><main>{BODY_HTML}<form>{BOILERPLATE_TEXT}</form></main><aside>{BOILERPLATE_TEXT * 9}",
        f'<div class="has-sidebar">{BODY_HTML}</div><div id="user-comments"><p>{BOILERPLATE_TEXT * 9}</p></div>',
        f"<article>{BODY_HTML}<article>{BOILERPLATE_TEXT * 9}</article></article><article>{BOILERPLATE_TEXT}</article>",
        "<article>"
        + BODY_HTML.replace("<p>So", f"<div class='ad'>{BOILERPLATE_TEXT}</div><p>So"),
        BODY_HTML.replace("</h1>", '</h1><div class="entry-content">')
        + f"</div><p>{BOILERPLATE_TEXT}",
        f"<title>Site</title><script>'</p>{BOILERPLATE_TEXT}'</script><!-- <p>{BOILERPLATE_TEXT} -->{BODY_HTML}<style>{BOILERPLATE_TEXT}",
        BODY_HTML.replace("</p>", "").replace("<p>", '\n<P title="a > b"><b>')
        + "<p hidden>x<a href='",
        f"<div><p>{BOILERPLATE_TEXT * 9}</p></div><div>{BODY_HTML}</div>",
        f"<form><nav>{LINKS_HTML}<main>{BODY_HTML}</main>{BOILERPLATE_TEXT}</form>",
        f"<form><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div><div class='comments'>{BOILERPLATE_TEXT * 9}</div></form>",
        f"<div class='page sidebar-left'><article>{BODY_HTML}</article><div class='sidebar'>{BOILERPLATE_TEXT * 9}",
        f"<div><p>{BOILERPLATE_TEXT}</div><section id='content-and-comments'>{BODY_HTML}</section>",
        f"<header><h1>Site</h1></header><article class='post comments-open'>{BODY_HTML}</article>",
        f"<div id='masthead'><h1>Site</h1>{BOILERPLATE_TEXT}</div><div>{BODY_HTML.replace('h1', 'h2')}</div>",
        f"<div>{BODY_HTML}</div><div id='comments'><h1>Replies</h1><p>{BOILERPLATE_TEXT * 30}</div>",
        f"<div>{BODY_HTML}</div><div><article><h3>Also read</h3><p>{BOILERPLATE_TEXT}</p></article></div>",
        f"<div>{BODY_HTML}<div CLASS='cookieBanner'>{BOILERPLATE_TEXT}</div><p id='readerComments'>{BOILERPLATE_TEXT * 9}",
        f"<div class='hasSidebar'>{BODY_HTML}</div><div class='sideBar'><p>{BOILERPLATE_TEXT * 9}</div>",
        f"<div itemprop='articleBody'>{BODY_HTML}</div><div><p>{BOILERPLATE_TEXT * 9}</div>",
    ],
    ids=range(22),
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == "\n".join(CONTENT_BLOCKS)


@pytest.mark.parametrize(
    ("layout", "tag"),
    [
        ("<main>{article}</main>", "section"),
        ("{noise}<main>{article}</main>{noise}", "div"),
        (
            "<div>{noise}<div role='main'><nav>Contents</nav>{article}</div>{noise}</div>",
            "div",
        ),
        ("<body>{noise}<div>{article}</div>{noise}</body>", "div"),
        ("<div><nav>Home</nav>{noise}<div>{article}</div>{noise}</div>", "div"),
        ("<body>{noise}{article}{noise}</body>", "section"),
        ("<table><tr><td>{article}</td><td>{noise}</td></tr></table>", "div"),
        ("{noise}<main>{article}", "section"),
    ],
)
@pytest.mark.parametrize(
    "headings", [("h1", "h2", "h2"), ("h2", "h1", "h2"), ("h2",) * 3]
)
def test_keeps_all_sections_regardless_of_size(layout, tag, headings):
    sections = [
        ("Opening", generate_text(4, 40)),
        ("Middle", generate_text(5, 200)),
        ("Conclusion", generate_text(6, 60)),
    ]
    article = "".join(
        f"<{tag}><{level}>{heading}</{level}><p>{text}</p></{tag}>"
        for level, (heading, text) in zip(headings, sections)
    )
    page = layout.format(article=article, noise=f"<div><p>{BOILERPLATE_TEXT}</p></div>")
    assert extract_page_text(page) == "\n".join(
        block for section in sections for block in section
    )


def test_excludes_teaser_after_last_section():
    sections = f"<section>{BODY_HTML}</section><section><h2>Conclusion</h2><p>{BOILERPLATE_TEXT}</p></section>"
    page = f"<main>{sections}<article><p>{generate_text(4, 30)}</p></article></main>"
    assert extract_page_text(page) == "\n".join(
        [*CONTENT_BLOCKS, "Conclusion", BOILERPLATE_TEXT]
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    heading = "<h2 id='related-work'>Related work</h2>"
    code = "<pre>x = 1 <span class='comment'># one</span><button>Copy</button></pre>"
    page = f"<article>{BODY_HTML}{heading}{code}<h3 id='comments'>3 comments</h3></article>"
    assert extract_page_text(page) == "\n".join(
        [*CONTENT_BLOCKS, "Related work", "x = 1 # one"]
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = f"<p> a &lt;b&gt;\n&amp;amp; <i>c</i>d&nbsp; 1 < 2 &#233;&#{'9' * 5000}; <br>e</p>"
    assert extract_page_text(page) == "a <b> &amp; cd 1 < 2 é�\ne"


def test_keeps_text_between_equally_sized_content_blocks():
    page = f"<div>a</div><div><p>{BOILERPLATE_TEXT}</div><div>b</div><div><p>{BOILERPLATE_TEXT}</div><div>c</div>"
    assert extract_page_text(page) == f"{BOILERPLATE_TEXT}\nb\n{BOILERPLATE_TEXT}"


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p </p> <div> </div> <a> <!-- <script> = ' x &#".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_preserves_rows_for_edge_case_pages(spark):
    paragraphs = [generate_text(n, 30) for n in range(5_000)]
    rows = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("<div id='masthead'><h1>Site</h1></div>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        ("<div><p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    schema = "page_id long, html string, text string"
    pages_df = corpus(spark, [(None, page, "old") for page, _ in rows], schema)
    assert_rows_equal(extract_main_text(pages_df).select("html", "text"), rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
