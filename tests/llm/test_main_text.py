"""All pages and reader comments in this module are synthetic test data."""

import time

import pytest

from gridstar.llm.html_blocks import Block, Page
from gridstar.llm.main_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    BlockThresholds,
    extract_main_text,
    propagate_labels,
)
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 90)
ASIDE = generate_prose(3, 60)
KEYWORDS = (
    "tyres engines gearboxes spoilers helmets gloves tickets posters models jackets"
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
EXPECTED_TEXT = f"Headline\n{FIRST}\nYes.\n{SECOND}"

LAYOUTS = {
    "no hints": f"<body><p>Log in</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>{KEYWORDS}</p><p>© 2020</p></body>",
    "tags": f"<header><h1>Site</h1></header><nav>Go</nav><main><article>{ARTICLE_HTML}</article><aside>{ASIDE}</aside></main>",
    "classes": f"<div class='cookieNotice'>{ASIDE}</div><div id=post>{ARTICLE_HTML}</div><div class='x-sidebar'>{ASIDE}</div>",
    "unnamed divisions": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>3 replies</h3><p>{ASIDE}</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{KEYWORDS}</table>",
    "long comments": f"<article>{ARTICLE_HTML}<section id=comments>{f'<article>{ASIDE}</article>' * 20}</section></article>",
    "frames": f"<form><div class='with-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{ASIDE}</div></div></form>",
    "article header": f"<article><header><h1><a href=/>Headline</a></h1></header>{ARTICLE_HTML[17:]}<footer>Tags</footer>",
    "interruptions": f"<article><h1>Headline</h1><p>{FIRST}</p><div class=ad>{ASIDE}</div><p>Yes.</p>{MENU_HTML}"
    f"<form>{ASIDE}</form><p hidden>{ASIDE}</p><p>{SECOND}<button>Share</button></p></article>",
    "sections": f"<div><div><h1>Headline</h1><p>{FIRST}</p></div><div><p>Yes.<p>{SECOND}</div></div>{MENU_HTML}",
    "outweighed": f"<div class=story>{ARTICLE_HTML}</div><div class=c7>{f'<div><b>Ann</b><p>{ASIDE}</div>' * 20}</div>",
    "misleading class": f"<article class=has-comments>{ARTICLE_HTML}</article><ol class=comments>{f'<li>{ASIDE}' * 9}</ol>",
    "headline apart": f"{MENU_HTML}<h1>Headline</h1><div class=content>{ARTICLE_HTML[17:]}</div><footer>{ASIDE}</footer>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert BlockThresholds().main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_site_name_is_not_extracted_as_headline(tag):
    page = f"<div><div><h1>Site</h1></div>{MENU_HTML}<{tag}>{ARTICLE_HTML.replace('h1', 'h2')}</{tag}><p>{ASIDE}</div>"
    assert BlockThresholds().main_text(page) == EXPECTED_TEXT


def test_preserves_short_boundary_blocks_and_lists_in_article():
    page = f"{MENU_HTML}<article><p>Dear all,<p>{KEYWORDS}<ul><li>One<li>Two</ul><p>Bye.</article><p>Imprint"
    assert BlockThresholds().main_text(page) == f"Dear all,\n{KEYWORDS}\nOne\nTwo\nBye."


def test_classifies_individual_blocks():
    blocks = [
        Block(FIRST, 0),
        Block(FIRST, 200),
        Block(KEYWORDS, 0),
        Block(FIRST[:120], 0),
        Block("Yes.", 0),
    ]
    assert list(map(BlockThresholds().classify, blocks)) == [
        GOOD,
        BAD,
        BAD,
        LIKELY,
        SHORT,
    ]


def test_propagates_labels_from_neighboring_blocks():
    labels = [SHORT, LIKELY, SHORT, GOOD, SHORT, SHORT, GOOD, SHORT, BAD, LIKELY, SHORT]
    assert propagate_labels(labels) == [BAD, *[GOOD] * 6, *[BAD] * 4]
    assert propagate_labels([SHORT], GOOD) == [GOOD] and propagate_labels([]) == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("a &amp;amp; &lt;p&gt; &#233;&#x1D518;&nbsp;\n b", ["a &amp; <p> é𝔘 b"]),
        ("<P>un<B>broken</b> one<br>two<br> <br/>three", ["unbroken one two", "three"]),
        (
            "<script>x = '</p>'</SCRIPT >a<!-- <p>b -->c<style>p{}</style><title>t</title>",
            ["ac"],
        ),
        (
            '<p title="a > b" x=it\'s>1 < 2 <3</p></div></b>tail<p class="',
            ["1 < 2 <3", "tail"],
        ),
        (
            "<p><b>one<br><p>two</p><svg/>three<svg><text>no</text></svg><!-- open",
            ["one", "two", "three"],
        ),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_pathological_html_is_processed_in_linear_time():
    start = time.process_time()
    for fragment in (
        "<div>x",
        "<",
        "<a ",
        "<b>",
        "</p>",
        "<!--",
        "<script ",
        '<p a="',
        "<b><div></b>",
        "&#",
        "<h1>x",
    ):
        BlockThresholds().main_text(fragment * 30_000)
    assert (
        BlockThresholds().main_text(f"<article>&#{'9' * 5000};</article>") == "\ufffd"
    )
    assert time.process_time() - start < 15


def test_extracts_untruncated_text_for_every_row(spark):
    long_html = "<article>" + f"<p>{FIRST}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (None, LAYOUTS["tags"]),
        (None, LAYOUTS["tags"]),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(
            spark,
            [(*row, "old") for row in rows],
            "page_id long, html string, text string",
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, EXPECTED_TEXT),
        (None, EXPECTED_TEXT),
        (4, "\n".join([FIRST] * 3000)),
    ]
    assert_same_rows(
        collect_sorted_rows(extract_main_text(pages_df).select("page_id", "text")),
        expected,
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
