"""Test main text extraction on synthetic HTML pages with known article content."""

import html as markup
import re
from math import e, log

import pytest

from pairsignal.llm import html, queries
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

LONG = ("A sentence that goes on. " * 12).strip()
OTHER = ("More of the same story. " * 9).strip()
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{LONG}</p><p>Yes.</p><p>{OTHER}</p>"
REPLY_HTML = f'<div><div><a href="/u">Someone</a> wrote</div><p>{LONG}</p></div>'
ARTICLE_BLOCKS = ["Title", LONG, "Yes.", OTHER]

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (f"<nav>{LINKS_HTML}</nav><footer>{LONG}</footer>", []),
    "no markup": ("just  some\n text", ["just some text"]),
    "named furniture": (
        f"""<title>T</title><style>p{{}}</style><script>var end = "</p>";</script><header><h1>Site</h1></header>
        <nav>{LINKS_HTML}</nav><div id="cookieNotice">{LONG}</div><main><article>{ARTICLE_HTML}<div class="ad">Buy</div>
        <form><label>Mail</label><input></form></article><section class="comments"><article><p>{LONG * 9}</p>
        </article></section></main><aside><p>{LONG * 5}</p></aside><!-- <p>unseen</p> --><footer>Us</footer>""",
        ARTICLE_BLOCKS,
    ),
    "nameless furniture": (
        f"""<div class="a">{LINKS_HTML}</div><div class="b">We use small files.</div><div class="c"><div class="d">
        {ARTICLE_HTML}<div class="e">{LINKS_HTML}</div></div><div class="f"><h3>More</h3>{LINKS_HTML}</div></div>
        <div class="g">All ours. <a href="/">Home</a></div>""",
        ARTICLE_BLOCKS,
    ),
    "no names at all": (
        f"""<div><div><h1><a href="/">Site</a></h1>{LINKS_HTML}</div><div><p>{OTHER}</p></div><div>{ARTICLE_HTML}</div>
        <div><h3>Replies</h3>{REPLY_HTML * 6}</div><div><p>All ours since long ago, and for ever.</p></div></div>""",
        ARTICLE_BLOCKS,
    ),
    "run-together names": (
        f"""<div class="post tag-cookies"><div class="post-header"><h1>Title</h1>By nobody</div><p>{LONG}<p>Yes.
        <div class="adbox">Buy</div><p class="commentary">{OTHER}<div id="commentlist">{REPLY_HTML * 30}</div></div>""",
        ARTICLE_BLOCKS,
    ),
    "replies as nested articles": (
        f"<article>{ARTICLE_HTML}<section><article><p>{LONG}<p>{LONG * 9}</article><article><p>No.</section></article>",
        ARTICLE_BLOCKS,
    ),
    "story in a wrapping article": (
        f"<article><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></article>",
        ARTICLE_BLOCKS,
    ),
    "replies under their heading": (
        f"<article>{ARTICLE_HTML}<section><h2>12 Comments</h2>{REPLY_HTML * 12}</section></article>",
        ARTICLE_BLOCKS,
    ),
    "chapter on comments": (
        f"<article>{ARTICLE_HTML}<section><h2>Comments in code</h2><p>{LONG}</section></article>",
        [*ARTICLE_BLOCKS, "Comments in code", LONG],
    ),
    "story titled like replies": (
        f"<div><h2>Responses</h2><p>{LONG}<p>{OTHER}</div>",
        ["Responses", LONG, OTHER],
    ),
    "custom and inline furniture": (
        f"""<article>{ARTICLE_HTML}<cookie-banner>We use small files.</cookie-banner><ins class="adsbyanyone advert">Buy</ins>
        <span class="share-bar">Share <a href="/s">this</a></span></article>""",
        ARTICLE_BLOCKS,
    ),
    "names on words in a sentence": (
        f'<article><p>{LONG}<p><span class="menu">File</span> opens a <ui-dialog>box</ui-dialog>.</article>',
        [LONG, "File opens a box."],
    ),
    "names in other languages": (
        f"""<article>{ARTICLE_HTML}<div class="werbung">Kauf</div><div id="publicidad">Compra</div>
        <div class="kommentare">{REPLY_HTML}</div><div class="comentarios">{REPLY_HTML}</div></article>""",
        ARTICLE_BLOCKS,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</table>",
        ARTICLE_BLOCKS,
    ),
    "headline beside the text": (
        f'<div>{LINKS_HTML}</div><div class="x"><h1>Title</h1><div class="y"><p>{LONG}<p>Yes.<p>{OTHER}</div></div>',
        ARTICLE_BLOCKS,
    ),
    "article with a header": (
        f"<article><header><h1>Title</h1><p>By nobody</p></header><div><p>{LONG}<p>Yes.<p>{OTHER}</div></article>",
        ARTICLE_BLOCKS,
    ),
    "two parts": (
        f'<div class="p"><h1>Title</h1><p>{LONG}<p>{LONG}</div><div>{LINKS_HTML}</div><div class="p"><p>{OTHER}</div>',
        ["Title", LONG, LONG, OTHER],
    ),
    "wrapper named like furniture": (
        f'<form><div class="layout-sidebar">{ARTICLE_HTML}<aside>Side</aside></div></form><footer>{LONG * 9}</footer>',
        ARTICLE_BLOCKS,
    ),
    "lists and quotes": (
        f"<div><h2>Steps</h2><ol><li>{LONG}<li>Two</ol><blockquote>Said</blockquote><pre> a\n b </pre></div>",
        ["Steps", LONG, "Two", "Said", "a b"],
    ),
    "links in prose": (
        f'<nav>{LINKS_HTML}</nav><article><p>{LONG}<p><a href="/a">One</a>, <a href="/b">and two</a>.</article>',
        [LONG, "One, and two."],
    ),
    "inline markup": (
        "<p>un<b>bro</b>ken &amp; &lt;p&gt; &#233;&#x1F600;&nbsp;x<br>y<span hidden>no</span><br> <br>z",
        ["unbroken & <p> é😀 x y", "z"],
    ),
    "broken markup": (
        "<div><p><b>One</i></span><p>Two < 3 &#" + "9" * 5000 + ";</div></div><a",
        ["One", "Two < 3 \N{REPLACEMENT CHARACTER}"],
    ),
    "deep": ("<div>" * 20_000 + "Bottom", ["Bottom"]),
    "long": ("<article>" + f"<p>{LONG}" * 10_000, [LONG] * 10_000),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, page) for name, (page, _) in CASES.items()],
        "page_id string, html string",
    )
    return dict(html.extract_main_text(pages).select("page_id", "text").collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_article_without_boilerplate(extracted, name):
    assert extracted[name] == "\n\n".join(CASES[name][1])


def test_node_densities_match_formula(spark):
    page = '<div><p>0123456789<a href="/">link</a></p><p>012345</p></div>'
    nodes = html.node_densities(
        spark.createDataFrame([(1, page)], "page_id long, html string")
    ).collect()
    (div,) = [node for node in nodes if node.tag == "div"]
    assert (div.chars, div.link_chars, div.tags, div.link_tags) == (20, 4, 3, 1)
    assert div.density == pytest.approx(
        20 / 3 * log(20 / 4 * 3 / 1, log(20 / 16 * 4 + 4 / 20 * 20 + e))
    )
    assert div.density_sum == pytest.approx(
        sum(node.density for node in nodes if node.parent == div.node)
    )


def test_extraction_preserves_rows_and_columns_without_shuffle(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(None, "<p>Hi", 1)] * 2, "page_id long, html string, text int"
        )
    )
    result = html.extract_main_text(pages)
    assert [row.text for row in result.collect()] == [
        "Hi",
        "Hi",
    ] and "Exchange" not in get_physical_plan(result)
    assert_conflicting_columns_preserved(result)
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_extracts_article_element_from_sample_pages(spark, corpus_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_main_text(spark, corpus_dir).collect()
    }
    for page in queries.table(spark, corpus_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>",
            re.sub(
                "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]
            ),
        )
        text = "\n\n".join(
            filter(None, (" ".join(markup.unescape(part).split()) for part in parts))
        )
        assert tuple(rows_by_page_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
