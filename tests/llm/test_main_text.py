"""Tests for main-text extraction on synthetic pages and on the stored test dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedrank.llm import jobs
from feedrank.llm.main_text import extract_article, extract_main_text
from tests.llm.corpus import documents, generate_text, read_parquet_rows
from tests.support import collect_sorted_rows

FIRST = generate_text(60, 1)
SECOND = generate_text(50, 2)
OTHER = generate_text(25, 3)
BODY = f"<p>{FIRST}</p><p>So.</p><p>{SECOND}</p>"
ARTICLE = f"Headline\n{FIRST}\nSo.\n{SECOND}"
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'
FRAGMENTS = '< > </ <![ <!-- &# &#x ; <p> </p> <div> </div> <td> <article> <nav> <a href=" x 9'.split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><h1>Headline</h1>{BODY}</article>
        <aside><p>{OTHER * 9}</p></aside></main><footer>{OTHER}</footer>""",
    "named boxes": f"""<div id="header"><h1>Site</h1></div><div id="cookieNotice">{OTHER}</div>
        <div class="page has-sidebar"><div class="post-header"><h1>Headline</h1>By Ann</div>
        <div class="post">{BODY}</div><div class="sidebar">{OTHER}</div><div id="comments"><p>{OTHER * 30}</div>""",
    "meaningless names": f"""<div class="x1">{OTHER}</div><h1>Headline</h1><div class="x2">{FIRST}</div><p>So.</p>
        <p>{SECOND}</p><div class="x3">{OTHER}</div><div class="x4"><p>{OTHER}</div><div class="x4"><p>{OTHER}</div>""",
    "nameless boxes": f"""<div>{MENU}</div><div><h1>Headline</h1>{BODY}</div><div><div><b>Ann</b><p>{OTHER}</p></div>
        <div><b>Bo</b><p>{OTHER}</p></div></div><div>{OTHER}</div>""",
    "table": f"<table><tr><td>{MENU}</td><td><h1>Headline</h1>{BODY}</td><td><p>{OTHER}</p></td></tr></table>",
    "no boxes": f'{MENU}<h1>Headline</h1>{BODY}<p><a href="/n">Next</a> | <a href="/p">Previous</a></p>',
    "boxes as paragraphs": f"""<div>{MENU}</div>
        <div><h1>Headline</h1><div>{FIRST}</div><div>So.</div><div>{SECOND}</div></div>""",
    "named paragraphs": "<h1>Headline</h1>"
    + BODY.replace("<p>", '<div class="para">').replace("</p>", "</div>"),
    "line breaks": f"<div>{MENU}</div><div><h1>Headline</h1>{FIRST}<br><br>So.<br>{SECOND}</div><div>Imprint</div>",
    "interrupted": f"""<article><header><h1>Headline</h1><p>By Ann</p></header><p>{FIRST}</p>
        <div class="ad">{OTHER}</div>
        <section><p>So.</p></section><form><p>{OTHER}</p><input></form><p hidden>{OTHER}</p><p>{SECOND}</p>
        <section class="comments"><article><p>{OTHER}</p></article></section></article>""",
    "boxes alike": f"""<div><h1>Headline</h1><div class="text"><p>{FIRST}</p><p>So.</p></div><div><p>Buy now</p></div>
        <div class="text"><p>{SECOND}</p></div></div>""",
    "unclosed": f"""<title>T</title><script>a = "</p><p>"</script><!-- <p>x -->
        <article><h1>Headline</h1><p><b>{FIRST}<br><p>So.<p>{SECOND}""",
    "wrapper named after its sidebar": f"""<div id="header"><h1>Site</h1></div><div class="layout sidebar-left">
        <div class="sidebar">{OTHER}</div><div><h1>Headline</h1>{BODY}</div></div><div>Imprint</div>""",
    "article named after its comments": f"""<article class="post comments-open"><h1>Headline</h1>{BODY}</article>
        <div id="comments"><p>{OTHER * 30}</p></div>""",
    "unclosed wrappers": f'<div class="nav-closed"><div class="ad-free"><h1>Headline</h1>{BODY}<p class="ad">Buy now',
    "comments under a headline": f"""<div><h1>Headline</h1>{BODY}</div>
        <div id="comments"><h1>Comments</h1><p>{OTHER * 30}</p></div>""",
    "inside a form": f"<form><div>{MENU}</div><article><h1>Headline</h1>{BODY}</article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_any_layout(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("wrapper", ["main", "div"])
@pytest.mark.parametrize("sizes", [(80, 270), (270, 80), (50, 900, 50), (60, 60, 60)])
def test_article_spans_siblings_with_different_class_names(wrapper, sizes):
    parts = [generate_text(size, index) for index, size in enumerate(sizes)]
    divs = "".join(
        f'<div class="{name}"><p>{part}</p></div>'
        for name, part in zip(("intro", "body", "end"), parts)
    )
    page = f"<div><p>{FIRST}</p></div><{wrapper}><h1>Headline</h1>{divs}</{wrapper}><div><p>Imprint</p></div>"
    assert extract_article(page) == "\n".join(["Headline", *parts])


def test_window_sums_and_surge_determine_article_boundary():
    short_lines = [generate_text(8, seed) for seed in range(3)]
    prefix = f'<main><h1>Headline</h1><div class="a"><p>{FIRST}</p></div>'
    div = '<div class="b"><p>' + "<p>".join(short_lines) + "</div>"
    assert extract_article(prefix + div) == "\n".join(["Headline", FIRST, *short_lines])
    assert extract_article(f"{prefix}<h2>More</h2>{div}") == "\n".join(
        ["Headline", FIRST, "More", *short_lines]
    )
    assert (
        extract_article(prefix + div, surge=300)
        == extract_article(prefix + div, window=1)
        == f"Headline\n{FIRST}"
    )
    assert (
        extract_article(f"{prefix}<div><p>Print<p>Save<p>Send</div>{div}")
        == f"Headline\n{FIRST}"
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = '<p> a&amp;lt; &#233;&nbsp;\n<i>b</i>c <a href="/">link</a> 1 < 2 &lt;p&gt;</p><ul><li>x<li>y</ul>'
    assert extract_article(page) == "a&lt; é bc link 1 < 2 <p>\nx\ny"


def test_anchor_ids_and_syntax_highlighting_classes_are_not_treated_as_boilerplate():
    code = '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>'
    page = f'<article><p>{FIRST}</p><h2 id="related-work">Related work</h2>{code}</article>'
    assert extract_article(page) == f"{FIRST}\nRelated work\nx = 1 # one"


def test_boilerplate_only_page_returns_empty_text():
    page = f'<div id="header"><h1>Site</h1><p>{FIRST}</p></div>{MENU}<div class="sidebar"><p>{SECOND}</p></div>'
    assert extract_article(page) == ""


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_case_pages(spark):
    pages = [None, "", MENU, "plain", "plain", "<div>" * 50_000 + "deep"]
    pages += [f"<p>{FIRST}" * 5_000, "<p>&#" + "9" * 5_000 + ";"]
    actual = [
        text
        for _, text in collect_sorted_rows(
            documents(spark, enumerate(pages)).select(
                "doc_id", extract_main_text("text")
            )
        )
    ]
    assert actual == [
        "",
        "",
        "",
        "plain",
        "plain",
        "deep",
        "\n".join([FIRST] * 5_000),
        "�",
    ]


def test_extract_pages_returns_article_element_text(spark, medium_dir):
    def build_expected_row(page):
        blocks = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted_rows(jobs.extract_pages(spark, medium_dir)) == sorted(
        map(build_expected_row, read_parquet_rows(medium_dir, "pages"))
    )
