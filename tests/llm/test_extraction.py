"""Test that synthetic articles are extracted exactly from synthetic HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tripmart.llm.extraction import extract_main_text, html_to_main_text

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
COOKIE_NOTICE = (
    "This site stores small files on your device, and by staying you agree to that."
)
COMMENT = (
    "<p>A reader has a great deal to say about this, far more than the article does.</p>"
    * 40
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>TITLE</h1></header><div class="entry">BODY</div><footer>Filed under</footer>
        </article><section id="comments"><article>{COMMENT}</article></section></main>
        <aside><p>{COOKIE_NOTICE}</p></aside><form><label>Mail</label><input></form>""",
    "class names": f"""<div class="page has-sidebar"><div id="topNav">{LINKS}</div>
        <div class="cookie-notice"><p>{COOKIE_NOTICE}</p></div><div class="post"><h1>TITLE</h1>BODY
        <div class="ad">Buy now</div></div><div class="sidebar">{COOKIE_NOTICE}</div></div>""",
    "no labels": f"""<div><ul>{LINKS}</ul></div><div>{COOKIE_NOTICE}</div>
        <div><h1>TITLE</h1><div>BODY<ul>{LINKS}</ul></div></div><div>&copy; Site</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>TITLE</h1>BODY<td>{COOKIE_NOTICE}
        <tr><td>&copy; Site</table>""",
    "form around all": f"""<form><div class="menu">{LINKS}</div><div><h1>TITLE</h1>BODY</div>
        <script>var p = "</p><p>code";</script><p hidden>Secret</p></form>""",
    "long comments": f"""<div class="story"><h2>TITLE</h2>BODY</div>
        <div class="reader-comments">{COMMENT}</div>""",
    "unlabelled comments": f"""<div class="a"><h1>TITLE</h1>BODY</div><div class="b">
        {f'<div class="c"><a href="/u">Reader</a><p>{COOKIE_NOTICE}</p></div>' * 40}</div>""",
    "teasers": f"""<div><article><h3><a href="/1">Other</a></h3><p>Read on.</p></article></div>
        <div class="x"><h1>TITLE</h1>BODY</div>""",
}


@pytest.mark.parametrize("paragraphs", [1, 6])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(rng, layout, paragraphs):
    blocks = [" ".join(generate_text(rng, 60).split()) for _ in range(paragraphs)] + [
        "End."
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    html = LAYOUTS[layout].replace("TITLE", "A title").replace("BODY", body)
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{margin:0}</style></head><body>"
    assert html_to_main_text(head + html) == "\n".join(["A title", *blocks])


def test_handles_entities_whitespace_and_unclosed_tags():
    html = """<article><h1> Fish &amp;amp; chips&#33; </h1><!-- <p>no</p> -->
        <p><b>One\n\t two<br>three<p>In<i>line</i> <a href="/x">link</a>, 1 &lt; 2.
        <ul><li>First<li>Second</ul><p><a href="/y">Only a link</a></p><p> </p></article>
        <p unfini"""
    blocks = [
        "Fish &amp; chips!",
        "One two",
        "three",
        "Inline link, 1 < 2.",
        "First",
        "Second",
    ]
    assert html_to_main_text(html) == "\n".join([*blocks, "Only a link"])


def test_includes_sections_with_same_markup_as_densest_section(rng):
    first, second = (" ".join(generate_text(rng, count).split()) for count in (200, 80))
    html = f"""<div>{LINKS}</div><div><div class="text"><p>{first}</p><p>{first}</p></div>
        <div class="x">Buy now</div><div class="text"><p>{second}</p></div></div>"""
    assert html_to_main_text(html) == "\n".join([first, first, second])


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&;#x '\"=![]-?\0", "p", "div", "a href", "script", "<p>"])
    )
)
def test_handles_arbitrary_malformed_html(fragments):
    text = html_to_main_text("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


def test_handles_edge_case_pages(spark):
    long_text = "wörd🙂 " * 300_000
    nested_html = "<div>" * 20_000 + "Deep text."
    html = [
        None,
        "",
        "<nav>Menu</nav>",
        "Bare text",
        nested_html,
        f"<p>{long_text}",
        f"<p>a&#{'9' * 5000};b",
    ]
    pages_df = with_conflicting_columns(pages(spark, ((None, page) for page in html)))
    extracted_df = extract_main_text(
        pages_df.union(pages_df.filter("page_id = 3")).withColumn("text", pages_df.key)
    )
    expected = [
        "",
        "",
        "",
        "Bare text",
        "Bare text",
        "Deep text.",
        long_text.strip(),
        "a\ufffdb",
    ]
    assert [row[2:] for row in collect_sorted_rows(extracted_df)] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(pages(spark, [])).collect() == []
