"""Tests for single-page text extraction and per-host content path voting. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import extraction
from clickmill.llm.html_blocks import Page
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab <b>title</title><style>p {}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul></nav>
<div id="cookie-banner">We use cookies.</div><!-- <p>Old text</p> -->
<main><article class="post tag-cookies"><header><h1>The headline</h1></header>
<p title="a > b">First <b>bold</b>ly,\n  and <a href=x>linked</a>.<div class="ad">Buy now</div>
<section><h2>More</h2><ul><li>One<li>Two</ul></section><form><p>Your address<input></form><p hidden>Unseen</p>
<section class="comments"><article><p>A reader writes at far greater length than the author did.</article></section>
</article><aside>Related</aside></main><footer>&copy; Nobody</footer>"""

EXPECTED_TEXT_BY_HTML = {
    FULL_PAGE: "The headline\nFirst boldly, and linked.\nMore\nOne\nTwo",
    "<p>&lt;b&gt; &amp;amp; caf&eacute;&nbsp;&#x41;&#66; &unknown; 1 < 2": "<b> &amp; café AB &unknown; 1 < 2",
    "<ARTICLE><P><B>open<BR>broken<p>next</i></div></ARTICLE><footer>end": "open\nbroken\nnext",
    "<article><p class=promo>Sale<p>Kept <span class='share'>Share</span>whole</article>": "Kept whole",
    "<article><p><b>a<div>b</b>c</div></article>": "a\nbc",
    "<form><div class='with-sidebar'><div><h1>Title</h1><p>Framed text.</div></div></form>": "Title\nFramed text.",
    "<table><tr><td><a href=a>A long list of links</a><td>Cell text<p>More</table>": "Cell text\nMore",
    "<article><svg/><p>After an icon<script>never closed": "After an icon",
    "<nav>Only a menu</nav><div class='ad'>and an advert</div>": "",
    " no markup\tat all ": "no markup at all",
    "<p>cut off <a href='": "cut off",
    "": "",
}


def extract_text(markup):
    return extraction.extract_main_text(Page(markup), [])[0]


@pytest.mark.parametrize(
    "markup", EXPECTED_TEXT_BY_HTML, ids=range(len(EXPECTED_TEXT_BY_HTML))
)
def test_extracts_main_text_from_single_page(markup):
    assert extract_text(markup) == EXPECTED_TEXT_BY_HTML[markup]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< </ > p div nav a b td li <!-- = " x &# 9 <p> <div> </div> <nav>'.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<!--", "<script ", "</b>", "<b>x<p>", "<", "9"]
)
def test_pathological_markup_is_parsed_within_time_limit(unit):
    start_time = time.process_time()
    extract_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def make_templated_page(body, teasers="Next week."):
    return f"<div class='p-{len(body)} body topic'><p>{body}</div><div class=more><p>{teasers}</div>"


def test_host_path_ranking_overrides_page_level_heuristic(cluster_like):
    teasers = generate_text("teasers", 30)
    gallery = "<section class=photos><p>A caption.</section>"
    bodies = [generate_text(seed, 25) for seed in range(30)]
    expected = [
        *(
            (page_id, "http://BIG.example/", make_templated_page(body), body)
            for page_id, body in enumerate(bodies)
        ),
        *(
            (page_id, "http://big.example/", gallery, "A caption.")
            for page_id in range(30, 40)
        ),
        (
            40,
            "http://big.example/short",
            make_templated_page("Short.", teasers),
            "Short.",
        ),
        (41, "http://big.example/none", make_templated_page("", teasers), ""),
        (
            42,
            "http://big.example/photo",
            f"{gallery}<div class=more>{teasers}</div>",
            "A caption.",
        ),
        (
            43,
            "http://big.example/other",
            "<main>Another template.</main>",
            "Another template.",
        ),
        (
            44,
            "http://big.example/long",
            make_templated_page("word " * 200_000),
            " ".join(["word"] * 200_000),
        ),
        (45, "http://small.example/", make_templated_page("Short.", teasers), teasers),
        (None, None, make_templated_page(bodies[0]), bodies[0]),
        (46, "http://big.example/null", None, ""),
        (46, "http://big.example/null", None, ""),
    ]
    pages_df = cluster_like.createDataFrame(
        [row[:3] for row in expected], "page_id long, url string, html string"
    )
    pages_df = with_conflicting_columns(pages_df, "host", "text", "path", "winners")
    assert dict(collect_tuples(extraction.rank_paths_by_host(pages_df))) == {
        "big.example": ("div.body", "section.photos"),
        "small.example": ("div.more",),
    }
    actual = collect_tuples(extraction.extract_text(pages_df), "page_id", "url", "text")
    assert_same_rows(
        actual, [(page_id, url, text) for page_id, url, _, text in expected]
    )


def test_breaks_vote_ties_by_path_and_handles_empty_input(spark):
    rows = [
        (1, "x://a", "<div class=z>Text</div>"),
        (2, "x://a", "<div class=y>Text</div>"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert collect_tuples(extraction.rank_paths_by_host(pages_df)) == [
        ("a", ("div.y", "div.z"))
    ]
    assert extraction.extract_text(pages_df.limit(0)).isEmpty()
