"""Tests for main text extraction on hand-written synthetic pages and on sample pages with a known layout."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import jobs
from macropanel.llm.html_tree import parse_body
from macropanel.llm.main_text import extract_main_text, extract_page_text, measure
from macropanel.runtime import small_frame
from tests.llm.texts import CLASHING_NAMES, with_clashing_columns, words
from tests.support.tables import assert_same_rows

BLOCKS = [" ".join(words(40, seed)) for seed in range(4)]
ARTICLE = "\n".join(["Title", *BLOCKS])
NOISE = " ".join(words(25, 9))
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{word}'>{word}</a>" for word in words(12, 8))
    + "</ul>"
)


def _render_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


ARTICLE_HTML = f"<h1>Title</h1>{_render_paragraphs(BLOCKS)}"
LAYOUTS = {
    "semantic tags": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside>",
    "nothing marked": f"<div>{LINKS}</div><div>{NOISE}</div><div>{ARTICLE_HTML}</div><div>{NOISE}</div><p>{NOISE}</p>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{LINKS}<tr><td colspan=3>All rights reserved</table>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div id='readerComments'>{_render_paragraphs([NOISE] * 30)}</div>",
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><section>{f'<article><p>{NOISE}</article>' * 30}</section>",
    "nothing marked but a title": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><p>{NOISE}</div>' * 20}</div></div>",
    "header of a post": (
        f"<header><h1>Site</h1></header><div><div class=post-header><h1>Title</h1></div>"
        f"<div class=post-body>{_render_paragraphs(BLOCKS)}</div></div>"
    ),
    "split by an advert": (
        f"<div><h1>Title</h1><div class=part>{_render_paragraphs(BLOCKS[:3])}</div><div class=x1>{NOISE}</div>"
        f"<div class=part>{_render_paragraphs(BLOCKS[3:])}</div></div>{LINKS}"
    ),
    "furniture inside": (
        f"<article><header><h1>Title</h1></header>{_render_paragraphs(BLOCKS[:2])}<div class='ad-slot'>{NOISE}</div>"
        f"<form>{NOISE}</form><p hidden>{NOISE}</p><script>a = '<p>' < 1</script>{_render_paragraphs(BLOCKS[2:])}{LINKS}"
        f"<footer>{NOISE}</footer></article>"
    ),
    "wrapped in a form": f"<form><div class='page sidebar-left'>{LINKS}<div>{ARTICLE_HTML}</div></div></form>",
    "wrapped beside longer comments": (
        f"<div class='layout sidebar-right'><div>{ARTICLE_HTML}</div></div><div id=comments>{_render_paragraphs([NOISE] * 30)}</div>"
    ),
    "open for comments": f"{LINKS}<article class='post comments-open'><h2>Title</h2>{_render_paragraphs(BLOCKS)}</article>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{NOISE}</article>' * 8}</section></article>",
    "article within an article": f"<article><h1>Title</h1><article>{_render_paragraphs(BLOCKS)}</article></article>",
    "comment as an item property": f"<article>{ARTICLE_HTML}<div itemprop=comment><p>{NOISE}</div></article>",
    "several roles": f"<article>{ARTICLE_HTML}<div role='Complementary note'>{NOISE}</div></article>",
    "inserted advert": f"<article>{ARTICLE_HTML}<ins class=adsbygoogle>{NOISE}</ins></article>",
    "straight in the body": f"<title>Other</title>{LINKS}{ARTICLE_HTML}",
    "line breaks only": f"{LINKS}<div>Title<br>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "never closed": f"<html><body><nav>{LINKS}</nav><div><h1>Title</h1><p><b>{'<p><i>'.join(BLOCKS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_collapses_whitespace_within_blocks():
    page = "<article><p> caf&eacute;\n\t&amp;amp; <b>b</b>ar&#x21; <a href=x>&lt;p&gt;</a><!-- no --></p><ul><li>a<li>b"
    assert extract_page_text(page) == "café &amp; bar! <p>\na\nb"


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate_markers():
    page = (
        "<article><h2 id=cookie-recipes>Cookie recipes</h2><pre><code>eggs = 2 <span class=comment># large</span>"
        "</code></pre><h2 id=comments>Comments</h2></article>"
    )
    assert extract_page_text(page) == "Cookie recipes\neggs = 2 # large"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        LINKS,
        f"<div>{LINKS}</div>",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer>",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_text_density_matches_formula():
    body = parse_body(f"<div><p>{'x' * 80}</p><a href=y>{'y' * 20}</a></div>")
    densities, (block,) = measure(body), body.elements()
    expected = (
        100
        / 2
        * math.log(100 / 20 * 2 / 1, math.log(100 / 80 * 20 + 20 / 100 * 100 + math.e))
    )
    assert densities[block].own == pytest.approx(expected)
    assert densities[block].children == pytest.approx(
        sum(densities[child].own for child in block.elements())
    )
    assert densities[block.elements()[1]].own == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ ]]> <!-- --> <? p div a script & &# 99999999999; = " x'.split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_edge_case_pages_preserve_rows_and_extra_columns(spark):
    pages = [
        (None, None, ""),
        (1, "just text", "just text"),
        (1, "just text", "just text"),
        (2, "<div>" * 20_000 + "deep", "deep"),
        (3, _render_paragraphs(BLOCKS * 3_000), "\n".join(BLOCKS * 3_000)),
        (4, f"<p>&#{'9' * 5_000};&#xD800;", "��"),
    ]
    pages_df = small_frame(
        spark,
        [(n, page, "old") for n, page, _ in pages],
        "n int, html string, text string",
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df))
    assert_same_rows(
        extracted_df.drop("html"),
        [(n, *["mine"] * len(CLASHING_NAMES), text) for n, _, text in pages],
    )
    assert extract_main_text(pages_df.filter("false")).collect() == []


def test_job_extracts_article_element_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_articles(spark, sample_dir), expected)
