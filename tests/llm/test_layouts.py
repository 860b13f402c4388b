"""Tests for main text extraction across common page layouts. All sites, notices and comments are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.corpora import generate_text
from tests.support import collect_by_key, frame
from tiescope.llm.templates import extract_main_text

LAYOUTS = {
    "thread": '<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{body}</div><div class="c">{thread}</div>',
    "nameless-regions": "<div>{menu}</div><div><h1>{title}</h1></div><div>{body}</div><div><p>{teaser}</p></div>",
    "table-columns": "<h1>{title}</h1><table><tr><td>{menu}<td>{body}<td><p>{teaser}</table>",
    "site-name-first": (
        '<div id="header"><h1>Daily</h1></div><div class="a">{teaser}</div>'
        '<div class="b"><h2>{title}</h2><div class="c">{body}</div></div>'
    ),
    "post-header": '<header><h1>Daily</h1></header><div class="post"><header><h1>{title}</h1></header>{body}</div>',
    "boxed-paragraphs": '<div class="a"><h1>{title}</h1>{boxed}</div><div class="b"><p>{teaser}<p>{teaser} too</div>',
    "labelled-extras": (
        '<article><h1>{title}</h1>{body}<div class="a"><p>Advertisement</p><p>{teaser}</p></div>'
        '<section class="b"><h3>5 Kommentare</h3>{thread}</section></article>'
    ),
    "camel-case": (
        '<article><h1>{title}</h1><div class="inlineAdSlot">{teaser}</div>{body}'
        '<div id="userComments">{thread}</div></article><div class="sideBar">{teaser}</div>'
    ),
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title = generate_text(seed, 6)
    paragraphs = [generate_text(100 * seed + i, 50) for i in range(2 + seed % 2)]
    body_html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        boxed="".join(
            f'<div class="text">{paragraph}</div>' for paragraph in paragraphs
        ),
        menu="".join(
            f'<a href="/{i}">{generate_text(i, 2, "bb")}</a> ' for i in range(5)
        ),
        thread="".join(
            f"<p>{generate_text(9 * seed + i, 70, 'cc')}</p>" for i in range(5)
        ),
        teaser=generate_text(seed, 25, "bb"),
    )
    return (
        f"<html><head><title>{title} | Daily</title></head><body>{body_html}",
        "\n\n".join([title, *paragraphs]),
    )


@pytest.fixture(scope="module")
def extracted(spark):
    """Extract main text for each layout on a single-layout site, a mixed-layout site and a page with no URL."""
    rows = []
    for layout_index, layout in enumerate(LAYOUTS):
        sites = {
            "own": (f"http://{layout}.test/", 12),
            "mixed": ("http://all.test/", 3),
            "none": (None, 1),
        }
        for site, (url, num_pages) in sites.items():
            seeds = range(100 * layout_index + 1, 100 * layout_index + 1 + num_pages)
            rows += [
                (f"{layout} {site} {seed}", url, generate_page(layout, seed)[0])
                for seed in seeds
            ]
    pages_df = frame(spark, rows, "page_id STRING, url STRING, html STRING")
    return collect_by_key(extract_main_text(pages_df).select("page_id", "text"))


@pytest.mark.parametrize("site", ["own", "mixed", "none"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout, site):
    actual = {
        int(page_id.split()[2]): text
        for page_id, text in extracted.items()
        if page_id.startswith(f"{layout} {site} ")
    }
    assert actual and actual == {
        seed: generate_page(layout, seed)[1] for seed in actual
    }
