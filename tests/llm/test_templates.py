"""Tests for template inference and main text extraction. All sites, notices and reader comments here are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.corpora import generate_text
from tests.support import collect_by_key, frame, collect_sorted_rows
from tiescope.llm import templates as deduction
from tiescope.llm.markup import Page
from tiescope.llm.templates import infer_templates, extract_main_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def article(seed, num_paragraphs=None):
    count = 1 + seed % 4 if num_paragraphs is None else num_paragraphs
    return [
        generate_text(seed, 5),
        *(generate_text(100 * seed + i, 60) for i in range(count)),
    ]


def unmarked_page(seed, blocks):
    """Render a page with no semantic markup to distinguish the article from the boilerplate."""
    links = "".join(
        f'<li><a href="/{n}">{generate_text(seed + n, 4, "bb")}</a></li>'
        for n in range(2 + seed % 3)
    )
    comments = "".join(
        f'<div class="k"><p>{generate_text(seed * 9 + n, 25, "cc")}</p></div>'
        for n in range(seed % 5)
    )
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (
        f'<div class="a"><ul>{links}</ul></div><div class="b"><p>{generate_text(0, 300, "bb")}</p></div>'
        f'<div class="c"><h1>{blocks[0]}</h1><div class="d">{paragraphs}<div class="e">Tell a friend</div>'
        f'<div class="f">{generate_text(seed % 3, 9, "cc")}</div><ul class="g">{links}</ul></div>'
        f'<div class="j">{comments}</div></div><div class="h">{generate_text(seed, 12, "bb")}</div>'
    )


def marked_page(seed, blocks):
    paragraphs = "".join(f"<p><b>{block}<br>" for block in blocks[1:])
    return (
        f'<title>{blocks[0]}</title><script>a = "</p>";</script><header><h1>Site</h1></header><nav>Home</nav>'
        f'<div class="ad">{generate_text(seed, 200, "bb")}</div><article><header><h1>{blocks[0]}</h1><p>By {seed}</p></header>'
        f'{paragraphs}<form><p>Sign up {seed}</p></form><section id="comments"><article>{generate_text(seed, 500, "cc")}'
        f"</article></section></article><aside>{generate_text(seed, 50, 'bb')}</aside><footer>&copy; {seed}"
    )


def test_templates_separate_articles_from_boilerplate(spark, no_broadcast):
    shared_line = generate_text(77, 10)
    cases = [("plain.test", unmarked_page, article(seed)) for seed in range(1, 40)]
    cases += [("plain.test", unmarked_page, article(7))] * 20
    cases += [
        ("plain.test", unmarked_page, [*article(seed), shared_line])
        for seed in range(40, 60)
    ]
    cases += [
        ("plain.test", unmarked_page, article(61, 0)),
        ("plain.test", unmarked_page, article(62, 3000)),
    ]
    cases += [("marked.test", marked_page, article(seed)) for seed in range(12)]
    cases += [("copies.test", marked_page, article(3))] * 12
    cases += [
        ("small.test", marked_page, [*article(seed), shared_line]) for seed in range(3)
    ]
    cases += [("alone.test", marked_page, article(5))]
    rows = [
        (n, f"https://{host}/{n}", render(n, blocks))
        for n, (host, render, blocks) in enumerate(cases)
    ]
    actual = collect_by_key(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)).drop("url")
    )
    single_article_hosts = ("alone.test", "copies.test")
    assert actual == {
        n: ("\n\n".join(blocks), host not in single_article_hosts)
        for n, (host, _, blocks) in enumerate(cases)
    }


def test_stored_template_extracts_new_pages_where_markup_heuristics_fail(spark):
    rows = [
        (seed, "http://plain.test/", unmarked_page(seed, article(seed)))
        for seed in range(1, 21)
    ]
    templates = infer_templates(frame(spark, rows[1:], PAGES_SCHEMA))
    new_pages = frame(spark, rows[:1], PAGES_SCHEMA)
    assert extract_main_text(new_pages, templates).first().text == "\n\n".join(
        article(1)
    )
    links = [generate_text(seed, 4, "bb") for seed in (1, 2, 3)]
    text_with_boilerplate = "\n\n".join(
        [*article(1), "Tell a friend", generate_text(1, 9, "cc"), *links]
    )
    assert (
        extract_main_text(new_pages.withColumn("url", lit("other")), templates)
        .first()
        .text
        == text_with_boilerplate
    )


def find_mismatched_pages(spark, cases):
    """Extract the (source, blocks, templated) cases under one host and return the indices that do not match."""
    rows = [
        (n, f"https://one.test/{n}", source) for n, (source, _, _) in enumerate(cases)
    ]
    actual = collect_by_key(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)).drop("url")
    )
    return [
        n
        for n, (_, blocks, templated) in enumerate(cases)
        if actual[n] != ("\n\n".join(blocks), templated)
    ]


def test_infers_template_for_layout_on_one_percent_of_pages(spark):
    cases = [
        (unmarked_page(seed, article(seed)), article(seed), True)
        for seed in range(1, 21)
    ]
    cases += [
        (marked_page(seed, article(seed)), article(seed), True)
        for seed in range(21, 2001)
    ]
    assert len(find_mismatched_pages(spark, cases)) == 0


def test_infers_template_for_each_equally_common_layout_in_shared_frame(
    spark, no_broadcast
):
    cases = []
    for seed in range(1, 221):
        source = unmarked_page(seed, article(seed)).replace(
            '<div class="c">', '<nav>Home</nav><div class="c">'
        )
        cases.append(
            (source.replace('class="', f'class="x{seed % 11}'), article(seed), True)
        )
    assert len(find_mismatched_pages(spark, cases)) == 0


def test_duplicates_of_page_with_unique_layout_do_not_form_template(spark):
    cases = [
        (marked_page(seed, article(seed)), article(seed), True)
        for seed in range(1, 201)
    ]
    blocks = article(500, 1)
    about_html = "<section><h1>{}</h1><p>{}</p></section>".format(*blocks)
    cases += [
        (
            f'{about_html}<div class="z">{generate_text(seed, 4, "bb")}</div>',
            blocks,
            False,
        )
        for seed in range(12)
    ]
    assert len(find_mismatched_pages(spark, cases)) == 0


def generate_page_with_classes(seed, blocks):
    """Render a page where only the CSS class distinguishes the lead, the body paragraphs and a rotating message."""
    paragraphs = "".join(f'<p class="para">{block}</p>' for block in blocks[2:])
    return (
        f'<div class="a">{generate_text(seed, 8, "bb")}</div><div class="b"><h1>{blocks[0]}</h1>'
        f'<p class="lead">{blocks[1]}</p>{paragraphs}<p class="c">{generate_text(seed % 3, 9, "cc")}</p></div>'
    )


@pytest.mark.parametrize(
    "seeds",
    [[*range(25)] * 4, [*range(20), *[7] * 180]],
    ids=["four-of-each", "one-large-group"],
)
def test_duplicate_articles_do_not_turn_classed_paragraphs_into_boilerplate(
    spark, seeds
):
    articles = [
        [generate_text(seed, 5), generate_text(9000 + seed, 15), *article(seed, 2)[1:]]
        for seed in seeds
    ]
    assert (
        len(
            find_mismatched_pages(
                spark,
                [
                    (generate_page_with_classes(n, blocks), blocks, True)
                    for n, blocks in enumerate(articles)
                ],
            )
        )
        == 0
    )


def test_body_reprinted_under_different_headlines_is_not_boilerplate(spark):
    articles = [
        [
            generate_text(seed, 5),
            generate_text(9000 + seed, 15),
            *article(seed % 5, 2)[1:],
        ]
        for seed in range(60)
    ]
    assert (
        len(
            find_mismatched_pages(
                spark,
                [
                    (generate_page_with_classes(n, blocks), blocks, True)
                    for n, blocks in enumerate(articles)
                ],
            )
        )
        == 0
    )


def generate_article_page(seed, inner_html):
    return f'<div class="a">{generate_text(seed, 8, "bb")}</div><article>{inner_html}</article><div class="z">Daily</div>'


def render_article(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def find_mismatched_hosts(spark, sites):
    """Return the hosts where the extracted text of any (source, blocks) case does not match its blocks."""
    cases = [(host, *case) for host, host_cases in sites.items() for case in host_cases]
    rows = [
        (n, f"https://{host}.test/{n}", source)
        for n, (host, source, _) in enumerate(cases)
    ]
    actual = collect_by_key(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)).select("page_id", "text")
    )
    return {
        host
        for n, (host, _, blocks) in enumerate(cases)
        if actual[n] != "\n\n".join(blocks)
    }


def test_article_versions_are_extracted_in_full_regardless_of_count(spark):
    sites = {}
    for num_versions in (3, 9, 10, 200):
        for num_words in (3, 90):
            versions = [
                [*article(0, 4), generate_text(7000 + i, num_words)]
                for i in range(num_versions)
            ]
            sites[f"{num_versions}-{num_words}"] = [
                (generate_article_page(n, render_article(blocks)), blocks)
                for n, blocks in enumerate(versions)
            ]
    sites["among-others"] = sites["200-3"] + [
        (generate_article_page(n, render_article(article(n))), article(n))
        for n in range(1, 5)
    ]
    assert find_mismatched_hosts(spark, sites) == set()


def test_keeps_author_content_and_removes_boilerplate(spark):
    def build_site(make_extra, num_pages=30):
        pages = [(seed, article(seed), *make_extra(seed)) for seed in range(num_pages)]
        return [
            (
                generate_article_page(seed, render_article(base_blocks) + markup),
                base_blocks + blocks,
            )
            for seed, base_blocks, markup, blocks in pages
        ]

    def make_quotation(seed):
        return (
            (
                f"<blockquote>{generate_text(999, 20)}</blockquote>",
                [generate_text(999, 20)],
            )
            if seed % 10 == 0
            else ("", [])
        )

    def make_boilerplate_like_sections(seed):
        first, second, third = (
            generate_text(8000 + 3 * seed + i, 12) for i in range(3)
        )
        markup = (
            f'<h2 id="social-policy">Social policy</h2><p>{first} <span class="share-price">{seed}</span></p>'
            f'<section id="related-work"><h2>Related work</h2><p>{second}</p><p>{third}</p></section>'
        )
        return markup, [
            "Social policy",
            f"{first} {seed}",
            "Related work",
            second,
            third,
        ]

    def make_single_boilerplate_like_div(seed):
        return (
            (
                f'<div class="share-price">{generate_text(seed, 9)}</div>',
                [generate_text(seed, 9)],
            )
            if seed == 7
            else ("", [])
        )

    def comment_thread_factory(comment_template):
        def make_thread(seed):
            comments = "".join(
                comment_template.format(generate_text(9 * seed + i, 20, "cc"))
                for i in range(seed % 4)
            )
            return f'<div class="x"><h3>What readers say</h3>{comments}</div>', []

        return make_thread

    sites = {
        "quotation": build_site(make_quotation),
        "quotation-on-a-large-site": build_site(make_quotation, 300),
        "telling-names": build_site(make_boilerplate_like_sections),
        "telling-names-alone": build_site(make_boilerplate_like_sections, 1),
        "one-telling-box": build_site(make_single_boilerplate_like_div),
        "doubtful-box-on-every-page": build_site(
            lambda seed: (
                f'<div class="ad-wide">{generate_text(seed, 9, "cc")}</div>',
                [],
            )
        ),
        "boxed-comments": build_site(
            comment_thread_factory('<div class="y"><p>{}</p></div>')
        ),
        "plain-comments": build_site(comment_thread_factory("<p>{}</p>")),
        "closing-line": build_site(lambda seed: ("<p>Thank you for reading.</p>", [])),
    }
    assert find_mismatched_hosts(spark, sites) == set()


def is_well_nested(page, classes):
    """Return whether repeatedly removing contiguous occurrences of the equivalence classes removes all their tokens."""
    remaining = "".join(
        f"<{token}>" for token in page if any(token in members for members in classes)
    )
    for members in classes * len(classes):
        remaining = remaining.replace("".join(f"<{token}>" for token in members), "")
    return not remaining


def test_equivalence_classes_match_naive_occurrence_vectors(spark):
    sources = [unmarked_page(seed, article(seed)) for seed in range(1, 25)]
    pages = [Page(source).tokens for source in sources]
    tokens_by_vector = defaultdict(list)
    for token in dict.fromkeys(token for page in pages for token in page):
        tokens_by_vector[tuple(page.count(token) for page in pages)].append(token)
    expected = []
    for vector, tokens in sorted(
        tokens_by_vector.items(), key=lambda item: (item[0].count(0), -len(item[1]))
    ):
        candidate_classes = [tokens, *(members for members, *_ in expected)]
        if (
            len(tokens) > 1
            and sum(map(bool, vector)) >= 3
            and all(is_well_nested(page, candidate_classes) for page in pages)
        ):
            expected.append((tokens, sum(map(bool, vector)), max(vector) > 1))
    rows = [
        (n, "http://plain.test/", source)
        for n, source in enumerate(sources + sources[:1] * 9)
    ]
    classes_df = infer_templates(frame(spark, rows, PAGES_SCHEMA)).frame
    assert len(expected) > 2 and collect_sorted_rows(
        classes_df.select("members", "articles", "repeats")
    ) == sorted(expected)


def test_template_size_per_page_does_not_grow_with_host_layout_count(
    spark, monkeypatch
):
    joined_dfs = []
    original_with_layouts = deduction._with_layouts
    monkeypatch.setattr(
        deduction,
        "_with_layouts",
        lambda *args: joined_dfs.append(original_with_layouts(*args)) or joined_dfs[-1],
    )
    rows = [
        (
            n,
            f"http://{num_layouts}/",
            f'<nav>Home</nav><div class="x{n // 3}y"><h1>Story {n}</h1><p>Text {n}</div>',
        )
        for num_layouts in (100, 2000)
        for n in range(3 * num_layouts)
    ]
    assert (
        extract_main_text(frame(spark, rows, PAGES_SCHEMA))
        .filter("NOT templated")
        .isEmpty()
    )
    assert collect_by_key(
        joined_dfs[-1].groupBy("host").agg(F.max(size("members")))
    ) == {"100": 11, "2000": 11}


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "no tags &amp; 1 < 2": "no tags & 1 < 2",
        "<P>one\n  t<i>w</i>o&nbsp;&#x1F600;<br>three<p title='a>b'>&lt;p&gt;<!-- <p>no --></p></div>": (
            "one two 😀 three\n\n<p>"
        ),
        '<form><div class="with-sidebar"><main><p>kept<span hidden>no</span><button>no</button> whole': "kept whole",
        "<div><section><p>one</section><section><ul><li>two<li>three</ul></section></div>": "one\n\ntwo\n\nthree",
        '<div class="a"><p>first</div><div class="b"><p>other</div>': "first",
        "<div>" * 20_000 + "deep": "deep",
    }
    rows = [(page_id, None, source) for page_id, source in enumerate(cases)] + [
        (None, "http://a.test/", "<p>same")
    ] * 5
    actual_df = extract_main_text(
        frame(spark, rows, PAGES_SCHEMA).withColumns({"text": lit(1), "host": lit(2)})
    )
    assert collect_sorted_rows(actual_df.select("page_id", "text")) == [
        *enumerate(cases.values()),
        *[(None, "same")] * 5,
    ]
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).count() == 0


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div a='",
                "</div>",
                "<li>",
                "<",
                ">",
                "x",
                "'",
                "<svg>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_balanced_elements(parts):
    page = Page("".join(parts))
    for element in page.elements[1:]:
        assert element.parent.first < element.first < element.last < element.parent.last


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a b='", "<script ", "<!--", "<svg/>", "</p>", "<i hidden>", "&#1"],
)
def test_pathological_markup_parses_in_linear_time(piece):
    assert Page(piece * 100_000 + "&#" + "9" * 10_000).tokens
