"""Tests for main text extraction. All sites, pages and reader comments are synthetic."""

from collections import Counter

import pytest

from rillwork.llm.html_lines import parse_page
from rillwork.llm.page_differencing import extract_main_text
from rillwork.operators import ordered
from tests.llm.build import collect_multiset, with_clashing_columns


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def extract_texts(spark, html_by_url):
    rows = [(i, *page) for i, page in enumerate(html_by_url.items())]
    return [row.text for row in sorted(extract_main_text(pages(spark, rows)).collect())]


def make_non_semantic_page(section, *blocks):
    """Build a page whose markup does not distinguish main content from boilerplate."""
    lines = [f"{section} home", "Log in", *blocks, f"About {section}", "Terms of use"]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_removes_section_specific_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 25)
    page_keys = [(section, i) for section in ("news", "shop") for i in range(200)]
    page_keys += [(f"blog{k}", i) for k in range(100) for i in range(2)]
    site = {
        f"https://a.example/{s}/{i}": make_non_semantic_page(s, f"Story {s} {i}")
        for s, i in page_keys
    }
    assert extract_texts(spark, site) == [f"Story {s} {i}" for s, i in page_keys]


def test_all_pages_of_a_hot_url_are_compared_with_neighbours(spark):
    urls = ["http://a.example/1", *["http://a.example/2", "http://a.example/3"] * 600]
    rows = [
        (i, url, make_non_semantic_page("a", f"Story {i}"))
        for i, url in enumerate(urls)
    ]
    rows.append((None, urls[1], make_non_semantic_page("a", "Story None")))
    actual = collect_multiset(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == Counter((page_id, f"Story {page_id}") for page_id, *_ in rows)


def test_lines_are_aligned_in_order_and_only_within_a_host(spark):
    actual = extract_texts(
        spark,
        {
            "http://a.example/1": make_non_semantic_page(
                "a", "First", "Log in", "Last"
            ),
            "https://A.example/2#top": make_non_semantic_page("a", "Other"),
            "http://b.example/1": make_non_semantic_page("a", "Alone"),
        },
    )
    assert actual == [
        "First Log in Last",
        "Other",
        "a home Log in Alone About a Terms of use",
    ]


def test_preserves_article_when_neighbour_is_a_near_duplicate(spark):
    story = "A story that is long enough to be most of its page"
    site = {
        "http://a.example/1": "<title>One</title>"
        + make_non_semantic_page("a", "Earlier"),
        "http://a.example/2": "<title>Two</title>" + make_non_semantic_page("a", story),
        "http://a.example/2?print": "<title>Two</title>"
        + make_non_semantic_page("a", story, "Printed"),
        "http://a.example/3": "<title>Three</title>"
        + make_non_semantic_page("a", "Later"),
    }
    assert extract_texts(spark, site) == ["Earlier", story, f"{story} Printed", "Later"]


@pytest.mark.parametrize(("n_variants", "other"), [(3, "1"), (900, "3")])
def test_consecutive_variants_are_compared_with_a_different_article(
    spark, n_variants, other
):
    story = "A story that is long enough to be most of its page"
    site = {
        f"http://a.example/2?from={i}": "<title>Two</title>"
        + make_non_semantic_page("a", story, f"Via {i}")
        for i in range(n_variants)
    }
    site[f"http://a.example/{other}"] = "<title>Other</title>" + make_non_semantic_page(
        "a", "Other"
    )
    assert extract_texts(spark, site) == [
        *(f"{story} Via {i}" for i in range(n_variants)),
        "Other",
    ]


def test_neighbour_search_skips_longer_variants_but_stays_within_host(spark):
    short_page = make_non_semantic_page("a", "Story")
    long_page = make_non_semantic_page("a", "Story", "More")
    site = {
        f"http://a.example/1?v={i}": html
        for i, html in enumerate([short_page, long_page] * 3)
    }
    site["http://a.example/2"] = make_non_semantic_page("a", "Other")
    site |= {f"http://b.example/1?v={i}": short_page for i in range(3)}
    actual = extract_texts(spark, site)
    assert actual[:7:2] == ["Story", "Story", "Story", "Other"]
    assert actual[7:] == ["a home Log in Story About a Terms of use"] * 3


def test_neighbour_search_prefers_a_different_article_over_a_partial_copy(spark):
    site = {
        "http://a.example/1": make_non_semantic_page("a", "Story"),
        "http://b.example/1": make_non_semantic_page("a"),
    }
    site["http://a.example/2"] = make_non_semantic_page("a", "Other")
    for host in "ab":
        site |= {
            f"http://{host}.example/1?{i}": make_non_semantic_page("a", "Story", "More")
            for i in range(3)
        }
    assert extract_texts(spark, site)[4:] == ["Story More"] * 5


def test_markup_filter_removes_varying_boilerplate_and_keeps_shared_paragraphs(spark):
    def make_page(i):
        return f"""<!doctype html><body class="nav-open"><header>Site {i}</header>
        <div class="cookieNotice">Cookies {i}</div><div class="sidebar-layout"><article>
        <header><h1>Title {i}</h1><p>By writer {i}</p></header>
        <p>A <b>sha</b>red&#32;quote<div class="ad-slot">Buy {i}</div><div>Print this</div>
        <p style="display: none">Hidden {i}<p>Fish &amp; chips<br>{i} &lt;p&gt;
        <form><p>Your name {i}<input></form>
        <section id="comments"><article><p>Reader {i}</p></article></section></article></div>
        <aside>See also {i}</aside><footer>Page {i}"""

    site = {f"http://a.example/{i}": make_page(i) for i in range(2)}
    assert extract_texts(spark, site) == [
        f"Title {i} A shared quote Fish & chips {i} <p>" for i in (0, 1)
    ]


def test_extracts_article_inside_form_but_ignores_other_form_text(spark):
    site = {
        "a.example": "<form>Search<article><p>Story<p hidden>Unseen</article></form>",
        "b.example": "<form><p>Search</form>",
    }
    assert extract_texts(spark, site) == ["Story", ""]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ('<script>x = "</p>"</script><STYLE>p{}</STYLE >a<!-- <p>b -->c', ["ac"]),
        (
            '<p title="a > b">1 < 2\n\t and<li>x<li>y</ul></div>',
            ["1 < 2 and", "x", "y"],
        ),
        ("<svg><text>x</text></svg><svg/>a<p>b<script>cut off", ["a", "b"]),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000 + '<a href="', ["deep"]),
    ],
    ids=["raw text", "loose markup", "cut off", "deep"],
)
def test_parses_malformed_html(html, lines):
    assert parse_page(html).lines == lines


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(60_000)]
    rows = [
        (0, "http://a.example/0", None),
        (1, "http://a.example/1", ""),
        (2, None, "<p>x"),
    ]
    rows += [
        (None, "", "<p>x"),
        (4, "http://b.example", "y"),
        (4, "http://b.example", "y"),
    ]
    rows += [
        (5, "c.example/1", make_non_semantic_page("c", *many_lines)),
        (6, "c.example/2", make_non_semantic_page("c", "z")),
    ]
    actual = collect_multiset(
        extract_main_text(with_clashing_columns(pages(spark, rows))), "page_id", "text"
    )
    assert actual == Counter(
        [
            (0, ""),
            (1, ""),
            (2, "x"),
            (None, "x"),
            (4, "y"),
            (4, "y"),
            (5, " ".join(many_lines)),
            (6, "z"),
        ]
    )
    assert extract_main_text(pages(spark, [])).count() == 0
