import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgery_atlas.llm import queries
from surgery_atlas.llm.html_lines import FURNITURE, extract_page_lines
from surgery_atlas.llm.page_text import (
    longest_common_subsequence,
    extract_main_text,
    page_differences,
    find_url_neighbours,
)
from tests.llm.support import sorted_tuples, generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extracted(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return sorted(extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect())


def make_non_semantic_page(section, *paragraphs, title=""):
    """Build an HTML page with no semantic markup identifying the main content."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<title>{title}</title><div>Home</div><div>{section} menu</div>{article}<p>Imprint"


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_longest_common_subsequence_matches_reference(left, right):
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            diagonal = table[i][j] + (left_item == right_item)
            table[i + 1][j + 1] = max(diagonal, table[i][j + 1], table[i + 1][j])
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == table[-1][-1] and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<P>a <b>b</B>c\n d<br>e<p>f&amp;g &#233;&nbsp;&lt;p&gt;",
            ["a bc d", "e", "f&g é <p>"],
        ),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<a title="1>2" href=it\'s>1 < 2</a></span> <i>x<a href="cut', ["1 < 2 x"]),
        (
            "<p>keep <button>Like</button>this<p class='ad'>no<p>and this",
            ["keep this", "and this"],
        ),
        (
            "<ul><li class=share>no<li>yes</ul><div hidden>no</div>after",
            ["yes", "after"],
        ),
        (
            "<div class='has-sidebar'>yes<div id=user-comments><p>no</div></div>",
            ["yes"],
        ),
        (
            "<div><a href=/a>Older</a> | <a href=/b>Newer</a></div>See <a href=/c>it",
            ["See it"],
        ),
        (
            "<header>no</header><article><header><h1>yes</h1></header></article>",
            ["yes"],
        ),
    ],
)
def test_extracts_clean_lines_from_messy_html(page, lines):
    assert [
        line.text for line in extract_page_lines(page)[1] if line.zone != FURNITURE
    ] == lines


def test_removes_lines_shared_with_nearest_url_on_same_host(spark):
    rows = extracted(
        spark,
        [
            (
                "https://a.example/news/1",
                make_non_semantic_page("News", "One", "Sport menu"),
            ),
            ("http://A.example:80/news/2#top", make_non_semantic_page("News", "Two")),
            ("https://a.example/sport/1", make_non_semantic_page("Sport", "Three")),
            (
                "https://a.example/sport/2?page=2",
                make_non_semantic_page("Sport", "Four", "Home"),
            ),
            ("https://b.example/news/1", make_non_semantic_page("News", "Alone")),
        ],
    )
    expected = [
        "One\nSport menu",
        "Two",
        "Three",
        "Four\nHome",
        "Home\nNews menu\nAlone\nImprint",
    ]
    assert [row.text for row in rows] == expected


def test_pairs_pages_by_longest_common_prefix_then_earlier_path(spark):
    paths = ["/a/1", "/a/2", "/a/3", "/b/1", "/b/2"]
    rows = [
        (0, f"//a.example{path}", make_non_semantic_page("News", path))
        for path in paths
    ]
    diffs = (
        page_differences(spark.createDataFrame(rows, PAGE_SCHEMA))
        .orderBy("key")
        .collect()
    )
    assert [row.partner_path for row in diffs] == [
        "/a/2",
        "/a/1",
        "/a/2",
        "/b/2",
        "/b/1",
    ]
    assert all(row.shared == row.deleted == [0, 1, 3] for row in diffs)


def test_pairing_skips_near_duplicate_pages(spark):
    story = [generate_text(i, 30) for i in range(9)]
    rows = extracted(
        spark,
        [
            ("//a.example/a", make_non_semantic_page("News", "Other")),
            (
                "//a.example/story",
                make_non_semantic_page("News", *story, title="Story"),
            ),
            (
                "//a.example/story?v=2",
                make_non_semantic_page("News", *story, "Update", title="Story"),
            ),
            ("//a.example/z", make_non_semantic_page("News", "Last")),
        ],
    )
    assert [row.text.split("\n") for row in rows[1:3]] == [story, [*story, "Update"]]


def test_removes_boilerplate_from_consecutive_near_duplicates(spark, request):
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    story = [generate_text(i, 30) for i in range(9)]
    near_duplicates = [
        (
            f"//{host}.example/story?v={i}",
            make_non_semantic_page("News", *story, i, title="Story"),
        )
        for host in "abc"
        for i in range(30)
    ]
    distinct_pages = [
        ("//a.example/a", make_non_semantic_page("Sport", "Further off")),
        ("//a.example/storz", make_non_semantic_page("News", "Nearer")),
        ("//b.example/a", make_non_semantic_page("News", "Only before")),
    ]
    texts = [
        row.text.split("\n")
        for row in extracted(spark, near_duplicates + distinct_pages)
    ]
    assert texts[:60] == [[*story, str(i)] for i in range(30)] * 2
    assert texts[60:90] == [
        ["Home", "News menu", *story, str(i), "Imprint"] for i in range(30)
    ]


def test_page_contained_in_all_neighbours_pairs_with_more_distant_page(spark):
    pages = [
        (f"//a.example/{i}", make_non_semantic_page("News", "Quote", i))
        for i in range(7)
    ]
    pages[3] = ("//a.example/3", make_non_semantic_page("News", "Quote"))
    rows = extracted(
        spark, [*pages, ("//a.example/z", make_non_semantic_page("News", "Other"))]
    )
    assert rows[3].text == "Quote"


def test_removes_shared_widgets_but_keeps_shared_paragraphs_in_article_element(spark):
    page = "<nav>{0}</nav><div>{0}!</div><article><h1>{0}</h1><div>Print</div><p>Quote</article>"
    rows = extracted(
        spark, [(f"//a.example/{name}", page.format(name)) for name in "AB"]
    )
    assert [row.text for row in rows] == ["A\nQuote", "B\nQuote"]


def test_url_neighbours_are_exact_across_blocks_of_large_host(spark, request):
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(0)
    urls = sorted((rng.choice("aaaaaaaabc"), f"/{i}") for i in range(300))
    actual = find_url_neighbours(
        spark.createDataFrame(urls, "host string, path string")
    ).collect()
    for i, row in enumerate(sorted(actual)):
        adjacent_urls = urls[max(i - 1, 0) : i] + urls[i + 1 : i + 2]
        assert row[:2] == urls[i]
        expected = [path for host, path in adjacent_urls if host == row.host]
        assert [neighbour.path for neighbour in row.neighbours] == expected


def test_extracts_text_from_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (1, None, "<p>no url", "no url"),
        (None, "//a.example/1", None, ""),
        *[(2, "//a.example/2", "<p>twice", "twice")] * 2,
        (2, "//a.example/2", "", ""),
        (3, "not a url", "<nav>only a menu", ""),
        (3, "", f"<p>&#{'1' * 5000};", "\ufffd"),
        (4, "//a.example/3", "<p>".join(many_lines), "\n".join(many_lines)),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([page[:3] for page in pages], PAGE_SCHEMA)
    )
    actual = extract_main_text(pages_df).select("page_id", "url", "text").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (*page[:2], page[3]) for page in pages
    )
    assert extracted(spark, []) == []


def test_sample_page_text_matches_article_blocks(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(chunk).split())
            for chunk in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page.page_id, page.url, text, len(text)

    pages = queries.read_corpus(spark, sample_dir, "pages").collect()
    actual = queries.page_texts(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(map(build_expected_row, pages))
