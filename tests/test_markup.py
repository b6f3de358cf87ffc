"""Test lenient HTML parsing. All pages, including the malformed ones, are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from surgery_atlas.operators.extraction import extract_records
from surgery_atlas.operators.markup import (
    Field,
    attribute,
    element,
    nodes,
    records,
    select_fields,
    text,
)
from tests.support.html_tree import has_class, parse
from tests.support.tables import collect_rows


def select(spark, pages, field):
    table = pa.table(
        {"number": range(len(pages)), "html": pa.array(pages, pa.string())}
    )
    extracted = select_fields(
        spark.createDataFrame(table).coalesce(1), {"value": field}
    )
    return [
        row["value"]
        for row in sorted(collect_rows(extracted), key=lambda row: row["number"])
    ]


def assert_field_values(spark, field, cases):
    assert dict(zip(cases, select(spark, list(cases), field))) == cases


def test_element_closing_rules(spark):
    cases = {
        "<p>a</p>b": "a",
        "<P>a</p >b": "a",
        "<p>a<p>b</p>c": "abc",
        "<div><p>a</div>b": "a",
        "<p>a</div>b</p>c": "ab",
        "<p>a<br>b<img src=x>c</br>d</p>e": "abcd",
        "<p/>a": "a",
        "<p></p>": "",
        "<pre>a</pre>": None,
        "": None,
        None: None,
    }
    assert_field_values(spark, text(element("p")), cases)


def test_ignores_comments_scripts_styles_and_truncated_tags(spark):
    cases = {
        "<!-- <p>no</p> --><p>a<!-- > </p> -->b</p>": "ab",
        "<script>'<p>no</p>'</script><p>a<STYLE>p>b{}</style >b</p>": "ab",
        "<script>'<!--'</script><p>a</p>": "a",
        "<!-- <script> --><p>a</p>": "a",
        "<p>a<scripture>b</scripture></p>": "ab",
        '<p title="<!-- > <script>">a</p>': "a",
        "<p>1 < 2 <3 > 0 <": "1 < 2 <3 > 0 <",
        '<p>a<a href="cut': "a",
        "<p>a<!-- cut <b>": "a",
        "<p>a<script>cut <b>": "a",
        "<p>a</": "a",
    }
    assert_field_values(spark, text(element("p")), cases)


def test_nodes_are_decoded_and_stripped(spark):
    cases = {
        "<p> a &amp; b <b>\n</b>&nbsp;c\r\nd&#8195;<!---->&lt;e&gt;</p>": [
            "a & b",
            "c\r\nd",
            "<e>",
        ],
        "<p>&am<b>p;</b>&amp;amp; &amp": ["&am", "p;", "&amp; &"],
        "<p>\x1c\x85\u3000谢\u200b</p>": ["谢\u200b"],
        "<p> </p>": [],
    }
    assert_field_values(spark, nodes(element("p")), cases)


def test_extracts_attributes(spark):
    cases = {
        '<a class="x link" href="/a?b=1&amp;c=>">': "/a?b=1&c=>",
        "<A HREF = '/\"b' CLASS=link>": '/"b',
        "<a class=link href=/c/>": "/c/",
        "<a class=link href>": "",
        "<a class=link>": None,
        '<a class="linked Link" href=1><a data-class=link href=2><a class="\nlink" href=3>': "3",
    }
    assert_field_values(spark, attribute("href", element("a", css_class="link")), cases)


def test_only_text_allows_wrappers_but_no_siblings(spark):
    cases = {
        "<p>other</p><p>by A</p>": "by A",
        "<p><b><i>by A</i></b></p>": "by A",
        "<p>by <b>A</b></p>": None,
        "<p>by A<br></p>": None,
        "<p> <b>by A</b></p>": None,
    }
    assert_field_values(spark, text(element("p", only_text="by")), cases)


def test_parses_deeply_nested_and_pathological_html(spark):
    pages = [
        "<div>" * 100_000 + "<p>deep",
        "<b>" * 50_000 + "</i>" * 50_000 + "<p>stray",
        "<i>" * 50_000 + "</i>" * 50_000 + "<p>nested",
        "<p>cut" + "<a " * 100_000,
    ]
    assert select(spark, pages, text(element("p"))) == [
        "deep",
        "stray",
        "nested",
        "cut",
    ]


def test_undecodable_entity_does_not_fail_job(spark):
    oversized_entity = f"&#{'9' * 5000};"
    assert select(spark, [f"<p>{oversized_entity}"], text(element("p"))) == [
        oversized_entity
    ]


def test_extracts_records_at_any_depth_from_first_container(spark):
    html = "<li>0</li><ul><li><b>1</b><ul><li><b>2</b></li></ul></li><li></li></ul><ul><li>4</ul>"
    pages = spark.createDataFrame([(7, html), (8, None)], "key int, html string")
    actual = extract_records(
        pages, element("ul"), element("li"), {"bold": text(element("b"))}
    )
    assert sorted(actual.collect()) == [(7, 1, "1"), (7, 2, "2"), (7, 3, None)]


HTML_FRAGMENTS = [
    "<ul>",
    "</ul>",
    "<li>",
    "<LI class='a b'>",
    "</li>",
    "<p>",
    "<p class=b>",
    "</p>",
    "<b>",
]
HTML_FRAGMENTS += [
    "</b>",
    "<br>",
    "<!-- <li> -->",
    "<script><p></script>",
    '<p title="<li>">',
    "x",
    " y ",
]
HTML_FRAGMENTS += ["&amp;", "&nbsp;", "é\n", " < "]


def parse_with_html_tree(html):
    container = parse(html).first("ul")
    return container and [
        {
            "text": item.text(),
            "nodes": (match := item.first("p", has_class("b"))) and match.nodes(),
            "sole": (match := item.first("p", lambda p: "x" in p.only_text()))
            and match.text(),
        }
        for item in container.every("li")
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_fuzzed_html_matches_reference_parser(spark, rng):
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(2500)
    ]
    fields = {
        "text": text(),
        "nodes": nodes(element("p", css_class="b")),
        "sole": text(element("p", only_text="x")),
    }
    actual = select(spark, pages, records([element("ul")], element("li"), fields))
    for html, items in zip(pages, actual):
        assert items == parse_with_html_tree(html), html


def test_parses_large_pages_in_small_batches_without_truncation(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    lengths = [3_000_000, *[500_000] * 12]
    pages = [f"<p>{'x' * length}</p>" for length in lengths]
    assert [len(value) for value in select(spark, pages, text(element("p")))] == lengths
    batch_size_field = Field(
        (), LongType(), lambda _, roots: pa.array([len(roots)] * len(roots))
    )
    assert select(spark, pages, batch_size_field) == [1, *[4] * 12]
