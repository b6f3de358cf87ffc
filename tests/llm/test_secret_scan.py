"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgery_atlas.llm import queries, secret_scan
from surgery_atlas.llm.secret_scan import (
    RULES,
    SecretRule,
    secrets_by_document,
    build_trigram_index,
)
from surgery_atlas.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    get_executed_plan,
    with_clashing_columns,
)

SECRETS = {
    "assign": "API_KEY' : 'made-up.value",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_login": "://someone:madeup@",
}


def reference_spans(text, rules=RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(docs_df, rules=RULES):
    rows = secrets_by_document(docs_df, rules).collect()
    return sorted_tuples((row.doc_id, [*map(tuple, row.spans)]) for row in rows)


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, term) for term in query.terms
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", r"\d", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{0}", "{4,}"]),
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_query_requires_all_trigrams_of_at_least_one_alternative():
    query = build_trigram_query(r"(?i)(Token|api_?key)\s*=")
    assert all(
        satisfies(text, query) for text in ("TOKEN", "apikey", "api_key", "tok oke ken")
    )
    assert not any(
        satisfies(text, query) for text in ("toke", "api key", "oken api_ke")
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", r"\p{L}abc"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_prunes_documents_missing_required_trigrams(spark):
    rows = [
        (-65, "my Token"),
        (63, "AKIA secret"),
        (64, "tok ken"),
        (5, "nothing"),
        (6, None),
    ]
    candidates = secret_scan.find_candidates(
        build_trigram_index(documents(spark, rows)), RULES[:2]
    ).collect()
    kinds = {row.slot: sorted(row.kinds) for row in candidates}
    assert kinds == {-65: ["assign"], 63: ["access", "assign"]}


def test_detects_every_secret_kind_with_code_point_offsets(spark):
    docs_df = documents(spark, [f"😀 é {secret} " for secret in SECRETS.values()])
    expected = [[(kind, 4, 4 + len(secret))] for kind, secret in SECRETS.items()]
    assert collect_detected_spans(docs_df) == sorted_tuples(enumerate(expected))


def test_spans_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        *SECRETS.values(),
        "token",
        "ſecret",
        "=",
        " = ",
        "AKIA",
        "abc",
        " ",
        " ",
        "\n",
        "😀 ",
    ]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(300)]
    # A match below the minimum length still consumes the matched text.
    texts += [
        "token=token =madeup1",
        "f" * 23 + " " + "f" * 24,
        "secret=madeup " * 20_000,
    ]
    rows = [*EDGE_CASE_ROWS, *((i % 200 or None, text) for i, text in enumerate(texts))]
    rows += rows[20:30]
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert collect_detected_spans(
        with_clashing_columns(documents(spark, rows))
    ) == sorted_tuples(expected)


@pytest.mark.parametrize(
    "rule", [SecretRule("indexed", r"pin (\d+)", 1, 4), SecretRule("scanned", r"\d{4}")]
)
def test_supports_single_indexed_or_full_scan_rule(spark, rule):
    text = "pin 12, pin 1234"
    assert collect_detected_spans(documents(spark, [text]), [rule]) == [
        (0, reference_spans(text, [rule]))
    ]


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir):
    def build_expected_row(doc):
        spans = reference_spans(doc.text)
        base_spans = reference_spans(doc.text, secret_scan.BASE_RULES)
        spans_str, base_str = (
            ",".join("%s:%d:%d" % span for span in group)
            for group in (spans, base_spans)
        )
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(base_str.encode()).hexdigest(),
            spans_str,
        )

    docs_df = queries.read_corpus(spark, sample_dir)
    report_df = queries.secret_report(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(report_df) + get_executed_plan(build_trigram_index(docs_df)),
    )
    assert sorted_tuples(report_df.collect()) == sorted_tuples(
        map(build_expected_row, docs_df.collect())
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_detected_spans(no_docs) == []
