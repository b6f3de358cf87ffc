import math
import random
import re
from collections import Counter

import pytest

from surgery_atlas.llm import queries, vocabularies
from surgery_atlas.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    generate_text,
    with_clashing_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=60))
        for _ in range(200)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(["a a a a", "a b c", "a b c", "a b", *texts], 100),
    ]
    quality_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sorted_tuples(
        quality_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sorted_tuples(expected)


def test_fertility_metrics_match_reference_tokenizer(spark):
    model = vocabularies.load_sentencepiece_model(
        vocabularies.read_vocabulary(vocabularies.PIECE_VOCABULARY)
    )
    texts = [
        generate_text(1, line_words=9),
        "Привет, как дела? ok",
        "ሰላም ለዓለም 😀",
        "12 + 34",
    ]
    rows = sorted(assess_quality(documents(spark, texts)).collect())
    assert [row.script for row in rows] == ["LATIN", "CYRILLIC", "ETHIOPIC", "NONE"]
    for row, words in zip(rows, map(str.split, texts)):
        ids = model.encode(" ".join(words))
        equal_pairs = sum(count * (count - 1) for count in Counter(ids).values())
        assert row.chars_per_token == sum(map(len, words)) / len(ids)
        assert row.byte_fallback_share == sum(map(model.is_byte, ids)) / len(ids)
        collision_probability = (equal_pairs + 1) / (len(ids) * (len(ids) - 1) + 1)
        assert row.token_entropy == pytest.approx(-math.log2(collision_probability))


def test_base_rules_accept_text_exactly_at_threshold(spark):
    distinct = [f"w{i}" for i in range(100)]
    half, over_half = (
        [*distinct[:n], *distinct[2 * n :], *distinct[:n]] for n in (25, 26)
    )
    texts = map(" ".join, (distinct[:49], distinct[:50], half, over_half))
    rows = sorted(assess_quality(documents(spark, texts)).collect())
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert not rows[0].kept and not rows[3].kept


def generate_foreign_words(seed, first_char, last_char):
    rng = random.Random(seed)
    letters = [
        chr(code_point) for code_point in range(ord(first_char), ord(last_char) + 1)
    ]
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(200))


def test_each_metric_rejects_outliers_using_per_script_thresholds(spark):
    # The low-quality documents are synthetic test data.
    outliers = {
        900: ("token_entropy", " | ".join(generate_text("list", 200).split())),
        901: ("chars_per_token", generate_foreign_words(1, "0", "9")),
        902: (
            "byte_fallback_share",
            generate_text("mixed", 200) + " " + generate_foreign_words(2, "⠁", "⠿"),
        ),
    }
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(["en", "de", "fr"] * 15)
    ]
    rows += [(100 + i, generate_foreign_words(i, "ሀ", "ሿ"), "am") for i in range(12)]
    rows += [
        (200, generate_text(200, 200), None),
        (201, generate_text(201, 200, "fr"), "rare"),
    ]
    rows += [(doc_id, text, "en") for doc_id, (_, text) in outliers.items()]
    # Duplicates of one low-quality text dominate the corpus but must not skew the baseline.
    rows += [(900, outliers[900][1], "en")] * 100
    rejected = assess_quality(documents(spark, rows)).filter("NOT kept").collect()
    assert {row.doc_id: row.rejected_by for row in rejected} == {
        doc_id: reason for doc_id, (reason, _) in outliers.items()
    }


def test_quality_decisions_agree_with_sample_labels(spark, sample_dir):
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    quality_df = queries.quality_report(spark, sample_dir).join(labels_df, "doc_id")
    flags_df = quality_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(flags_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.15


def test_filter_preserves_schema_and_row_values(odd_docs):
    filtered_df = filter_by_quality(odd_docs)
    expected = [
        row for row in odd_docs.collect() if reference_counts(row.text)[0] >= 50
    ]
    assert filtered_df.dtypes == odd_docs.dtypes
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        assess_quality(no_docs).collect() == filter_by_quality(no_docs).collect() == []
    )
