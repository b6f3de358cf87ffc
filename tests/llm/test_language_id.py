import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from surgery_atlas.llm import queries
from surgery_atlas.llm.language_id import (
    Segmenter,
    fit_language_models,
    identify_languages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sorted_tuples,
    generate_text,
)

PIECES = [" ", "a", "b", " a", "ab", "ba", "aba", " bb"]
WORDS = ["abab", "b", "bbaba", "", "aabaaba"]


def segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def test_forward_algorithm_sums_over_all_segmentations():
    models = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=3)
    [(_, lattice)] = Segmenter(PIECES).lattices(WORDS)
    expected = [
        [
            sum(model[path].prod() for path in segmentations(f" {word}"))
            for word in WORDS
        ]
        for model in models
    ]
    assert lattice.forward(np.log(models))[:, lattice.last_nodes] == pytest.approx(
        np.log(expected)
    )


def test_expected_counts_weight_segmentations_by_probability():
    model = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    word_counts = np.arange(1, 6)
    expected, expected_log_likelihood = Counter(), 0
    for word, word_count in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}"))
        total = sum(model[path].prod() for path in paths)
        expected_log_likelihood += word_count * math.log(total)
        for path in paths:
            for piece in path:
                expected[piece] += word_count * model[path].prod() / total
    [(_, lattice)] = Segmenter(PIECES).lattices(WORDS)
    counts, log_likelihood = lattice.expected_counts(np.log(model), word_counts)
    assert counts == pytest.approx([expected[piece] for piece in range(len(PIECES))])
    assert log_likelihood == pytest.approx(expected_log_likelihood)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (i, generate_text(i, 80, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(100, generate_text(0), None), (101, None, "en"), (102, "123", "digits")]
    return fit_language_models(documents(spark, rows), texts_per_language=20)


def test_classifies_short_unseen_texts(spark, models):
    assert models.languages == sorted(SYLLABLES)
    assert np.exp(models.log_probabilities).sum(axis=1) == pytest.approx(1)
    languages = [*SYLLABLES] * 40
    texts = [
        generate_text(1000 + i, 4, lang).upper() for i, lang in enumerate(languages)
    ]
    predictions = sorted(identify_languages(documents(spark, texts), models).collect())
    assert [row.lang_pred for row in predictions] == languages


@pytest.mark.parametrize("space", [" ", ""])
def test_long_text_is_not_truncated(spark, models, space):
    text = f"{generate_text(1, 10_000, 'de')} {generate_text(2, 30_000, 'fr')}".replace(
        " ", space
    )
    assert (
        identify_languages(documents(spark, [text]), models).first().lang_pred == "fr"
    )


def test_every_edge_case_row_gets_a_prediction(odd_docs, models):
    predictions = identify_languages(odd_docs, models).collect()
    has_letter = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sorted_tuples(has_letter)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(0, "same", "b"), (1, "same", "a")])
    predictions = identify_languages(docs, fit_language_models(docs)).collect()
    assert [row[1:] for row in predictions] == [("a", 0.5)] * 2


def test_predicts_undetermined_without_training_labels(no_docs, odd_docs, models):
    predictions = identify_languages(odd_docs, fit_language_models(no_docs)).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0)] * len(EDGE_CASE_ROWS)
    assert identify_languages(no_docs, models).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_corpus(spark, sample_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.predicted_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.99
    )
