import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from surgery_atlas.llm import queries, vocabularies
from surgery_atlas.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, sorted_tuples, get_executed_plan


def reference_token_counter(piece_scores, byte_fallback):
    min_score = min(piece_scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    vocabulary = [*((piece, min_score) for piece in reserved), *piece_scores.items()]
    tokenizer = Tokenizer(Unigram(vocabulary, 0, byte_fallback))
    return lambda text: len(tokenizer.encode(text).ids)


@pytest.fixture(scope="module")
def expected_count():
    model = vocabularies.load_sentencepiece_model(
        vocabularies.read_vocabulary(vocabularies.PIECE_VOCABULARY)
    )
    count = reference_token_counter(
        vocabularies.get_piece_scores(model), byte_fallback=True
    )
    return lambda text: count(model.normalize(text or ""))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("abé😀", max_size=20),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    piece_scores, word, byte_fallback
):
    expected = reference_token_counter(piece_scores, byte_fallback)(word)
    assert UnigramCounter(piece_scores, byte_fallback).count(word) == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    piece_scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramCounter(piece_scores, byte_fallback=True).count("abcd") == 3


def test_counts_edge_case_rows_without_truncation(odd_docs, expected_count):
    expected = [
        (doc_id, len(text or ""), expected_count(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(count_tokens(odd_docs).collect()) == sorted_tuples(expected)


def test_counts_sample_tokens_without_shuffle(spark, sample_dir, expected_count):
    counts_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(counts_df)
    docs = queries.read_corpus(spark, sample_dir).collect()
    expected = {doc.doc_id: expected_count(doc.text) for doc in docs}
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs).collect() == []
