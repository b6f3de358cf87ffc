import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from surgery_atlas.llm import queries
from surgery_atlas.llm.packing import (
    Piece,
    balance_partitions,
    fill_windows,
    pack_documents,
    build_padded_sequences,
)
from surgery_atlas.llm.vocabularies import (
    WORD_VOCABULARY,
    read_vocabulary,
    word_encoder,
)
from surgery_atlas.llm.words import WordCache, Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return word_encoder(read_vocabulary(WORD_VOCABULARY))


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


CHARACTERS = st.characters(codec="utf-8") | st.sampled_from(" \n'sJÉßΣ\u030c\x01.!")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(CHARACTERS) | st.text("aJÉ\u030c'.! "), min_size=1))
def test_word_encoder_matches_reference_tokenizer(encoder, token_ids, texts):
    ids, counts = encoder.encode(Words.of(pa.array(texts)))
    assert [chunk.tolist() for chunk in np.split(ids, counts.cumsum()[:-1])] == [
        *map(token_ids, texts)
    ]


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(lambda words: map(str.upper, words))
    cache.capacity = 10
    for batch in range(30):
        words = ["common", *(f"w{batch}x{i}" for i in range(7))]
        assert cache(pa.array(words)) == [word.upper() for word in words]
        assert len(cache.known) <= 10


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="drop white space"):
        word_encoder(read_vocabulary("byte_bpe_50k.json"))


def dense_differencing(lengths, num_windows):
    partitions = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        left, right = sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
        partitions.append(
            [left_load + right_load for left_load, right_load in zip(left, right)]
        )
    return sorted(partitions[0])


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 20])
def test_balancing_matches_largest_differencing_method(windows):
    lengths = random.Random(windows).sample(range(1, 10**9), 60)
    partitions = balance_partitions(lengths, windows)
    assert sorted(load for load, _ in partitions) == dense_differencing(
        lengths, windows
    )
    assert all(
        load == sum(lengths[item] for item in items) for load, items in partitions
    )
    assert sorted(itertools.chain(*(items for _, items in partitions))) == list(
        range(60)
    )


def test_balancing_matches_textbook_example():
    assert sorted(load for load, _ in balance_partitions([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]


def make_unsplit_pieces(lengths):
    return [Piece(i, 0, length, np.arange(length)) for i, length in enumerate(lengths)]


def test_adds_window_when_capacity_is_exceeded():
    windows = fill_windows(make_unsplit_pieces([6, 6, 6]), capacity=10, padding=0.01)
    assert [[len(piece.ids) for piece in window] for window in windows] == [
        [6],
        [6],
        [6],
    ]


@pytest.mark.parametrize("length", [1400, 2100, 3000, 4000])
def test_splits_documents_to_avoid_excess_padding(length):
    windows = fill_windows(
        make_unsplit_pieces([length] * 600), capacity=4096, padding=0.005
    )
    loads = [sum(len(piece.ids) for piece in window) for window in windows]
    assert max(loads) <= 4096 and sum(loads) == 600 * length >= 0.98 * 4096 * len(loads)


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_docs, token_ids):
    pieces = pack_documents(odd_docs, capacity=64).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    expected = [(doc_id, [*token_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in expected
        for i, token in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) <= 64


def test_sample_packs_efficiently_with_correct_checksums(spark, sample_dir, token_ids):
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(packed_df)
    pieces = packed_df.collect()
    docs = queries.read_corpus(spark, sample_dir).collect()
    ids = {doc.doc_id: np.array([*token_ids(doc.text), 2], "<u4") for doc in docs}
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096
    assert sum(map(len, ids.values())) == sum(lengths) >= 0.98 * 4096 * len(lengths)


@pytest.mark.parametrize("words, padded", [(3, 4), (4, 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, token_ids, words, padded):
    text = "a " * words
    pieces_df = pack_documents(documents(spark, [text]), capacity=16)
    [sequence] = build_padded_sequences(pieces_df, capacity=16, pad_id=7).collect()
    ids = [*token_ids(text), 2]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [7] * (
        padded - len(ids)
    )


def test_sequence_ids_are_unique_across_tasks(spark):
    docs_df = documents(spark, [generate_text(0, 2000)] * 400)
    pieces = pack_documents(docs_df).drop("ids").collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    assert max(sequence_lengths(pieces)) <= 4096


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_documents(no_docs).collect() == []
