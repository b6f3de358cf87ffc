"""Word-by-word encoding with public tokenizers.

Vocabulary files are read on the driver and broadcast, so executors don't need access to them.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from surgery_atlas.llm.words import WordCache, Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern, applied before byte-level BPE merges.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Matches a word of Latin-1 letters (unchanged by normalization) and its trailing punctuation.
_PLAIN_WORD = r"\A(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<ending>[.,;:!?]*)\z"


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving a bare file name against ``TOKENIZER_DIR``."""
    base_dir = (
        "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    )
    return Path(base_dir, path).read_bytes()


def load_sentencepiece_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def get_piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return each piece's score, excluding unknown, control, byte and unused pieces."""
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }


@dataclass(frozen=True)
class WordEncoder:
    """Encodes texts by tokenizing each distinct word once. Tokens must not span whitespace."""

    ids_of_words: Callable[[pa.Array], pa.LargeBinaryArray]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        ids = self.ids_of_words(words.distinct)
        counts = words.total(
            pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )
        data = ids.take(words.codes).buffers()[2]
        return np.frombuffer(data or b"", TOKEN_ID_DTYPE, counts.sum()), counts


def word_encoder(definition: bytes) -> WordEncoder:
    """Build an encoder from a ``tokenizers`` file that drops whitespace. Adds no special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)

    def tokenize(text: str) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    if tokenize(" \n").size:
        raise ValueError(
            "The tokenizer must drop white space to be applied word by word."
        )
    # Batching is twice as fast as one call per word. A control character separates the words.
    separator = " \x01 "
    *prefix_ids, separator_id = tokenize(separator)

    def encode(words: list[str]) -> Iterator[bytes]:
        for batch in itertools.batched(words, 128):
            ids = tokenize(separator.join(batch))
            separator_offsets = (
                np.flatnonzero(ids == separator_id) * ids.itemsize
            ).tolist()
            if len(separator_offsets) == len(batch) - 1 and not prefix_ids:
                data = ids.tobytes()
                bounds = itertools.pairwise(
                    [-ids.itemsize, *separator_offsets, len(data)]
                )
                yield from (data[start + ids.itemsize : stop] for start, stop in bounds)
            else:
                yield from (tokenize(word).tobytes() for word in batch)

    cache = WordCache(encode)

    def encode_cached(words: pa.Array) -> pa.LargeBinaryArray:
        words = words.dictionary_encode()
        return pa.array(cache(words.dictionary), pa.large_binary()).take(words.indices)

    def encode_by_stem(words: pa.Array) -> pa.LargeBinaryArray:
        stems, endings = pc.extract_regex(words, _PLAIN_WORD).flatten()
        parts = pc.coalesce(pc.utf8_lower(stems), words), endings.fill_null("")
        empty_separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(*map(encode_cached, parts), empty_separator)

    # If the tokenizer lowercases and splits off punctuation, a word's variants share a cache entry.
    normalizes_words = np.array_equal(
        tokenize("Éa.,;:!? B."), tokenize("éa .,;:!? b .")
    )
    return WordEncoder(encode_by_stem if normalizes_words else encode_cached)


def build_piece_encoder(
    model: sentencepiece.SentencePieceProcessor, cache_bytes: int
) -> WordEncoder:
    """Build a cached SentencePiece encoder for words separated by single spaces."""

    def encode(words: list[str]) -> Iterator[bytes]:
        for batch in itertools.batched(words, 4096):
            for ids in model.encode(list(batch), num_threads=1):
                yield np.array(ids, TOKEN_ID_DTYPE).tobytes()

    cache = WordCache(encode, total_bytes=cache_bytes)
    return WordEncoder(lambda words: pa.array(cache(words), pa.large_binary()))


def build_byte_level_counter(ranks: bytes, cache_bytes: int) -> WordCache:
    """Build a cached token counter from a tiktoken rank file. Each word gets a leading space."""
    lines = map(bytes.split, ranks.splitlines())
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens={},
    )

    def count_tokens(words: list[str]) -> list[int]:
        return [len(encoding.encode_ordinary(f" {word}")) for word in words]

    return WordCache(count_tokens, total_bytes=cache_bytes)
