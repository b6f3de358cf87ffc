"""Count a unigram tokenizer's tokens without materialising them.

Aho-Corasick finds the vocabulary matches in a word. The Viterbi forward pass then tracks the best
score together with its token count, so no backtracking is needed. Segmentation follows the unigram
model in the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surgery_atlas.llm.documents import sanitize_text
from surgery_atlas.llm.tasks import map_texts, cache_per_worker
from surgery_atlas.llm.vocabularies import (
    PIECE_VOCABULARY,
    SPACE_MARK,
    load_sentencepiece_model,
    read_vocabulary,
    get_piece_scores,
)
from surgery_atlas.llm.words import WordCache, Words

# Subtracted from the lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0
# Matches a word with its leading spaces. A piece must not span two matches.
SPACED_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")


class UnigramCounter:
    """Counts the tokens in a string's highest-scoring segmentation.

    Ties go to the path with the longest final piece. With ``byte_fallback``, an out-of-vocabulary
    character counts as one token per byte; otherwise a run of them counts as a single token.
    """

    def __init__(self, piece_scores: Mapping[str, float], byte_fallback: bool) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in piece_scores.items():
            self.automaton.add_word(piece, (len(piece), score, 0))
        self.automaton.make_automaton()
        self.characters = frozenset(piece for piece in piece_scores if len(piece) == 1)
        self.unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def _with_unknown(self, word: str) -> list:
        unknown_matches = [
            (i, (1, self.unknown_score, len(character.encode())))
            for i, character in enumerate(word)
            if character not in self.characters
        ]
        return sorted(
            [*self.automaton.iter(word), *unknown_matches], key=lambda match: match[0]
        )

    def count(self, word: str) -> int:
        """Count the tokens in ``word`` with a Viterbi forward pass.

        Matches are ordered by end position, longest first, so ties keep the earlier match.
        """
        is_known = self.characters.issuperset(word)
        matches = self.automaton.iter(word) if is_known else self._with_unknown(word)
        # Entry i describes the best path ending at character i; index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * len(best_scores)
        ends_unknown = [0] * len(best_scores)
        for end, (length, score, unknown_bytes) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                ends_unknown[end] = unknown_bytes
                if not unknown_bytes:
                    token_counts[end] = token_counts[prev_end] + 1
                elif self.byte_fallback:
                    token_counts[end] = token_counts[prev_end] + unknown_bytes
                else:
                    token_counts[end] = token_counts[prev_end] + (
                        not ends_unknown[prev_end]
                    )
        return token_counts[len(word) - 1]


class _TextTokenCounter:
    """Applies SentencePiece normalisation and counts tokens, caching counts per distinct word."""

    def __init__(self, model_file: bytes) -> None:
        self.model = load_sentencepiece_model(model_file)
        byte_fallback = self.model.is_byte(self.model.piece_to_id("<0x00>"))
        counter = UnigramCounter(get_piece_scores(self.model), byte_fallback)
        self.memo = WordCache(lambda words: map(counter.count, words))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = (
            SPACED_WORD.findall(self.model.normalize(text))
            for text in texts.to_pylist()
        )
        words_by_text = pa.array(word_lists, pa.list_(pa.string()))
        encoded = words_by_text.flatten().dictionary_encode()
        word_counts = pc.list_value_length(words_by_text).to_numpy()
        words = Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
        n_tokens = words.total(np.array(self.memo(words.distinct), np.int64))
        return [pc.utf8_length(texts).cast(pa.int64()), n_tokens]


def count_tokens(docs: DataFrame, vocabulary: str = PIECE_VOCABULARY) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``n_tokens`` for each row, without a shuffle.

    ``vocabulary`` is a SentencePiece file. Its pieces and scores are interpreted as a unigram
    model, so counts for a BPE-trained file differ from those produced by its merges.

    Null or empty text has zero tokens, and text is never truncated. Rows with null or duplicate
    ids are preserved, and empty input returns an empty DataFrame.
    """
    model_file = read_vocabulary(vocabulary)
    if not all(
        map(
            SPACED_WORD.fullmatch,
            get_piece_scores(load_sentencepiece_model(model_file)),
        )
    ):
        raise ValueError("The vocabulary's pieces must not span words.")
    get_counter = cache_per_worker(docs.sparkSession, _TextTokenCounter, model_file)
    texts = docs.select("doc_id", sanitize_text())
    return map_texts(
        texts, lambda batch: get_counter()(batch), "n_chars long, n_tokens long"
    )
