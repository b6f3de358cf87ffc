"""Word and code point array representations of text, and a cache for per-word results."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate cache memory budget per worker, and the per-entry overhead (key and dict slot).
CACHE_BYTES = 80_000_000
CACHE_ENTRY_BYTES = 140
# Words longer than this are not cached.
CACHE_WORD_CHARS = 48


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` in consecutive segments of ``lengths``. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count per text."""
    joined = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        counts = segment_sums(is_word, pc.list_value_length(parts).to_numpy())
        return cls(encoded.dictionary, codes[is_word], counts)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return segment_sums(word_values[self.codes], self.counts)


class WordCache:
    """Caches the per-word results of an expensive batch function.

    When full, it evicts the newest half of its entries, since common words tend to appear first.
    Every few eviction rounds it is cleared entirely, in case the input language has changed.
    """

    TURNS = 8

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        value_bytes: int = 20,
        total_bytes: int = CACHE_BYTES,
    ) -> None:
        self.compute = compute
        self.capacity = total_bytes // (CACHE_ENTRY_BYTES + value_bytes)
        self.known: dict[str, object] = {}
        self.turns = 0

    def __call__(self, distinct_words: pa.Array) -> list:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self.known.get, words))
        misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            misses, self.compute([words[i] for i in misses]), strict=True
        ):
            values[i] = value
            if len(words[i]) <= CACHE_WORD_CHARS:
                self.known[words[i]] = value
        if len(self.known) > self.capacity:
            self._forget()
        return values

    def _forget(self) -> None:
        self.turns += 1
        if self.turns % self.TURNS == 0:
            self.known.clear()
        while len(self.known) > self.capacity // 2:
            self.known.popitem()
