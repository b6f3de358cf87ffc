"""Identify languages with unigram models that sum over all segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary, learned
by expectation-maximisation (EM). A word's likelihood is the sum over all its segmentations, computed
with the forward algorithm, and a text's likelihood is the product over its words. Words are
lower-cased and stripped of non-letters. Pieces are matched on UTF-8 bytes and every byte is a piece,
so every word has a segmentation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    get,
    isnotnull,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from surgery_atlas.llm import vocabularies
from surgery_atlas.llm.documents import sanitize_text
from surgery_atlas.llm.tasks import (
    groups,
    map_texts,
    cache_per_worker,
    run_starts,
    stretches,
    slice_text_batches,
)
from surgery_atlas.llm.words import WordCache, Words
from surgery_atlas.workspace import stage

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one probability per language and piece.
MAX_LANGUAGES = 512
LATTICE_BYTES = 1 << 16
# A lattice pass takes one step per byte of its longest word, so longer words are split.
MAX_WORD_LENGTH = 200


def _split_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    if pc.utf8_length(words.distinct).to_numpy().max(initial=0) <= MAX_WORD_LENGTH:
        return words
    return Words.of(
        pc.replace_substring_regex(texts, rf"[^ \t-\r]{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _to_byte_string(word: str) -> str:
    """Encode a word as a string with one character per UTF-8 byte."""
    return word.encode().decode("latin-1")


def _usable_pieces(vocabulary: str) -> list[str]:
    """Return all single bytes, plus pieces of lower-case letters with an optional leading space."""
    model = vocabularies.load_sentencepiece_model(
        vocabularies.read_vocabulary(vocabulary)
    )
    pieces = [
        p.replace(vocabularies.SPACE_MARK, " ")
        for p in vocabularies.get_piece_scores(model)
    ]
    normalized = _normalize_words(pa.array(pieces)).to_pylist()
    usable = (
        piece for piece, norm in zip(pieces, normalized) if piece in (norm, f" {norm}")
    )
    return sorted({*map(chr, range(256)), *map(_to_byte_string, usable)})


def _forward_log_probabilities(
    sources: np.ndarray, targets: np.ndarray, depths: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute the log of the total probability of all paths to each node, in depth order."""
    num_nodes = max(sources.max(), targets.max()) + 1
    order = np.argsort(depths * num_nodes + targets)
    sources = sources[order]
    targets = targets[order]
    scores = scores[..., order]
    edge_offsets = np.append(run_starts(targets), len(order))
    layer_offsets = np.append(
        run_starts(depths[order][edge_offsets[:-1]]), len(edge_offsets) - 1
    )
    log_sums = np.zeros((*scores.shape[:-1], num_nodes))
    for low, high in itertools.pairwise(layer_offsets.tolist()):
        edges = slice(edge_offsets[low], edge_offsets[high])
        starts = edge_offsets[low:high]
        path_scores = log_sums[..., sources[edges]] + scores[..., edges]
        log_sums[..., targets[starts]] = np.logaddexp.reduceat(
            path_scores, starts - edges.start, axis=-1
        )
    return log_sums


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a batch of words. Each edge is a subword piece between two nodes."""

    pieces: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward pass. The values at ``last_nodes`` are the words' log-likelihoods."""
        depths = self.ends - self.first_nodes[self.words]
        return _forward_log_probabilities(
            self.starts, self.ends, depths, log_probabilities[..., self.pieces]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return expected piece counts and total log-likelihood, weighted by ``word_counts``."""
        scores = log_probabilities[self.pieces]
        log_alpha = self.forward(log_probabilities)
        backward_depths = self.last_nodes[self.words] - self.starts
        log_beta = _forward_log_probabilities(
            self.ends, self.starts, backward_depths, scores
        )
        log_likelihoods = log_alpha[self.last_nodes]
        posteriors = np.exp(
            log_alpha[self.starts]
            + scores
            + log_beta[self.ends]
            - log_likelihoods[self.words]
        )
        counts = np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probabilities)
        )
        return counts, float(log_likelihoods @ word_counts)


class Segmenter:
    """Builds segmentation lattices from a vocabulary of byte-encoded pieces."""

    def __init__(self, pieces: Sequence[str]) -> None:
        self.lengths = np.array([len(piece) for piece in pieces])
        self.automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(pieces):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def lattices(self, words: Sequence[str]) -> Iterator[tuple[slice, Lattice]]:
        """Yield a lattice per chunk of words. A leading space stops pieces from spanning words."""
        encoded = [_to_byte_string(f" {word}") for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64)
        for chunk in itertools.starmap(slice, stretches(sizes, LATTICE_BYTES)):
            matches = itertools.chain.from_iterable(
                self.automaton.iter("".join(encoded[chunk]))
            )
            end_offsets, piece_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
            word_ids = np.arange(chunk.stop - chunk.start)
            edge_word_ids = np.repeat(word_ids, sizes[chunk])[end_offsets]
            ends = end_offsets + 1 + edge_word_ids
            last_nodes = sizes[chunk].cumsum() + word_ids
            starts = ends - self.lengths[piece_ids]
            first_nodes = last_nodes - sizes[chunk]
            yield chunk, Lattice(
                piece_ids, edge_word_ids, starts, ends, first_nodes, last_nodes
            )


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models: one row of piece ``log_probabilities`` per language, in sorted order."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: list[str]
    log_probabilities: np.ndarray


def _sample_texts(
    labelled: DataFrame, distinct_counts: Sequence[int], sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` distinct texts with the smallest hashes for each ``language``.

    A prefilter based on the approximate ``distinct_counts`` leaves only a small multiple of the
    sample size to rank, however many texts a language has.
    """
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    labelled = labelled.withColumn("draw", uniform_hash)
    fractions = lit([(2 * sample_size + 20) / count for count in distinct_counts]).cast(
        "array<double>"
    )
    candidates = labelled.filter(
        col("draw") < get(fractions, col("language").cast("int"))
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked = candidates.select("language", "draw").distinct().withColumn("place", rank)
    bottom_k = ranked.filter(col("place") <= sample_size)
    thresholds = bottom_k.groupBy("language").agg(F.max("draw").alias("limit"))
    sampled = labelled.join(broadcast(thresholds), "language").filter(
        col("draw") <= col("limit")
    )
    return sampled.select("language", "text").distinct()


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` per ``language``, in the ``times`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _split_words(batch["text"])
            languages = np.repeat(batch["language"].to_numpy(), words.counts)
            packed_keys, counts = np.unique(
                languages << 32 | words.codes, return_counts=True
            )
            normalized = _normalize_words(words.distinct).take(packed_keys & 0xFFFFFFFF)
            yield pa.record_batch(
                [packed_keys >> 32, normalized, counts], ["language", "word", "times"]
            )

    partial_counts = texts.mapInArrow(
        count_partition, "language long, word string, times long"
    )
    words = partial_counts.filter(col("word") != "")
    return words.groupBy("language", "word").agg(F.sum("times").alias("times"))


def _expected_counts(
    words: DataFrame, pieces: list[str], log_probabilities: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one E-step, returning expected counts by language and piece, and the log-likelihood."""
    spark = words.sparkSession
    get_model = cache_per_worker(
        spark,
        lambda vocab, scores: (Segmenter(vocab), scores),
        pieces,
        log_probabilities,
    )
    # The extra column accumulates each language's log-likelihood alongside its piece counts.
    totals = np.zeros((len(log_probabilities), len(pieces) + 1))
    width = totals.shape[1]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language_batches in groups(batches, "language"):
            (segmenter, scores), sums = get_model(), np.zeros(width)
            for batch in language_batches:
                language = batch["language"][0].as_py()
                word_counts = batch["times"].to_numpy()
                for chunk, lattice in segmenter.lattices(batch["word"].to_pylist()):
                    sums += np.append(
                        *lattice.expected_counts(scores[language], word_counts[chunk])
                    )
            nonzero = np.flatnonzero(sums)
            yield pa.record_batch(
                [language * width + nonzero, sums[nonzero]], ["cell", "total"]
            )

    sums = words.sortWithinPartitions("language").mapInArrow(
        run_e_step, "cell long, total double"
    )
    sums = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return totals[:, :-1], totals[:, -1].sum()


def fit_language_models(
    docs: DataFrame,
    vocabulary: str = vocabularies.PIECE_VOCABULARY,
    texts_per_language: int = 1000,
    smoothing: float = 0.01,
    tolerance: float = 0.002,
) -> LanguageModels:
    """Fit models on the ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Priors are computed from all those rows. Piece probabilities are fitted on a sample of at most
    ``texts_per_language`` distinct, untruncated texts per language, with ``smoothing`` added to
    every count. EM stops once the relative gain in log-likelihood is within ``tolerance``.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_text())
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    counts = F.count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    stats = sorted(
        labelled.groupBy("lang").agg(*counts).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = [row.lang for row in stats]
    pieces = _usable_pieces(vocabulary)
    log_probabilities = np.full((len(languages), len(pieces)), -np.log(len(pieces)))

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    indexed = labelled.select(language_index.alias("language"), "text")
    sample = _sample_texts(indexed, [row.texts for row in stats], texts_per_language)
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    words = stage(_count_words(sample).repartition(num_partitions), "language-words")
    prev_log_likelihood = -np.inf
    while languages:
        counts, log_likelihood = _expected_counts(words, pieces, log_probabilities)
        counts += smoothing
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            break
        prev_log_likelihood = log_likelihood
    log_priors = np.log([row.rows for row in stats])
    return LanguageModels(languages, log_priors, pieces, log_probabilities)


class _LanguageScorer:
    """Predicts each text's most likely language and its posterior probability."""

    def __init__(self, *fields: object) -> None:
        self.models = LanguageModels(*fields)
        self.segmenter = Segmenter(self.models.pieces)
        self.memo = WordCache(self._word_likelihoods, 8 * len(self.models.languages))

    def _word_likelihoods(self, words: list[str]) -> Iterator[bytes]:
        normalized = _normalize_words(pa.array(words, pa.string())).to_numpy(
            zero_copy_only=False
        )
        for chunk, lattice in self.segmenter.lattices(normalized):
            log_likelihoods = lattice.forward(self.models.log_probabilities)[
                :, lattice.last_nodes
            ]
            yield from map(
                np.ndarray.tobytes, (log_likelihoods * (normalized[chunk] != "")).T
            )

    def __call__(self, texts: pa.Array) -> list:
        labels = pa.array([UNDETERMINED, *self.models.languages])
        if not self.models.languages:
            return [labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))]
        words = _split_words(texts)
        word_scores = np.frombuffer(b"".join(self.memo(words.distinct))).reshape(
            -1, len(labels) - 1
        )
        text_indices = words.owners()
        log_likelihoods = [
            np.bincount(text_indices, column[words.codes], len(texts))
            for column in word_scores.T
        ]
        scores = np.column_stack(log_likelihoods) + self.models.log_priors
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            labels.take((scores.argmax(axis=1) + 1) * has_letter),
            posterior * has_letter,
        ]


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` per row, using only the text.

    Null texts and texts with no letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Texts are never truncated, and ties go to the language that sorts first.
    Duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    get_scorer = cache_per_worker(
        docs.sparkSession, _LanguageScorer, *vars(models).values()
    )
    texts = docs.select("doc_id", sanitize_text())
    return map_texts(
        texts, lambda batch: get_scorer()(batch), "lang_pred string, score double"
    )
