"""Document quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so other text tokenises differently: garbled
text needs more tokens, out-of-vocabulary symbols fall back to bytes, and lists and filler repeat a
few tokens. Typical values vary by language, so each gets tolerance bands around its own medians.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping,
    isnull,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from surgery_atlas.llm import vocabularies
from surgery_atlas.llm.documents import document_key, keyed_rows, sanitize_text
from surgery_atlas.llm.tasks import map_texts, cache_per_worker
from surgery_atlas.llm.words import CACHE_BYTES, Words, code_points, segment_sums
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = " \t\n\v\f\r"
NO_SCRIPT = "NONE"
# Scripts with enough vocabulary coverage for fixed thresholds to apply to any corpus.
COVERED_SCRIPTS = ("LATIN", "CYRILLIC", NO_SCRIPT)
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = (
    "chars_per_token",
    "chars_per_byte_token",
    "byte_fallback_share",
    "token_entropy",
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric ``below`` and ``above`` its group median, as a fraction of it.

    Each margin is at least three group standard deviations and is widened by
    ``noise / sqrt(n_tokens)``. An ``absolute`` band uses the metric's own units.
    """

    below: float
    above: float
    noise: float
    absolute: bool = False


TOLERANCE_BANDS = {
    "byte_fallback_share": ToleranceBand(
        below=1.0, above=0.1, noise=1.0, absolute=True
    ),
    "chars_per_token": ToleranceBand(below=0.15, above=1.5, noise=2.0),
    "chars_per_byte_token": ToleranceBand(below=0.15, above=1.5, noise=2.0),
    "token_entropy": ToleranceBand(below=0.06, above=0.6, noise=0.9),
}


@dataclass(frozen=True)
class QualityRules:
    """Vocabularies and thresholds used to assess document quality.

    A language needs ``min_group_texts`` distinct texts in a script to get its own bands. Otherwise
    it falls back to the script's bands, scaled by ``script_leeway``, if the script has that many.
    """

    piece_vocabulary: str = vocabularies.PIECE_VOCABULARY
    byte_vocabulary: str = vocabularies.BYTE_VOCABULARY
    min_words: int = 50
    max_repeat_percent: int = 50
    min_token_entropy: float = 2.0
    min_covered_chars_per_token: float = 1.3
    max_covered_fallback_share: float = 0.3
    min_group_texts: int = 10
    script_leeway: float = 2.5
    bands: Mapping[str, ToleranceBand] = field(default_factory=TOLERANCE_BANDS.copy)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a word trigram repeated within that text."""
    codes = words.codes.astype(np.int64)
    text_ids = words.owners()
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = _dictionary_encode(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.counts)


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most common script, using the first word of its letters' Unicode names."""
    points, lengths = code_points(texts)
    is_used = np.zeros(points.max(initial=0) + 1, bool)
    is_used[points] = True
    letters = [point for point in np.flatnonzero(is_used) if chr(point).isalpha()]
    letter_scripts = [
        unicodedata.name(chr(point), "OTHER").split()[0] for point in letters
    ]
    names, script_ids = np.unique(letter_scripts, return_inverse=True)
    names = [NO_SCRIPT, *names.tolist()]
    script_lookup = np.zeros(len(is_used), np.uint16)
    script_lookup[letters] = script_ids + 1
    ids_by_text = np.split(script_lookup[points], lengths.cumsum()[:-1])
    counts = np.array([np.bincount(ids, minlength=len(names)) for ids in ids_by_text])
    counts[:, 0] = 0
    return pa.array(names).take(counts.argmax(axis=1))


def _collision_entropy(token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each text, -log2 of the probability that two of its tokens are equal.

    Unlike empirical Shannon entropy, this does not grow with text length.
    """
    text_ids = np.repeat(np.arange(len(counts)), counts)
    packed_keys, frequencies = np.unique(text_ids << 32 | token_ids, return_counts=True)
    equal_pairs = np.bincount(
        packed_keys >> 32, frequencies * (frequencies - 1), len(counts)
    )
    return np.log2((counts * (counts - 1) + 1) / (equal_pairs + 1))


class _TextMetricsCalculator:
    """Computes ``COUNT_COLUMNS``, ``n_tokens``, ``METRIC_COLUMNS`` and ``script`` for each text."""

    def __init__(self, piece_file: bytes, rank_file: bytes) -> None:
        model = vocabularies.load_sentencepiece_model(piece_file)
        self.is_byte = np.array(
            [model.is_byte(piece) for piece in range(model.get_piece_size())]
        )
        self.pieces = vocabularies.build_piece_encoder(model, CACHE_BYTES // 2)
        self.byte_tokens = vocabularies.build_byte_level_counter(
            rank_file, CACHE_BYTES // 2
        )

    def __call__(self, texts: pa.Array) -> list:
        words = Words.of(texts)
        word_chars = words.total(pc.utf8_length(words.distinct).to_numpy())
        token_ids, n_tokens = self.pieces.encode(words)
        n_byte_tokens = words.total(
            np.array(self.byte_tokens(words.distinct), np.int64)
        )
        return [
            words.counts,
            word_chars,
            pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
            np.fromiter(map(_count_duplicate_lines, texts.to_pylist()), np.int64),
            _count_repeated_words(words),
            n_tokens,
            word_chars / np.maximum(n_tokens, 1),
            word_chars / np.maximum(n_byte_tokens, 1),
            segment_sums(self.is_byte[token_ids], n_tokens) / np.maximum(n_tokens, 1),
            _collision_entropy(token_ids, n_tokens),
            _detect_dominant_scripts(texts),
        ]


def compute_document_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``key``, ``lang``, ``script``, counts, metrics and ``base_failed`` for each row."""
    files = map(
        vocabularies.read_vocabulary, (rules.piece_vocabulary, rules.byte_vocabulary)
    )
    get_calculator = cache_per_worker(docs.sparkSession, _TextMetricsCalculator, *files)
    columns = [f"{name} long" for name in (*COUNT_COLUMNS, "n_tokens")]
    columns += [*(f"{name} double" for name in METRIC_COLUMNS), "script string"]
    texts = docs.select(document_key(), col("lang").cast("string"), sanitize_text())
    metrics = map_texts(
        texts, lambda batch: get_calculator()(batch), ", ".join(columns)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _group_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute exact quartiles by script and by (script, language). Rounding bounds cardinality."""
    rounded = (F.round(name, 2).alias(name) for name in METRIC_COLUMNS)
    texts = metrics.filter(~col("base_failed")).select(
        "script", "lang", "key.digest", *rounded
    )
    quartiles = struct(
        *(percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in METRIC_COLUMNS)
    )
    return (
        texts.distinct()
        .groupingSets([["script"], ["script", "lang"]], "script", "lang")
        .agg(
            (grouping("lang") == 1).alias("is_whole_script"),
            count("*").alias("texts"),
            quartiles.alias("quartiles"),
        )
        .filter(col("texts") >= rules.min_group_texts)
    )


def _is_outlier(metric: str, band: ToleranceBand, rules: QualityRules) -> Column:
    q1, median, q3 = (coalesce("of_language", "of_script")[metric][i] for i in range(3))
    scale = lit(1.0) if band.absolute else median
    leeway = when(isnull("of_language"), rules.script_leeway).otherwise(1.0)
    lower_margin, upper_margin = (
        greatest(tolerance * leeway * scale, 3 * (q3 - q1) / NORMAL_IQR)
        + try_divide(band.noise * scale, sqrt("n_tokens"))
        for tolerance in (band.below, band.above)
    )
    return ~col(metric).between(median - lower_margin, median + upper_margin)


def _rejection_reason(rules: QualityRules) -> Column:
    is_covered = col("script").isin(*COVERED_SCRIPTS)
    exceeds_fallback_limit = (
        col("byte_fallback_share") > rules.max_covered_fallback_share
    )
    is_oversegmented = col("chars_per_token") < rules.min_covered_chars_per_token
    reason = (
        when(col("n_words") < rules.min_words, "n_words")
        .when(col("base_failed"), "n_repeat_words")
        .when(is_covered & exceeds_fallback_limit, "byte_fallback_share")
        .when(is_covered & is_oversegmented, "chars_per_token")
        .when(col("token_entropy") < rules.min_token_entropy, "token_entropy")
    )
    for metric, band in rules.bands.items():
        reason = reason.when(_is_outlier(metric, band, rules), metric)
    return reason


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``compute_document_metrics`` output plus ``doc_id``, ``kept`` and ``rejected_by``.

    ``rejected_by`` names the failing metric. Metrics cover the full text, with whitespace between
    words counted as one space. Null or empty text scores zero on all metrics and is rejected as too
    short. A null language uses its script's bands. Values equal to a threshold pass. Duplicate rows
    and null ids are preserved, duplicate texts count once towards the bands, and empty input
    returns an empty DataFrame.
    """
    metrics = stage(compute_document_metrics(docs, rules), "quality-measures")
    quartiles = stage(_group_quartiles(metrics, rules), "quality-bands")
    by_language = quartiles.select(
        "script", "lang", col("quartiles").alias("of_language")
    )
    by_script = quartiles.filter("is_whole_script").select(
        "script", col("quartiles").alias("of_script")
    )
    joined = skew_join(
        skew_join(metrics, by_language, ["script", "lang"]), by_script, ["script"]
    )
    reason = _rejection_reason(rules).alias("rejected_by")
    assessed = joined.select("key.doc_id", *metrics.columns, reason)
    return assessed.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged.

    Rows with the same id and text are kept or dropped together, even if their languages differ.
    """
    rejected_keys = (
        assess_quality(docs, rules).filter(~col("kept")).select("key").distinct()
    )
    accepted = sparse_lookup(
        keyed_rows(docs), stage(rejected_keys, "rejected"), "key", "left_anti"
    )
    return accepted.select("row.*")
