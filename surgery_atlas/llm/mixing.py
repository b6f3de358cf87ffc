"""Sample a corpus to match target token shares by source, language and topic.

Token counts are aggregated into cells, one per combination of levels. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), rescales the cells until every dimension matches its
target shares. Each document is then sampled with its cell's probability. Every value has its own
marginal, however rare it is, and the number of cells is unbounded.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from surgery_atlas.llm.documents import sanitize_text
from surgery_atlas.llm.tasks import map_texts, cache_per_worker
from surgery_atlas.llm.vocabularies import (
    WORD_VOCABULARY,
    read_vocabulary,
    word_encoder,
)
from surgery_atlas.llm.words import Words
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage, iterate_with_staging

DIMENSIONS = ("source", "lang", "topic")
LEVEL_COLUMNS = [f"{dimension}_level" for dimension in DIMENSIONS]
SHARE_COLUMNS = [f"{dimension}_share" for dimension in DIMENSIONS]
# A saturated cell's rate can grow on every iteration, so cap it to prevent overflow.
MAX_RATE = 1e100
ROUNDING_TOLERANCE = 1e-12
KEYWORD_PATTERN = r"\p{L}{6,}"


@dataclass(frozen=True)
class MixSettings:
    """Target shares and solver settings for a corpus mix.

    ``targets`` maps a dimension to weights for its values. The key ``None`` covers null and all
    unlisted values, which otherwise get zero weight. In a dimension without targets, weights are
    the observed shares raised to ``exponent``, which upweights rare values; each value, including
    null, is then its own level.

    If the input has no ``topic`` column, it is derived with ``keyword_topic``. Raking converges
    when the misallocated share of the mix, summed over levels, is at most ``tolerance`` in every
    dimension. Targets not met within ``max_sweeps`` iterations are treated as infeasible.

    Up to ``local_cells`` cells are raked in driver memory, which saves several Spark jobs per
    iteration. Larger inputs are raked in Spark, with the same result.
    """

    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    exponent: float = 0.7
    topics: int = 8
    vocabulary: str = WORD_VOCABULARY
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 1000
    local_cells: int = 100_000


@dataclass(frozen=True)
class Mixture:
    """Fitted ``cells`` with their sampling ``probability``; ``error`` is the misallocated share."""

    settings: MixSettings
    cells: DataFrame
    error: float

    def apply(self, df: DataFrame, has_tokens: Column) -> DataFrame:
        """Add ``probability`` and ``sampled``. Requires the ``DIMENSIONS`` and ``draw`` columns."""
        joined = skew_join(
            df.select("*", *_dimension_levels(self.settings)), self.cells, LEVEL_COLUMNS
        ).drop(*LEVEL_COLUMNS)
        probability = coalesce(when(has_tokens, col("probability")), lit(0.0))
        return joined.withColumns(
            {"probability": probability, "sampled": col("draw") < probability}
        )


def keyword_topic(text: Column, n_topics: int) -> Column:
    """Return a proxy topic label: the most frequent hash bucket among a text's long words."""

    def most_frequent_bucket(buckets: Column) -> Column:
        other_counts = array(
            *(F.size(array_remove(buckets, topic)) for topic in range(n_topics))
        )
        ranked = transform(
            other_counts, lambda count, topic: struct(count, topic.alias("topic"))
        )
        return array_min(ranked)["topic"]

    keywords = regexp_extract_all(text, lit(KEYWORD_PATTERN), 0)
    buckets = transform(keywords, lambda word: pmod(F.hash(word), lit(n_topics)))
    return transform(array(buckets), most_frequent_bucket)[0]


def _sampling_columns(docs: DataFrame, settings: MixSettings) -> list[Column]:
    """Return the ``DIMENSIONS`` as strings and a deterministic ``draw``, uniform in [0, 1)."""
    values = {dimension: col(dimension) for dimension in DIMENSIONS}
    if "topic" not in docs.columns:
        values["topic"] = keyword_topic(sanitize_text(), settings.topics)
    draw = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 11) / 2.0**53
    )
    string_columns = (
        value.cast("string").alias(name) for name, value in values.items()
    )
    return [*string_columns, draw.alias("draw")]


def _dimension_levels(settings: MixSettings) -> list[Column]:
    """Return each dimension's level: '=<value>', or '' for null and values its targets omit."""
    levels = []
    for dimension, level in zip(DIMENSIONS, LEVEL_COLUMNS):
        value = col(dimension)
        if dimension in settings.targets:
            target_values = [
                name for name in settings.targets[dimension] if name is not None
            ]
            value = when(value.isin(*map(str, target_values)), value)
        levels.append(coalesce(concat(lit("="), value), lit("")).alias(level))
    return levels


def token_weights(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return ``doc_id``, the ``DIMENSIONS``, ``draw`` and ``n_tokens`` for each row."""
    encoder = cache_per_worker(
        docs.sparkSession, word_encoder, read_vocabulary(settings.vocabulary)
    )
    texts = docs.select("doc_id", *_sampling_columns(docs, settings), sanitize_text())
    return map_texts(
        texts, lambda batch: [encoder().encode(Words.of(batch))[1]], "n_tokens long"
    )


class _RakingIteration(NamedTuple):
    """The ``rates`` after an iteration, their maximum (``peak``) and the share of the mix ``moved``.

    ``overdraft`` is the sum of the iteration's log scaling factors, weighted by the target shares,
    minus the maximum of that sum attainable with the cells' tokens. A positive value proves
    infeasibility: no mix of this size meets the targets without reusing tokens (Farkas' lemma).
    """

    rates: np.ndarray | DataFrame
    error: float
    peak: float
    moved: float
    overdraft: float


def _maximize_mix_size(
    iterate_raking: Callable[[float, float], Iterator[_RakingIteration]],
    total_tokens: float,
    settings: MixSettings,
) -> tuple[_RakingIteration, float]:
    """Return the final iteration for the largest feasible mix and the rate that saturates a cell.

    Unconstrained raking, scaled so that no cell exceeds its available tokens, gives an initial mix.
    Bisection then finds the largest size at which raking still converges with rates capped at one.
    """

    def fit(size: float, rate_cap: float) -> _RakingIteration:
        for iteration in itertools.islice(
            iterate_raking(size, rate_cap), settings.max_sweeps
        ):
            is_infeasible = iteration.moved <= ROUNDING_TOLERANCE or (
                rate_cap == 1 and iteration.overdraft > ROUNDING_TOLERANCE
            )
            if iteration.error <= settings.tolerance or is_infeasible:
                break
        return iteration

    best = fit(total_tokens, np.inf)
    saturation_rate = best.peak or 1.0
    lower = total_tokens / saturation_rate
    upper = total_tokens
    while best.error <= settings.tolerance and upper > 1.01 * lower:
        size = (lower + upper) / 2
        candidate = fit(size, 1.0)
        if candidate.error <= settings.tolerance:
            lower = size
            best = candidate
            saturation_rate = 1.0
        else:
            upper = size
    return best, saturation_rate


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    settings: MixSettings = MixSettings(),
) -> tuple[np.ndarray, float]:
    """Return cell probabilities for the largest mix meeting the targets, and the residual error."""
    margins = list(zip(levels, shares))

    def iterate_raking(size: float, rate_cap: float) -> Iterator[_RakingIteration]:
        def compute_marginal(level: np.ndarray, share: np.ndarray) -> np.ndarray:
            return (
                np.bincount(level, tokens * np.minimum(rates, rate_cap), len(share))
                / size
            )

        rates = np.ones(len(tokens))
        while True:
            previous_rates = rates
            log_step = 0.0
            target_sum = 0.0
            for level, share in margins:
                marginal = compute_marginal(level, share)
                factors = np.divide(
                    share, marginal, out=np.zeros_like(marginal), where=marginal > 0
                )
                logs = np.log(factors, out=np.zeros_like(marginal), where=factors > 0)
                rates = np.minimum(rates * factors[level], MAX_RATE)
                log_step = log_step + logs[level]
                target_sum = target_sum + (share * logs).sum()
            residuals = (
                compute_marginal(level, share) - share for level, share in margins
            )
            error = (
                max(abs(residual).sum() + abs(residual.sum()) for residual in residuals)
                / 2
            )
            change = (tokens * abs(rates - previous_rates)).sum() / size
            infeasibility = (
                target_sum - (tokens * np.maximum(log_step, 0))[rates > 0].sum() / size
            )
            yield _RakingIteration(
                rates, float(error), rates.max(), change, infeasibility
            )

    best, saturation_rate = _maximize_mix_size(iterate_raking, tokens.sum(), settings)
    return np.minimum(best.rates / saturation_rate, 1), best.error


def _rake_locally(cells: DataFrame, settings: MixSettings) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(level, "ascending") for level in LEVEL_COLUMNS])
    tokens = table["n_tokens"].to_numpy().astype(float)
    level_codes = []
    shares = []
    for level, share in zip(LEVEL_COLUMNS, SHARE_COLUMNS):
        level_codes.append(
            table[level].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        shares.append(
            table[share].to_numpy()[np.unique(level_codes[-1], return_index=True)[1]]
        )
    rates, error = (
        rake(tokens, level_codes, shares, settings) if len(tokens) else (tokens, 0.0)
    )
    fitted = table.select(LEVEL_COLUMNS).append_column("probability", pa.array(rates))
    return broadcast(cells.sparkSession.createDataFrame(fitted)), error


def _rake_in_spark(cells: DataFrame, settings: MixSettings) -> tuple[DataFrame, float]:
    """Rake with one aggregation and join per dimension, collecting four scalars per iteration."""
    tokens = col("n_tokens")
    rate = col("rate")
    zero = lit(0.0)

    def iterate_raking(size: float, rate_cap: float) -> Iterator[_RakingIteration]:
        marginal = F.sum(tokens * least(rate, lit(rate_cap))) / size
        log_factor = coalesce(log("factor"), zero)
        max_contribution = when(
            rate > 0, tokens * greatest("step", zero) / size
        ).otherwise(zero)

        def update_rates(df: DataFrame) -> DataFrame:
            df = df.withColumns({"before": rate, "step": zero, "asked": zero})
            for level, share in zip(LEVEL_COLUMNS, SHARE_COLUMNS):
                factors = df.groupBy(level).agg(
                    coalesce(try_divide(F.max(share), marginal), zero).alias("factor"),
                    (F.max(share) / F.count("*")).alias("share_per_cell"),
                )
                updates = {
                    "rate": least(rate * col("factor"), lit(MAX_RATE)),
                    "step": col("step") + log_factor,
                    "asked": col("asked") + col("share_per_cell") * log_factor,
                }
                df = (
                    skew_join(df, factors, [level])
                    .withColumns(updates)
                    .select(df.columns)
                )
            return df

        for df in iterate_with_staging(
            cells.withColumn("rate", lit(1.0)), update_rates, "mix-sweep"
        ):
            margins = df.select(
                "*", posexplode(array(*LEVEL_COLUMNS)).alias("dimension", "level")
            )
            by_level = margins.groupBy("dimension", "level").agg(
                (marginal - F.max(get(array(*SHARE_COLUMNS), "dimension"))).alias(
                    "gap"
                ),
                F.max(rate).alias("peak"),
                F.sum(tokens * F.abs(rate - col("before")) / size).alias("moved"),
                F.sum(col("asked") - max_contribution).alias("overdraft"),
            )
            by_dimension = by_level.groupBy("dimension").agg(
                ((F.sum(F.abs("gap")) + F.abs(F.sum("gap"))) / 2).alias("error"),
                F.max("peak"),
                F.sum("moved"),
                F.sum("overdraft"),
            )
            yield _RakingIteration(
                df, *by_dimension.drop("dimension").orderBy(desc("error")).first()
            )

    best, saturation_rate = _maximize_mix_size(
        iterate_raking, float(cells.agg(F.sum(tokens)).first()[0]), settings
    )
    probability = least(rate / saturation_rate, lit(1.0)).alias("probability")
    return best.rates.select(*LEVEL_COLUMNS, probability), best.error


def _with_target_shares(cells: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``SHARE_COLUMNS`` with the target share of the cell's level in each dimension."""
    result = cells
    for dimension, level, share in zip(DIMENSIONS, LEVEL_COLUMNS, SHARE_COLUMNS):
        weight = F.pow(F.sum("n_tokens"), settings.exponent)
        if dimension in settings.targets:
            target_weights = settings.targets[dimension]
            keys = lit(["" if name is None else f"={name}" for name in target_weights])
            values = lit([*map(float, target_weights.values())]).cast("array<double>")
            weight = try_element_at(
                map_from_arrays(keys.cast("array<string>"), values), level
            )
        weights = cells.groupBy(level).agg(weight.alias("weight"))
        total = broadcast(weights.agg(F.sum("weight").alias("total")))
        target = coalesce(try_divide("weight", "total"), lit(0.0)).alias(share)
        result = skew_join(
            result, weights.crossJoin(total).select(level, target), [level]
        )
    return result


def fit_mixture(weights: DataFrame, settings: MixSettings = MixSettings()) -> Mixture:
    """Fit sampling probabilities from rows with the ``DIMENSIONS`` and ``n_tokens`` columns.

    Targets for values without tokens are ignored. If targets conflict, the last iteration's fit is
    returned with an ``error`` above the tolerance.
    """
    if unknown := set(settings.targets) - set(DIMENSIONS):
        raise ValueError(
            f"Targets can be set for {DIMENSIONS}, not for {sorted(unknown)}."
        )
    grouped = weights.filter("n_tokens > 0").groupBy(*_dimension_levels(settings))
    cells = stage(grouped.agg(F.sum("n_tokens").alias("n_tokens")), "mix-cells")
    cell_targets = _with_target_shares(cells, settings)
    if cells.count() <= settings.local_cells:
        return Mixture(settings, *_rake_locally(cell_targets, settings))
    return Mixture(
        settings, *_rake_in_spark(stage(cell_targets, "mix-targets"), settings)
    )


def build_mixing_plan(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``DIMENSIONS``, ``n_tokens``, ``probability`` and ``sampled`` per row.

    Sampling is without replacement, and documents without tokens, such as null or empty texts, are
    never sampled. Texts are never truncated. Null values in a dimension form a level. Duplicate
    rows each contribute their tokens and are sampled together. Rows with a null ID are sampled by
    a hash of their text. Empty input produces empty output.
    """
    weights = stage(token_weights(docs, settings), "token-weights")
    return (
        fit_mixture(weights, settings).apply(weights, col("n_tokens") > 0).drop("draw")
    )


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return the rows of ``docs`` that ``build_mixing_plan`` samples, unchanged.

    Text is shuffled only if the cell table is too large to broadcast.
    """
    mixture = fit_mixture(token_weights(docs, settings), settings)
    rows = docs.select(struct("*").alias("row"), *_sampling_columns(docs, settings))
    has_tokens = col("row.text").rlike(r"(?U)\S")
    return mixture.apply(rows, has_tokens).filter("sampled").select("row.*")
