"""Skew-tolerant joins, deduplication and running aggregates.

The directory data is inherently skewed: remote practices are listed under half of all postcodes,
a few postcodes account for most lookups, and a few pages are fetched repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_SALT = 256


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream step relies on the join's partitioning. A table just aggregated by
    the same keys prevents this. Adding a hash of the keys to the join forces a new shuffle on both
    sides, and costs nothing when Spark broadcasts the table. Key types must match.
    """
    key_hash = F.hash(*keys).alias("_slot")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), [*keys, "_slot"], how
    )
    added_columns = [
        name for name in joined.columns if name not in (*rows.columns, "_slot")
    ]
    return joined.selectExpr(*(f"`{name}`" for name in (*rows.columns, *added_columns)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    AQE misses this skew because the join's input is small even though its output is large. Each
    key gets a salt count proportional to its left row count. Left rows are distributed across the
    salts and right rows are replicated to each salt, so rare keys are not replicated.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    salted = skew_join(left, salt_counts, keys, "inner").select(
        *left.columns, pmod(xxhash64(*left.columns), col("_salts")).alias("_salt")
    )
    replicated = skew_join(right, salt_counts, keys, "inner").select(
        *right.columns, explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    )
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_salt"]
    salted, replicated = (
        df.repartition(num_partitions, *join_keys) for df in (salted, replicated)
    )
    return salted.join(replicated, join_keys).drop("_salt")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Unlike a window, this aggregates map-side."""
    values = struct(*(column for column in rows.columns if column not in keys))
    first_rows = rows.groupBy(*keys).agg(min_by(values, struct(*order)).alias("_row"))
    return first_rows.select(*keys, "_row.*").select(*rows.columns)


def filter_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key contains no nulls and occurs exactly once."""
    values = [
        first(column).alias(column) for column in rows.columns if column not in keys
    ]
    with_counts = (
        rows.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("_rows"), *values)
    )
    return with_counts.filter(col("_rows") == 1).select(*rows.columns)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    totals: Mapping[str, tuple[Callable[[str], Column], Column]],
    *,
    backwards: bool = False,
    include_own: bool = True,
) -> DataFrame:
    """Add running aggregates per key without sending all of a key's rows to one task.

    ``totals`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and its input expression.
    ``block`` buckets rows into ranges, such as hours, and must be non-decreasing in ``order``.
    Each block is its own window partition, seeded with an offset row aggregating preceding blocks.
    ``rows`` is read twice, so checkpoint it if it is expensive to compute.
    """
    direction = desc if backwards else asc
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_carried"), *map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
    bucketed = rows.withColumns(
        {"_block": block, "_carried": lit(False)}
        | {name: value for name, (_, value) in totals.items()}
    )
    block_offsets = (
        bucketed.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_blocks) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried", lit(True))
    )
    return (
        bucketed.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(within_block) for name, expr in agg_exprs.items()}
        )
        .filter(~col("_carried"))
        .drop("_block", "_carried")
    )
