"""Fixed-size Bloom filters that let a join shuffle only the rows that can match.

A filter is a table of 64-bit words and has no false negatives. Its false positive rate grows as it
fills, and the subsequent exact join drops those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from surgery_atlas.operators.skew import skew_join

# Maximum rows per filter: 32 MB of values, and a few times that as a broadcast hash table.
# The false positive rate is about 1% at ten million keys.
FILTER_WORDS = 1 << 21


def _slot(key: Column | str) -> tuple[Column, Column]:
    """Return a key's word index in the filter and the mask of its three bits in that word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftrightunsigned(key_hash, offset).cast("int")
        )
        for offset in (40, 46, 52)
    )
    return pmod(key_hash, FILTER_WORDS), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def build_bloom_filter(df: DataFrame, key: Column | str) -> DataFrame:
    """Build a Bloom filter on ``key`` as a table of at most ``FILTER_WORDS`` rows."""
    word_index, mask = _slot(key)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _join_bloom_filter(
    df: DataFrame, key: Column | str, bloom_filter: DataFrame, how: str
) -> DataFrame:
    word_index, mask = _slot(key)
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain & isnotnull(key), how)


def apply_bloom_filter(
    df: DataFrame, key: Column | str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose key may be in ``bloom_filter``, without a shuffle."""
    return _join_bloom_filter(df, key, bloom_filter, "left_semi")


def missing(df: DataFrame, key: Column | str, bloom_filter: DataFrame) -> DataFrame:
    """Return rows whose key is null or definitely not in ``bloom_filter``, without a shuffle."""
    return _join_bloom_filter(df, key, bloom_filter, "left_anti")


def sparse_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a Bloom-filtered ``skew_join`` for wide rows with a low match rate.

    Rows the filter rejects bypass the shuffle. Both inputs are read twice, so they should be scans.
    """
    bloom_filter = build_bloom_filter(table, key)
    joined = skew_join(apply_bloom_filter(df, key, bloom_filter), table, [key], how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(missing(df, key, bloom_filter), allowMissingColumns=True)
