"""Find secrets in documents through a trigram index, with built-in functions only.

Each rule's pattern gives a Boolean query over trigrams. Postings are bitmaps over blocks of 64
documents, so a query is answered by bitwise operations, and the pattern then runs only on the
candidates. A rule without mandatory trigrams runs on every document.
"""

from __future__ import annotations

import functools
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    getbit,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    pmod,
    regexp_extract_all,
    regexp_like,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from surgery_atlas.llm.documents import document_key, sanitize_text
from surgery_atlas.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

BLOCK_BITS = 6


class SecretRule(NamedTuple):
    """A kind of secret. A match counts if its ``group`` has at least ``min_length`` characters.

    The pattern is Java's, must not match the empty string, and must mean the same to Python if
    Python can read it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published shapes of common credentials.
CREDENTIAL_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + CREDENTIAL_RULES


def _slot() -> Column:
    """A document's place in the index. Rows that share one only add candidates."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text")).alias("slot")


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """The inverted index: each ``trigram`` of bytes, a ``block`` of slots, and their ``bits``.

    Texts are lower-cased. The index can be stored and serves any rules, unless it is restricted to
    ``only`` some trigrams.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("slot", 64).cast("int")
    )
    texts = docs.select(_slot(), lower(sanitize_text()).cast("binary").alias("bytes"))
    texts = texts.select(
        shiftright("slot", BLOCK_BITS).alias("block"), bit.alias("bit"), "bytes"
    )
    starts = when(length("bytes") >= 3, sequence(lit(1), length("bytes") - 2))
    trigrams = texts.withColumn("start", explode(starts)).select(
        substring("bytes", col("start"), 3).alias("trigram"), "block", "bit"
    )
    if only is not None:
        listed = explode(lit(sorted(only)).cast("array<binary>")).alias("trigram")
        wanted = docs.sparkSession.range(1, numPartitions=1).select(listed)
        trigrams = trigrams.join(broadcast(wanted), "trigram", "left_semi")
    return trigrams.groupBy("trigram", "block").agg(bit_or("bit").alias("bits"))


def _evaluate_query(query: str | Query) -> Column:
    """The bits of a block that satisfy a query, given the map of its ``postings``."""
    if isinstance(query, str):
        return coalesce(try_element_at("postings", lit(query)), lit(0))
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return functools.reduce(combine, map(_evaluate_query, query.terms))


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Each ``slot`` that satisfies some rules' trigram queries, and the ``kinds`` of those."""
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    wanted = sorted(set().union(*(query.trigrams() for query in queries.values())))
    trigram = col("trigram").cast("string")
    postings = map_from_entries(collect_list(struct(trigram, "bits"))).alias("postings")
    answers = map_from_arrays(
        lit(list(queries)), array(*map(_evaluate_query, queries.values()))
    )
    blocks = index.filter(trigram.isin(wanted)).groupBy("block").agg(postings)
    blocks = blocks.select("block", explode(answers).alias("kind", "bits")).filter(
        "bits != 0"
    )
    places = F.filter(sequence(lit(0), lit(63)), lambda at: getbit("bits", at) == 1)
    slots = blocks.withColumn("place", explode(places))
    slot = (shiftleft("block", BLOCK_BITS) + col("place")).alias("slot")
    return slots.groupBy(slot).agg(collect_set("kind").alias("kinds"))


def _matches(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the rules in each row's ``kinds``: every match's ``length`` and the ``gap`` before it."""

    def found(rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        parts = arrays_zip(
            split("text", pattern).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("whole"),
            regexp_extract_all("text", pattern, rule.group).alias("value"),
        )
        measured = transform(
            parts,
            lambda part, number: struct(
                lit(rule.kind).alias("kind"),
                number.alias("number"),
                length(part["gap"]).alias("gap"),
                length(part["whole"]).alias("length"),
                (length(part["value"]) >= rule.min_length).alias("counts"),
            ),
        )
        has_match = array_contains("kinds", rule.kind) & regexp_like("text", pattern)
        return when(has_match, measured)

    matches = flatten(array_compact(array(*map(found, rules))))
    return texts.select("key", inline(matches)).filter(isnotnull("length"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """A row per secret: the document's ``key``, the ``kind``, its ``start`` and its ``end``.

    Matches of a kind are leftmost and don't overlap; different kinds may. Positions count code
    points from 0 and the end is exclusive. Rows with equal id and text are reported once. ``index``
    may be a stored ``trigram_index`` of the same documents.
    """
    indexed = [rule for rule in rules if build_trigram_query(rule.pattern) != MATCH_ALL]
    scanned = [rule for rule in rules if rule not in indexed]
    texts = docs.select(_slot(), document_key(), sanitize_text())
    parts = []
    if indexed:
        if index is None:
            wanted = set().union(
                *(build_trigram_query(rule.pattern).trigrams() for rule in indexed)
            )
            index = build_trigram_index(docs, wanted)
        likely = stage(find_candidates(index, indexed), "secret-candidates")
        parts.append(_matches(sparse_lookup(texts, likely, "slot", "inner"), indexed))
    if scanned:
        kinds = lit([rule.kind for rule in scanned])
        parts.append(_matches(texts.withColumn("kinds", kinds), scanned))
    matches = functools.reduce(DataFrame.unionByName, parts).distinct()
    so_far = Window.partitionBy("key", "kind").orderBy("number")
    placed = matches.withColumn("end", F.sum(col("gap") + col("length")).over(so_far))
    start = (col("end") - col("length")).alias("start")
    return placed.filter("counts").select("key", "kind", start, "end")


def secrets_by_document(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of every row's secrets.

    Spans are ordered by start, and on a tie as the rules are. A null or empty text has none, and a
    text of any length is searched whole. Repeated rows and null ids each get their own text's
    spans, and no rows give no rows.
    """
    order = array_position(lit([rule.kind for rule in rules]), col("kind"))
    spans = transform(
        sort_array(collect_list(struct("start", order, "kind", "end"))),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    found = find_secrets(docs, rules).groupBy("key").agg(spans.alias("spans"))
    return skew_join(docs.select(document_key()), found, ["key"]).select(
        "key.doc_id", coalesce("spans", array()).alias("spans")
    )
