"""Entity resolution for surgeries: find duplicates and group branches of one organisation."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)

from surgery_atlas.operators.components import group_linked_ids
from surgery_atlas.operators.listings import with_group_size
from surgery_atlas.operators.skew import skew_join, salted_join, filter_unique_keys
from surgery_atlas.workspace import checkpoint, stage

MIN_PHONE_DIGITS = 7
MAX_NAMES_PER_BLOCK = 200


def _normalize_text(col_name: str) -> Column:
    return regexp_replace(lower(col_name), "[^a-z0-9]+", "")


def _candidate_segments(max_edits: int, max_length_diff: int) -> Column:
    """List the positions to probe for segments of a name up to ``max_length_diff`` shorter.

    Shifts that cannot be both introduced and reversed within ``max_edits`` are pruned
    (Li et al., "Pass-Join", 2011).
    """
    segments = [
        f"named_struct('shorter', {length_diff}, 'nth', {segment_index}, 'shift', {shift})"
        for length_diff in range(max_length_diff + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-max_length_diff, max_length_diff + 1)
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    ]
    return expr(f"array({', '.join(segments)})")


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split each ``block`` into sub-blocks keyed by a segment, removing that segment from ``rest``.

    A string split into ``max_edits + 1`` segments has at least one intact after ``max_edits``
    edits, so a matching pair still shares a sub-block and its remainders stay within that distance.
    """
    segments = when(col("seeks"), _candidate_segments(max_edits, max_edits)).otherwise(
        _candidate_segments(max_edits, 0)
    )
    length = F.length("rest") - col("shorter")
    segment_index = col("nth")
    start, end = (
        floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    segment_span = (start + col("shift") + 1, end - start)
    segmented = (
        entries.select("*", inline(segments))
        .filter(length > 0)
        .select(
            xxhash64(
                "block", length, segment_index, substr("rest", *segment_span)
            ).alias("block"),
            overlay("rest", lit(""), *segment_span).alias("rest"),
            "seeks",
            "surgery",
        )
    )
    splittable_text = when(
        ~col("seeks") & (F.length("rest") > 2 * max_edits), col("rest")
    )
    block_stats = segmented.groupBy("block").agg(
        (F.min("seeks") < F.max("seeks")).alias("has_both_sides"),
        (approx_count_distinct(splittable_text, 0.2) > MAX_NAMES_PER_BLOCK).alias(
            "is_crowded"
        ),
    )
    return skew_join(
        segmented,
        block_stats.filter("has_both_sides").drop("has_both_sides"),
        ["block"],
        "inner",
    )


def find_duplicate_candidates(details: DataFrame, max_edits: int = 3) -> DataFrame:
    """Find id pairs with the same address and names within Levenshtein distance ``max_edits``.

    Case and punctuation are ignored. Blocking limits comparisons to names that share a segment.
    Oversized blocks, such as for '... Medical Centre', are split again on the rest of the name.
    The blocking produces no false negatives.
    """
    surgeries = filter_unique_keys(
        details.select("id", "name", "address"), ["id"]
    ).select(
        "id",
        "name",
        _normalize_text("name").alias("simple"),
        _normalize_text("address").alias("place"),
    )
    surgeries = surgeries.filter((col("simple") != "") & (col("place") != ""))
    colocated_surgeries = with_group_size(surgeries, "place", "tenants").filter(
        col("tenants") > 1
    )
    # Emit each name twice: once to index its own segments and once to probe those of other names.
    pending = colocated_surgeries.select(
        xxhash64("place").alias("block"),
        col("simple").alias("rest"),
        explode(lit([False, True])).alias("seeks"),
        struct(*surgeries.columns).alias("surgery"),
    )
    levels = []
    while not levels or not pending.isEmpty():
        levels.append(stage(_split_blocks(pending, max_edits), "name-blocks"))
        pending = levels[-1].filter("is_crowded").drop("is_crowded").distinct()

    entries = functools.reduce(DataFrame.union, levels).filter(~col("is_crowded"))
    probe_entries = entries.filter("seeks").select(
        "block", col("surgery").alias("other")
    )
    index_entries = entries.filter(~col("seeks")).select("block", "surgery")
    a = least("surgery", "other")
    b = greatest("surgery", "other")
    edit_distance = levenshtein("surgery.simple", "other.simple", max_edits)
    same_address = col("surgery.place") == col("other.place")
    return (
        salted_join(probe_entries, index_entries, ["block"])
        .filter(
            (col("surgery.id") != col("other.id")) & same_address & (edit_distance >= 0)
        )
        .select(
            a["id"].alias("id_a"),
            b["id"].alias("id_b"),
            a["name"].alias("name_a"),
            b["name"].alias("name_b"),
            edit_distance.alias("name_edits"),
        )
        .distinct()
    )


def website_host(website: Column) -> Column:
    """Extract the lowercase host without a leading 'www.', or '' if there is no host."""
    return regexp_extract(lower(website), r"://(?:www\.)?+([^/:?#]*)", 1)


def practice_groups(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Group ids into organisations: connected components by shared phone number or website host."""
    digits = regexp_replace("phone_number", "[^0-9]+", "")
    host = website_host(col("website"))
    phone_key = when(
        F.length(digits) >= MIN_PHONE_DIGITS, concat(lit("phone:"), digits)
    )
    host_key = when(host != "", concat(lit("host:"), host))
    contacts = listings.select("id", phone_key.alias("contact")).union(
        details.select("id", host_key)
    )
    contacts = checkpoint(contacts.filter(isnotnull("id")).distinct())
    components = group_linked_ids(contacts.dropna(), "contact")
    members = contacts.select("id").distinct().join(components, "id", "left")
    members = members.select("id", coalesce("root", "id").alias("group_id"))
    return with_group_size(members, "group_id", "group_size").select(
        "id", "group_id", "group_size"
    )
