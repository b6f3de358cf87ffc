"""Select a small set of postcodes whose search results cover every known surgery.

This is a batched greedy set cover. A postcode that is the best candidate for every uncovered
surgery it lists can't be outranked later, because marginal gains only decrease. Each pass selects
all such postcodes, so separate towns are processed in parallel and the result matches the
sequential algorithm. Passes work on postcode-surgery links and never generate postcode pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from surgery_atlas.operators.listings import with_group_size
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage


def _count_postcode_votes(candidates: DataFrame, *order: Column) -> DataFrame:
    """Count as ``votes`` the surgeries for which each ``postcode`` ranks first by ``order``."""
    top_postcode = F.min(struct(*order, "postcode"))["postcode"].alias("postcode")
    return (
        candidates.groupBy("id")
        .agg(top_postcode)
        .groupBy("postcode")
        .agg(count("*").alias("votes"))
    )


def _greedy_set_cover(links: DataFrame) -> DataFrame:
    """Greedily select the postcodes with the most uncovered surgeries and return their links.

    Ties are broken by the smallest postcode.
    """
    uncovered = links
    selected = links.select("postcode").limit(0)
    while not uncovered.isEmpty():
        gains = uncovered.groupBy("postcode").agg(count("*").alias("gain"))
        votes = _count_postcode_votes(
            skew_join(uncovered, gains, ["postcode"], "inner"), -col("gain")
        )
        newly_selected = gains.join(votes, "postcode").filter(
            col("votes") == col("gain")
        )
        newly_selected = stage(newly_selected.select("postcode"), "cover-picks")
        selected = selected.union(newly_selected)
        covered = skew_join(
            uncovered, newly_selected, ["postcode"], "left_semi"
        ).select("id")
        uncovered = stage(
            skew_join(uncovered, covered, ["id"], "left_anti"), "uncovered"
        )
    return skew_join(links, selected, ["postcode"], "left_semi")


def _drop_redundant_postcodes(cover: DataFrame) -> DataFrame:
    """Prune postcodes until each uniquely covers a surgery, and return their surgery counts.

    Postcodes can be mutually redundant, so dropping them all at once could lose coverage. Each
    surgery votes for one of its postcodes, preferring a non-redundant one, and postcodes with no
    votes are dropped.
    """
    is_redundant = col("num_only_here") == 0
    while True:
        cover = stage(cover, "cover")
        counts = (
            with_group_size(cover, "id", "times_covered")
            .groupBy("postcode")
            .agg(
                count("*").alias("num_surgeries"),
                count_if(col("times_covered") == 1).alias("num_only_here"),
            )
        )
        counts = stage(counts, "cover-counts")
        if counts.filter(is_redundant).isEmpty():
            return counts
        candidates = skew_join(cover, counts, ["postcode"], "inner")
        retained = _count_postcode_votes(
            candidates, is_redundant, -col("num_surgeries")
        )
        cover = skew_join(cover, retained, ["postcode"], "left_semi")


def covering_postcodes(listings: DataFrame) -> DataFrame:
    """Return each ``postcode`` in the cover with its ``num_surgeries`` and ``num_only_here``.

    Every non-null id is listed under a selected postcode, whether in catchment or not.
    ``num_only_here`` counts the ids that no other selected postcode lists, and is at least one.
    Duplicate listings and row order don't affect the result.
    """
    links = listings.select("postcode", "id").dropna().distinct()
    return _drop_redundant_postcodes(_greedy_set_cover(stage(links, "listed")))
