"""Relationships between surgeries, based on the postcodes that they serve.

Only ``catchment_overlap``, which returns the pairs, generates every pair of surgeries in a
high-degree postcode. The other operators work on the surgery-postcode links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from surgery_atlas.functions.ratings import (
    NEUTRAL_RATING,
    clamp_to_scale,
    has_valid_rating,
    rating_totals,
)
from surgery_atlas.operators.components import connected_components, group_linked_ids
from surgery_atlas.operators.listings import catchments, with_group_size
from surgery_atlas.operators.skew import skew_join, running, salted_join
from surgery_atlas.operators.summary import review_metrics
from surgery_atlas.workspace import checkpoint, stage

_PASSES_PER_STAGE = 5
# Pairwise comparison shuffles up to this many rows per surgery in a postcode; pooling takes dozens.
MOST_PAIRED = 32


def catchment_overlap(listings: DataFrame) -> DataFrame:
    """Return the catchment Jaccard similarity of each pair of surgeries that share a postcode."""
    links = checkpoint(with_group_size(catchments(listings), "id", "size"))
    a, b = (
        links.withColumnsRenamed({"id": f"id_{side}", "size": f"size_{side}"})
        for side in "ab"
    )
    shared = col("shared_postcodes")
    return (
        salted_join(a, b, ["postcode"])
        .filter(col("id_a") < col("id_b"))
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(count("*").alias("shared_postcodes"))
        .withColumn("overlap", shared / (col("size_a") + col("size_b") - shared))
    )


def catchment_markets(listings: DataFrame) -> DataFrame:
    """Assign each surgery to a market: its connected component over shared postcodes."""
    links = checkpoint(catchments(listings))
    # Attribute each postcode to its minimum surgery id so that it is counted once in its market.
    postcode_owners = links.groupBy("postcode").agg(F.min("id").alias("id"))
    surgeries = links.select("id").unionByName(
        postcode_owners, allowMissingColumns=True
    )
    members = (
        surgeries.groupBy("id")
        .agg(count("postcode").alias("postcodes"))
        .join(group_linked_ids(links, "postcode"), "id", "left")
        .withColumn("market_id", coalesce("root", "id"))
    )
    markets = members.groupBy("market_id").agg(
        count("*").alias("market_surgeries"),
        F.sum("postcodes").alias("market_postcodes"),
    )
    return skew_join(members, markets, ["market_id"], "inner").select(
        "id", *markets.columns
    )


def _find_overlaps_outside_anchor(links: DataFrame, anchors: DataFrame) -> DataFrame:
    """Pair each ``catchment`` with every overlapping ``other`` that lacks its anchor postcode.

    The catchments that contain a postcode but not an anchor are computed once per distinct
    (postcode, anchor) pair.
    """
    others = links.withColumnRenamed("catchment", "other")
    non_anchor = skew_join(links, anchors, ["catchment"], "inner").filter(
        "postcode != anchor"
    )
    candidates = salted_join(
        others, non_anchor.select("postcode", "anchor").distinct(), ["postcode"]
    )
    in_anchor = others.withColumnRenamed("postcode", "anchor")
    outside_anchor = checkpoint(
        skew_join(candidates, in_anchor, ["anchor", "other"], "left_anti")
    )
    pairs = salted_join(checkpoint(non_anchor), outside_anchor, ["postcode", "anchor"])
    return pairs.select("catchment", "other").distinct()


def _rank_within_pools(targets: DataFrame, members: DataFrame) -> DataFrame:
    """Add each target's ``pool`` totals and ``better``, the number of higher-rated members.

    ``members`` holds the ``count`` of surgeries by ``pool`` and ``avg_rating``.
    """
    counts = (
        members.unionByName(targets.select("pool", "avg_rating", lit(0).alias("count")))
        .groupBy("pool", "avg_rating")
        .agg(F.sum("count").alias("count"))
    )
    counts = checkpoint(counts)
    totals = counts.groupBy("pool").agg(
        F.sum("count").alias("all"),
        F.sum(when(isnotnull("avg_rating"), col("count")).otherwise(0)).alias("rated"),
        F.sum(col("avg_rating") * col("count")).alias("total"),
    )
    higher_rated = running(
        counts.dropna(subset="avg_rating"),
        keys=["pool"],
        order=["avg_rating"],
        block=rint(col("avg_rating") * 100),
        totals={"better": (F.sum, col("count"))},
        backwards=True,
        include_own=False,
    )
    return skew_join(
        skew_join(targets, totals, ["pool"]), higher_rated, ["pool", "avg_rating"]
    )


def _pool_key(kind: str, name: str) -> Column:
    return concat(lit(f"{kind} "), name).alias("pool")


def _explode_neighbour_pools() -> Column:
    """Explode a row's ``anchor`` and ``catchment`` into the keys of its two neighbour pools."""
    pool_keys = array(_pool_key("serving", "anchor"), _pool_key("around", "catchment"))
    return explode(pool_keys).alias("pool")


def _build_catchment_pools(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each surgery's ``catchment`` and ``anchor``, and the catchments in each ``pool``.

    Surgeries with the same set of postcodes share one catchment, identified by a 128-bit hash. Its
    anchor is its highest-degree postcode. Its neighbours fall into two pools: the catchments that
    contain the anchor, and those that overlap it only in other postcodes.
    """
    digest = concat_ws(
        ":", *(bit_xor(xxhash64(lit(seed), "postcode")) for seed in (0, 1))
    )
    surgeries = checkpoint(
        links.groupBy("id", "avg_rating").agg(digest.alias("catchment"))
    )
    catchment_links = skew_join(links.drop("avg_rating"), surgeries, ["id"], "inner")
    catchment_links = checkpoint(
        catchment_links.select("catchment", "postcode").distinct()
    )
    anchor = F.max(struct("crowd", "postcode"))["postcode"].alias("anchor")
    anchors = (
        with_group_size(catchment_links, "postcode", "crowd")
        .groupBy("catchment")
        .agg(anchor)
    )
    anchors = checkpoint(anchors)
    outside_anchor = _find_overlaps_outside_anchor(catchment_links, anchors).select(
        _pool_key("around", "catchment"), "other"
    )
    pools = catchment_links.select(_pool_key("serving", "postcode"), "catchment").union(
        outside_anchor
    )
    return stage(skew_join(surgeries, anchors, ["catchment"]), "anchored"), checkpoint(
        pools
    )


def _compare_unpooled_pairs(
    links: DataFrame, anchored: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compare the ratings of surgeries that share a postcode but not a pool.

    Returns one row per ordered pair, with the same metric columns as ``_rank_within_pools``.
    """
    links = checkpoint(skew_join(links, anchored.drop("avg_rating"), ["id"]))
    # The self-join fans out, so fix the partition count to stop AQE sizing tasks by the input.
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(num_partitions, "postcode")
    others = links.withColumnsRenamed(
        {name: f"other_{name}" for name in ("id", "avg_rating", "catchment", "anchor")}
    )
    anchors_differ = col("anchor") != col("other_anchor")
    pairs = links.join(others, "postcode").filter(coalesce(anchors_differ, lit(True)))
    # Surgeries with the same anchor always share a pool; those with different anchors still may.
    pool_lookups = pairs.filter(anchors_differ).select(
        "id",
        "other_id",
        _explode_neighbour_pools(),
        col("other_catchment").alias("catchment"),
    )
    pooled_pairs = skew_join(pool_lookups, pools, ["pool", "catchment"], "left_semi")
    own_rating = col("avg_rating")
    other_rating = col("total")
    return (
        pairs.groupBy("id", "other_id")
        .agg(
            F.max(own_rating).alias("avg_rating"),
            F.max("other_avg_rating").alias("total"),
        )
        .join(pooled_pairs, ["id", "other_id"], "left_anti")
        .withColumn("all", lit(1))
        .withColumn("rated", other_rating.isNotNull().cast("int"))
        .withColumn("better", (other_rating > own_rating).cast("int"))
    )


def rating_versus_neighbours(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each surgery's mean rating with those of the surgeries that share a postcode with it.

    Postcodes with at most ``MOST_PAIRED`` surgeries use pairwise comparison. Larger postcodes use
    aggregated pools of ratings. A neighbour found by both methods is counted once.
    """
    links = checkpoint(catchments(listings))
    hot_postcodes = links.groupBy("postcode").count().filter(col("count") > MOST_PAIRED)
    is_paired = (isnull("count") & isnotnull("postcode")).alias("is_paired")
    links = skew_join(links, hot_postcodes, ["postcode"]).select(
        "postcode", "id", is_paired
    )
    ratings = review_metrics(reviews).select("id", "avg_rating")
    links = checkpoint(skew_join(links, ratings, ["id"]))

    anchored, pools = _build_catchment_pools(
        links.filter("NOT is_paired").drop("is_paired")
    )
    counts = anchored.groupBy("catchment", "avg_rating").count()
    members = salted_join(counts, pools, ["catchment"]).drop("catchment")
    pool_stats = _rank_within_pools(
        anchored.select("id", "avg_rating", _explode_neighbour_pools()), members
    )
    pair_stats = _compare_unpooled_pairs(
        links.filter("is_paired").drop("is_paired"), anchored, pools
    )

    # Subtract the surgery itself, which appears either in its anchor's pool or as a self-pair.
    num_rated = F.sum("rated") - isnotnull("avg_rating").cast("int")
    return (
        pool_stats.unionByName(pair_stats, allowMissingColumns=True)
        .groupBy("id", "avg_rating")
        .agg(
            (F.sum("all") - 1).alias("num_neighbours"),
            num_rated.alias("num_rated_neighbours"),
            try_divide(F.sum("total") - zeroifnull("avg_rating"), num_rated).alias(
                "neighbour_avg"
            ),
            when(isnotnull("avg_rating"), zeroifnull(F.sum("better"))).alias(
                "num_better"
            ),
        )
    )


def smoothed_ratings(
    listings: DataFrame, reviews: DataFrame, passes: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Shrink each surgery's rating towards its neighbours', a prior worth ``prior_weight`` ratings.

    Neighbours are weighted by the number of shared postcodes. Their weighted sum is the sum of the
    score totals of the surgery's postcodes, minus its own score once per postcode, so each pass is
    linear in the number of links.
    """
    rated_reviews = reviews.filter(has_valid_rating())
    global_mean = rated_reviews.agg(avg("rating")).first()[0] or NEUTRAL_RATING
    links = with_group_size(catchments(listings), "postcode", "crowd")
    surgeries = (
        links.groupBy("id")
        .agg(count("*").alias("postcodes"), F.sum(col("crowd") - 1).alias("ties"))
        .join(rated_reviews.groupBy("id").agg(*rating_totals()), "id", "left")
        .fillna(0)
    )
    # A negatively weighted singleton pool subtracts a surgery's own score from its postcode totals.
    static_cols = ("id", "num_ratings", "rating_sum", "ties")
    postcode_pools = skew_join(links, surgeries, ["id"], "inner").select(
        *static_cols,
        concat(lit("postcode:"), "postcode").alias("pool"),
        lit(1).alias("weight"),
    )
    self_pools = surgeries.select(
        *static_cols, concat(lit("surgery:"), "id"), -col("postcodes")
    )
    pools = stage(postcode_pools.union(self_pools), "score-pools")

    neighbour_mean = try_divide(F.sum(col("weight") * col("total")), "ties")
    smoothed_sum = col("rating_sum") + prior_weight * coalesce(
        neighbour_mean, lit(global_mean)
    )
    score = (smoothed_sum / (col("num_ratings") + prior_weight)).alias("score")
    scores = pools.filter(col("weight") < 0).withColumn("score", lit(global_mean))
    for iteration in range(passes):
        if iteration and iteration % _PASSES_PER_STAGE == 0:
            scores = stage(scores, "scores")
        members = skew_join(
            pools.select("id", "pool"), scores.select("id", "score"), ["id"], "inner"
        )
        totals = members.groupBy("pool").agg(F.sum("score").alias("total"))
        scores = (
            skew_join(pools, totals, ["pool"], "inner").groupBy(*static_cols).agg(score)
        )
    # Floating-point error from the subtraction can push a score just outside the rating scale.
    return scores.select(
        "id", "num_ratings", clamp_to_scale("score").alias("smoothed_rating")
    )


def _compute_containment(links: DataFrame) -> DataFrame:
    """Compute each community's ``self_containment`` and its main ``rival``.

    Self-containment is the share of a community's catchment that is in postcodes it dominates.
    """
    # Split each surgery's unit weight across its postcodes. Decimals make sums order-independent.
    link_weight = (1 / col("size")).cast("decimal(8, 7)")
    weight = col("weight")
    postcode_weights = links.groupBy("postcode", "community_id").agg(
        F.sum(link_weight).alias("weight")
    )
    dominant_community = F.max(struct(weight, "community_id"))["community_id"]
    postcode_owners = postcode_weights.groupBy("postcode").agg(
        dominant_community.alias("home")
    )
    is_owner = col("home") == col("community_id")
    contained_weight = F.sum(when(is_owner, weight).otherwise(0)).cast("double")
    return (
        skew_join(postcode_weights, postcode_owners, ["postcode"], "inner")
        .groupBy("community_id", "home")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("community_id")
        .agg(
            try_divide(contained_weight, F.sum(weight)).alias("self_containment"),
            F.max(when(~is_owner, struct(weight, "home"))).alias("rival"),
        )
    )


def catchment_communities(
    listings: DataFrame, min_containment: float = 0.9, min_tie: float = 0.2
) -> DataFrame:
    """Cluster surgeries into communities with largely self-contained catchments.

    Each surgery starts as a singleton, and each postcode is owned by the community with the most
    weight in it. A community with less than ``min_containment`` of its catchment in its own
    postcodes merges into the one that owns the largest share of the rest, if that share is at least
    ``min_tie`` of one surgery's catchment. This repeats until nothing merges. A remote practice has
    too little weight in any one area to reach that threshold, so it doesn't bridge towns; it
    usually remains a singleton, with a ``self_containment`` near zero.
    """
    links = with_group_size(catchments(listings), "id", "size")
    links = links.withColumn("community_id", col("id"))
    should_merge = (col("self_containment") < min_containment) & (
        col("rival.weight") >= min_tie
    )
    while True:
        links = checkpoint(links)
        communities = checkpoint(_compute_containment(links))
        if communities.filter(should_merge).isEmpty():
            break
        merged = connected_components(
            communities.filter(should_merge).select("community_id", "rival.home")
        )
        links = skew_join(
            links, merged.withColumnRenamed("node", "community_id"), ["community_id"]
        )
        links = links.withColumn("community_id", coalesce("root", "community_id")).drop(
            "root"
        )

    community_sizes = links.groupBy("community_id").agg(
        count_distinct("id").alias("community_surgeries"),
        count_distinct("postcode").alias("community_postcodes"),
    )
    community_stats = community_sizes.join(communities.drop("rival"), "community_id")
    return skew_join(
        links.select("id", "community_id").distinct(), community_stats, ["community_id"]
    )
