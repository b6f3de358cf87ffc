"""Surgery access metrics per postcode and demand metrics per surgery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    percentile_approx,
    regexp_extract,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from surgery_atlas.functions.ratings import mean_rating, pooled_rating, rating_totals
from surgery_atlas.functions.times import utc_date, utc_quarter
from surgery_atlas.operators.listings import (
    deduplicate_listings,
    get_catchment_listings,
)
from surgery_atlas.operators.requests import distinct_requests, normalize_postcodes
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.operators.summary import review_metrics

# 2^13 registers give a standard error of about 1.2% in at most 8 KB.
SKETCH_LOG_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def postcode_district(postcode: Column) -> Column:
    """Extract the district by dropping the last three characters: 'QSZ4' for 'QSZ49RA'."""
    return left(postcode, length(postcode) - 3)


def postcode_area(code: Column) -> Column:
    """Extract the leading uppercase letters of a postcode or district: 'QSZ' for 'QSZ4'."""
    return regexp_extract(code, r"\A[A-Z]*", 0)


def _totals_per_surgery(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("id").agg(*rating_totals())


def _nearest_surgeries(catchment_listings: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` nearest per postcode. Spark also applies the limit before shuffling."""
    by_distance = Window.partitionBy("postcode").orderBy("distance_miles", "position")
    with_distance = catchment_listings.filter(isnotnull("distance_miles"))
    ranked = with_distance.withColumn("nearness", row_number().over(by_distance))
    return ranked.filter(col("nearness") <= limit)


def nearest_surgeries(
    listings: DataFrame, reviews: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the nearest in-catchment surgeries per postcode. Ratings don't affect the order."""
    nearest = skew_join(
        _nearest_surgeries(get_catchment_listings(listings), limit),
        review_metrics(reviews),
        ["id"],
    )
    return nearest.fillna({"num_reviews": 0}).select(
        "postcode",
        "nearness",
        "id",
        "name",
        "distance_miles",
        "num_reviews",
        "avg_rating",
    )


def access_profile(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate listed and in-catchment surgery counts, distances and ratings per postcode."""
    surgeries = listings.groupBy("postcode", "id").agg(
        count("*").alias("num_listings"),
        *(
            when(isnotnull("id"), min_by(name, "position")).alias(name)
            for name in ("distance_miles", "is_in_catchment")
        ),
    )

    def when_in_catchment(name: str) -> Column:
        return when(col("is_in_catchment"), col(name))

    rated = skew_join(surgeries, _totals_per_surgery(reviews), ["id"])
    rated = rated.withColumns(
        {name: when_in_catchment(name) for name in ("num_ratings", "rating_sum")}
    )
    return rated.groupBy("postcode").agg(
        F.sum("num_listings").alias("num_listings"),
        count("id").alias("num_surgeries"),
        count_if("is_in_catchment").alias("num_in_catchment"),
        count_if(col("distance_miles") <= 1).alias("num_within_mile"),
        F.min("distance_miles").alias("nearest_miles"),
        F.min(when_in_catchment("distance_miles")).alias("nearest_catchment_miles"),
        coalesce(F.sum("num_ratings"), lit(0)).alias("num_ratings"),
        pooled_rating().alias("pooled_rating"),
    )


def distance_rating_tradeoffs(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the surgeries on each postcode's Pareto frontier of distance and rating.

    A surgery is Pareto-optimal when it has the top rating at its distance and a higher rating than
    all nearer surgeries, so a running maximum replaces pairwise comparison.
    """
    ratings = _totals_per_surgery(reviews.filter(isnotnull("rating")))
    ratings = ratings.select("id", "num_ratings", mean_rating().alias("avg_rating"))
    columns = ("postcode", "id", "distance_miles", "is_in_catchment")
    with_distance = (
        deduplicate_listings(listings)
        .select(*columns)
        .filter(isnotnull("distance_miles"))
    )
    candidates = skew_join(with_distance, ratings, ["id"], "inner")
    max_ratings = candidates.groupBy("postcode", "distance_miles")
    max_ratings = max_ratings.agg(F.max("avg_rating").alias("avg_rating"))
    # Window partitions stay small: one row per distance, in 0.1-mile increments.
    by_distance = Window.partitionBy("postcode").orderBy("distance_miles")
    preceding_max = F.max("avg_rating").over(
        by_distance.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_pareto_optimal = coalesce(col("avg_rating") > preceding_max, lit(True))
    frontier = max_ratings.withColumn("unbeaten", is_pareto_optimal).filter("unbeaten")
    return skew_join(candidates, frontier, max_ratings.columns, "left_semi").select(
        *columns, "num_ratings", "avg_rating"
    )


def district_rollup(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up coverage and ratings by district, area and overall, over distinct surgeries."""
    district = postcode_district(col("postcode"))
    codes = {"district": district, "area": postcode_area(district), "all": lit("")}
    levels = [
        struct(lit(name).alias("level"), code.alias("code"))
        for name, code in codes.items()
    ]
    group_keys = inline(array(*levels))
    postcodes = listings.groupBy("postcode").agg(
        bool_or("is_in_catchment").alias("is_served")
    )
    count_aggs = (
        count("*").alias("num_postcodes"),
        count_if(~col("is_served")).alias("num_unserved"),
    )
    *region_levels, overall_level = levels
    by_region = postcodes.select(inline(array(*region_levels)), "is_served").groupBy(
        "level", "code"
    )
    # A global aggregate returns a row even when there are no listings.
    overall = postcodes.agg(*count_aggs).select(inline(array(overall_level)), "*")
    coverage = by_region.agg(*count_aggs).unionByName(overall)
    group_surgeries = (
        listings.filter(isnotnull("id")).select(group_keys, "id").distinct()
    )
    ratings = (
        skew_join(group_surgeries, _totals_per_surgery(reviews), ["id"])
        .groupBy("level", "code")
        .agg(
            count("*").alias("num_surgeries"),
            F.sum("num_reviews").alias("num_reviews"),
            pooled_rating().alias("avg_rating"),
        )
    )
    rollup = coverage.join(ratings, ["level", "code"], "left")
    return rollup.fillna(0, ["num_surgeries", "num_reviews"])


def closure_impact(listings: DataFrame) -> DataFrame:
    """Compute, per surgery closure, postcodes left unserved and extra miles to the next nearest."""
    catchment_listings = get_catchment_listings(listings)
    served = catchment_listings.select("id", lit(True).alias("serves"))
    sole_providers = (
        catchment_listings.groupBy("postcode")
        .agg(F.min("id").alias("id"), (count("*") == 1).alias("strands"))
        .filter("strands")
    )
    extra_miles = when(
        count("*") == 2, F.max("distance_miles") - F.min("distance_miles")
    )
    nearest = (
        _nearest_surgeries(catchment_listings, 2)
        .groupBy("postcode")
        .agg(min_by("id", "nearness").alias("id"), extra_miles.alias("detour"))
        .withColumn("is_nearest", lit(True))
    )
    impacts = served.unionByName(sole_providers, allowMissingColumns=True)
    impacts = impacts.unionByName(nearest, allowMissingColumns=True)
    return impacts.groupBy("id").agg(
        count("serves").alias("num_served"),
        count("strands").alias("num_stranded"),
        count("is_nearest").alias("num_nearest"),
        avg("detour").alias("avg_extra_miles"),
        F.max("detour").alias("max_extra_miles"),
    )


def surgery_demand(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each surgery's monthly search impressions and its share of in-catchment lookups.

    Lookups are pre-aggregated by postcode and month, so high-traffic postcodes add no join rows.
    """
    month = trunc(utc_date("requested_at"), "month").alias("month")
    monthly_lookups = (
        distinct_requests(requests)
        .groupBy("postcode", month)
        .agg(count("*").alias("lookups"))
    )
    unique_listings = deduplicate_listings(listings).select(
        "postcode", "id", "is_in_catchment"
    )
    catchment_counts = unique_listings.groupBy("postcode").agg(
        count_if("is_in_catchment").alias("num_serving")
    )
    monthly_lookups = monthly_lookups.join(catchment_counts, "postcode")
    catchment_lookups = when(col("is_in_catchment"), col("lookups")).otherwise(0)
    return (
        skew_join(unique_listings, monthly_lookups, ["postcode"], "inner")
        .groupBy("id", "month")
        .agg(
            F.sum("lookups").alias("num_shown"),
            count("*").alias("num_postcodes"),
            F.sum(catchment_lookups).alias("num_in_catchment"),
            F.sum(catchment_lookups / greatest("num_serving", lit(1))).alias("demand"),
        )
    )


def reach_sketches(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Build quarterly HyperLogLog sketches of the postcodes whose lookups returned each surgery."""
    period = utc_quarter("requested_at").alias("period")
    active_postcodes = (
        normalize_postcodes(requests).select("postcode", period).distinct()
    )
    listed_surgeries = listings.filter(isnotnull("id")).select("postcode", "id")
    sketch = hll_sketch_agg(xxhash64("postcode"), SKETCH_LOG_REGISTERS)
    active_listings = skew_join(
        listed_surgeries, active_postcodes, ["postcode"], "inner"
    )
    return active_listings.groupBy("id", "period").agg(sketch.alias("sketch"))


def estimated_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postcodes per sketch, and for each surgery's union as period 'all'."""
    overall = sketches.groupBy("id").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_postcodes")
    return sketches.unionByName(overall).select("id", "period", estimate)


def distance_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 distances per postcode area, and nationally as area '*'."""
    quantiles = {"p50_miles": 0.5, "p90_miles": 0.9, "p99_miles": 0.99}
    areas = explode(array(postcode_area(col("postcode")), lit("*")))
    estimates = percentile_approx(
        "distance_miles", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        listings.filter(isnotnull("distance_miles"))
        .withColumn("area", areas)
        .groupBy("area", "is_in_catchment")
        .agg(
            count("*").alias("num_listings"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
