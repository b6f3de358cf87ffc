"""Report silent data loss during extraction: dropped cards and unparseable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
)

from surgery_atlas.functions import fields as clean
from surgery_atlas.functions.pages import extract_search_postcode
from surgery_atlas.functions.text import collapse_white_space, strip
from surgery_atlas.operators import extraction
from surgery_atlas.operators.collection import ListingSearchResult


def listing_counts(search: ListingSearchResult) -> DataFrame:
    """Count listings and dropped cards per searched postcode, using 0 if no page was accepted."""
    cards = col("cards")
    listings = F.filter(cards, extraction.is_listing)
    counts = {
        "num_listings": size(listings),
        "num_in_catchment": size(
            F.filter(listings, lambda card: card["is_in_catchment"])
        ),
        "num_dropped": size(cards) - size(listings),
    }
    pages = extraction.filter_accepted(search.search_pages).withColumn(
        "cards", extraction.all_cards()
    )
    postcode_counts = pages.select(
        extract_search_postcode().alias("postcode"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    return search.unseen.join(postcode_counts, "postcode", "left").fillna(0)


def _extract_cards(responses: DataFrame) -> DataFrame:
    pages = extraction.filter_accepted(extraction.parse_search_pages(responses))
    return pages.select(
        "url", posexplode(extraction.all_cards()).alias("index", "card")
    )


def dropped_cards(responses: DataFrame) -> DataFrame:
    """Return result cards excluded from the listings, with reason 'no_link' or 'no_name'."""
    card = col("card")
    dropped = _extract_cards(responses).filter(
        ~extraction.is_listing(card).eqNullSafe(True)
    )
    return dropped.select(
        extract_search_postcode().alias("postcode"),
        (col("index") + 1).alias("card_no"),
        clean.join_text_nodes(card["id"]).alias("id"),
        "card.is_in_catchment",
        when(card["nhs_url"] != "", "no_name").otherwise("no_link").alias("reason"),
    )


def find_unparsed_values(responses: DataFrame) -> DataFrame:
    """Find the formats of non-empty distances, ratings and dates that parse to null.

    Digits are masked so that each unsupported format appears once, with an example URL.
    """

    def build_unparsed_entry(
        field: str, raw_text: Column, parsed_value: Column
    ) -> Column:
        masked_text = regexp_replace(
            collapse_white_space(strip(raw_text)), "[0-9]+", "#"
        )
        return struct(
            lit(field).alias("field"),
            when(parsed_value.isNull(), masked_text).alias("wording"),
        )

    distance = extraction.card_value(col("card"), "distance")
    card_entries = array(
        build_unparsed_entry("distance_miles", distance, clean.parse_distance(distance))
    )
    rating = col("item.rating")
    byline = col("item.review_date")
    date_text = substring_index(byline, " - ", -1)
    review_entries = array(
        build_unparsed_entry("rating", rating, clean.parse_rating(rating)),
        build_unparsed_entry("review_date", date_text, clean.parse_review_date(byline)),
    )
    parsed = extraction.parse_review_pages(responses, ["rating", "review_date"])
    items = parsed.select("url", explode("review_items").alias("item"))
    return (
        _extract_cards(responses)
        .select("url", inline(card_entries))
        .union(items.select("url", inline(review_entries)))
        .filter(col("wording") != "")
        .groupBy("field", "wording")
        .agg(F.count("*").alias("num_values"), F.min("url").alias("example_url"))
    )
