"""Review text analysis: duplicate texts, complaint terms, themes and frequent phrases."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from surgery_atlas.functions.ratings import (
    is_critical,
    is_favourable,
    pooled_rating,
    rating_totals,
)
from surgery_atlas.functions.text import fingerprint, words
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.workspace import checkpoint, stage

THEMES = {
    "phone": ("phone", "telephone", "call"),
    "appointments": ("appointment", "appointments", "booking"),
    "reception": ("reception", "receptionist"),
    "clinicians": ("doctor", "dr", "nurse", "nurses"),
    "prescriptions": ("prescription", "medication", "pharmacy"),
    "online": ("online", "website", "app"),
}


def copied_reviews(reviews: DataFrame, min_length: int = 100) -> DataFrame:
    """Find review texts duplicated across surgeries after normalizing case and whitespace.

    Reviews are grouped by fingerprint, and the full text is joined back only for the duplicates.
    """
    collapsed = regexp_replace(lower("review_content"), r"[ \t\r\n]{2,}+|[\t\r\n]", " ")
    normalized_text = trim(collapsed).alias("simple_text")
    with_text = reviews.dropna(subset=["id", "review_content"]).select(
        "*", normalized_text
    )
    with_text = with_text.withColumn("text", fingerprint("simple_text"))
    per_surgery = with_text.groupBy("text", "id").agg(
        *rating_totals(),
        F.max(length("simple_text")).alias("length"),
        F.min("row_id").alias("row_id"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    metrics = {
        "num_reviews": F.sum("num_reviews"),
        "num_surgeries": F.count("*"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
        "avg_rating": pooled_rating(),
    }
    duplicates = (
        per_surgery.filter(col("length") >= min_length)
        .groupBy("text")
        .agg(
            F.min("row_id").alias("row_id"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .filter(col("num_surgeries") > 1)
    )
    texts = with_text.select("text", "simple_text")
    duplicates = sparse_lookup(
        texts, stage(duplicates, "copies"), "text", "inner"
    ).distinct()
    return duplicates.select(
        col("row_id").alias("first_row_id"), "simple_text", *metrics
    )


def complaint_terms(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Compute each term's lift in critical versus favourable reviews, with Laplace smoothing."""
    labelled = reviews.filter(
        (is_critical() | is_favourable()) & isnotnull("review_content")
    )
    low_count = count_if(is_critical())
    high_count = count_if(is_favourable())
    totals = labelled.agg(
        struct(low_count.alias("low"), high_count.alias("high"))
    ).scalar()
    distinct_words = array_distinct(words(col("review_content")))
    terms = (
        labelled.select("rating", explode(distinct_words).alias("term"))
        .groupBy("term")
        .agg(low_count.alias("low_reviews"), high_count.alias("high_reviews"))
        .filter(col("low_reviews") + col("high_reviews") >= min_reviews)
    )
    low_share = (col("low_reviews") + 1) / (totals["low"] + 2)
    high_share = (col("high_reviews") + 1) / (totals["high"] + 2)
    return terms.withColumn("low_lift", low_share / high_share)


def theme_mentions(
    reviews: DataFrame, themes: Mapping[str, Sequence[str]] = THEMES
) -> DataFrame:
    """Compute the count, share and mean rating of matching reviews per surgery and theme.

    A review matches a theme if it contains any of its keywords, which must be lower case.
    """
    text = concat_ws(" ", "review_title", "review_content")
    keywords = lit(
        sorted({word for theme_words in themes.values() for word in theme_words})
    )
    with_id = reviews.filter(isnotnull("id"))
    with_keywords = with_id.withColumn("found", array_intersect(words(text), keywords))
    matched_themes = [
        when(arrays_overlap("found", lit(list(theme_words))), name)
        for name, theme_words in themes.items()
    ]
    # Every review also counts under a null theme, which gives the surgery's total in the same pass.
    theme_labels = array_distinct(array(lit(None).cast("string"), *matched_themes))
    counts = (
        with_keywords.select("id", "rating", explode(theme_labels).alias("theme"))
        .groupBy("id", "theme")
        .agg(F.count("*").alias("num_mentions"), avg("rating").alias("avg_rating"))
    )
    share = col("num_mentions") / F.max("num_mentions").over(Window.partitionBy("id"))
    mentions = counts.select(
        "id", "theme", "num_mentions", share.alias("share"), "avg_rating"
    )
    return mentions.filter(isnotnull("theme"))


def frequent_phrases(
    reviews: DataFrame, min_share: float = 0.001, tolerance: float = 0.0001
) -> DataFrame:
    """Find trigrams that account for at least ``min_share`` of all trigrams in critical reviews.

    Most phrases occur once, so an exact count would shuffle the entire text. Instead, each task
    keeps a Misra-Gries summary of at most ``1 / tolerance`` phrases, and Spark merges them. Counts
    are underestimated by at most ``tolerance`` times the total, so no frequent phrase is missed
    and none with a share below ``min_share - tolerance`` is reported.
    """
    capacity = int(1 / tolerance)
    counts_schema = pa.schema([("phrase", pa.string()), ("count", pa.int64())])

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total = counts_schema.empty_table(), 0
        for batch in batches:
            tokens = batch["words"].flatten()
            row_indices = pc.list_parent_indices(batch["words"])
            phrases = pc.binary_join_element_wise(
                tokens[:-2], tokens[1:-1], tokens[2:], " "
            )
            phrases = phrases.filter(pc.equal(row_indices[:-2], row_indices[2:]))
            total += len(phrases)
            batch_counts = pa.table(
                pc.value_counts(phrases).flatten(), schema=counts_schema
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "phrase", use_threads=False
            )
            phrase, count = merged.aggregate([("count", "sum")]).columns
            if len(count) > capacity:
                count = pc.subtract(count, count.sort("descending")[capacity])
            summary = pa.table([phrase, count], schema=counts_schema).filter(
                pc.greater(count, 0)
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=counts_schema)

    critical = reviews.filter(is_critical() & isnotnull("review_content"))
    tokenized = critical.select(words(col("review_content")).alias("words"))
    summaries = tokenized.mapInArrow(summarise_partition, "phrase string, count bigint")
    counts = checkpoint(
        summaries.groupBy("phrase").agg(F.sum("count").alias("approx_count"))
    )
    # The null phrase is a sentinel row holding the total trigram count.
    total = counts.filter(isnull("phrase")).select("approx_count").scalar()
    return counts.dropna().filter(
        col("approx_count") >= total * (min_share - tolerance)
    )
