"""Streaming queries that answer postcode requests and join them to the fetches they trigger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    min_by,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from surgery_atlas.functions.pages import is_page_kind, is_ok, extract_search_postcode
from surgery_atlas.functions.times import epoch_hour
from surgery_atlas.operators.listings import nearness
from surgery_atlas.operators.requests import (
    normalize_postcodes,
    filter_nonempty_postcodes,
)
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.sources.versions import append_version, read_appended
from surgery_atlas.streaming.deduplication import deduplicate_stream
from surgery_atlas.streaming.sinks import (
    read_upserted,
    start,
    upsert_batch,
    fan_out_batch,
)
from surgery_atlas.workspace import stage

_MICROS_PER_SECOND = 1_000_000


def answer_requests(
    requests: DataFrame, listings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append one answer per request to ``<output>/request_answers``, using the saved listings.

    Postcodes without listings are upserted into ``<output>/collection_queue``.
    """
    postcode_stats = listings.groupBy("postcode").agg(
        count("*").alias("num_listings"),
        count_if("is_in_catchment").alias("num_in_catchment"),
        min_by("name", when(col("is_in_catchment"), nearness())).alias("nearest_name"),
    )
    staged_stats = stage(
        postcode_stats.filter(col("postcode") != ""), "postcode-answers"
    )
    outcome = (
        when(isnotnull("num_listings"), "saved")
        .when(col("postcode") != "", "queued")
        .otherwise("invalid")
    )

    # Join inside foreachBatch, where adaptive query execution can split skewed partitions.
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers = skew_join(batch_df, staged_stats, ["postcode"]).select(
            "request_id",
            "postcode",
            outcome.alias("outcome"),
            *staged_stats.columns[1:],
        )
        queued = (
            answers.filter(col("outcome") == "queued").select("postcode").distinct()
        )
        fan_out_batch(
            batch_df,
            partial(
                append_version, answers.fillna(0), f"{output}/request_answers", batch_id
            ),
            partial(
                upsert_batch,
                queued,
                batch_id,
                f"{output}/collection_queue",
                ["postcode"],
            ),
        )

    unique_requests = deduplicate_stream(
        normalize_postcodes(requests).select("request_id", "postcode"), "request_id"
    )
    return start(
        unique_requests.writeStream.foreachBatch(write_batch),
        output,
        "request_answers",
        interval,
    )


def stored_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the answers written by ``answer_requests``."""
    return read_appended(spark, f"{output}/request_answers")


def stored_queue(spark: SparkSession, output: str) -> DataFrame:
    """Read the postcodes queued by ``answer_requests``, for use as input to a collection job."""
    return read_upserted(spark, f"{output}/collection_queue", ["postcode"])


def match_requests_to_fetches(
    requests: DataFrame, fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Join each request to the fetches of its search page within the following hour.

    Matches are appended to ``<output>/fetch_delays``. The join key is postcode and hour bucket,
    which spreads a hot postcode over many keys and keeps state lookups cheap. Each fetch is
    replicated into its own hour bucket and the previous one.
    """
    valid_requests = filter_nonempty_postcodes(requests).select(
        "request_id", "postcode", "requested_at"
    )
    searches = fetches.filter(is_page_kind("search")).select(
        "fetch_id",
        extract_search_postcode().alias("postcode"),
        "fetched_at",
        is_ok().alias("is_ok"),
    )
    fetch_hour = epoch_hour("fetched_at")
    valid_requests = deduplicate_stream(valid_requests, "request_id").withColumn(
        "hour", epoch_hour("requested_at")
    )
    searches = deduplicate_stream(searches, "fetch_id")
    searches = searches.withColumn("hour", explode(array(fetch_hour - 1, fetch_hour)))

    delay_micros = unix_micros("fetched_at") - unix_micros("requested_at")
    delay_seconds = floor(delay_micros / _MICROS_PER_SECOND).alias("delay_seconds")
    matches = (
        valid_requests.join(searches, ["postcode", "hour"])
        .filter(delay_micros.between(0, 3600 * _MICROS_PER_SECOND))
        .select("request_id", "fetch_id", "postcode", delay_seconds, "is_ok")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_version(batch_df, f"{output}/fetch_delays", batch_id)

    return start(
        matches.writeStream.foreachBatch(write_batch), output, "fetch_delays", interval
    )


def stored_fetch_delays(spark: SparkSession, output: str) -> DataFrame:
    """Read the fetch delays written by ``match_requests_to_fetches``."""
    return read_appended(spark, f"{output}/fetch_delays")
