"""Queries over the ratings, replies and text of saved reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.operators import ratings, review_text
from surgery_atlas.plans.shared_sql import CATCHMENTS_CTE, REQUESTS_CTE
from surgery_atlas.sources.tables import read_table, read_tables


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_reviews")


def latest_review_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the latest copy, so repeated runs don't inflate the metrics."""
    return ratings.deduplicate_reviews(_read_reviews(spark, data_dir))


LATEST_REVIEW_COPIES_SQL = """
SELECT row_id, id, rating, review_date, review_response, count(*) OVER copies AS num_copies,
       min(collected_at) OVER copies AS first_collected_at,
       max(collected_at) OVER copies AS last_collected_at
FROM saved_reviews WHERE id IS NOT NULL
WINDOW copies AS (PARTITION BY id, rating, review_title, review_date, review_content)
QUALIFY row_number() OVER (copies ORDER BY collected_at DESC, row_id DESC) = 1
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star counts, median and standard deviation of each surgery's ratings."""
    return ratings.rating_distribution(_read_reviews(spark, data_dir))


RATING_DISTRIBUTION_SQL = """
SELECT id, count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS num_out_of_range,
       count(*) FILTER (rating IS NULL) AS num_unrated,
       median(rating) FILTER (rating BETWEEN 1 AND 5) AS median_rating,
       stddev_samp(rating) FILTER (rating BETWEEN 1 AND 5) AS stddev_rating
FROM saved_reviews WHERE id IS NOT NULL GROUP BY id
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surgery's monthly, trailing 12-month and prior-year average ratings."""
    return ratings.monthly_trend(_read_reviews(spark, data_dir))


MONTHLY_RATING_TREND_SQL = """
WITH dated AS (
    SELECT id, rating, date_trunc('month', review_date)::DATE AS month FROM saved_reviews
    WHERE id IS NOT NULL AND review_date IS NOT NULL),
aged AS (
    SELECT m.*, rating, date_diff('month', r.month, m.month) AS age
    FROM (SELECT DISTINCT id, month FROM dated) m JOIN dated r USING (id))
SELECT id, month, count(*) FILTER (age = 0) AS num_reviews,
       avg(rating) FILTER (age = 0) AS avg_rating,
       count(rating) FILTER (age BETWEEN 0 AND 11) AS trailing_ratings,
       avg(rating) FILTER (age BETWEEN 0 AND 11) AS trailing_avg,
       avg(rating) FILTER (age BETWEEN 12 AND 23) AS prior_year_avg
FROM aged GROUP BY 1, 2
"""


def reply_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surgery's reply rate, overall and by rating band, and its most common reply."""
    return ratings.reply_behaviour(_read_reviews(spark, data_dir))


REPLY_BEHAVIOUR_SQL = """
WITH replies AS (
    SELECT id, rating, nullif(review_response, '') AS reply, (reply IS NOT NULL)::INT AS answered,
           count(reply) OVER (PARTITION BY id, reply) AS uses
    FROM saved_reviews WHERE id IS NOT NULL)
SELECT id, count(*) AS num_reviews, count(reply) AS num_answered, avg(answered) AS reply_rate,
       avg(answered) FILTER (rating IN (1, 2)) AS low_reply_rate,
       avg(answered) FILTER (rating IN (4, 5)) AS high_reply_rate,
       count(DISTINCT reply) AS num_distinct_replies,
       first(reply ORDER BY uses DESC, reply) AS top_reply, max(uses) AS top_reply_count
FROM replies GROUP BY id
"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a surgery's daily review count relative to the previous 90 days."""
    return ratings.detect_review_bursts(_read_reviews(spark, data_dir))


REVIEW_BURSTS_SQL = """
WITH busy AS (
    SELECT id, review_date FROM saved_reviews WHERE review_date IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5),
aged AS (
    SELECT b.*, rating, b.review_date - r.review_date AS age
    FROM busy b JOIN saved_reviews r USING (id))
SELECT id, review_date, count(*) FILTER (age = 0) AS num_reviews,
       count(*) FILTER (age BETWEEN 1 AND 90) AS prior_reviews,
       avg(rating) FILTER (age = 0) AS avg_rating, avg(rating) FILTER (age <> 0) AS other_days_avg
FROM aged GROUP BY 1, 2 HAVING 9 * num_reviews >= prior_reviews
"""


def rating_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time metrics for each request from the reviews collected by then."""
    tables = read_tables(
        spark, data_dir, "postcode_requests", "saved_listings", "saved_reviews"
    )
    return ratings.metrics_at_request_time(*tables)


RATING_AT_REQUEST_TIME_SQL = f"""
WITH {REQUESTS_CTE}, {CATCHMENTS_CTE}
SELECT request_id, c.id, count(row_id) AS num_reviews, coalesce(avg(rating), 0) AS avg_rating,
       coalesce(min(rating), 0) AS min_rating, coalesce(max(rating), 0) AS max_rating
FROM requests JOIN catchments c USING (postcode)
LEFT JOIN saved_reviews r ON r.id = c.id AND collected_at <= requested_at
GROUP BY 1, 2
"""


def copied_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review text duplicated across surgeries, which suggests a coordinated campaign."""
    return review_text.copied_reviews(_read_reviews(spark, data_dir))


COPIED_REVIEWS_SQL = r"""
SELECT min(row_id) AS first_row_id,
       trim(regexp_replace(lower(review_content), '[ \t\r\n]+', ' ', 'g'), ' ') AS simple_text,
       count(*) AS num_reviews, count(DISTINCT id) AS num_surgeries, min(review_date) AS first_date,
       max(review_date) AS last_date, avg(rating) AS avg_rating
FROM saved_reviews WHERE id IS NOT NULL AND length(simple_text) >= 100
GROUP BY simple_text HAVING num_surgeries >= 2
"""


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terms by their lift in low-rated reviews relative to high-rated ones."""
    return review_text.complaint_terms(_read_reviews(spark, data_dir))


COMPLAINT_TERMS_SQL = r"""
WITH judged AS (
    SELECT row_id, rating < 3 AS low, review_content,
           count(*) FILTER (rating < 3) OVER () AS all_low,
           count(*) FILTER (rating > 3) OVER () AS all_high
    FROM saved_reviews WHERE rating IN (1, 2, 4, 5) AND review_content IS NOT NULL),
terms AS (
    SELECT DISTINCT row_id, low, all_low, all_high,
           unnest(regexp_extract_all(lower(review_content), '\p{L}+')) AS term
    FROM judged)
SELECT term, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews,
       ((low_reviews + 1) / (all_low + 2)) / ((high_reviews + 1) / (all_high + 2)) AS low_lift
FROM terms GROUP BY term, all_low, all_high HAVING count(*) >= 10
"""


def review_theme_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews mentioning each theme per surgery, with their average rating."""
    return review_text.theme_mentions(_read_reviews(spark, data_dir))


_THEME_ROWS = ", ".join(
    f"('{name}', {list(words)})" for name, words in review_text.THEMES.items()
)
REVIEW_THEME_MENTIONS_SQL = rf"""
WITH worded AS (
    SELECT id, rating, count(*) OVER (PARTITION BY id) AS total,
           regexp_extract_all(lower(concat(review_title, ' ', review_content)), '\pL+') AS words
    FROM saved_reviews WHERE id IS NOT NULL)
SELECT id, theme, count(*) AS num_mentions, count(*) / total AS share, avg(rating) AS avg_rating
FROM worded JOIN (VALUES {_THEME_ROWS}) AS themes(theme, keywords) ON list_has_any(words, keywords)
GROUP BY id, theme, total
"""


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word trigrams in low-rated reviews, with approximate counts."""
    return review_text.frequent_phrases(_read_reviews(spark, data_dir))
