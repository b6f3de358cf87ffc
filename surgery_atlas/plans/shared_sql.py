"""SQL fragments shared by the ``*_SQL`` statements of several queries."""

from surgery_atlas.functions.pages import SEARCH_PREFIX
from surgery_atlas.schemas import WEEKDAYS

IS_OK_EXPR = "(html IS NOT NULL AND coalesce(status, 200) NOT BETWEEN 400 AND 599)"
PAGE_KIND_EXPR = f"""CASE WHEN starts_with(url, '{SEARCH_PREFIX}') THEN 'search'
    WHEN ends_with(url, '/contact-details-and-opening-times') THEN 'details'
    WHEN ends_with(url, '/ratings-and-reviews') THEN 'reviews' ELSE 'other' END"""
SURGERY_PAGES = """(VALUES ('details', '/contact-details-and-opening-times'),
    ('reviews', '/ratings-and-reviews')) AS kinds(page_kind, suffix)"""
DAYS = f"(SELECT unnest({list(WEEKDAYS)}) AS day) AS days"
WEEKDAY_HOURS_EXPRS = ", ".join(
    f"list_filter(opening_times, lambda e: e.day = '{day}')[-1].hours AS opening_times_{day}"
    for day in WEEKDAYS
)

REQUESTS_CTE = """requests AS (
    SELECT DISTINCT request_id, replace(postcode, ' ', '') AS postcode, requested_at,
           make_timestamp(epoch_us(requested_at)) AS utc
    FROM postcode_requests)"""
FETCHES_CTE = """fetches AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM page_refetches)"""
DEDUPED_LISTINGS_CTE = """kept AS (
    SELECT * FROM saved_listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY postcode, id ORDER BY position) = 1)"""
CATCHMENTS_CTE = """catchments AS (
    SELECT DISTINCT postcode, id FROM saved_listings WHERE is_in_catchment AND id IS NOT NULL)"""
UNIQUE_DETAILS_CTE = """sole_details AS (
    SELECT * FROM saved_details WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1)"""
METRICS_CTE = """metrics AS (
    SELECT id, count(*) AS num_reviews, count(rating) AS num_ratings, sum(rating) AS rating_sum,
           sum(rating) / count(rating) AS avg_rating, min(rating) AS min_rating,
           max(rating) AS max_rating
    FROM saved_reviews WHERE id IS NOT NULL GROUP BY id)"""
