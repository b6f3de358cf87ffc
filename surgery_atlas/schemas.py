"""Input table schemas and column lists shared across jobs."""

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKEND = WEEKDAYS[5:]
HOURS_COLUMNS = tuple(f"opening_times_{day}" for day in WEEKDAYS)

LISTING_FIELDS = (
    "id",
    "name",
    "nhs_url",
    "address",
    "phone_number",
    "distance_miles",
    "is_in_catchment",
)
CONTACT_FIELDS = ("name", "address", "website")
# Natural key for reviews, which have no source id. Excludes the reply, which can be added later.
REVIEW_KEY_FIELDS = ("rating", "review_title", "review_date", "review_content")
REVIEW_FIELDS = (*REVIEW_KEY_FIELDS, "review_response")
METRIC_COLUMNS = ("num_reviews", "avg_rating", "min_rating", "max_rating")
SUMMARY_COLUMNS = (*LISTING_FIELDS, "website", *HOURS_COLUMNS, *METRIC_COLUMNS)

LISTING_SCHEMA = (
    "id string, name string, nhs_url string, address string, phone_number string, "
    "distance_miles double, is_in_catchment boolean"
)
REVIEW_SCHEMA = (
    "rating bigint, review_title string, review_date date, review_content string, "
    "review_response string"
)
HOURS_SCHEMA = ", ".join(f"{column} string" for column in HOURS_COLUMNS)
METRIC_SCHEMA = (
    "num_reviews bigint, avg_rating double, min_rating bigint, max_rating bigint"
)
SUMMARY_SCHEMA = f"{LISTING_SCHEMA}, website string, {HOURS_SCHEMA}, {METRIC_SCHEMA}"
RESPONSE_SCHEMA = "url string, html string, status int, fetched_at timestamp"

TABLE_SCHEMAS = {
    "postcode_requests": "request_id bigint, postcode string, requested_at timestamp",
    "site_pages": RESPONSE_SCHEMA,
    "page_refetches": f"fetch_id bigint, {RESPONSE_SCHEMA}",
    "raw_files": "file_name string, body string, modified_at timestamp",
    "saved_listings": f"postcode string, position int, {LISTING_SCHEMA}",
    "saved_details": (
        "id string, name string, address string, website string, "
        "opening_times array<struct<day: string, hours: string>>"
    ),
    "saved_reviews": f"row_id bigint, id string, {REVIEW_SCHEMA}, collected_at timestamp",
    "pages": "page_id bigint, url string, html string",
}
