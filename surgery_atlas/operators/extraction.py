"""Extract listings, contact details, opening times and reviews from stored responses.

The ``parse_*`` functions take responses (``url``, ``html``, ``status`` and any other columns),
filter them by page kind and replace the HTML with the extracted elements. They add a ``reason``
column: 'fetch' or 'parse' for rejected pages, otherwise null. The ``*_rows`` functions convert the
result to typed records, so a job that needs both records and rejects parses each page only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    transform,
    when,
)

from surgery_atlas.functions import fields as clean
from surgery_atlas.functions.hours import deduplicate_by_day
from surgery_atlas.functions.pages import (
    is_page_kind,
    is_ok,
    page_kind,
    extract_search_postcode,
)
from surgery_atlas.operators.markup import (
    Field,
    Selector,
    attribute,
    element,
    nodes,
    presence,
    records,
    select_fields,
    text,
)
from surgery_atlas.schemas import REVIEW_FIELDS

# Search page selectors, and the screen-reader label that precedes each value on a result card.
CATCHMENT_LIST = element("ol", id="catchment_gps_list")
NEARBY_LIST = element("ol", id="non_catchment_gps_list")
CARD = element("li", css_class="results__item")
CARD_LINK = (
    element("h2", css_class="results__name"),
    element("a", css_class="nhsapp-open-in-webview"),
)
CARD_FIELDS = {
    "id": nodes(element("p", id_pattern="item_id_")),
    "name": nodes(*CARD_LINK),
    "nhs_url": attribute("href", *CARD_LINK),
    "address": nodes(element("p", id_pattern="address_")),
    "phone_number": nodes(element("p", id_pattern="phone_")),
    "distance": nodes(element("p", id_pattern="distance_")),
}
CARD_LABELS = {
    "name": "navigates to more detail for",
    "address": "Address for this organisation is",
    "phone_number": "Phone number for this organisation is",
    "distance": "This organisation is",
}

# Details page selectors.
HOURS_TABLE = element("table", id="table_0")
HOURS_BODY = (HOURS_TABLE, element("tbody"))
HOURS_CELLS = {"day": nodes(element("th")), "hours": nodes(element("td"))}
DETAILS_FIELDS = {
    "name": nodes(element("h2", css_class="nhsuk-caption-xl")),
    "address": nodes(element("address", id="address_panel_address")),
    "website": attribute("href", element("a", id="contact_info_panel_website_link")),
    "hours_rows": records(HOURS_BODY, element("tr"), HOURS_CELLS),
}

# Reviews page selectors.
REVIEW_LIST = element("ol", css_class="nhsuk-list")
REVIEW_ELEMENTS = {
    "rating": element("p", id_pattern=r"star-rating-\d+"),
    "review_title": element("h3", css_class="nhsuk-body-l"),
    "review_date": element("p", only_text=r"by .* - Posted on"),
    "review_content": element("p", css_class="comment-text"),
    "review_response": element("div", aria_label="Organisation review response"),
}

_REVIEW_CLEANERS = {
    "rating": clean.parse_rating,
    "review_title": clean.clean_review_title,
    "review_date": clean.parse_review_date,
    "review_content": clean.clean_review_content,
    "review_response": clean.clean_review_response,
}
_PRESENCE_CHECKS = {
    "has_catchment_list": presence(CATCHMENT_LIST),
    "has_nearby_list": presence(NEARBY_LIST),
    "has_hours_table": presence(HOURS_TABLE),
    "has_hours_body": presence(*HOURS_BODY),
    "has_review_list": presence(REVIEW_LIST),
}


def _parse_responses(responses: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Extract ``fields`` from successful responses and set ``reason`` for rejected pages."""
    body = when(is_ok(), make_valid_utf8("html"))
    fetched = responses.withColumns(
        {"page_kind": page_kind(), "is_ok": is_ok(), "html": body}
    )
    kind = col("page_kind")
    has_required_elements = (
        when(kind == "search", col("has_catchment_list") & col("has_nearby_list"))
        .when(kind == "details", col("has_hours_body") | ~col("has_hours_table"))
        .otherwise(col("has_review_list"))
    )
    reason = when(~col("is_ok"), "fetch").when(~has_required_elements, "parse")
    parsed = select_fields(fetched, {**fields, **_PRESENCE_CHECKS})
    return parsed.withColumn("reason", reason).drop("is_ok", *_PRESENCE_CHECKS)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages that have no rejection reason."""
    return parsed.filter(isnull("reason"))


def rejected_pages(responses: DataFrame) -> DataFrame:
    """Return directory pages with a failed fetch or without the elements their kind requires."""
    directory_pages = responses.select("url", "html", "status").filter(
        page_kind() != "other"
    )
    rejects = _parse_responses(directory_pages, {}).filter(isnotnull("reason"))
    return rejects.select("url", "page_kind", "status", "reason")


def _explode_items(
    pages: DataFrame, keep: Sequence[Column | str], items: Column
) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with a 1-based ``item_no`` within each page."""
    exploded = pages.select(*keep, posexplode(items).alias("item_no", "item"))
    return exploded.withColumn("item_no", col("item_no") + 1)


def extract_records(
    pages: DataFrame, container: Selector, item: Selector, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract one row per item in each page's first matching container.

    Each row has ``item_no`` and the first match for each field. Accepts any DataFrame with an
    ``html`` column and preserves the other columns.
    """
    keep = pages.drop("html").columns
    parsed = select_fields(pages, {"items": records([container], item, fields)})
    return _explode_items(parsed, keep, col("items")).select(*keep, "item_no", "item.*")


def parse_search_pages(responses: DataFrame) -> DataFrame:
    """Extract the cards from both result lists, rejecting pages that are missing either list."""
    list_fields = {
        "catchment_cards": records([CATCHMENT_LIST], CARD, CARD_FIELDS),
        "nearby_cards": records([NEARBY_LIST], CARD, CARD_FIELDS),
    }
    return _parse_responses(responses.filter(is_page_kind("search")), list_fields)


def card_value(card: Column, field: str) -> Column:
    """Return the text that follows the field's label on a parsed card."""
    return clean.first_unlabelled_text(card[field], CARD_LABELS[field])


def _tag_catchment(cards_col: str, is_in_catchment: bool) -> Column:
    flag = lit(is_in_catchment)
    return transform(cards_col, lambda card: card.withField("is_in_catchment", flag))


def all_cards() -> Column:
    """Concatenate a parsed search page's result lists, adding ``is_in_catchment`` to each card."""
    return concat(
        _tag_catchment("catchment_cards", True), _tag_catchment("nearby_cards", False)
    )


def is_listing(card: Column) -> Column:
    """Check whether a parsed card has a name and a link. The id is optional."""
    return (card_value(card, "name") != "") & (card["nhs_url"] != "")


def has_listings() -> Column:
    """Check whether a parsed search page contains at least one valid listing."""
    return coalesce(exists(all_cards(), is_listing), lit(False))


def _listing_values(card: Column) -> list[Column]:
    return [
        clean.join_text_nodes(card["id"]).alias("id"),
        card_value(card, "name").alias("name"),
        card["nhs_url"].alias("nhs_url"),
        card_value(card, "address").alias("address"),
        card_value(card, "phone_number").alias("phone_number"),
        clean.parse_distance(card_value(card, "distance")).alias("distance_miles"),
        card["is_in_catchment"].alias("is_in_catchment"),
    ]


def page_listings() -> Column:
    """Return a parsed search page's listings as an array of typed structs."""
    return transform(
        F.filter(all_cards(), is_listing),
        lambda card, index: struct(
            (index + 1).alias("position"), *_listing_values(card)
        ),
    )


def listing_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per card with a name and link, numbered in page order, catchment first."""
    postcode = extract_search_postcode().alias("postcode")
    cards = _explode_items(
        filter_accepted(parsed), [postcode, *keep], F.filter(all_cards(), is_listing)
    )
    position = col("item_no").alias("position")
    return cards.select("postcode", position, *_listing_values(col("item")), *keep)


def parse_details_pages(responses: DataFrame) -> DataFrame:
    """Extract contact details and hours, rejecting pages whose hours table has no body."""
    return _parse_responses(responses.filter(is_page_kind("details")), DETAILS_FIELDS)


def _has_both_cells(row: Column) -> Column:
    return row.day.isNotNull() & row.hours.isNotNull()


def _hours_entry(row: Column) -> Column:
    day = clean.normalize_day(row.day)
    hours = clean.normalize_hours(row.hours)
    return struct(day.alias("day"), hours.alias("hours"))


def clean_details(parsed: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Return cleaned ``name``, ``address``, ``website`` and nested ``opening_times`` per page."""
    hours_rows = F.filter(coalesce("hours_rows", array()), _has_both_cells)
    details = parsed.select(
        *keep,
        clean.empty_if_absent(clean.join_text_nodes(col("name"))).alias("name"),
        clean.empty_if_absent(clean.join_address_lines(col("address"))).alias(
            "address"
        ),
        clean.empty_if_absent(col("website")).alias("website"),
        transform(hours_rows, _hours_entry).alias("opening_times"),
    )
    return details.withColumn("opening_times", deduplicate_by_day(col("opening_times")))


def details_rows(
    parsed: DataFrame, keep: Sequence[Column | str] = ("url",)
) -> DataFrame:
    """Return one record per accepted page, even if all of its fields are missing."""
    return clean_details(filter_accepted(parsed), keep)


def parse_review_pages(
    responses: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Extract ``fields`` from each review list item, rejecting pages without a review list."""
    selected_fields = {field: text(REVIEW_ELEMENTS[field]) for field in fields}
    items = records([REVIEW_LIST], element("li"), selected_fields)
    return _parse_responses(
        responses.filter(is_page_kind("reviews")), {"review_items": items}
    )


def review_values(item: Column, fields: Sequence[str] = REVIEW_FIELDS) -> list[Column]:
    """Return the cleaned, typed fields for one element of ``review_items``."""
    return [_REVIEW_CLEANERS[field](item[field]).alias(field) for field in fields]


def page_reviews(fields: Sequence[str] = REVIEW_FIELDS) -> Column:
    """Return a parsed page's reviews as an array of typed structs."""
    return transform("review_items", lambda item: struct(*review_values(item, fields)))


def review_rows(
    parsed: DataFrame, keep: Sequence[Column | str] = ("url",)
) -> DataFrame:
    """Return one row of parsed fields per list item, including items that contain no review."""
    items = _explode_items(parsed, keep, col("review_items"))
    fields = items.schema["item"].dataType.names
    return items.select("*", *review_values(col("item"), fields)).drop("item")
