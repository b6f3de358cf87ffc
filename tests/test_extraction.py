"""Test field extraction rules on hand-written synthetic pages."""

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from surgery_atlas.functions import fields
from surgery_atlas.functions.pages import SEARCH_PREFIX_SETTING
from surgery_atlas.operators import extraction
from surgery_atlas.operators.extraction_losses import find_unparsed_values
from tests.support import site
from tests.support.tables import create_dataframe

CLEANING_CASES = {
    fields.parse_distance: {
        "0.4 miles away": 0.4,
        "12\u00a0miles away": 12.0,
        "1 mile away": None,
        "Less than 0.1 miles away": None,
        "NaN miles away": None,
        "0.4": None,
    },
    fields.parse_rating: {
        "Rated 1 star out of 5": 1,
        "Rated 10 stars": 10,
        "Rated 4.5 stars": None,
        "rated 3 stars": None,
        f"Rated {'9' * 30} stars": None,
    },
    fields.clean_review_title: {
        "\nReview titled\u00a0 Kind staff ": "Kind staff",
        "Review titled A Review titled B": "A B",
        "Review titled": "",
    },
    fields.parse_review_date: {
        "by A - Posted on 5 March 2024": date(2024, 3, 5),
        "by A - Posted on 05 MARCH 2024": date(2024, 3, 5),
        "by A - Posted on 5 Mar 2024": None,
        "by A - Posted on 31 February 2024": None,
        "by A - Posted on 1 May 0000": None,
    },
    fields.clean_review_content: {"\n\u00a0Two\nlines\u2003": "Two\nlines", " ": ""},
    fields.clean_review_response: {
        " Thank you. ": "Thank you.",
        "Oak Surgery HAS NOT YET REPLIED.\n": None,
        "Oak Surgery has not yet replied": "Oak Surgery has not yet replied",
        "": "",
    },
}


@pytest.mark.parametrize(
    "clean", CLEANING_CASES, ids=lambda function: function.__name__
)
def test_field_cleaning(spark, clean):
    cases = CLEANING_CASES[clean] | {None: None}
    texts = spark.range(1, numPartitions=1).select(
        explode(lit(list(cases))).alias("text")
    )
    assert dict(texts.select("text", clean(col("text"))).collect()) == cases


def extract_listings(spark, *pages):
    parsed = extraction.parse_search_pages(create_dataframe(spark, "site_pages", pages))
    return extraction.listing_rows(parsed)


def test_cards_require_name_and_link_but_not_id(spark):
    in_catchment = [
        site.card("G1", name=""),
        site.card("G2", address="1 High St<br>Exton", phone=""),
        site.card("G3", url=""),
    ]
    nearby = [site.card(None, address=None, phone="020 1"), site.card("G<b>2</b>")]
    listings = extract_listings(
        spark,
        site.page(site.SEARCH_URL + "A1", site.build_search_html(in_catchment, nearby)),
    )
    columns = ("position", "id", "address", "phone_number", "is_in_catchment")
    assert sorted(listings.select(*columns).collect()) == [
        (1, "G2", "1 High St", "", True),
        (2, None, None, "020 1", False),
        (3, "G2", "1 High St", None, False),
    ]


def test_session_config_overrides_search_url_prefix(spark, settings):
    settings({SEARCH_PREFIX_SETTING: "https://other.example/?q="})
    html = site.build_search_html([site.card("G1")])
    pages = site.page("https://other.example/?q=B2", html), site.page(
        site.SEARCH_URL + "A1", html
    )
    assert extract_listings(spark, *pages).select("postcode").collect() == [("B2",)]


def test_extracts_details(spark):
    hours = [
        ("Monday", "9am to 5pm"),
        ("Bank holiday", ""),
        ("MONDAY", "8am to&nbsp;  1pm<br>2pm to 6pm"),
        ("Monday", None),
    ]
    pages = [
        site.page(
            "a" + site.DETAILS_PATH,
            site.build_details_html("A <b>B</b>", "1 St,<br>Exton", "/w", hours),
        ),
        site.page("b" + site.DETAILS_PATH, "<p>Nothing here"),
    ]
    parsed = extraction.parse_details_pages(
        create_dataframe(spark, "site_pages", pages)
    )
    assert sorted(extraction.details_rows(parsed, keep=[]).collect()) == [
        ("", "", "", []),
        (
            "AB",
            "1 St,, Exton",
            "/w",
            [("monday", "8am to 1pm 2pm to 6pm"), ("bank holiday", "")],
        ),
    ]


def test_parses_body_with_invalid_utf8(spark):
    html = lit(site.build_details_html("Café &amp; Co").encode("latin-1")).cast(
        "string"
    )
    pages = create_dataframe(
        spark, "site_pages", [site.page(site.DETAILS_PATH, "")]
    ).withColumn("html", html)
    details = extraction.details_rows(extraction.parse_details_pages(pages))
    assert details.first()["name"] == "Caf\ufffd & Co"


def test_page_rejection_reasons(spark):
    cases = [
        (site.SEARCH_URL + "1", site.build_search_html(), 200, None),
        (site.SEARCH_URL + "2", site.build_search_html(), 404, "fetch"),
        (site.SEARCH_URL + "3", '<ol id="catchment_gps_list"></ol>', None, "parse"),
        (site.SEARCH_URL + site.REVIEWS_PATH, site.build_reviews_html(), 200, "parse"),
        ("a" + site.DETAILS_PATH, "", 301, None),
        (
            "b" + site.DETAILS_PATH,
            '<table id="table_0"><tr></table><tbody>',
            200,
            "parse",
        ),
        ("a" + site.REVIEWS_PATH, None, 200, "fetch"),
        ("b" + site.REVIEWS_PATH, '<ol class="nhsuk-list-trail">', 200, "parse"),
        ("help", None, 500, None),
    ]
    pages = create_dataframe(
        spark, "site_pages", [site.page(*case[:3]) for case in cases]
    )
    reasons = dict(extraction.rejected_pages(pages).select("url", "reason").collect())
    assert reasons == {url: reason for url, _, _, reason in cases if reason}


def test_groups_unparsed_values_by_text_pattern(spark):
    distances = ["0.4 miles away", "1 mile away", "2  mile away", "", None]
    items = [
        site.review_item("4.5", posted="5 Mar 2024"),
        site.review_item(4, posted="5 May 2024"),
    ]
    pages = [
        site.page(
            site.SEARCH_URL,
            site.build_search_html(site.card("G", distance=d) for d in distances),
        ),
        site.page(
            site.REVIEWS_PATH, site.build_reviews_html(*items, site.review_item())
        ),
    ]
    assert sorted(
        find_unparsed_values(create_dataframe(spark, "site_pages", pages)).collect()
    ) == [
        ("distance_miles", "# mile away", 2, site.SEARCH_URL),
        ("rating", "Rated #.# stars out of #", 1, site.REVIEWS_PATH),
        ("review_date", "Posted on # Mar #", 1, site.REVIEWS_PATH),
    ]
