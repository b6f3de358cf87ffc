"""Test queries against hand-computed results for a small synthetic dataset and empty tables."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from surgery_atlas.schemas import WEEKDAYS
from tests.support import site
from tests.support.catalogue import QUERIES
from tests.support.site import DETAILS_PATH, REVIEWS_PATH, SEARCH_URL, at, link
from tests.support.tables import assert_same_rows, collect_rows, write_tables

# Hour 0 is the start of a Monday in June; this offset falls in April.
STALE_OFFSET_HOURS = -1000
P, Q, R = "AB11AA", "AB12BB", "AB21CC"
DUPLICATED_TEXT = "x" * 98 + " y"


def request(request_id, postcode, hours):
    return {"request_id": request_id, "postcode": postcode, "requested_at": at(hours)}


def build_raw_file_row(name, body, hours):
    return {"file_name": name, "body": body, "modified_at": at(hours)}


def review(row_id, surgery_id, rating, posted, content=None, reply=None, hours=0):
    extra_fields = {
        "review_content": content,
        "review_response": reply,
        "collected_at": at(hours),
    }
    return site.review(row_id, surgery_id, rating, review_date=posted, **extra_fields)


INPUT_TABLES = {
    "saved_listings": [
        site.listing(P, 1, "G1", distance_miles=1.0, phone_number="020 1234 567"),
        site.listing(P, 2, "G2", distance_miles=1.0, phone_number="0201234567"),
        site.listing(P, 3, "G1", distance_miles=0.1, address=""),
        site.listing(Q, 1, "G3", distance_miles=0.5, is_in_catchment=False),
        site.listing(Q, 2, "G1", distance_miles=2.0, address=None),
        site.listing(R, 1, None, nhs_url=link("G3"), is_in_catchment=False),
    ],
    "saved_details": [
        site.details(
            "G1",
            opening_times=[("monday", "7am to 1pm 2pm to 7pm"), ("sunday", "Closed")],
        ),
        site.details(
            "G2",
            website="https://WWW.oak.example/a",
            opening_times=[("monday", "12pm to 2pm"), ("saturday", "9am to 10:30am")],
        ),
        site.details("G9", website="http://oak.example:80"),
        site.details(None),
    ],
    "saved_reviews": [
        review(1, "G1", 1, date(2023, 1, 31), DUPLICATED_TEXT, "Sorry", hours=1),
        review(2, "G1", 1, date(2023, 1, 31), DUPLICATED_TEXT, None, hours=1),
        review(3, "G1", 4, date(2024, 1, 1), "", "Thanks"),
        review(4, "G1", 10, date(2023, 12, 9), None, ""),
        review(5, "G2", None, None, f" {DUPLICATED_TEXT.upper().replace(' ', '\r\n')}"),
        review(6, "G8", 5, None, hours=2),
    ],
    "postcode_requests": [
        *[request(1, "AB1 1AA", 13)] * 2,
        request(2, P, 12.5),
        request(3, Q, 19),
        request(4, "ab11aa", 9),
        request(5, None, 9),
    ],
    "site_pages": [
        site.page(link("G1") + DETAILS_PATH, "é", None, STALE_OFFSET_HOURS),
        site.page(link("G1") + REVIEWS_PATH, "old", 200, STALE_OFFSET_HOURS),
        site.page(link("G2") + DETAILS_PATH, None, 200, 1),
        site.page(link("G2") + REVIEWS_PATH, "busy", 503, 2),
        site.page("elsewhere", "", 200, 3),
    ],
    "page_refetches": [
        site.page(link("G1") + REVIEWS_PATH, "new", fetch_id=1),
        site.page(link("G3") + DETAILS_PATH, "new", fetch_id=2),
        site.page(link("G3") + REVIEWS_PATH, "gone", 404, fetch_id=3),
    ],
    "raw_files": [
        build_raw_file_row(f"{P}_gp_surgeries.csv", "é", 1),
        build_raw_file_row(f"{P}_surgery_details.json", "", 3),
        build_raw_file_row(f"{P}_surgery_reviews.json", "[ ]", 2),
        build_raw_file_row(f"{Q}_gp_surgeries.csv", "i", 4),
        build_raw_file_row(f"{Q}_gp_surgeries.csv.bak", "id", 5),
    ],
}

EXPECTED_OPEN_DAY_STATS = {
    (P, "monday"): (2, 720, 1, 420, 1140),
    (P, "saturday"): (1, 90, 1, 540, 630),
    (Q, "monday"): (1, 660, 2, 420, 1140),
}
EXPECTED = {
    "select_postcode_files": [
        (P, 2, 2, 0, 3, True, at(3)),
        (Q, 1, 1, None, None, False, at(4)),
        ("ab11aa", 1, None, None, None, False, None),
    ],
    "resolve_linked_pages": [
        (link("G1") + DETAILS_PATH, "details", "ok", at(STALE_OFFSET_HOURS), 3, 2),
        (link("G1") + REVIEWS_PATH, "reviews", "ok", at(STALE_OFFSET_HOURS), 3, 2),
        (link("G2") + DETAILS_PATH, "details", "failed", at(1), 1, 1),
        (link("G2") + REVIEWS_PATH, "reviews", "failed", at(2), 1, 1),
        (link("G3") + DETAILS_PATH, "details", "missing", None, 2, 2),
        (link("G3") + REVIEWS_PATH, "reviews", "missing", None, 2, 2),
    ],
    "refetch_plan": [
        (link("G1") + DETAILS_PATH, "details", at(STALE_OFFSET_HOURS), 3, 2),
        (link("G2") + DETAILS_PATH, "details", None, 2, 1),
        (link("G2") + REVIEWS_PATH, "reviews", None, 2, 1),
        (link("G3") + REVIEWS_PATH, "reviews", None, 1, 1),
        (SEARCH_URL + "ab11aa", "search", None, 1, 1),
    ],
    "page_store_inventory": [
        ("details", 200, 2, 1, 2, 2, at(STALE_OFFSET_HOURS), at(1)),
        ("reviews", 200, 1, 0, 3, 3, at(STALE_OFFSET_HOURS), at(STALE_OFFSET_HOURS)),
        ("reviews", 503, 1, 0, 4, 4, at(2), at(2)),
        ("other", 200, 1, 0, 0, 0, at(3), at(3)),
    ],
    "orphan_records": [("G9", 1, 0, None), (None, 1, 0, None), ("G8", 0, 1, at(2))],
    "field_completeness": [
        ("saved_listings", "id", 6, 1, 0, 3, 2),
        ("saved_listings", "name", 6, 0, 0, 1, 11),
        ("saved_listings", "nhs_url", 6, 0, 0, 3, 35),
        ("saved_listings", "address", 6, 1, 1, 2, 9),
        ("saved_listings", "phone_number", 6, 4, 0, 2, 12),
        ("saved_details", "id", 4, 1, 0, 3, 2),
        ("saved_details", "name", 4, 0, 0, 1, 11),
        ("saved_details", "address", 4, 0, 0, 1, 9),
        ("saved_details", "website", 4, 0, 2, 3, 25),
        ("saved_reviews", "id", 6, 0, 0, 3, 2),
        ("saved_reviews", "review_title", 6, 6, 0, 0, None),
        ("saved_reviews", "review_content", 6, 2, 1, 3, 102),
        ("saved_reviews", "review_response", 6, 3, 1, 3, 6),
    ],
    "weekly_opening_hours": [
        ("G1", 1, 660, 60, 30, 0, 60),
        ("G2", 2, 210, 0, 0, 90, 0),
        ("G9", 0, 0, 0, 0, 0, 0),
    ],
    "open_at_request_time": [
        (1, P, 2, 1, "G2", 1.0),
        (2, P, 2, 2, "G1", 1.0),
        (3, Q, 1, 0, None, None),
        (4, "ab11aa", 0, 0, None, None),
        (5, None, 0, 0, None, None),
    ],
    "postcode_hours_coverage": [
        (
            postcode,
            day,
            *EXPECTED_OPEN_DAY_STATS.get((postcode, day), (0, 0, 0, None, None)),
        )
        for postcode in (P, Q, R)
        for day in WEEKDAYS
    ],
    "nearest_surgeries": [
        (P, 1, "G1", "Oak Surgery", 1.0, 4, 4.0),
        (P, 2, "G2", "Oak Surgery", 1.0, 1, None),
        (Q, 1, "G1", "Oak Surgery", 2.0, 4, 4.0),
    ],
    "postcode_access_profile": [
        (P, 3, 2, 2, 2, 1.0, 1.0, 4, 4.0),
        (Q, 2, 2, 1, 1, 0.5, 2.0, 4, 4.0),
        (R, 1, 0, 0, 0, None, None, 0, None),
    ],
    "district_rollup": [
        ("district", "AB1", 2, 0, 3, 5, 4.0),
        ("district", "AB2", 1, 1, 0, 0, None),
        ("area", "AB", 3, 1, 3, 5, 4.0),
        ("all", "", 3, 1, 3, 5, 4.0),
    ],
    "closure_impact": [("G1", 2, 1, 2, 0.0, 0.0), ("G2", 1, 0, 0, None, None)],
    "surgery_demand": [
        ("G1", date(2025, 6, 1), 3, 2, 3, 2.0),
        ("G2", date(2025, 6, 1), 2, 1, 2, 1.0),
        ("G3", date(2025, 6, 1), 1, 1, 0, 0.0),
    ],
    "catchment_overlap": [("G1", "G2", 2, 1, 1, 0.5)],
    "practice_groups": [
        ("G1", "G1", 3),
        ("G2", "G1", 3),
        ("G9", "G1", 3),
        ("G3", "G3", 1),
    ],
    "rating_versus_neighbours": [
        ("G1", 4.0, 1, 0, None, 0),
        ("G2", None, 1, 1, 4.0, None),
    ],
    "latest_review_copies": [
        (2, "G1", 1, date(2023, 1, 31), None, 2, at(1), at(1)),
        (3, "G1", 4, date(2024, 1, 1), "Thanks", 1, at(), at()),
        (4, "G1", 10, date(2023, 12, 9), "", 1, at(), at()),
        (5, "G2", None, None, None, 1, at(), at()),
        (6, "G8", 5, None, None, 1, at(2), at(2)),
    ],
    "rating_distribution": [
        ("G1", 2, 0, 0, 1, 0, 1, 0, 1.0, math.sqrt(3)),
        ("G2", 0, 0, 0, 0, 0, 0, 1, None, None),
        ("G8", 0, 0, 0, 0, 1, 0, 0, 5.0, None),
    ],
    "monthly_rating_trend": [
        ("G1", date(2023, 1, 1), 2, 1.0, 2, 1.0, None),
        ("G1", date(2023, 12, 1), 1, 10.0, 3, 4.0, None),
        ("G1", date(2024, 1, 1), 1, 4.0, 2, 7.0, 1.0),
    ],
    "reply_behaviour": [
        ("G1", 4, 2, 0.5, 0.5, 1.0, 2, "Sorry", 1),
        ("G2", 1, 0, 0.0, None, None, 0, None, 0),
        ("G8", 1, 0, 0.0, None, 0.0, 0, None, 0),
    ],
    "copied_reviews": [
        (1, DUPLICATED_TEXT, 3, 2, date(2023, 1, 31), date(2023, 1, 31), 1.0)
    ],
    "complaint_terms": [],
}
EXPECTED_FOR_EMPTY_INPUT = {
    "district_rollup": [("all", "", 0, 0, 0, 0, None)],
    "field_completeness": [
        (*row[:2], 0, 0, 0, 0, None) for row in EXPECTED["field_completeness"]
    ],
}


def run(spark, name, folder):
    result = QUERIES[name](spark, folder)
    return result.columns, collect_rows(result)


def assert_result_equals(actual, expected):
    columns, rows = actual
    assert_same_rows(rows, [dict(zip(columns, row, strict=True)) for row in expected])


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since small queries leave most cores idle."""
    data_dirs = {
        "directory": write_tables(tmp_path_factory.mktemp("directory"), **INPUT_TABLES),
        "nothing": write_tables(tmp_path_factory.mktemp("nothing")),
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (dataset, name): pool.submit(run, spark, name, data_dir)
        for dataset, data_dir in data_dirs.items()
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_small_dataset(results, name):
    assert_result_equals(results["directory", name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED)
def test_empty_tables(results, name):
    assert_result_equals(
        results["nothing", name].result(), EXPECTED_FOR_EMPTY_INPUT.get(name, [])
    )


def test_complaint_terms_count_once_per_review_and_require_ten_reviews(spark, tmp_path):
    samples = [(1, "Rude, RUDE queue")] * 8
    samples += [(5, "not rude"), (4, "rude2queue"), (5, ""), (3, "rude")]
    reviews = [
        review(n, None, rating, None, text) for n, (rating, text) in enumerate(samples)
    ]
    actual = run(
        spark, "complaint_terms", write_tables(tmp_path, saved_reviews=reviews)
    )
    assert_result_equals(actual, [("rude", 8, 2, (9 / 10) / (3 / 5))])


def test_detects_copies_among_merged_reviews_with_null_row_ids(spark, tmp_path):
    reviews = [
        review(None, surgery_id, None, None, DUPLICATED_TEXT)
        for surgery_id in ("G1", "G2")
    ]
    actual = run(spark, "copied_reviews", write_tables(tmp_path, saved_reviews=reviews))
    assert_result_equals(actual, [(None, DUPLICATED_TEXT, 2, 2, None, None, None)])


def test_refresh_counts_late_reviews_only_for_recently_requested_postcodes(
    spark, tmp_path
):
    cutoff_hour = 22 * 24
    requests = [
        request(1, "AB1 2BB", cutoff_hour),
        request(2, P, cutoff_hour - 1),
        request(3, R, 999),
    ]
    data_dir = write_tables(tmp_path, **INPUT_TABLES | {"postcode_requests": requests})
    exported = QUERIES["refresh_summary_export"](spark, data_dir)
    actual = sorted(
        exported.select("postcode", "id", "address", "num_reviews").collect()
    )
    assert actual == [(P, "G2", "1 High St", 0), (Q, "G1", None, 4)]
