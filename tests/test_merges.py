"""Test that merges write complete tables, are idempotent and tolerate interrupted writes."""

import pytest
from pyspark.sql.functions import assert_true, col

from surgery_atlas.jobs import merge
from surgery_atlas.sources.tables import read_tables
from surgery_atlas.sources.versions import (
    publish,
    read_appended,
    read_latest,
    write_version,
)
from tests.support.brute_force import DAYS_OF_WEEK, ReferenceQueries, parse_response
from tests.support.catalogue import QUERIES, SQL_STATEMENTS
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table_path = str(tmp_path / "table [1]")
    with pytest.raises(FileNotFoundError):
        read_latest(spark, table_path)
    publish(spark.range(3), table_path)
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publish(failing_df, table_path)
    assert read_latest(spark, table_path).count() == 3
    publish(read_latest(spark, table_path).union(spark.range(2)), table_path)
    assert read_latest(spark, table_path).count() == 5


def test_write_version_is_idempotent(spark, tmp_path):
    for version in (0, 1, 1):
        write_version(spark.range(version, version + 1), str(tmp_path), version)
    assert sorted(read_appended(spark, str(tmp_path)).collect()) == [(0,), (1,)]


def test_page_store_merge_is_idempotent(spark, awkward_dir, tmp_path):
    pages, refetches = read_tables(spark, awkward_dir, "site_pages", "page_refetches")
    merge.merge_page_store(pages, refetches, str(tmp_path))
    merged = read_latest(spark, f"{tmp_path}/site_pages")
    assert merged.schema == pages.schema
    assert (
        merged.count()
        == pages.select("url").union(refetches.select("url")).distinct().count()
    )
    merge.merge_page_store(merged, refetches, str(tmp_path))
    assert_same_rows(read_latest(spark, f"{tmp_path}/site_pages"), merged)


def test_details_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    table_names = ("saved_listings", "saved_details", "site_pages")
    listings, details, pages = read_tables(spark, awkward_dir, *table_names)
    upserted = merge.upsert_details(listings, details, pages, str(tmp_path))
    merged = read_latest(spark, f"{tmp_path}/saved_details")
    assert merged.schema == details.schema
    assert_same_rows(merged, upserted.rows.drop("action"))

    refreshed_ids = {
        row["id"] for row in collect_rows(upserted.rows) if row["action"] != "kept"
    }
    stale_ids = {row["id"] for row in collect_rows(listings)} - refreshed_ids - {None}
    assert {row.id for row in upserted.reports["not_refreshed"].collect()} == stale_ids

    merge.upsert_details(listings, merged, pages, str(tmp_path))
    assert_same_rows(read_latest(spark, f"{tmp_path}/saved_details"), merged)


def test_archive_merge_applies_exact_changes_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    table_names = ("saved_listings", "saved_reviews", "site_pages")
    listings, archive, pages = read_tables(spark, awkward_dir, *table_names)
    changes = merge.merge_review_archive(listings, archive, pages, str(tmp_path)).rows
    assert {row["action"] for row in collect_rows(changes)} == {"inserted", "replied"}

    merged = read_latest(spark, f"{tmp_path}/saved_reviews")
    unchanged = archive.join(changes, "row_id", "left_anti").drop("collected_at")
    assert_same_rows(
        merged.drop("collected_at"), unchanged.unionByName(changes.drop("action"))
    )

    assert merge.merge_review_archive(
        listings, merged, pages, str(tmp_path)
    ).rows.isEmpty()
    assert_same_rows(read_latest(spark, f"{tmp_path}/saved_reviews"), merged)


def test_updated_summary_matches_brute_force_pipeline(spark, awkward_dir, tmp_path):
    def get_priority(response):
        fetch_succeeded = parse_response(response)["reason"] != "fetch"
        return (
            fetch_succeeded,
            response["fetched_at"],
            response.get("fetch_id", float("-inf")),
        )

    table_names = ("saved_listings", "saved_details", "saved_reviews")
    tables = {name: read_rows(awkward_dir, name) for name in table_names}
    responses = read_rows(awkward_dir, "site_pages") + read_rows(
        awkward_dir, "page_refetches"
    )
    best_by_url = {
        response["url"]: response for response in sorted(responses, key=get_priority)
    }
    reference = ReferenceQueries(
        write_tables(tmp_path, site_pages=best_by_url.values(), **tables)
    )

    tables["saved_details"] = [
        row
        | {
            "opening_times": [
                (day, row[f"opening_times_{day}"]) for day in DAYS_OF_WEEK
            ]
        }
        for row in reference.upsert_surgery_details()
    ]
    tables["saved_reviews"] += [
        row for row in reference.merge_review_archive() if row["row_id"] is None
    ]
    expected = run_sql(
        write_tables(tmp_path, **tables), SQL_STATEMENTS["surgery_summary"]
    )
    assert_same_rows(QUERIES["updated_summary"](spark, awkward_dir), expected)
