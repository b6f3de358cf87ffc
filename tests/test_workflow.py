"""Test the output files of the collect, resume and summarise jobs using a synthetic site."""

import json

import pytest

from surgery_atlas import cli
from surgery_atlas.jobs import collect, summarise
from surgery_atlas.operators import collection
from surgery_atlas.sources import folders
from surgery_atlas.sources.tables import postcode_table
from surgery_atlas.sources.versions import read_appended, read_latest
from tests.support import site
from tests.support.tables import assert_same_rows, create_dataframe, write_tables

OAK = site.card(
    "G1", "Oak &amp; Ash", address="1 St, Exton", phone="020", distance="0.4 miles away"
)
OAK_HOURS = [("Monday", "8am to   1pm<br>2pm to 6pm"), ("Sunday", "Closed")]
OAK_REVIEWS = site.build_reviews_html(
    site.review_item(
        5, "Helpful", "5 March 2024", " On time. ", "Oak has not yet replied."
    ),
    site.review_item(2, reply="<div>Thank you.</div>"),
    site.review_item(content="No rating."),
)
SITE_PAGES = {
    site.SEARCH_URL + "XM15HQ": site.build_search_html([OAK]),
    site.SEARCH_URL
    + "XM26AA": site.build_search_html([site.card("G3"), site.card("G2")], [OAK]),
    site.SEARCH_URL + "XM37BB": site.build_search_html(),
    site.link("G1")
    + site.DETAILS_PATH: site.build_details_html(
        "Oak &amp; Ash", "1 St<br>Exton", "/w", OAK_HOURS
    ),
    site.link("G1") + site.REVIEWS_PATH: OAK_REVIEWS,
    site.link("G2") + site.DETAILS_PATH: None,
    site.link("G2") + site.REVIEWS_PATH: site.build_reviews_html(site.review_item(4)),
    site.link("G3") + site.DETAILS_PATH: site.build_details_html("Renamed Surgery"),
}
POSTCODES = ["XM1 5HQ", "XM26AA", "XM3 7BB", "XM15HQ", "../raw", " "]
SUMMARY_CSV_HEADER = (
    "id,name,nhs_url,address,phone_number,distance_miles,is_in_catchment,website,"
    "opening_times_monday,opening_times_tuesday,opening_times_wednesday,opening_times_thursday,"
    "opening_times_friday,opening_times_saturday,opening_times_sunday,"
    "num_reviews,avg_rating,min_rating,max_rating\n"
)
OAK_LISTING = f'G1,Oak & Ash,{site.link("G1")},"1 St, Exton",020,0.4,true'
OAK_SUMMARY = f"{SUMMARY_CSV_HEADER}{OAK_LISTING},/w,8am to 1pm 2pm to 6pm,,,,,,Closed,3,3.5,2,5\n"


def pages(spark, html_by_url=SITE_PAGES):
    return create_dataframe(
        spark, "site_pages", [site.page(url, html) for url, html in html_by_url.items()]
    )


def read_file_contents(directory):
    return {file.name: file.read_text() for file in directory.iterdir()}


def snapshot_file_metadata(directory):
    return {
        file.name: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in directory.iterdir()
    }


def find_rewritten_files(directory, snapshot):
    return sorted(
        name
        for name, metadata in snapshot_file_metadata(directory).items()
        if snapshot.get(name) != metadata
    )


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("first-run")
    result = collect.collect_directory(
        postcode_table(spark, POSTCODES), pages(spark), str(output_dir)
    )
    return result, read_file_contents(output_dir / "raw")


@pytest.fixture
def raw(first_run, tmp_path):
    """Return a per-test copy of the raw directory written by the first run."""
    (tmp_path / "raw").mkdir()
    for name, body in first_run[1].items():
        (tmp_path / "raw" / name).write_text(body)
    return tmp_path / "raw"


def test_collection_writes_three_files_per_postcode_with_listings(first_run):
    _, files = first_run
    assert (
        sorted({name[:6] for name in files}) == ["XM15HQ", "XM26AA"] and len(files) == 6
    )
    assert files["XM15HQ_gp_surgeries.csv"].splitlines() == [
        SUMMARY_CSV_HEADER.split(",website")[0],
        OAK_LISTING,
    ]
    assert json.loads(files["XM15HQ_surgery_details.json"]) == [
        {
            "name": "Oak & Ash",
            "address": "1 St, Exton",
            "website": "/w",
            "opening_times": {"monday": "8am to 1pm 2pm to 6pm", "sunday": "Closed"},
            "id": "G1",
        }
    ]
    reviews = json.loads(files["XM26AA_surgery_reviews.json"])
    assert [(r["id"], r["rating"]) for r in reviews] == [
        ("G2", 4),
        ("G1", 5),
        ("G1", 2),
        ("G1", None),
    ]
    assert list(reviews[1].values()) == [
        5,
        "Helpful",
        "05/03/2024",
        "On time.",
        None,
        "G1",
    ]


def test_collection_counts_and_reports(first_run):
    result, _ = first_run
    assert sorted(result.rows.collect()) == [
        ("../raw", "none", 0, 0, 0, 0, 0),
        ("XM15HQ", "page", 1, 1, 2, 3, 2),
        ("XM26AA", "page", 3, 2, 2, 4, 3),
        ("XM37BB", "none", 0, 0, 0, 0, 0),
    ]
    without_results = dict(result.reports["postcodes_without_results"].collect())
    assert without_results == {"../raw": "missing", "XM37BB": "empty"}
    assert dict(result.reports["page_problems"].select("url", "reason").collect()) == {
        site.SEARCH_URL + "../raw": "missing",
        site.link("G2") + site.DETAILS_PATH: "fetch",
        site.link("G3") + site.REVIEWS_PATH: "missing",
    }


def test_rerun_reuses_listings_and_overwrites_only_selected_postcode_records(
    spark, raw
):
    updated_pages = SITE_PAGES | {
        site.SEARCH_URL + "XM15HQ": site.build_search_html([site.card("G2")]),
        site.link("G1") + site.REVIEWS_PATH: site.build_reviews_html(),
    }
    snapshot = snapshot_file_metadata(raw)
    postcodes = postcode_table(spark, ["XM15HQ"])
    result = collect.collect_directory(
        postcodes, pages(spark, updated_pages), str(raw.parent)
    )
    assert result.rows.collect() == [("XM15HQ", "saved", 1, 1, 2, 0, 0)]
    assert find_rewritten_files(raw, snapshot) == [
        "XM15HQ_surgery_details.json",
        "XM15HQ_surgery_reviews.json",
    ]
    assert read_file_contents(raw)["XM15HQ_surgery_reviews.json"] == "[]"


def test_single_postcode_jobs_do_not_list_or_open_other_files(spark, raw, monkeypatch):
    monkeypatch.delattr(folders, "_load")
    # Self-referencing symlinks make any attempt to open or stat these files fail.
    for file in list(raw.glob("XM26AA*")):
        file.unlink()
        file.symlink_to(file)
    collect.collect_directory(
        postcode_table(spark, ["XM15HQ"]), pages(spark), str(raw.parent)
    )
    summarise.summarise_raw_folder(spark, str(raw), ["XM1 5HQ"], str(raw.parent))
    assert read_file_contents(raw.parent / "processed") == {
        "XM15HQ_surgery_summaries.csv": OAK_SUMMARY
    }


def test_rerun_publishes_valid_postcodes_and_fails_on_invalid(
    spark, raw, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "_load")
    write_tables(
        tmp_path, site_pages=[site.page(url, html) for url, html in SITE_PAGES.items()]
    )
    expected = read_file_contents(raw) | {"XM37BB_gp_surgeries.csv": ""}
    (raw / "XM37BB_gp_surgeries.csv").write_text("")
    (raw / "XM15HQ_gp_surgeries.csv").unlink()
    (raw / "XM26AA_surgery_reviews.json").write_text("stale")
    path_args = [
        "--folder",
        raw,
        "--pages",
        tmp_path / "site_pages.parquet",
        "--output",
        tmp_path,
    ]
    with pytest.raises(SystemExit, match="1"):
        cli.main(["rerun", *POSTCODES, *map(str, path_args)])
    assert read_file_contents(raw) == expected
    assert read_file_contents(tmp_path / "processed") == {
        "XM15HQ_surgery_summaries.csv": OAK_SUMMARY
    }
    rejected = read_latest(spark, f"{tmp_path}/reports/refused_postcodes")
    assert rejected.collect() == [("XM26AA", "no_details")]


def test_export_clears_stale_rows_and_rewrites_only_selected_postcodes(spark, tmp_path):
    def export_and_count_rows(id_by_postcode, postcodes=None):
        rows = [
            site.listing(postcode, 1, surgery_id)
            for postcode, surgery_id in id_by_postcode.items()
        ]
        listings = create_dataframe(spark, "saved_listings", rows)
        details = create_dataframe(spark, "saved_details", [site.details("G1")])
        selected_postcodes = postcodes and postcode_table(spark, postcodes)
        reviews = create_dataframe(spark, "saved_reviews", [])
        summarise.export_summary(
            listings, details, reviews, str(tmp_path), selected_postcodes
        )
        return {
            name[0]: body.count("\n") - 1
            for name, body in read_file_contents(processed_dir).items()
        }

    processed_dir = tmp_path / "processed"
    assert export_and_count_rows({"A": "G1", "B": "G1", "C": "G1", "D": "G2"}) == {
        "A": 1,
        "B": 1,
        "C": 1,
    }
    snapshot = snapshot_file_metadata(processed_dir)
    updated_ids = {"A": "G2", "B": "G1", "D": "G2"}
    assert export_and_count_rows(updated_ids, [" A", "D", "E"]) == {
        "A": 0,
        "B": 1,
        "C": 1,
    }
    assert find_rewritten_files(processed_dir, snapshot) == ["A_surgery_summaries.csv"]
    assert export_and_count_rows(updated_ids) == {"A": 0, "B": 1, "C": 0}


def test_resume_recovers_from_second_interruption_and_is_idempotent(
    spark, first_run, raw, monkeypatch
):
    (raw / "XM26AA_surgery_details.json").write_text('[{"name": "cut o')
    (raw / "XM26AA_surgery_reviews.json").write_text('[{"id": "stale"}]')
    snapshot = snapshot_file_metadata(raw)
    original_write = collect.write_record_files

    def interrupt_review_write(listings, records, folder, kind):
        if kind == "reviews":
            raise InterruptedError
        original_write(listings, records, folder, kind)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collect, "write_record_files", interrupt_review_write)
        collect.resume_collection(pages(spark), str(raw.parent))

    assert collect.resume_collection(pages(spark), str(raw.parent)).rows.count() == 3
    assert read_file_contents(raw) == first_run[1]
    assert find_rewritten_files(raw, snapshot) == [
        "XM26AA_surgery_details.json",
        "XM26AA_surgery_reviews.json",
    ]
    assert collect.resume_collection(pages(spark), str(raw.parent)).rows.isEmpty()


def test_summaries_from_raw_files_and_pages_match(spark, raw, tmp_path):
    raw_result = summarise.summarise_raw_folder(
        spark, str(raw), output=str(tmp_path / "a")
    )
    postcodes = postcode_table(spark, POSTCODES)
    pages_result = summarise.summarise_pages(
        postcodes, pages(spark), str(tmp_path / "b")
    )

    files = read_file_contents(tmp_path / "a" / "processed")
    assert files == read_file_contents(tmp_path / "b" / "processed")
    assert files["XM15HQ_surgery_summaries.csv"] == OAK_SUMMARY
    lines = files["XM26AA_surgery_summaries.csv"].splitlines()
    assert [line[:2] for line in lines] == ["id", "G3", "G1"]
    for reports in (raw_result.reports, pages_result.reports):
        assert reports["listings_left_out"].collect() == [
            ("XM26AA", 2, "G2", 1, 0, "no_details")
        ]
        expected_mismatch = (
            "XM26AA",
            1,
            "G3",
            "name",
            "Oak Surgery",
            "Renamed Surgery",
        )
        assert reports["disagreements"].collect() == [expected_mismatch]


def test_partial_summary_reports_invalid_files_and_preserves_other_outputs(
    spark, raw, tmp_path
):
    processed_dir = tmp_path / "processed"
    processed_dir.mkdir()
    for postcode in ("XM15HQ", "XM26AA", "OTHER"):
        (processed_dir / f"{postcode}_surgery_summaries.csv").write_text("earlier")
    (raw / "XM15HQ_surgery_details.json").write_text("[]")
    (raw / "XM26AA_surgery_reviews.json").write_text("")

    selected_postcodes = ["XM1 5HQ", "XM26AA", "NEW"]
    summarise.summarise_raw_folder(spark, str(raw), selected_postcodes, str(tmp_path))
    assert read_file_contents(processed_dir) == {
        "XM15HQ_surgery_summaries.csv": SUMMARY_CSV_HEADER,
        "XM26AA_surgery_summaries.csv": "earlier",
        "OTHER_surgery_summaries.csv": "earlier",
    }
    assert sorted(
        read_latest(spark, f"{tmp_path}/reports/file_problems").collect()
    ) == [
        ("NEW", "details", "absent"),
        ("NEW", "listings", "absent"),
        ("NEW", "reviews", "absent"),
        ("XM26AA", "reviews", "unreadable"),
    ]


def test_strict_validation_detects_errors_that_cancel_out_in_totals(spark, tmp_path):
    listing_rows = [
        ("A", 1, "one"),
        ("B", 1, "none"),
        ("B", 2, "two"),
        ("C", 1, "moved"),
    ]
    details = [
        *map(site.details, ("one", "two", "two")),
        site.details("moved", address="2 Low Rd"),
    ]
    result = summarise.publish_strict_summary(
        create_dataframe(
            spark, "saved_listings", [site.listing(*row) for row in listing_rows]
        ),
        create_dataframe(spark, "saved_details", details),
        create_dataframe(
            spark, "saved_reviews", [site.review(1, "one"), site.review(2, "moved", 5)]
        ),
        str(tmp_path),
    )
    actual = result.rows.select(
        "postcode", "totals_pass", "published", "published_reviews"
    )
    expected = [("A", True, True, 1), ("B", True, False, 0), ("C", False, False, 0)]
    assert sorted(actual.collect()) == expected
    assert list(read_file_contents(tmp_path / "processed")) == [
        "A_surgery_summaries.csv"
    ]
    assert result.reports["refused_postcodes"].count() == 2


def test_stored_listings_are_not_reextracted(spark, tmp_path):
    saved = create_dataframe(spark, "saved_listings", [site.listing("XM26AA", 1, "G9")])
    postcodes = postcode_table(spark, POSTCODES)
    first_df = collect.update_listing_store(
        postcodes, pages(spark), str(tmp_path), saved
    ).rows
    assert sorted(first_df.select("id", "source").collect()) == [
        ("G1", "page"),
        ("G9", "saved"),
    ]

    second_df = collect.update_listing_store(
        postcodes, pages(spark), str(tmp_path), saved
    ).rows
    assert sorted(second_df.select("id", "source").collect()) == [
        ("G1", "saved"),
        ("G9", "saved"),
    ]
    stored = read_appended(spark, f"{tmp_path}/listings")
    assert_same_rows(stored, first_df.drop("source"))
    parsed = collection.search_listings(postcodes, pages(spark), stored).search_pages
    assert parsed.select("url").collect() == [(site.SEARCH_URL + "XM37BB",)]


def test_incremental_updates_accumulate(spark, tmp_path):
    def run_update(fetch_id, url):
        refetches = [
            site.page(url, SITE_PAGES[url], fetch_id=fetch_id),
            site.page(url, None, 503, 1, fetch_id=0),
        ]
        (data_dir := tmp_path / f"day-{fetch_id}").mkdir()
        write_tables(
            data_dir,
            saved_listings=[listing],
            saved_reviews=[saved_review],
            page_refetches=refetches,
        )
        cli.main(["update", "--data", str(data_dir), "--output", str(tmp_path)])
        return read_file_contents(tmp_path / "processed")

    listing = site.listing("XM15HQ", 1, "G1", name="Oak & Ash", address="1 St, Exton")
    listing |= {"phone_number": "020", "distance_miles": 0.4}
    saved_review = site.review(1, "G1", 2)
    assert run_update(1, site.link("G1") + site.REVIEWS_PATH) == {}
    assert run_update(2, site.link("G1") + site.DETAILS_PATH) == {
        "XM15HQ_surgery_summaries.csv": OAK_SUMMARY
    }


def test_cli_runs_workflow_end_to_end(spark, tmp_path, capsys):
    write_tables(
        tmp_path, site_pages=[site.page(url, html) for url, html in SITE_PAGES.items()]
    )
    output_args = ["--output", str(tmp_path)]
    cli.main(
        [
            "collect",
            "XM1 5HQ",
            "XM26AA",
            "--pages",
            f"{tmp_path}/site_pages.parquet",
            *output_args,
        ]
    )
    strict_args = ["summarise", "--strict", "--folder", f"{tmp_path}/raw", *output_args]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(strict_args)
    assert exc_info.value.code == 1
    assert read_latest(spark, f"{tmp_path}/reports/refused_postcodes").collect() == [
        ("XM26AA",)
    ]
    assert read_file_contents(tmp_path / "processed") == {
        "XM15HQ_surgery_summaries.csv": OAK_SUMMARY
    }
    assert "disagreements: 1 rows" in capsys.readouterr().out
    cli.main([*strict_args, "XM1 5HQ"])

    cli.main(
        [
            "query",
            "extract_reviews",
            "--data",
            str(tmp_path),
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 4
    with pytest.raises(SystemExit):
        cli.main(["collect", "--pages", "unused"])
