"""Test the national collection plan against a sequential greedy set cover on synthetic listings."""

import random
from collections import Counter, defaultdict

import pytest

from surgery_atlas import cli
from surgery_atlas.operators.covering import covering_postcodes
from surgery_atlas.plans import collection
from tests.support import site
from tests.support.tables import create_dataframe, read_rows, write_tables


def build_listings(surgeries_by_postcode):
    return [
        site.listing(postcode, position, surgery_id, is_in_catchment=position % 2 == 0)
        for postcode, surgery_ids in surgeries_by_postcode.items()
        for position, surgery_id in enumerate(surgery_ids, 1)
    ]


def collect_covering_postcodes(spark, surgeries_by_postcode):
    listings_df = create_dataframe(
        spark, "saved_listings", build_listings(surgeries_by_postcode)
    )
    return sorted(covering_postcodes(listings_df).collect())


def assert_irredundant_greedy_cover(cover, listings):
    surgeries_by_postcode = defaultdict(set)
    for row in listings:
        surgeries_by_postcode[row["postcode"]] |= {row["id"]} - {None}
    coverage_counts = Counter(
        surgery_id
        for row in cover
        for surgery_id in surgeries_by_postcode[row.postcode]
    )
    uncovered, greedy_cover = set().union(*surgeries_by_postcode.values()), set()
    assert set(coverage_counts) == uncovered
    while uncovered:
        greedy_cover.add(
            best := min(
                surgeries_by_postcode,
                key=lambda p: (-len(surgeries_by_postcode[p] & uncovered), p),
            )
        )
        uncovered -= surgeries_by_postcode[best]
    for postcode, num_surgeries, num_exclusive in cover:
        assert postcode in greedy_cover and num_surgeries == len(
            surgeries_by_postcode[postcode]
        )
        assert (
            num_exclusive
            == sum(
                coverage_counts[surgery_id] == 1
                for surgery_id in surgeries_by_postcode[postcode]
            )
            > 0
        )


def test_plan_covers_all_surgeries_with_subset_of_greedy_cover(spark, data_dir):
    cover = collection.covering_postcodes(spark, data_dir).collect()
    assert_irredundant_greedy_cover(cover, read_rows(data_dir, "saved_listings"))


def test_cover_handles_surgery_listed_under_every_postcode(spark):
    rng = random.Random(0)
    surgeries_by_postcode = {
        f"P{i}": ["remote", *(f"G{rng.randrange(25)}" for _ in range(6))]
        for i in range(40)
    }
    assert_irredundant_greedy_cover(
        collect_covering_postcodes(spark, surgeries_by_postcode),
        build_listings(surgeries_by_postcode),
    )


@pytest.mark.parametrize(
    ("surgeries", "expected"),
    [
        ({}, []),
        ({"A": [None]}, []),
        ({"b": "xy", "B": ["y", "x", "x", None], "C": "X"}, [("B", 2, 2), ("C", 1, 1)]),
        ({"A": "abcd", "B": "abx", "C": "cdy"}, [("B", 3, 3), ("C", 3, 3)]),
        (
            {"A": "abz", "B": "cdz", "C": "a1", "D": "b2", "E": "c3", "F": "d4"},
            [("A", 3, 1), ("C", 2, 1), ("D", 2, 1), ("E", 2, 2), ("F", 2, 2)],
        ),
    ],
    ids=[
        "no rows",
        "no ids",
        "ties and repeats",
        "first pick spare",
        "spares share a surgery",
    ],
)
def test_covering_postcodes_returns_expected_cover(spark, surgeries, expected):
    assert collect_covering_postcodes(spark, surgeries) == expected


def test_collect_requests_only_planned_postcodes(spark, tmp_path):
    listings = build_listings(
        {"XM11AA": ["G1"], "XM22BB": ["G1", "G2"], "XM33DD": ["G3"]}
    )
    write_tables(tmp_path, saved_listings=listings)
    common_args = [
        "--saved-listings",
        f"{tmp_path}/saved_listings.parquet",
        "--output",
        str(tmp_path),
    ]
    cli.main(["plan", *common_args])
    cli.main(
        [
            "collect",
            "--planned",
            "--pages",
            f"{tmp_path}/site_pages.parquet",
            *common_args,
        ]
    )
    collected_postcodes = {
        file.name.partition("_")[0] for file in (tmp_path / "raw").iterdir()
    }
    assert collected_postcodes == {"XM22BB", "XM33DD"}
