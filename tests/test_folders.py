"""Test reading, writing and parsing named files. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from surgery_atlas.jobs.load import load_listings, load_reviews
from surgery_atlas.operators.summary import summarise
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.folders import (
    FileDelimiters,
    open_files,
    read_files,
    restore_folder,
    write_files,
)
from surgery_atlas.sources.summary_folder import read_summary_files, write_summary_files
from surgery_atlas.sources.tables import postcode_table
from tests.support import site
from tests.support.tables import assert_same_rows, create_dataframe


def collect_file_bodies(files):
    return dict(files.select("file_name", "body").collect())


def test_unsafe_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "A1_gp.csv",
        "../up",
        "/abs",
        "..",
        "_SUCCESS",
        ".x",
        "a b+c%20",
        "*?[",
        "x:é",
        "z.gz",
    ]
    files = {name: name[:3] for name in [*names, "?" * 300]} | {"_empty": ""}
    folder = tmp_path / "odd [folder] é+%20"
    restore_folder(
        spark.createDataFrame(files.items(), "file_name string, body string"),
        str(folder),
    )
    assert list(tmp_path.iterdir()) == [folder]
    assert (folder / "A1_gp.csv").read_text() == "A1_"
    assert collect_file_bodies(read_files(spark, str(folder))) == files
    requested_files = spark.createDataFrame(
        zip([*files, "absent", None]), "file_name string"
    )
    assert collect_file_bodies(open_files(requested_files, str(folder))) == files


def test_skips_subfolders_and_hidden_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name, body in {
        "old/a": "x",
        "old/b": "",
        ".unfinished-1": "x",
        ".b": "",
        "c": "x",
    }.items():
        (tmp_path / name).write_text(body)
    assert collect_file_bodies(read_files(spark, str(tmp_path))) == {"c": "x"}


def test_missing_folder_raises_unless_missing_ok(spark, tmp_path):
    assert (
        collect_file_bodies(
            read_files(spark, str(tmp_path / "absent"), missing_ok=True)
        )
        == {}
    )
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "absent"))


def test_write_preserves_row_order_across_batches(spark, tmp_path):
    text = when(col("id") >= 12_000, col("id").cast("string"))
    write_files(
        spark.range(35_000),
        str(tmp_path),
        lit("f"),
        text,
        ("id",),
        FileDelimiters("[", ", ", "]"),
    )
    assert (tmp_path / "f").read_text() == str(list(range(12_000, 35_000)))


def test_task_stages_many_files_before_moving_any(spark, tmp_path):
    name = col("id").cast("string")
    write_files(spark.range(1000).coalesce(1), str(tmp_path), name, name, ("id",))
    # Writing a file sets its mtime, and moving it sets only its ctime.
    stats = [path.stat() for path in tmp_path.iterdir()]
    assert len(stats) == 1000
    assert max(stat.st_mtime_ns for stat in stats) <= min(
        stat.st_ctime_ns for stat in stats
    )


def test_single_task_writes_correct_content_to_thousands_of_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)
    files = {
        str(name): rng.choices([None, "", "é😀", str(name)], k=rng.randint(1, 4))
        for name in range(2500)
    }
    parts = [
        (name, *part) for name, texts in files.items() for part in enumerate(texts)
    ]
    df = spark.createDataFrame(parts, "name string, nth int, part string").coalesce(1)
    write_files(
        df, str(tmp_path), df.name, df.part, ("nth",), FileDelimiters("[", "·", "]")
    )
    assert {path.name: path.read_bytes().decode() for path in tmp_path.iterdir()} == {
        name: f"[{'·'.join(text for text in texts if text is not None)}]"
        for name, texts in files.items()
    }


def test_failed_write_preserves_existing_file(spark, tmp_path):
    (tmp_path / "f").write_text("earlier")
    text = when(col("id") < 25_000, "x").otherwise(raise_error("lost"))
    with pytest.raises(PySparkException, match="lost"):
        write_files(spark.range(30_000), str(tmp_path), lit("f"), text, ("id",))
    assert collect_file_bodies(read_files(spark, str(tmp_path))) == {"f": "earlier"}


def test_unselected_files_are_not_opened(spark, tmp_path):
    for postcode in ("A1", "B2"):
        (tmp_path / f"{postcode}_gp_surgeries.csv").write_text("id\n")
    # An invalid checksum makes any attempt to read this file fail.
    (tmp_path / ".B2_gp_surgeries.csv.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    selected = raw_folder.open_postcode_files(
        postcode_table(spark, ["A1", "*"]), str(tmp_path)
    )
    assert collect_file_bodies(selected) == {"A1_gp_surgeries.csv": "id\n"}


def test_parses_listings_using_per_file_headers(spark, tmp_path):
    files = {
        "A1": 'id,phone_number,name\n007,020,""\n\n008,,"two\nlines"\nshort\n009,1,"cut off',
        "B2": '\ufeffname,unknown,"id"\r\n"say ""hi"", ok",x,010\r\na,b,c,d\r\n',
        "C3": 'id,name\n1,2,3,"cut off',
        "D4": "",
    }
    for postcode, body in files.items():
        (tmp_path / f"{postcode}_gp_surgeries.csv").write_bytes(body.encode())
    loaded = load_listings(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(
        loaded.rows.select("postcode", "id", "name", "phone_number").collect()
    ) == [
        ("A1", "007", "", "020"),
        ("A1", "008", "two\nlines", None),
        ("B2", "010", 'say "hi", ok', None),
    ]
    assert sorted(loaded.reports["malformed_records"].collect()) == [
        ("A1_gp_surgeries.csv", 3, "short"),
        ("A1_gp_surgeries.csv", 4, '009,1,"cut off'),
        ("B2_gp_surgeries.csv", 2, "a,b,c,d\r"),
        ("C3_gp_surgeries.csv", 1, '1,2,3,"cut off'),
    ]


def test_long_fields_and_records_are_not_truncated(spark):
    name = 'a"\n' * 100_000
    body = (
        f'name{",x" * 50_000}\n"{name.replace('"', '""')}"{",1" * 50_000}\n'
        + "\n" * 50_000
    )
    files = create_dataframe(
        spark, "raw_files", [{"file_name": "A1_gp_surgeries.csv", "body": body}]
    )
    listings = raw_folder.listing_rows(raw_folder.parse_listings_files(files))
    assert listings.select("name").collect() == [(name,)]


def test_json_file_must_be_single_complete_array_of_objects(spark, tmp_path):
    readable = [
        "[]",
        ' [\n{"id": "G1", "rating": "5", "review_date": "31/02/2024"}, {}]\n',
    ]
    unreadable = [
        "",
        "null",
        '{"id": "G"}',
        '[{"id": "G"}',
        "[{}][{}]",
        "[{}] x",
        "[{}, 1]",
        "[null]",
    ]
    unreadable += [
        '[{"id":"a"}]]} junk',
        '[{"id":"c"}]], "x": [1',
        "[{}], [{}]]}",
        "[{}], [{}]",
    ]
    for index, body in enumerate(readable + unreadable):
        (tmp_path / f"{index}_surgery_reviews.json").write_text(body)
    loaded = load_reviews(spark, str(tmp_path), str(tmp_path / "out"))
    actual = loaded.rows.select("id", "rating", "review_date").collect()
    assert actual == [("G1", None, None), (None, None, None)]
    quarantined = sorted(
        int(row.postcode) for row in loaded.reports["unreadable_files"].collect()
    )
    assert quarantined == list(range(len(readable), len(readable + unreadable)))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)

    def generate_text():
        return "".join(rng.choices('",\r\n \t\\#0é😀\x00\ufeff', k=rng.randint(0, 5)))

    rows = [
        site.listing(
            "A1",
            n + 1,
            generate_text() + str(n),
            name=generate_text(),
            distance_miles=rng.random() ** 9,
        )
        for n in range(600)
    ]
    listings = create_dataframe(spark, "saved_listings", rows)
    raw_folder.write_listings_files(listings, str(tmp_path))
    assert_same_rows(
        load_listings(spark, str(tmp_path), str(tmp_path / "out")).rows, rows
    )
    csv_buffer = io.StringIO(
        (tmp_path / "A1_gp_surgeries.csv").read_bytes().decode(), newline=""
    )
    assert [row["name"] for row in csv.DictReader(csv_buffer)] == [
        row["name"] for row in rows
    ]

    details = create_dataframe(
        spark, "saved_details", [site.details(row["id"]) for row in rows]
    )
    summary = summarise(listings, details, create_dataframe(spark, "saved_reviews", []))
    write_summary_files(summary, str(tmp_path))
    reloaded = read_summary_files(spark, str(tmp_path))
    assert sorted(reloaded.collect()) == sorted(summary.drop("position").collect())


def test_small_csv_files_use_one_partition_per_core(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": "128m"})
    num_cores = spark.sparkContext.defaultParallelism
    for index in range(5 * num_cores):
        (tmp_path / f"{index}_gp_surgeries.csv").write_text(f"id\n{index}\n")
        (tmp_path / f"{index}_surgery_summaries.csv").write_text("id\n")
    listings = raw_folder.parse_listings_files(read_files(spark, str(tmp_path)))
    assert sorted(int(row.id) for row in listings.collect()) == list(
        range(5 * num_cores)
    )
    assert listings.rdd.getNumPartitions() == num_cores
    assert read_summary_files(spark, str(tmp_path)).rdd.getNumPartitions() == num_cores


def test_hadoop_filesystem_read_matches_local_read(spark, tmp_path, settings):
    settings({"fs.viewfs.mounttable.files.link./raw": tmp_path.as_uri()})
    for name, body in {
        "a%20b": b"x\xff",
        "empty": b"",
        "_SUCCESS": b"x",
        "%C3%A9": b"y",
    }.items():
        (tmp_path / name).write_bytes(body)
    local_rows = sorted(read_files(spark, str(tmp_path)).collect())
    assert [row.file_name for row in local_rows] == ["a b", "empty", "é"]
    assert sorted(read_files(spark, "viewfs://files/raw").collect()) == local_rows


def parse_and_check_partitions(spark, folder, kind):
    """Parse five JSON files per core plus an empty file, and assert one partition per core."""
    num_cores = spark.sparkContext.defaultParallelism
    suffix = raw_folder.FILE_SUFFIXES[kind]
    ids = sorted(map(str, range(5 * num_cores)))
    for name in ids:
        (folder / f"{name}{suffix}").write_text(f'[{{"id": "{name}"}}]')
    (folder / f"empty{suffix}").touch()
    parsed = raw_folder.parse_json_files(read_files(spark, str(folder)), kind)
    assert parsed.rdd.getNumPartitions() == num_cores
    assert [row.postcode for row in raw_folder.unreadable_files(parsed).collect()] == [
        "empty"
    ]
    return parsed, ids


def test_small_details_files_use_one_partition_per_core(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": "128m"})
    parsed, ids = parse_and_check_partitions(spark, tmp_path, "details")
    assert sorted(row.id for row in raw_folder.details_rows(parsed).collect()) == ids


def test_small_reviews_files_use_one_partition_per_core(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": "128m"})
    parsed, ids = parse_and_check_partitions(spark, tmp_path, "reviews")
    assert sorted(row.id for row in raw_folder.review_rows(parsed).collect()) == ids
