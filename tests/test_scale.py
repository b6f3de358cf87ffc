"""Scalability tests covering physical plans, data skew and shared scratch storage."""

import itertools
import json
import random
import re
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    md5,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from surgery_atlas.jobs import collect, merge
from surgery_atlas.operators import (
    bloom,
    catchment_network,
    collection,
    extraction,
    ratings,
    summary,
)
from surgery_atlas.operators.access import nearest_surgeries
from surgery_atlas.operators.catchment_network import (
    rating_versus_neighbours,
    smoothed_ratings,
)
from surgery_atlas.operators.components import connected_components
from surgery_atlas.operators.skew import skew_join, running, salted_join
from surgery_atlas.plans.quality import (
    DUPLICATE_SURGERY_CANDIDATES_SQL,
    duplicate_surgery_candidates,
)
from surgery_atlas.schemas import REVIEW_SCHEMA
from surgery_atlas.sources import folders
from surgery_atlas.sources.paths import path_exists
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import (
    releasing_scratch,
    run_concurrently,
    scratch_root,
    stage,
)
from tests.support import site
from tests.support.brute_force import brute_force
from tests.support.catalogue import QUERIES, SQL_STATEMENTS
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    write_tables,
)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def test_summary_runs_in_jvm_and_prunes_review_text(spark, sample_dir):
    tables = read_tables(
        spark, sample_dir, "saved_listings", "saved_details", "saved_reviews"
    )
    plan = get_final_plan(summary.summarise(*tables))
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop", plan)
    assert "ReadSchema: struct<id:string,rating:bigint>" in plan


def test_extraction_avoids_shuffle_and_pushes_down_filter(spark, sample_dir):
    parsed = extraction.parse_search_pages(read_table(spark, sample_dir, "site_pages"))
    plan = get_final_plan(extraction.listing_rows(parsed))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
    assert "StringStartsWith(url" in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = spark.range(400_000).select(
        "id", concat("id", lit(site.REVIEWS_PATH)).alias("url")
    )
    links = spark.range(200_000).select(col("id").cast("string").alias("nhs_url"))
    filtered = collection.filter_linked_pages(
        pages, "reviews", bloom.build_bloom_filter(links, "nhs_url")
    )
    true_positives, total = filtered.agg(
        count_if(pages.id < 200_000), count("*")
    ).first()
    assert true_positives == 200_000 and total - true_positives < 20
    assert "Exchange" not in get_final_plan(filtered).split("BroadcastExchange")[0]


@pytest.mark.parametrize(
    "name",
    [
        "collect_directory",
        "listing_changes",
        "review_page_changes",
        "merge_review_archive",
    ],
)
def test_saturated_bloom_filter_results_match_brute_force(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    assert_same_rows(
        QUERIES[name](spark, sample_dir), getattr(brute_force(sample_dir), name)()
    )


@pytest.mark.parametrize("name", ["merge_refetched_pages", "copied_reviews"])
def test_saturated_bloom_filter_results_match_reference_sql(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(sample_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", ["merge_refetched_pages", "merge_review_archive"])
def test_merge_does_not_shuffle_unaffected_rows(
    spark, sample_dir, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written = []
    monkeypatch.setattr(merge, "publish", lambda df, table: written.append(df) or df)
    QUERIES[name](spark, sample_dir)

    def iter_unshuffled_schemas(node):
        if node.nodeName().startswith("Scan"):
            yield node.schema().simpleString()
        elif "Exchange" not in node.nodeName():
            for i in range(node.children().size()):
                yield from iter_unshuffled_schemas(node.children().apply(i))

    schemas = iter_unshuffled_schemas(
        written[0]._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert any(
        re.search("url:string,html|row_id.*review_content", schema)
        for schema in schemas
    )


def test_fan_out_balances_partitions_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    url_expr = "if(id % 20 = 0, 0, id % 3000) AS nhs_url"
    listings = spark.range(100_000).selectExpr("id div 10 AS postcode", url_expr)
    records = spark.range(30_000).selectExpr("id div 10 AS nhs_url", "id AS review")
    by_partition = collection.attach_to_listings(records, listings).groupBy(
        spark_partition_id()
    )
    row_counts = [row["count"] for row in by_partition.count().collect()]
    assert sum(row_counts) == 1_000_000 and max(row_counts) < 2 * statistics.median(
        row_counts
    )


def get_shuffle_bytes(node):
    """Return the total uncompressed shuffle size of an executed plan, in bytes."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    children = node.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def create_page_reviews_df(spark, texts_by_surgery):
    rows = [
        {
            "nhs_url": site.link(surgery_id),
            "item_no": item_no,
            "review_content": content,
        }
        for surgery_id, texts in texts_by_surgery.items()
        for item_no, content in enumerate(texts, 1)
    ]
    return spark.createDataFrame(rows, f"nhs_url string, item_no int, {REVIEW_SCHEMA}")


def test_reviews_are_not_shuffled_once_per_listing(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_files = 100 * spark.sparkContext.defaultParallelism
    rows = [site.listing(f"A{i}", 1, "G1") for i in range(num_files)]
    written = []
    monkeypatch.setattr(
        folders, "_write_parts", lambda parts, *_: written.append(parts)
    )
    listings = create_dataframe(spark, "saved_listings", rows)
    reviews = create_page_reviews_df(spark, {"G1": ["x" * 10_000]})
    collect.write_record_files(listings, reviews, str(tmp_path), "reviews")
    output_size = sum(len(part.text or "") for part in written[0].collect())
    assert output_size > num_files * 10_000
    assert (
        0
        < get_shuffle_bytes(written[0]._jdf.queryExecution().executedPlan())
        < output_size / 10
    )


def test_review_files_are_complete_and_ordered_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(collect, "_LISTINGS_PER_TASK", 10)
    rng = random.Random(4)
    contents = {"G1": ["b", "a", "b"], "G2": ["c"], "G3": []}
    texts_by_url = {
        site.link(surgery_id): texts for surgery_id, texts in contents.items()
    } | {None: []}
    rows = []
    expected = {f"A{i}": [] for i in range(100)}
    for postcode, expected_reviews in expected.items():
        for position in range(rng.randint(1, 5)):
            surgery_id, url = rng.choice(["G1", "G2", None]), rng.choice(
                list(texts_by_url)
            )
            rows.append(site.listing(postcode, position, surgery_id, nhs_url=url))
            expected_reviews += [(surgery_id, content) for content in texts_by_url[url]]
    rng.shuffle(rows)
    listings = create_dataframe(spark, "saved_listings", rows)
    collect.write_record_files(
        listings, create_page_reviews_df(spark, contents), str(tmp_path), "reviews"
    )
    assert [] in expected.values() and len(list(tmp_path.iterdir())) == len(expected)
    for postcode, expected_reviews in expected.items():
        actual = json.loads((tmp_path / f"{postcode}_surgery_reviews.json").read_text())
        assert [
            (review["id"], review["review_content"]) for review in actual
        ] == expected_reviews


def test_nearest_surgeries_applies_window_limit_before_shuffle(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "saved_listings", "saved_reviews")
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(nearest_surgeries(*tables))
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key, md5(F.hex("id")).alias("load")
    )
    lookup_df = (
        spark.range(90_000)
        .groupBy(col("id").cast("int").cast("long").alias("key"))
        .count()
    )

    def get_aggregation_plan(joined):
        return get_final_plan(joined.groupBy("key").agg(F.max("load"), F.sum("count")))

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(skew_join(skewed_df, lookup_df, ["key"]))


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    key = when(col("id") < 200, -1).otherwise(floor(col("id") / 2)).alias("key")
    left, right = (spark.range(600).select(key, col("id").alias(name)) for name in "ab")
    joined = salted_join(left, right, ["key"], rows_per_salt=5)
    assert sorted(joined.collect()) == sorted(left.join(right, "key").collect())
    row_counts = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < sum(row_counts) / 3


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("include_own", [False, True])
def test_blockwise_running_aggregates_match_single_window(
    spark, backwards, include_own
):
    value = when(col("id") % 7 > 2, F.hash("id") % 100).alias("value")
    df = spark.range(500).select("id", least(col("id") % 9, lit(3)).alias("key"), value)
    agg_funcs = {"total": F.sum, "lowest": F.min, "highest": F.max}
    aggregates = {
        name: (agg_func, col("value")) for name, agg_func in agg_funcs.items()
    }
    options = {"backwards": backwards, "include_own": include_own}
    actual = running(df, ["key"], ["id"], floor(col("id") / 20), aggregates, **options)
    window = Window.partitionBy("key").orderBy(desc("id") if backwards else "id")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    expected = {
        name: agg_func("value").over(window) for name, agg_func in agg_funcs.items()
    }
    assert_same_rows(actual, df.withColumns(expected))


def test_connected_components_converge_on_long_chains_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = [f"n{i}" for i in range(1500)]
    random.Random(3).shuffle(nodes)
    chain, ring, (hub, *spokes) = nodes[:700], nodes[700:1000], nodes[1000:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(ring + ring),
        ("self", "self"),
    ]
    edges += [(hub, spoke) for spoke in spokes]
    groups = (chain, ring, [hub, *spokes])
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    actual = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert sorted(actual.collect()) == sorted(expected)


def test_finds_all_fuzzy_duplicates_at_address_with_many_surgeries(spark, tmp_path):
    rng = random.Random(11)

    def add_typos(name):
        for _ in range(rng.randint(0, 4)):
            index = rng.randrange(len(name))
            name = (
                name[:index]
                + rng.choice(["", "x", "y" + name[index]])
                + name[index + 1 :]
            )
        return name

    names = [
        "".join(rng.choices("abcdefghijklmnop", k=7)) + "medicalcentre"
        for _ in range(700)
    ]
    names += [add_typos(name) for name in names] + ["a", "b", "abc", "wxyz", "ab"]
    rows = [site.details(f"G{i}", name=name) for i, name in enumerate(names)]
    data_dir = write_tables(tmp_path, saved_details=rows)
    expected = run_sql(data_dir, DUPLICATE_SURGERY_CANDIDATES_SQL)
    assert len(expected) > 500
    assert_same_rows(duplicate_surgery_candidates(spark, data_dir), expected)


def test_large_postcode_avoids_quadratic_self_join(spark):
    size = 100_000
    surgery_id = col("id").cast("string").alias("id")
    rating = (col("id") % 5 + 1).alias("rating")
    reviews = spark.range(size).select(surgery_id, rating)
    listings = reviews.select(
        "id", lit("A1").alias("postcode"), lit(True).alias("is_in_catchment")
    )
    comparison = rating_versus_neighbours(listings, reviews)
    rankings = comparison.select(
        "avg_rating", "num_neighbours", "num_better"
    ).distinct()
    assert sorted(rankings.collect()) == [
        (n, size - 1, (5 - n) * size // 5) for n in range(1, 6)
    ]
    smoothed = smoothed_ratings(listings, reviews, passes=2).agg(avg("smoothed_rating"))
    assert smoothed.first()[0] == pytest.approx(3)


def test_overlapping_large_postcodes_avoid_quadratic_join(spark):
    def create_listings(postcode, start, end):
        columns = (
            "string(id) AS id",
            f"'{postcode}' AS postcode",
            "true AS is_in_catchment",
        )
        return spark.range(start, end).selectExpr(*columns)

    listings = create_listings("A1", 0, 150_000).union(
        create_listings("B2", 50_000, 190_000)
    )
    reviews = spark.range(190_000).selectExpr(
        "string(id) AS id", "id % 2 + 1 AS rating"
    )
    comparison = rating_versus_neighbours(listings, reviews).filter("avg_rating = 1")
    assert sorted(
        comparison.groupBy("num_neighbours", "num_better").count().collect()
    ) == [
        (139_999, 70_000, 20_000),
        (149_999, 75_000, 25_000),
        (189_999, 95_000, 50_000),
    ]


def test_surgeries_in_small_postcodes_bypass_salted_join(spark, monkeypatch):
    left_row_counts = []

    def spy_salted_join(left, right, keys):
        left_row_counts.append(left.count())
        return salted_join(left, right, keys)

    monkeypatch.setattr(catchment_network, "salted_join", spy_salted_join)
    ring = [
        site.listing(f"P{n}", k, f"G{(n + k) % 50}")
        for n in range(50)
        for k in (1, 2, 3)
    ]
    listings = create_dataframe(spark, "saved_listings", ring)
    reviews = create_dataframe(spark, "saved_reviews", [])
    comparison = rating_versus_neighbours(listings, reviews)
    assert [row.num_neighbours for row in comparison.collect()] == [4] * 50
    assert left_row_counts and not any(left_row_counts)
    assert rating_versus_neighbours(listings.limit(0), reviews).isEmpty()


@pytest.mark.parametrize("most_paired", [0, 4, catchment_network.MOST_PAIRED])
def test_neighbours_are_deduplicated_across_small_and_large_postcodes(
    spark, tmp_path, monkeypatch, most_paired
):
    monkeypatch.setattr(catchment_network, "MOST_PAIRED", most_paired)
    rng = random.Random(5)
    ids = [None, *(f"G{i}" for i in range(200))]
    sizes = [70, 60, 50, 45, *rng.choices(range(1, 9), k=120)]
    listings = [
        site.listing(f"P{i}", position, surgery_id, is_in_catchment=rng.random() < 0.9)
        for i, size in enumerate(sizes)
        for position, surgery_id in enumerate(rng.choices(ids, k=size))
    ]
    # Null postcodes and duplicate rows must not increase neighbour counts.
    listings += [row | {"postcode": None} for row in listings[::9]] + listings[::7]
    rating_values = [None, 0, 1, 3, 5, 10]
    reviews = [
        site.review(n, rng.choice(ids), rng.choice(rating_values)) for n in range(300)
    ]
    data_dir = write_tables(tmp_path, saved_listings=listings, saved_reviews=reviews)
    expected = run_sql(data_dir, SQL_STATEMENTS["rating_versus_neighbours"])
    assert_same_rows(QUERIES["rating_versus_neighbours"](spark, data_dir), expected)


def test_point_in_time_metrics_avoid_quadratic_join_on_hot_key(spark):
    timeline = spark.range(200_000).withColumn("at", timestamp_seconds(col("id") * 10))
    requests = timeline.selectExpr(
        "id AS request_id", "'A1' AS postcode", "at AS requested_at"
    )
    reviews = timeline.selectExpr("'G1' AS id", "4L AS rating", "at AS collected_at")
    listings = spark.sql("SELECT 'A1' AS postcode, 'G1' AS id, true AS is_in_catchment")
    metrics = ratings.metrics_at_request_time(requests, listings, reviews)
    assert (
        metrics.filter("num_reviews = request_id + 1 AND avg_rating = 4").count()
        == 200_000
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_cleanup_deletes_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3), "numbers")
    with releasing_scratch(spark):
        [inner_df] = run_concurrently(spark, lambda: stage(outer_df, "numbers"))
    assert outer_df.count() == 3
    assert not any(path_exists(spark, file) for file in inner_df.inputFiles())


def test_checkpoint_dir_is_required_outside_local_mode():
    def create_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_root(create_fake_session("local[2]"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_root(create_fake_session(master))
