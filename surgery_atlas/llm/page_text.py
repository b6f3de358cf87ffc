"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Neighbouring pages on a host share a template. Their lines are aligned by longest common
subsequence and the shared lines are removed. Markup resolves the two cases that diffing can't:
boilerplate that varies between pages, such as adverts and comments, and paragraphs that two
articles have in common. Pages are compared by line hashes, so the full HTML is shuffled only for
pages with lines to remove.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_sort,
    col,
    collect_list,
    explode,
    isnull,
    lag,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from surgery_atlas.llm.documents import sanitize_text
from surgery_atlas.llm.html_lines import UNMARKED, Line, extract_page_lines
from surgery_atlas.llm.tasks import map_texts, stretches, slice_text_batches
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import skew_join, running, salted_join
from surgery_atlas.workspace import stage

# Captures a URL's host and its path, including the query string.
URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
# A page with the same title and at least this fraction of shared text counts as a duplicate.
NEAR_DUPLICATE_THRESHOLD = 0.8
LINES_PER_BATCH = 100_000

_INT64_LIST = pa.list_(pa.int64())
_DIFF_SCHEMA = pa.schema(
    {"partner_path": pa.string(), "shared": _INT64_LIST, "deleted": _INT64_LIST}
)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length for ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-memory algorithm."""
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    left, right = [left[i] for i in indices], [item for item in right if item in common]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    middle = []
    if len(left) == 1 and left[0] in right:
        middle = [0]
    elif len(left) > 1 and right:
        half = len(left) // 2
        left_array = np.array(left)
        right_array = np.array(right)
        forward = _lcs_lengths(left_array[:half], right_array)
        backward = _lcs_lengths(left_array[half:][::-1], right_array[::-1])[::-1]
        split_idx = int(np.argmax(forward + backward))
        middle = longest_common_subsequence(left[:half], right[:split_idx])
        middle += [
            half + i for i in longest_common_subsequence(left[half:], right[split_idx:])
        ]
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in middle]
        + indices[len(indices) - suffix_len :]
    )


def _content(lines: Sequence[Line]) -> dict[int, Line]:
    """Return content lines by index: the article, else the main section, else non-boilerplate."""
    zone = max([UNMARKED, *(line.zone for line in lines)])
    return {i: line for i, line in enumerate(lines) if line.zone == zone}


def _build_outline(page: str) -> tuple[list[int], list[int], list[int]]:
    """Return title and line hashes, line lengths (0 if not content) and protected line indices."""
    title, lines = extract_page_lines(page)
    content = _content(lines)
    texts = (title, *(line.text for line in lines))
    return (
        [xxhash.xxh3_64_intdigest(text.encode()) >> 1 if text else 0 for text in texts],
        [len(line.text) if i in content else 0 for i, line in enumerate(lines)],
        [i for i, line in content.items() if line.is_prose and line.zone > UNMARKED],
    )


def _diff_against_neighbours(page: dict, tries: int) -> dict:
    """Diff an outline against the first non-duplicate among its ``tries`` nearest neighbours."""
    (title, *lines), sizes = page["hashes"], page["sizes"]
    nearest = sorted(
        page["neighbours"],
        key=lambda n: -_common_prefix_length(page["path"], n["path"]),
    )
    for neighbour in nearest[:tries]:
        neighbour_title, *neighbour_lines = neighbour["hashes"]
        shared = longest_common_subsequence(lines, neighbour_lines)
        threshold = (
            NEAR_DUPLICATE_THRESHOLD if title and title == neighbour_title else 1
        )
        if sum(sizes[i] for i in shared) < threshold * sum(sizes):
            deleted = {i for i in shared if sizes[i]} - set(page["spared"])
            return {
                "partner_path": neighbour["path"],
                "shared": shared,
                "deleted": sorted(deleted),
            }
    return {}


def _extract_remaining_text(page: str, deleted: list[int] | None) -> str:
    content = _content(extract_page_lines(page)[1])
    for i in deleted or ():
        del content[i]
    return "\n".join(line.text for line in content.values())


def _page_key() -> Column:
    return struct("url", xxhash64("html").alias("digest")).alias("key")


def _host_and_path() -> list[Column]:
    host, path = (regexp_extract(trim("url"), URL_PATTERN, group) for group in (1, 2))
    return [nullif(lower(host), lit("")).alias("host"), path.alias("path")]


def find_url_neighbours(urls: DataFrame) -> DataFrame:
    """Return each row's previous and next ``neighbours`` on its host, in path order.

    Rows must be unique by ``host`` and ``path``. URLs are range-partitioned into blocks so that
    large hosts are spread across tasks. Only a host's first and last URL in each block go through
    the per-host window.
    """
    entry = struct(
        "path", *(name for name in urls.columns if name not in ("host", "path"))
    )
    blocks = urls.repartitionByRange("host", "path").select(
        "host", "path", entry.alias("entry"), spark_partition_id().alias("block")
    )
    blocks = stage(blocks, "url-blocks")
    host_window = Window.partitionBy("host").orderBy("block")
    boundaries = blocks.groupBy("host", "block").agg(
        lag(F.max("entry")).over(host_window).alias("before"),
        lead(F.min("entry")).over(host_window).alias("after"),
    )
    block_window = Window.partitionBy("block").orderBy("host", "path")
    before, after = (
        when(
            shift("host").over(block_window) == col("host"),
            shift("entry").over(block_window),
        ).otherwise(col(boundary_col))
        for shift, boundary_col in ((lag, "before"), (lead, "after"))
    )
    neighbours = array_compact(array(before, after)).alias("neighbours")
    return skew_join(blocks, boundaries, ["host", "block"]).select(
        "host", "path", neighbours
    )


def _diff_outlines(paired: DataFrame, tries: int = 2) -> DataFrame:
    """Return each outline's ``key`` and diff, with nulls if all neighbours tried are duplicates."""

    def diff_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["hashes"]).to_numpy()
            for chunk in (
                batch[start:stop] for start, stop in stretches(sizes, LINES_PER_BATCH)
            ):
                rows = [
                    _diff_against_neighbours(page, tries) for page in chunk.to_pylist()
                ]
                diffs = pa.RecordBatch.from_pylist(rows, _DIFF_SCHEMA)
                yield diffs.append_column("key", chunk["key"])

    return paired.mapInArrow(
        diff_partition, from_arrow_schema(_DIFF_SCHEMA).add(paired.schema["key"])
    )


def _pair_outside_duplicate_run(
    unpaired: DataFrame, paired: DataFrame, urls: DataFrame
) -> DataFrame:
    """Add the ``neighbours`` just outside each page's run of duplicates, unless it spans the host.

    A run ends where the next URL is not a duplicate. That path is propagated along the run block
    by block, so the work is linear in the run's length and is spread across tasks.
    """
    url_cols = ["host", "path"]
    pairs = skew_join(paired, unpaired.select("host").distinct(), ["host"], "left_semi")
    pairs = pairs.withColumn("neighbours", explode("neighbours")).withColumns(
        {"neighbours": array("neighbours"), "key": struct(*url_cols)}
    )
    run_ends = _diff_outlines(pairs).select("key.*", "partner_path")
    run_ends = run_ends.groupBy(*url_cols).agg(
        *_nearest_before_and_after(col("partner_path"))
    )
    blocks = run_ends.repartitionByRange(*url_cols).withColumn(
        "block", spark_partition_id()
    )
    run_ends = stage(blocks, "run-ends")
    window_args = (["host"], ["path"], col("block"))
    run_ends = running(run_ends, *window_args, {"before": (F.max, col("before"))})
    run_ends = running(
        run_ends, *window_args, {"after": (F.min, col("after"))}, backwards=True
    )
    partners = run_ends.join(unpaired, url_cols, "left_semi").select(
        *url_cols,
        explode(array_compact(array("before", "after"))).alias("partner_path"),
    )
    partners = skew_join(
        partners, _select_partner_candidates(urls), ["host", "partner_path"], "inner"
    )
    neighbours = partners.groupBy(*url_cols).agg(
        array_sort(collect_list("entry")).alias("neighbours")
    )
    return skew_join(unpaired, neighbours, url_cols, "inner")


def _pair_across_host(unpaired: DataFrame, urls: DataFrame) -> DataFrame:
    """Set each page's ``neighbours`` to the nearest non-duplicate URL on either side.

    Each distinct outline is compared with every URL on its host, so this is the last resort.
    """
    unpaired = unpaired.drop("neighbours").withColumn(
        "kind", xxhash64("hashes", "sizes")
    )
    outline_key = ["host", "kind"]
    partners = _select_partner_candidates(urls)
    unique_outlines = unpaired.dropDuplicates(outline_key).withColumn(
        "key", struct(*outline_key)
    )
    candidates = partners.select("host", array("entry").alias("neighbours"))
    matches = _diff_outlines(salted_join(candidates, unique_outlines, ["host"])).select(
        "key.*", "partner_path"
    )
    matches = skew_join(matches.dropna(), partners, ["host", "partner_path"], "inner")
    paths = unpaired.select(*outline_key, "path").distinct()
    pairs = salted_join(paths, matches, outline_key)
    nearest = pairs.groupBy(paths.columns).agg(*_nearest_before_and_after(col("entry")))
    neighbours = array_compact(array("before", "after")).alias("neighbours")
    return skew_join(
        unpaired, nearest.select(*paths.columns, neighbours), paths.columns, "inner"
    )


def _select_partner_candidates(urls: DataFrame) -> DataFrame:
    entry = struct("path", "hashes").alias("entry")
    return urls.select("host", col("path").alias("partner_path"), entry)


def _nearest_before_and_after(value: Column) -> list[Column]:
    """Aggregate the max ``value`` over partners ``before`` the path, and the min ``after`` it."""
    return [
        F.max(when(col("partner_path") < col("path"), value)).alias("before"),
        F.min(when(col("partner_path") > col("path"), value)).alias("after"),
    ]


def _find_unpaired_outlines(outlines: DataFrame, diffs: DataFrame) -> DataFrame:
    """Return the outlines that have content and were compared only with duplicates."""
    keys = diffs.where(isnull("partner_path")).select("key").distinct()
    return skew_join(outlines.where(array_max("sizes") > 0), keys, ["key"], "left_semi")


def page_differences(pages: DataFrame) -> DataFrame:
    """Return ``key``, ``partner_path``, ``shared`` and ``deleted`` for each page with a partner.

    The partner is the neighbour with the longest common path prefix; ties go to the earlier path.
    A neighbour that duplicates the page is skipped along with its whole run of duplicates. If the
    pages around that run also contain the page's text, the nearest page on the host that doesn't
    is used. ``shared`` lists the lines in common with the partner. ``deleted`` is the subset that
    would otherwise be main text, excluding paragraphs in a marked article or main section.
    """

    def build_outlines(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(column, _INT64_LIST)
            for column in zip(*map(_build_outline, texts.to_pylist()))
        ]

    keyed_pages = pages.select(
        _page_key(), *_host_and_path(), sanitize_text("html")
    ).dropna(subset="host")
    outline_schema = "hashes array<long>, sizes array<long>, spared array<long>"
    outlines = stage(
        map_texts(keyed_pages, build_outlines, outline_schema), "page-outlines"
    )
    urls = outlines.groupBy("host", "path").agg(F.max("hashes").alias("hashes"))
    paired = skew_join(outlines, find_url_neighbours(urls), ["host", "path"], "inner")
    # Try only one neighbour: the page beyond a duplicate may be nearer than the other neighbour.
    diffs = stage(_diff_outlines(paired, tries=1), "page-differences")
    unpaired = stage(_find_unpaired_outlines(outlines, diffs), "pages-among-copies")
    if not unpaired.isEmpty():
        unpaired = stage(
            _pair_outside_duplicate_run(unpaired, paired, urls), "run-neighbours"
        )
        run_diffs = stage(_diff_outlines(unpaired), "run-differences")
        diffs = diffs.unionByName(run_diffs)
        unpaired = _find_unpaired_outlines(unpaired, run_diffs)
        if not unpaired.isEmpty():
            diffs = diffs.unionByName(_diff_outlines(_pair_across_host(unpaired, urls)))
    return diffs.dropna(subset="partner_path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per page, minus lines ``page_differences`` deletes.

    Text comes from the marked article or main section, if there is one. Pages are parsed in full.

    Null or empty HTML produces empty text. A page with a null URL, or with only duplicates on its
    host, has no partner and is filtered by markup alone. Pages with the same URL or id each get a
    row and are never each other's partners. Empty input produces an empty result.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = map(
                _extract_remaining_text,
                batch["text"].to_pylist(),
                batch["deleted"].to_pylist(),
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    deletions = (
        page_differences(pages).where(size("deleted") > 0).select("key", "deleted")
    )
    keyed_pages = pages.select("page_id", "url", sanitize_text("html"), _page_key())
    joined = sparse_lookup(
        keyed_pages, stage(deletions.distinct(), "page-deletions"), "key"
    )
    return joined.drop("key").mapInArrow(
        extract_partition, keyed_pages.drop("key").schema.toNullable()
    )
