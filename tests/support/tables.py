"""Helpers for building small test tables from lists of dicts and comparing query results."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("request_id", "fetch_id", "row_id", "page_id", "rating"), pa.int64()
    ),
    **dict.fromkeys(("status", "position"), pa.int32()),
    **dict.fromkeys(
        ("requested_at", "fetched_at", "modified_at", "collected_at"), _TIMESTAMP_TYPE
    ),
    "distance_miles": pa.float64(),
    "is_in_catchment": pa.bool_(),
    "review_date": pa.date32(),
    "opening_times": pa.list_(
        pa.struct([("day", pa.string()), ("hours", pa.string())])
    ),
}
TABLE_COLUMNS = {
    "postcode_requests": "request_id postcode requested_at",
    "site_pages": "url html status fetched_at",
    "page_refetches": "fetch_id url html status fetched_at",
    "raw_files": "file_name body modified_at",
    "saved_listings": (
        "postcode position id name nhs_url address phone_number distance_miles is_in_catchment"
    ),
    "saved_details": "id name address website opening_times",
    "saved_reviews": (
        "row_id id rating review_title review_date review_content review_response collected_at"
    ),
    "pages": "page_id url html",
}


def create_arrow_table(name, rows):
    """Build an Arrow table with the named input table's schema. Missing keys become null."""
    columns = [
        (column, _COLUMN_TYPES.get(column, pa.string()))
        for column in TABLE_COLUMNS[name].split()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def create_dataframe(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows)).coalesce(2)


def write_tables(folder, **tables):
    """Write every input table as Parquet, empty unless provided, and return the folder path."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement)).to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    float_columns = {
        key for row in actual for key, value in row.items() if isinstance(value, float)
    }

    def get_exact_key(row):
        return repr(
            [
                (key, _normalize_value(row[key]))
                for key in sorted(row)
                if key not in float_columns
            ]
        )

    def get_sort_key(row):
        return get_exact_key(row), [
            round(row[key] or 0, 6) - (row[key] is None) for key in float_columns
        ]

    actual_counts = Counter(map(get_exact_key, actual))
    expected_counts = Counter(map(get_exact_key, expected))
    if actual_counts != expected_counts:
        unexpected = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{len(unexpected)} surplus: {sorted(unexpected)[:3]}\n"
            f"{len(missing)} missing: {sorted(missing)[:3]}"
        )
    for row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        assert all(
            _values_equal(row[key], expected_row[key]) for key in float_columns
        ), f"{row} != {expected_row}"
