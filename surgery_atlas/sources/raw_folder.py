"""The raw folder: a listings CSV, a details JSON array and a reviews JSON array per postcode.

The readers take a DataFrame of files (``file_name``, ``body`` and any other columns), either from
an archive or from ``folders.read_files``. Like the page extractors they work in two steps, so that
a single parse yields both the valid records and the data to quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    from_json,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    ltrim,
    map_from_entries,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from surgery_atlas.functions.csv_text import (
    count_fields,
    csv_line,
    split_fields,
    split_records,
    unquote,
)
from surgery_atlas.functions.fields import parse_date
from surgery_atlas.functions.text import parse_plain_decimal, strip_required_suffix
from surgery_atlas.schemas import (
    CONTACT_FIELDS,
    HOURS_COLUMNS,
    LISTING_FIELDS,
    REVIEW_FIELDS,
    WEEKDAYS,
)
from surgery_atlas.sources.folders import FileDelimiters, open_files, write_files

# The file name suffixes that follow the postcode, and the date format used in the files.
FILE_SUFFIXES = {
    "listings": "_gp_surgeries.csv",
    "details": "_surgery_details.json",
    "reviews": "_surgery_reviews.json",
}
DATE_FORMAT = "dd/MM/yyyy"

JSON_OPTIONS = {"dateFormat": DATE_FORMAT, "ignoreNullFields": "false"}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated after the files were written, so no file can contain it.
_SENTINEL = f"seal{uuid.uuid4().hex}"
# These types accept any JSON value, so one invalid value can't make a whole file unreadable.
_JSON_TYPES = {"rating": "variant"}
_JSON_KEYS = {
    "details": (*CONTACT_FIELDS, "opening_times", "id"),
    "reviews": (*REVIEW_FIELDS, "id"),
}


def file_name(kind: str) -> Column:
    """Build the 'listings', 'details' or 'reviews' file name from the ``postcode`` column."""
    return concat("postcode", lit(FILE_SUFFIXES[kind]))


def filter_postcode_files(
    files: DataFrame, kinds: Iterable[str] = tuple(FILE_SUFFIXES)
) -> DataFrame:
    """Filter to files of the given kinds, adding ``postcode`` and ``file_kind`` columns."""
    name = col("file_name")
    is_kind = {kind: name.endswith(FILE_SUFFIXES[kind]) for kind in kinds}
    kind = coalesce(*(when(matches, kind) for kind, matches in is_kind.items()))
    postcode = coalesce(
        *(strip_required_suffix(name, FILE_SUFFIXES[kind]) for kind in is_kind)
    )
    return files.filter(kind.isNotNull()).withColumns(
        {"postcode": postcode, "file_kind": kind}
    )


def open_postcode_files(
    postcodes: DataFrame, folder: str, kinds: Iterable[str] = tuple(FILE_SUFFIXES)
) -> DataFrame:
    """Read the files of the given distinct postcodes by name, without listing the folder."""
    names = explode(array(*map(file_name, kinds))).alias("file_name")
    return open_files(postcodes.select(names), folder)


def _parse_listing_value(field: str, text: Column) -> Column:
    if field == "distance_miles":
        return parse_plain_decimal(text)
    if field == "is_in_catchment":
        return regexp_extract(text, r"(?i)\A(?:true|false)\z", 0).try_cast("boolean")
    return text


def parse_listings_files(files: DataFrame) -> DataFrame:
    """Parse listings files into one row per CSV record.

    ``malformed_record`` holds the raw record if its field count doesn't match the header's.
    """
    body = ltrim("body", lit("\N{BYTE ORDER MARK}"))
    header_names = transform("header", unquote)
    indices = transform(
        lit(list(LISTING_FIELDS)), lambda name: array_position(header_names, name) - 1
    )
    data_records = F.slice("records", 2, size("records"))
    records = (
        filter_postcode_files(files, ["listings"])
        .withColumn("records", split_records(body))
        .withColumn("header", split_fields(get("records", 0)))
        .withColumns(
            {"places": indices.cast("array<int>"), "width": count_fields(col("header"))}
        )
        .select("*", posexplode(data_records).alias("index", "record"))
        # A generator makes Spark split each record only once, regardless of downstream filters.
        .withColumn("fields", explode(array(split_fields(col("record")))))
    )
    values = (
        _parse_listing_value(name, unquote(get("fields", col("places")[i]))).alias(name)
        for i, name in enumerate(LISTING_FIELDS)
    )
    matches_header = count_fields(col("fields")) == col("width")
    return records.select(
        "file_name",
        "postcode",
        (col("index") + 1).alias("position"),
        *values,
        when(matches_header, None).otherwise(col("record")).alias("malformed_record"),
    )


def listing_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records. ``position`` is a record's 1-based index in its file."""
    well_formed = parsed.filter(isnull("malformed_record"))
    return well_formed.select("postcode", "position", *LISTING_FIELDS)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the raw records to quarantine, with their file name and position."""
    record = col("malformed_record").alias("record")
    return parsed.select("file_name", "position", record).dropna()


def parse_json_files(
    files: DataFrame, kind: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Replace each 'details' or 'reviews' body with its parsed ``records``, keeping only ``keys``.

    ``keys`` must include 'id'. ``records`` is null unless the body is one complete JSON array
    of objects.
    """
    fields = ", ".join(
        f"{key}: {_JSON_TYPES.get(key, 'string')}" for key in keys or _JSON_KEYS[kind]
    )
    # Spark ignores content after the first JSON value, so wrap the body in an array and append a
    # sentinel. The sentinel parses as the second element only if the body is exactly one value.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}": ['), "body", lit(f', [{{"id": "{_SENTINEL}"}}]]}}')
    )
    schema = f"{_SENTINEL} array<array<struct<{fields}>>>, corrupt string"
    matched = filter_postcode_files(files, [kind])
    columns = matched.drop("body").columns
    # A generator makes Spark parse each body only once, regardless of downstream filters.
    parsed = matched.select(
        *columns, inline(array(from_json(wrapped, schema, _STRICT_JSON)))
    )
    records = get(_SENTINEL, 0)
    trailer = get(_SENTINEL, 1)
    has_sentinel = (size(_SENTINEL) == 2) & (get(trailer, 0)["id"] == _SENTINEL)
    is_valid = isnull("corrupt") & has_sentinel & ~exists(records, isnull)
    return parsed.select(*columns, when(is_valid, records).alias("records"))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the JSON files to quarantine: empty, truncated, or not an array of objects."""
    return parsed.filter(isnull("records")).select("postcode", "file_kind", "file_name")


def details_rows(parsed: DataFrame) -> DataFrame:
    """Explode details files into one row per object, with a column for each weekday's hours."""
    week_schema = ", ".join(f"{day} string" for day in WEEKDAYS)
    details = parsed.select("postcode", inline("records"))
    details = details.select(
        "*", inline_outer(array(from_json("opening_times", week_schema)))
    )
    hours = (col(day).alias(name) for day, name in zip(WEEKDAYS, HOURS_COLUMNS))
    return details.select("postcode", "id", *CONTACT_FIELDS, *hours)


def review_rows(parsed: DataFrame, keep: Sequence[str] = ("postcode",)) -> DataFrame:
    """Explode reviews files into one row per object. Invalid ratings and dates become null."""
    reviews = parsed.select(*keep, inline("records"))
    date_text = regexp_extract("review_date", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", 0)
    is_integer = schema_of_variant("rating") == "BIGINT"
    casts = {
        "rating": when(is_integer, col("rating").try_cast("bigint")),
        "review_date": parse_date(date_text, DATE_FORMAT),
    }
    fields = [name for name in REVIEW_FIELDS if name in reviews.columns]
    return reviews.select(*keep, "id", *(casts.get(f, col(f)).alias(f) for f in fields))


def write_listings_files(listings: DataFrame, folder: str) -> None:
    """Write one CSV per postcode, in listing order."""
    line = csv_line(listings.select(*LISTING_FIELDS).dtypes)
    delimiters = FileDelimiters(head=",".join(LISTING_FIELDS) + "\n")
    write_files(
        listings, folder, file_name("listings"), line, ("position",), delimiters
    )


def serialize_records(records: DataFrame, kind: str) -> DataFrame:
    """Serialize 'details' or 'reviews' into one ``json`` string per ``id`` and ``nhs_url``.

    Each string holds comma-separated objects from a single page, so its size is bounded.
    """
    nested = {"opening_times": map_from_entries("opening_times")}
    record = struct(*(nested.get(key, col(key)).alias(key) for key in _JSON_KEYS[kind]))
    json_text = to_json(record, JSON_OPTIONS).alias("json")
    if kind == "details":
        return records.select("id", "nhs_url", json_text)
    sorted_json = sort_array(collect_list(struct("item_no", json_text)))["json"]
    return records.groupBy("id", "nhs_url").agg(
        array_join(sorted_json, ",").alias("json")
    )


def write_json_files(
    df: DataFrame, folder: str, kind: str, within: Sequence[str] = ()
) -> None:
    """Write each postcode's file from its listings' ``json``, in listing order.

    A listing without records has a null ``json``. A postcode with only such listings gets '[]',
    which overwrites stale records and marks it as processed. See ``write_files`` for ``within``.
    """
    delimiters = FileDelimiters("[", ",", "]")
    write_files(
        df, folder, file_name(kind), col("json"), ("position",), delimiters, within
    )
