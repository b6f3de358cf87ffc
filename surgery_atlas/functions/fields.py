"""Expressions that parse text extracted from HTML elements into typed values.

``nodes`` is an array of an element's stripped, non-empty text nodes, and ``text`` is its text
content as one string. Both are null when the element is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    try_to_date,
    when,
)

from surgery_atlas.functions.text import (
    WHITE_SPACE_CLASS,
    collapse_white_space,
    parse_plain_decimal,
    strip,
)

# Labels and patterns that surround values on the directory's pages.
DISTANCE_UNIT = "miles away"
RATING_PATTERN = r"Rated (\d+) star"
TITLE_LABEL = "Review titled"
POSTED_PATTERN = r"Posted on (\d{1,2} \w+ \d{4})"
POSTED_FORMAT = "d MMMM yyyy"
NO_REPLY_ENDING = "has not yet replied."


def first_unlabelled_text(nodes: Column, label: str) -> Column:
    """Return the first text node that isn't the screen-reader label, or '' if there is none."""
    values = F.filter(nodes, lambda node: ~node.startswith(label))
    return get(array_append(values, ""), 0)


def join_text_nodes(nodes: Column) -> Column:
    """Concatenate text nodes to reassemble a value split by inline tags."""
    return array_join(nodes, "")


def join_address_lines(nodes: Column) -> Column:
    """Join address lines into one comma-separated string."""
    return array_join(nodes, ", ")


def empty_if_absent(value: Column) -> Column:
    """Replace null with '', which contact details use for missing values."""
    return coalesce(value, lit(""))


def parse_distance(text: Column) -> Column:
    """0.4 for '0.4 miles away'; null for '1 mile away' or 'Less than 0.1 miles away'."""
    number = strip(replace(text, lit(DISTANCE_UNIT), lit("")))
    return when(text.contains(DISTANCE_UNIT), parse_plain_decimal(number))


def normalize_day(nodes: Column) -> Column:
    """Lowercase the label of an opening times row, which is not necessarily a weekday."""
    return lower(join_text_nodes(nodes))


def normalize_hours(nodes: Column) -> Column:
    """Join the lines of an opening times cell with spaces and collapse whitespace."""
    return collapse_white_space(array_join(nodes, " "))


def parse_rating(text: Column) -> Column:
    """The whole number of stars, unchecked; null for 'Rated 4.5 stars'."""
    return regexp_extract(text, RATING_PATTERN, 1).try_cast("bigint")


def clean_review_title(text: Column) -> Column:
    """Remove the screen-reader label wherever it appears in the title."""
    return strip(regexp_replace(text, f"{TITLE_LABEL}{WHITE_SPACE_CLASS}*", ""))


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date that ends in a four-digit year; null if the day or year is invalid."""
    return when((text != "") & ~text.endswith("0000"), try_to_date(text, date_format))


def parse_review_date(text: Column) -> Column:
    """The day in 'Posted on 5 March 2024'; the month must be spelt in full."""
    return parse_date(regexp_extract(text, f"(?U){POSTED_PATTERN}", 1), POSTED_FORMAT)


def clean_review_content(text: Column) -> Column:
    """Trim whitespace from the review text, preserving internal line breaks."""
    return strip(text)


def clean_review_response(text: Column) -> Column:
    """Return the surgery's trimmed reply, or null for the no-reply placeholder."""
    reply = strip(text)
    suffix = right(reply, lit(len(NO_REPLY_ENDING)))
    return when(~suffix.rlike(rf"(?iu)\Q{NO_REPLY_ENDING}\E"), reply)
