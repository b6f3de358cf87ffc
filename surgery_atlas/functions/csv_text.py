"""Expressions for parsing and serialising CSV stored in a string column.

Spark's CSV reader applies one schema to all files by position, which silently swaps values when
their columns differ. These expressions let a job resolve columns from each file's own header. An
unquoted empty field represents null and a quoted one represents '', on both read and write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    to_csv,
    try_element_at,
    when,
)

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED = r'(?:"[^"]*+")++'
# An unterminated quote consumes the rest of the file, producing a single malformed record.
_ANY_FIELD = r'(?:"[^"]*+"?+)*+[^,\n]*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\r?\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_FIELD = rf'\G,({_QUOTED}|(?!")[^,]*+)(?=,|\z)'


def split_records(content: Column) -> Column:
    """Split CSV text into records, header included. Skips blank lines and keeps quoted newlines."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields plus a newline sentinel, stopping at malformed quoting."""
    line = concat(lit(","), rtrim(record, lit("\r")), lit(",\n"))
    return regexp_extract_all(line, lit(_FIELD), 1)


def count_fields(fields: Column) -> Column:
    """Count the fields from ``split_fields``; null if the newline sentinel is missing."""
    return when(try_element_at(fields, lit(-1)) == "\n", size(fields) - 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field becomes null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def decimal_text(number: Column) -> Column:
    """Format a double at full precision, without scientific notation."""
    text = number.cast("string")
    fixed_point = regexp_replace(format_string("%.340f", number), r"(?<=[0-9])0+\z", "")
    return when(text.contains("E"), fixed_point).otherwise(text)


def csv_line(dtypes: list[tuple[str, str]]) -> Column:
    """Serialise columns, given as in ``DataFrame.dtypes``, to a newline-terminated CSV record."""
    fields = [
        decimal_text(col(name)).alias(name) if dtype == "double" else name
        for name, dtype in dtypes
    ]
    return concat(to_csv(struct(*fields), _WRITE_OPTIONS), lit("\n"))
