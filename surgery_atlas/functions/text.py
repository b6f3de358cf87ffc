"""General text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    when,
)

# Spark's trim removes only U+0020. The highest Unicode whitespace code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = "[" + "".join(rf"\u{ord(char):04x}" for char in WHITE_SPACE) + "]"

_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_white_space(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into a single space."""
    return regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " ")


def strip_required_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix``, or return null if the text doesn't end with it."""
    return when(text.endswith(suffix), left(text, length(text) - len(suffix)))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal, or return null. A direct cast would also accept 'NaN' or '1d'."""
    return regexp_extract(text, _PLAIN_DECIMAL, 0).try_cast("double")


def words(text: Column) -> Column:
    """Tokenise text into lowercase words (sequences of Unicode letters), preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def fingerprint(*cols: Column | str) -> Column:
    """Hash columns with SHA-256 to get a compact join or grouping key for long values.

    Value lengths are included in the hash to distinguish null, '' and shifted field boundaries.
    """
    str_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    lengths = [coalesce(octet_length(col), lit(-1)) for col in str_cols]
    return unhex(sha2(concat_ws(":", *lengths, *str_cols), 256))
