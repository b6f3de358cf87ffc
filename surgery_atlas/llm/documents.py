"""Conventions shared by all document operators.

A document is a row with ``doc_id`` and ``text``. Null text is treated as empty. Ids may be null or
duplicated, so each row is keyed by its id and a hash of its text, and rows with the same key are
treated identically. Operators read only the columns they need and pass the rest through in a struct
to avoid column name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias("text")


def document_key() -> Column:
    """Build a document's composite ``key``. Using a struct makes joins null-safe on the id."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("digest")).alias("key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct containing all its columns."""
    return docs.select(document_key(), struct("*").alias("row"))
