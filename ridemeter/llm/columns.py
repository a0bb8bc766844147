"""Column expressions shared by all operators that read documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1
DOCUMENT_KEY_COLUMNS = ["id", "version"]


def document_key() -> list[Column]:
    """Build ``DOCUMENT_KEY_COLUMNS``: the id, and a text hash to distinguish rows with the same id."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [non_null_id.alias("id"), xxhash64("text").alias("version")]


def utf8(column: str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_utf8(column: str) -> Column:
    """Like ``utf8``, but replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(utf8(column).cast("string")).cast("binary")
