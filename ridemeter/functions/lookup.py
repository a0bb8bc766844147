"""Helpers for building small literal arrays and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from numbers, strings, lists or dicts.

    The values are sent to the JVM as one JSON string, which Catalyst constant-folds into a literal;
    ``lit`` would make one JVM call per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def rows_literal(rows: Iterable[Sequence[object]], schema: str) -> Column:
    """Build an array literal of structs from tuples and a schema like ``"term string, value double"``."""
    struct_ddl = f"struct<{schema}>"
    field_names = StructType.fromDDL(struct_ddl).names
    return array_literal(
        [dict(zip(field_names, row, strict=True)) for row in rows], struct_ddl
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(0, 1, numPartitions=1).select(inline(rows_literal(rows, schema)))
