"""Projections that parse raw text into typed rides. Each supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    raise_error,
    when,
)

from ridemeter.functions.json_lines import RIDE_FIELDS, decode_json
from ridemeter.functions.lookup import array_literal
from ridemeter.functions.values import finite, read_driver_id, read_number, read_time

MEASURES = ("distance_km", "fare_amount")
RIDE_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "event_time")


def cast_measures(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast string columns to double. Unparseable and non-finite values become null."""
    return df.withColumns({name: read_number(name) for name in columns})


def cast_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``event_time``, parsed from a string column. Unparseable timestamps become null."""
    return df.withColumn("event_time", read_time(column))


def flatten_struct(
    df: DataFrame, struct: Column | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten a struct into top-level columns and drop all other columns except ``keep``.

    The struct is evaluated once per row. With ``select("data.*")``, Catalyst would inline the parsing
    expression into every downstream filter; it does not push filters through a generator.
    """
    return df.select(*keep, inline(array(struct)))


def aggregate_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates in ``agg_structs``, computed in a single pass over ``df``."""
    return df.agg(array(*agg_structs).alias("results")).select(inline("results"))


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[object]
) -> DataFrame:
    """Add the bucket index: the number of ascending ``bounds`` at or below ``value``, or null if it is null.

    Generalizes MLlib's ``Bucketizer`` to any orderable type, including structs. Bounds are passed as
    JSON-compatible values. Each binary search step embeds only the bounds it can compare against.
    """
    search_df = df.withColumn("_sought", value).withColumn(
        output_col, when(isnotnull("_sought"), 0)
    )
    bound_type = search_df.schema["_sought"].dataType.simpleString()
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], bound_type)
        upper_half = when(
            get(midpoints, col(output_col)) <= col("_sought"), 1
        ).otherwise(0)
        search_df = search_df.withColumn(output_col, col(output_col) * 2 + upper_half)
    # Block predicate pushdown: a pushed filter expression would double in size at each step.
    return flatten_struct(search_df, F.struct(output_col), keep=df.columns)


def select_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns using a ``{new name: old name}`` mapping."""
    return df.select(
        [col(old_name).alias(new_name) for new_name, old_name in columns.items()]
    )


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, without parsing those columns twice."""
    if not required_cols:
        return df
    other_cols = [name for name in df.columns if name not in required_cols]
    evaluated_df = flatten_struct(df, F.struct(*required_cols), keep=other_cols)
    return evaluated_df.dropna(subset=list(required_cols)).select(df.columns)


def fail_on_invalid_rows(
    df: DataFrame, is_invalid: Column, message: str, detail: Column | str
) -> DataFrame:
    """Pass rows through unchanged, failing the job with ``message`` and ``detail`` on the first invalid row."""
    error = raise_error(concat_ws(": ", lit(message), detail))
    return df.filter(when(is_invalid, error).otherwise(True))


def type_history(history: DataFrame) -> DataFrame:
    """Cast the five string columns of a history table to the ride schema."""
    typed_df = cast_event_time(cast_measures(history))
    return typed_df.withColumn("driver_id", read_driver_id("driver_id")).select(
        *RIDE_COLUMNS
    )


def parse_json(
    lines: DataFrame, column: str = "value", driver_id_type: str = "int"
) -> DataFrame:
    """Parse each JSON line, adding the five ride fields and an ``is_object`` flag.

    A missing, mistyped or non-finite field becomes null without affecting the others. Unknown keys are
    ignored, and duplicate keys use the last value. A line that is not exactly one JSON object gets
    five nulls and ``is_object`` false. As in :func:`flatten_struct`, each line is parsed only once.
    """
    decoded_df = lines.withColumn(
        "ride", explode(array(decode_json(column, driver_id_type)))
    )
    fields = [f"ride.{name}" for name in RIDE_FIELDS]
    rides = decoded_df.select(
        *lines.columns, *fields, isnotnull("ride").alias("is_object")
    )
    return rides.withColumns({name: finite(name) for name in MEASURES})


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``value`` column with :func:`parse_json` and add the ride's ``event_time``."""
    return cast_event_time(parse_json(lines))
