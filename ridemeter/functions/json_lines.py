"""The feed's wire format: one JSON object per line, with the five fields of a ride."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from ridemeter.functions.values import as_column, finite

RIDE_FIELDS = ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# `flawed` is the corrupt-record column: it holds the raw text of any record with a syntax or type error.
PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}


def encode_json() -> Column:
    """Serialize a typed ride as one JSON line, omitting null fields."""
    ride = struct(
        "trip_id",
        "driver_id",
        finite("distance_km").alias("distance_km"),
        finite("fare_amount").alias("fare_amount"),
        col("event_time").alias("timestamp"),
    )
    return to_json(ride, {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"})


def decode_json(line: Column | str, driver_id_type: str = "int") -> Column:
    """Parse a line into a struct of the ride fields and ``flawed``, or null unless it is one JSON object.

    from_json is lenient in three ways: it ignores content after the first object, continues past some
    syntax errors, and keeps the earlier value when a duplicate key has the wrong type. None of these affect
    a line that parses without error and ends at its first closing brace. All other lines are revalidated.
    """
    line = as_column(line)
    numeric_types = {
        "driver_id": driver_id_type,
        "distance_km": "double",
        "fare_amount": "double",
    }
    schema = ", ".join(
        f"{name} {numeric_types.get(name, 'string')}"
        for name in (*RIDE_FIELDS, "flawed")
    )
    ends_at_first_brace = octet_length(
        substring_index(line, "}", 1)
    ) + 1 == octet_length(line)

    def validate_if_needed(ride: Column) -> Column:
        can_skip_validation = (
            ride["flawed"].isNull() & line.startswith("{") & ends_at_first_brace
        )
        return when(can_skip_validation, ride).otherwise(
            _validate_parsed_ride(ride, line, numeric_types)
        )

    return _evaluate_once(from_json(line, schema, PARSER_OPTIONS), validate_if_needed)


def _validate_parsed_ride(
    ride: Column, line: Column, numeric_types: Mapping[str, str]
) -> Column:
    """Return ``ride`` with mistyped numeric fields nulled, or null unless ``line`` is one valid JSON object.

    The line is reparsed inside an envelope, where trailing content adds a second element, causes an error,
    or prevents ``closed`` from being parsed. Numeric fields are read as strings, so any error is a syntax
    error. A space inserted after each quote identifies quoted values, and also prefixes every field name.
    """
    marked_line = replace(line, lit('"'), lit('" '))
    envelope = concat(lit('{"rides":['), marked_line, lit('],"closed":true}'))
    fields = ", ".join(f"` {name}` string" for name in numeric_types)
    schema = f"rides array<struct<{fields}>>, closed boolean, flawed string"

    def validate(parsed: Column) -> Column:
        raw_values = get(parsed["rides"], 0)
        is_well_formed = (
            parsed["closed"] & parsed["flawed"].isNull() & (size(parsed["rides"]) == 1)
        )
        cleaned_ride = ride
        for name, data_type in numeric_types.items():
            raw_value = raw_values[f" {name}"]
            is_number = (
                ~raw_value.startswith(" ") & raw_value.try_cast(data_type).isNotNull()
            )
            cleaned_ride = cleaned_ride.withField(name, when(is_number, ride[name]))
        return when(is_well_formed & raw_values.isNotNull(), cleaned_ride)

    return _evaluate_once(from_json(envelope, schema, PARSER_OPTIONS), validate)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once regardless of how often it is referenced."""
    return transform(array(expr), func)[0]
