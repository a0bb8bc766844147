"""Tests for parsing raw strings and feed lines. All malformed values are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql.functions import col

from ridemeter.functions import clock
from ridemeter.functions.json_lines import encode_json
from ridemeter.functions.values import (
    finite,
    is_finite,
    read_driver_id,
    read_number,
    read_time,
)
from ridemeter.operators.projections import parse_json
from tests.comparing import to_tuples
from tests.made_up import EDGE_CASE_TRIP_IDS, at, table


def parse_values(spark, parser, texts):
    return dict(
        to_tuples(
            table(spark, "text string", [[text] for text in texts]).select(
                "text", parser("text")
            )
        )
    )


def parse_lines_to_dict(spark, lines):
    rows = to_tuples(
        parse_json(table(spark, "value string", [[line] for line in lines]))
    )
    return {line: tuple(fields) for line, *fields in rows}


def test_number_parsing(spark):
    valid_cases = {
        " 7.50 ": 7.5,
        "-3": -3,
        "+.5": 0.5,
        "5.": 5,
        "1E2": 100,
        "25e-1": 2.5,
        "007": 7,
        "1e-999": 0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "12,50",
        "7 km",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t7",
        "7\n",
        "٧",
        ".",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert parse_values(spark, read_number, expected) == expected


def test_driver_id_parsing(spark):
    valid_cases = {
        " 42 ": 42,
        "+7": 7,
        "000000000000007": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    expected = valid_cases | dict.fromkeys(
        [None, "", "2147483648", "7.0", "D7", "1e2", "4 2", "７"]
    )
    assert parse_values(spark, read_driver_id, expected) == expected


def test_timestamp_parsing(spark):
    valid_cases = {
        "2025-03-09 02:30:00": at("02:30:00"),
        " 2025-03-09T02:30:00.5Z ": at("02:30:00.5"),
        "2025-03-10 01:00:00.000001+02:00": at("23:00:00.000001"),
        "2025-03-09 10:00:00-03:30": at("13:30:00"),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "2025",
        "now",
        "2025-03-09",
        "2025-03-09 10:00",
        "2025-3-9 10:00:00",
        "2025-02-29 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-03-09 10:00:00.",
        "2025-03-09 10:00:00.1234567",
        "2025-03-09 10:00:00 UTC",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert parse_values(spark, read_time, expected) == expected


def test_non_finite_numbers_become_null(spark):
    numbers_df = table(
        spark, "x double", [[-1.5], [1.7e308], [math.nan], [math.inf], [-math.inf]]
    )
    expected = [
        (-1.5, True),
        (1.7e308, True),
        (None, False),
        (None, False),
        (None, False),
    ]
    assert to_tuples(numbers_df.select(finite("x"), is_finite("x"))) == expected


def test_invalid_field_does_not_affect_other_fields(spark):
    fare_only_lines = [
        '{"driver_id": "7", "distance_km": "2.5", "fare_amount": 9}',
        '{"driver_id": 7.5, "distance_km": NaN, "fare_amount": 9}',
        '{"driver_id": 3000000000, "distance_km": "NaN", "fare_amount": 9}',
        '{"driver_id": [7], "distance_km": {"km": 1}, "fare_amount": 9}',
        ' {"Driver_Id": 1, "quote": {"distance_km": 2}, "fare_amount": 0.9e1} ',
    ]
    expected = {
        **dict.fromkeys(fare_only_lines, (None, None, None, 9, None, True)),
        '{"trip_id": " a ", "driver_id": 7, "distance_km": 2}': (
            " a ",
            7,
            2,
            None,
            None,
            True,
        ),
        '{"trip_id": 17, "distance_km": 1e999, "timestamp": true}': (
            "17",
            None,
            None,
            None,
            "true",
            True,
        ),
    }
    assert parse_lines_to_dict(spark, expected) == expected


def test_duplicate_json_key_uses_last_value(spark):
    expected = {
        '{"fare_amount": 1, "fare_amount": 2}': 2,
        '{"fare_amount": "1", "fare_amount": 2}': 2,
        '{"fare_amount": 1, "fare_amount": "2"}': None,
        '{"fare_amount": 1, "fare_amount": null}': None,
        '{"fare_amount": 1, "fare_amount": [2]}': None,
    }
    assert {
        line: fields[3] for line, fields in parse_lines_to_dict(spark, expected).items()
    } == expected


def test_malformed_or_non_object_json_parses_to_nulls(spark):
    ride = '{"trip_id": "a", "distance_km": 3}'
    truncated_lines = [ride[:length] for length in range(len(ride))]
    padded_lines = [
        f"[{ride}]",
        ride + ride,
        f"{ride},",
        f"{ride}}}",
        f"{ride} junk",
        f'{ride}, "fare_amount": 9',
    ]
    other_lines = [
        " ",
        "null",
        "17",
        '"text"',
        "PING",
        ride.replace('"', "'"),
        f'{ride}, "fare_amount": 9}}',
    ]
    lines = truncated_lines + padded_lines + other_lines
    assert parse_lines_to_dict(spark, lines) == dict.fromkeys(
        lines, (None, None, None, None, None, False)
    )


def test_ride_json_round_trip(spark):
    schema = "trip_id string, driver_id bigint, distance_km double, fare_amount double, event_time timestamp"
    trip_ids = [*EDGE_CASE_TRIP_IDS, "\r\x00\N{LINE SEPARATOR}\N{BYTE ORDER MARK}"]
    df = table(
        spark,
        schema,
        [
            (trip_id, 2**62 + 1, 0.1 + 0.2, math.inf, at("02:30:59.9"))
            for trip_id in trip_ids
        ],
    )
    json_df = df.select(encode_json().alias("value"))
    assert json_df.filter(col("value").rlike("[\r\n]")).isEmpty()
    parsed_df = parse_json(json_df, driver_id_type="bigint").drop("value", "is_object")
    assert to_tuples(parsed_df) == [
        (trip_id, 2**62 + 1, 0.1 + 0.2, None, "2025-03-09 02:30:59")
        for trip_id in trip_ids
    ]


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        at("00:00:00"),
        at("05:29:59.999999"),
        at("23:59:59"),
        datetime(1969, 12, 31, 23, 58, 30, 500),
    ]
    parts_df = table(spark, "time timestamp", [[ts] for ts in timestamps]).select(
        clock.utc_date("time"), clock.hour_of_day("time"), clock.minute_of_hour("time")
    )
    assert to_tuples(parts_df) == [(ts.date(), ts.hour, ts.minute) for ts in timestamps]


def test_is_on_dates_filters_rows_by_date(spark):
    timestamps = [
        None,
        at("23:59:59.9", day=7),
        at("00:00:00", day=8),
        at("00:00:00"),
        at("00:00:00", day=10),
    ]
    df = table(spark, "time timestamp", [[ts] for ts in timestamps])
    for dates in (
        [],
        [None],
        [date(2025, 3, 8)],
        [date(2025, 3, 7), None, date(2025, 3, 9)],
    ):
        expected = [(ts,) for ts in timestamps if (ts and ts.date()) in dates]
        assert to_tuples(df.filter(clock.is_on_dates("time", dates))) == expected
