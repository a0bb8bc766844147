"""Fuzz tests comparing JSON and CSV parsing of synthetic lines against Python's standard library."""

import csv
import io
import json
import math
import random

from pyspark.sql.functions import col, transform

from ridemeter.functions.csv_lines import split_fields, unquote
from ridemeter.operators.projections import parse_json
from ridemeter.sources.history import csv_scan, write_history_csv
from tests.comparing import assert_rows, to_tuples
from tests.made_up import FIELDS, table

JSON_VALUES = [
    *[
        "7",
        "-0",
        "2.5",
        "1e2",
        "3000000000",
        "1e999",
        "NaN",
        "-Infinity",
        "null",
        "true",
    ],
    *['"2.5"', '"NaN"', '""', r'"a\"b"', r'"ü\\"', "[1, [2]]", '{"fare_amount": 1}'],
]


def generate_malformed_line(rng):
    keys = rng.choices([*FIELDS, "note"], k=rng.randrange(7))
    text = "{" + ", ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys) + "}"
    for _ in range(rng.randrange(3)):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[]",: \t0-\\'])
            + text[offset + rng.randrange(2) :]
        )
    return text


def parse_expected_numbers(text):
    try:
        ride = json.loads(text)
    except ValueError:
        ride = None
    if not isinstance(ride, dict):
        return (False, None, None, None)
    driver_id = ride.get("driver_id")
    measures = [ride.get("distance_km"), ride.get("fare_amount")]
    return (
        True,
        driver_id if type(driver_id) is int and -(2**31) <= driver_id < 2**31 else None,
        *[
            value if type(value) in (int, float) and math.isfinite(value) else None
            for value in measures
        ],
    )


def test_json_parsing_matches_stdlib(spark):
    rng = random.Random(5)
    lines = table(
        spark, "value string", [[generate_malformed_line(rng)] for _ in range(20_000)]
    )
    parsed_rows = to_tuples(
        parse_json(lines).select(
            "value", "is_object", "driver_id", "distance_km", "fare_amount"
        )
    )
    assert [
        row for row in parsed_rows if row[1:] != parse_expected_numbers(row[0])
    ] == []


def generate_random_fields(rng, alphabet, num_fields):
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(5))) or None
        for _ in range(num_fields)
    ]


def test_parses_csv_written_by_stdlib(spark):
    rng = random.Random(5)
    rows = [
        generate_random_fields(rng, 'a,"" \\ü', rng.randrange(1, 5))
        for _ in range(5000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = table(
        spark, "line string", [[line] for line in buffer.getvalue().splitlines()]
    )
    assert to_tuples(lines.select(transform(split_fields(col("line")), unquote))) == [
        (row,) for row in rows
    ]


def test_history_csv_round_trip(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        generate_random_fields(rng, '7," \t\n\r\\#ü', len(FIELDS)) for _ in range(5000)
    ]
    write_history_csv(table(spark, "ride_history", rows), f"{tmp_path}/history")
    assert_rows(csv_scan(spark, f"{tmp_path}/history", multi_line=True), rows)
