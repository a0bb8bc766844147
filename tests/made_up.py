"""Small ride tables for tests. All rides, malformed lines and corrupt files are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridemeter.sources.tables import SCHEMAS

TEXT = pa.string()
WHOLE = pa.int64()
NUMBER = pa.float64()
TIME = pa.timestamp("us", tz="UTC")
FIELDS = ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp")
COLUMNS = {
    "ride_history": dict.fromkeys(FIELDS, TEXT),
    "history_files": {"file_name": TEXT, "content": TEXT},
    "ride_feed": {"line_id": WHOLE, "received_at": TIME, "value": TEXT},
    "ride_events": {
        "arrival_id": WHOLE,
        "received_at": TIME,
        "trip_id": TEXT,
        "driver_id": WHOLE,
        "distance_km": NUMBER,
        "fare_amount": NUMBER,
        "event_time": TIME,
    },
    "saved_models": {
        "model_id": WHOLE,
        "model_name": TEXT,
        "saved_at": TIME,
        "metadata": TEXT,
        "intercept": NUMBER,
        "coefficients": pa.list_(NUMBER),
    },
}
HEADER = ",".join(FIELDS)

EDGE_CASE_TRIP_IDS = [
    None,
    "",
    " ",
    "T-1",
    " t-1",
    "0" * 36,
    'a"b\\c,d',
    "two\nlines",
    "prüf-🚕",
    "x" * 1500,
]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " ",
    " 7.50 ",
    "+.5e1",
    "0",
    "-0",
    "-4",
    "12,50",
    "7 km",
    "NaN",
    "1e999",
    "1d",
]
EDGE_CASE_DRIVER_STRINGS = [None, "", " 007 ", "+7", "-3", "D7", "7.0", "3000000000"]
EDGE_CASE_TIME_STRINGS = [
    None,
    " ",
    "2000-01-01 00:00:00",
    "2025-03-04T23:59:59.999999",
    " 2025-03-05 01:30:00+02:00 ",
    "2025-03-05T00:00:00Z",
    "2025-02-30 10:00:00",
    "2025-03-05 24:00:00",
    "2025-03-05",
    "05/03/2025 10:00",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -12.5,
    5.0,
    50.0,
    180.0,
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "{}",
    "null",
    "17",
    "PING",
    '"text"',
    "[]",
    '[{"distance_km": 3}]',
    '{"distance_km": 3',
]


def at(clock, day=9):
    """Return a naive UTC datetime in March 2025. DST starts on March 9 in the test session's time zone."""
    return datetime.fromisoformat(f"2025-03-{day:02} {clock}")


def line(**fields):
    """Serialize the given fields as a JSON feed line."""
    return json.dumps(fields, default=str)


def table(spark, schema, rows):
    """Create a DataFrame from tuples with UTC timestamps. ``schema`` is a DDL string or a ride table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        _arrow_table(to_arrow_schema(spark_schema), rows), spark_schema
    )


def write_table(path, table_name, rows):
    """Write a ride table's rows to Parquet atomically, so a stream never reads a partial file."""
    temp_path = Path(path).with_name(".draft")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(pa.schema(COLUMNS[table_name]), rows), temp_path)
    temp_path.rename(path)


def write_tables(data_dir, **rows):
    """Write all ride tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in COLUMNS:
        write_table(
            f"{data_dir}/{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def make_edge_case_rows():
    """Build tables with nulls, duplicates, ties, boundary values and skew (one driver has a third of the rides)."""
    rng = random.Random(7)
    history = _make_history(rng)
    return {
        "ride_history": history,
        "history_files": _make_export_files(history),
        "ride_feed": _make_feed(rng),
        "ride_events": _make_events(rng),
        "saved_models": [
            (5, "fare", at("06:00:00", day=8), "{}", 4.0, [1.8]),
            (3, "fare", at("12:00:00"), "{}", 9.0, [1.5]),
            (4, "fare", at("12:00:00"), "not json", 2.0, [2.4]),
            (1, "fare", at("13:00:00", day=8), "{}", 4.0, [1.8]),
            (6, "fare", at("18:00:00"), "{}", None, None),
            (7, "fare", at("19:00:00"), "{}", math.nan, [2.0]),
            (8, "fare", at("20:00:00"), "{}", 1.0, [None]),
            (9, "fare", at("21:00:00"), "{}", 1.0, [2.0, 3.0]),
            (10, "Fare", at("22:00:00"), "{}", 1.0, [2.0]),
            (2, "trend", at("12:00:00"), "{}", 20.0, [0.5, -0.01]),
            (11, "trend", at("23:00:00"), "{}", 20.0, [0.5, math.inf]),
        ],
    }


def make_minimal_rows():
    """Build just enough history to fit the models, all at the same distance, with no rows for other tables."""
    fares = {"08:00:00": "20", "08:04:59": "32", "08:05:00": "11"}
    return {
        "ride_history": [
            ("t", "1", "4", fare, str(at(clock))) for clock, fare in fares.items()
        ]
    }


def make_tariff_rows():
    """Build three weeks of rides on a known piecewise-linear tariff with a rush-hour surcharge, plus invalid rides."""
    rides = [
        (
            km,
            min(4 + 3 * km, 24 + km)
            * (1.5 if hour == 18 and day % 7 not in (1, 2) else 1),
            event_time,
        )
        for day in range(1, 22)
        for hour in (3, 12, 18)
        for km in (2, 5, 10, 30)
        for event_time in [at(f"{hour:02}:10:00", day)] * 3
    ]
    noon = at("12:00:00", day=20)
    invalid_rides = [
        (math.nan, 9, noon),
        (5, math.inf, noon),
        (5, -19, noon),
        (5, 19, None),
        (None, None, None),
    ]
    return {
        "ride_history": [
            ("t", "1", *map(str, ride)) for ride in rides if ride[2].day < 8
        ],
        "ride_events": [
            (arrival_id, ride[2] or noon, "t", 1, *ride)
            for arrival_id, ride in enumerate(
                [*[ride for ride in rides if ride[2].day >= 8], *invalid_rides]
            )
        ],
    }


def _arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _make_rides(rng, start, days, count):
    """Yield rides aligned to 30-second intervals, so many share a timestamp or fall on a window boundary."""
    for i in range(count):
        in_burst = i % 4 == 0
        # The traffic burst covers the 20 minutes around the first midnight.
        step = 2860 + rng.randrange(40) if in_burst else rng.randrange(days * 2880)
        event_time = start + timedelta(seconds=30 * step)
        driver_id = (
            42 if i % 3 == 0 else rng.choice([1, 1, 1, 2, 2, 3, rng.randrange(4, 40)])
        )
        km = round(rng.lognormvariate(2, 0.8), 2)
        multiplier = (
            (1.6 if in_burst else 1)
            * (1.3 if 16 <= event_time.hour < 20 else 1)
            * (1.5 if driver_id == 2 else 1)
        )
        fare = (
            65.0
            if i % 23 == 0
            else round((4 + 2 * km) * multiplier * rng.lognormvariate(0, 0.1), 2)
        )
        yield [f"t-{i}", driver_id, km, fare, event_time]


def _inject_edge_cases(rng, ride, edge_cases):
    return [
        rng.choice(candidates) if rng.random() < 0.06 else value
        for value, candidates in zip(ride, edge_cases)
    ]


def _make_deliveries(rng, rides):
    """Yield ``(arrival_id, received_at, ride)``, including late and early arrivals, duplicates and fare updates."""
    rides = list(rides)
    rides += rng.sample(rides, 30) + [
        [*ride[:3], ride[3] + 1.5, ride[4]] for ride in rng.sample(rides, 30)
    ]
    arrival_ids = rng.sample(range(-100, 5 * len(rides)), len(rides))
    for arrival_id, ride in zip(arrival_ids, rides):
        delay = rng.choice(
            [-30, 0, 0, 0, 0, 2.5, 30, 60, 60.000001, 90, 240, 360, 4000, 90_000]
        )
        yield arrival_id, ride[4] + timedelta(seconds=delay), ride


def _make_history(rng):
    edge_cases = [
        EDGE_CASE_TRIP_IDS,
        EDGE_CASE_DRIVER_STRINGS,
        EDGE_CASE_NUMBER_STRINGS,
        EDGE_CASE_NUMBER_STRINGS,
        EDGE_CASE_TIME_STRINGS,
    ]
    rows = [
        _inject_edge_cases(rng, map(str, ride), edge_cases)
        for ride in _make_rides(rng, at("00:00:00", day=1), 7, 900)
    ]
    return rows + rng.sample(rows, 20) + [[None] * 5]


def _make_events(rng):
    timestamps = [None, datetime(2000, 1, 1), at("23:59:59.999999")]
    edge_cases = [
        EDGE_CASE_TRIP_IDS,
        [None, 0, -3, 2**40],
        EDGE_CASE_NUMBERS,
        EDGE_CASE_NUMBERS,
        timestamps,
    ]
    deliveries = _make_deliveries(rng, _make_rides(rng, at("00:00:00", day=8), 4, 1000))
    rows = [
        (*arrival, *_inject_edge_cases(rng, ride, edge_cases))
        for *arrival, ride in deliveries
    ]
    return [*rows, (2**62, at("12:00:00", day=15), None, None, None, None, None)]


def _make_feed(rng):
    numbers = [None, "2.5", "NaN", math.nan, True, [3], 0, -12.5, 9]
    edge_cases = [
        [*EDGE_CASE_TRIP_IDS, 17],
        [None, "7", 7.5, -3, 2**31],
        numbers,
        numbers,
        [*EDGE_CASE_TIME_STRINGS, 1741514400],
    ]
    rows = [
        (
            *arrival,
            line(
                **dict(zip(FIELDS, _inject_edge_cases(rng, ride, edge_cases))),
                quote={"fare_amount": 1},
            ),
        )
        for *arrival, ride in _make_deliveries(
            rng, _make_rides(rng, at("00:00:00"), 1, 400)
        )
    ]
    return rows + [
        (10_000 + i, at("00:00:00", day=8), text)
        for i, text in enumerate(EDGE_CASE_LINES)
    ]


def _make_export_files(history):
    def quote_csv_field(value):
        return (
            ""
            if value is None
            else '"' + value.replace('"', '""').replace("\n", " ") + '"'
        )

    lines = [",".join(map(quote_csv_field, ride)) for ride in history]
    ride = "t-1,7,2.5,9,2025-03-01 10:00:00"
    return [
        ("quoted.csv", "\n".join([HEADER, *lines])),
        (
            "windows 1+1.csv",
            f"\N{BYTE ORDER MARK}{HEADER}\r\n{ride}\r\n\r\n  \r\n{ride}\r\n",
        ),
        ("ragged.csv", f'{HEADER}\nt-2,7\n{ride},extra\n{HEADER}\n,,,,\n"","", , ,\n'),
        ("reordered.csv", 'fare_amount,note,"trip_id",Driver_id\n9.5,"a,b", t-3 ,7\n'),
        ("header_only.csv", HEADER),
        ("empty.csv", ""),
    ]
