"""Tests that skew-aware operators match their standard equivalents and split large groups across tasks."""

import bisect
import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from ridemeter.operators.joins import join_as_of, join_summaries
from ridemeter.operators.ordered import (
    CHUNK_COLUMN,
    plan_chunks,
    with_rolling_aggregates,
    running_max,
    running_total,
)
from ridemeter.operators.projections import with_bucket_index
from ridemeter.operators.quantiles import exact_median, exact_quantile, with_positions
from ridemeter.operators.recurrences import with_levels
from ridemeter.session import CHUNK_ROWS, materialize, overriding
from tests.comparing import assert_rows, assert_same_rows, to_tuples
from tests.made_up import at, table

rng = random.Random(3)
TIPS = [None, 1, 2, 7]
ROWS = [
    (
        42 if row_id % 2 else rng.randrange(30),
        row_id,
        rng.randrange(-9, 9) / 2,
        rng.choice(TIPS),
    )
    for row_id in rng.sample(range(10_000), 500)
]
ORDER_COLUMNS = ["fare", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        table(spark, "driver int, id int, fare double, tip int", ROWS).repartition(3)
    )


@pytest.mark.parametrize("keys", [["driver"], []], ids=["by driver", "whole table"])
def test_running_aggregates_match_window_functions(rows, either_route, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = Window.partitionBy(*keys)
    sum_cols = {
        "tips_before": F.sum("tip").over(preceding_window),
        "tips_overall": F.sum("tip").over(full_window),
    }
    max_cols = {
        "tips_before": F.max("tip").over(preceding_window),
        "tips_overall": F.max("tip").over(full_window),
    }
    tip = col("tip")
    assert_same_rows(
        running_total(rows, keys, ORDER_COLUMNS, tips=tip),
        rows.withColumns(sum_cols).fillna(0, "tips_before"),
    )
    assert_same_rows(
        running_max(rows, keys, ORDER_COLUMNS, tips=tip), rows.withColumns(max_cols)
    )


@pytest.mark.parametrize("count", [1, 3, 20])
def test_rolling_aggregates_span_chunk_boundaries(rows, either_route, count):
    window = (
        Window.partitionBy("driver").orderBy(*ORDER_COLUMNS).rowsBetween(-count, -1)
    )
    expected = rows.withColumns(
        {"seen": F.count("*").over(window), "ids": F.sum("id").over(window)}
    )
    assert_same_rows(
        with_rolling_aggregates(
            rows, ["driver"], ORDER_COLUMNS, count, seen=F.count("*"), ids=F.sum("id")
        ),
        expected,
    )


def test_only_skewed_keys_are_split_into_chunks(spark):
    rides = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS driver", "0 AS fare", "id"
    )
    with overriding(spark, {CHUNK_ROWS.key: 10_000}):
        chunked_rides = plan_chunks(rides, ["driver"], ORDER_COLUMNS).label(rides)
        assert (
            plan_chunks(rides.filter("driver >= 0"), ["driver"], ORDER_COLUMNS) is None
        )
    assert (
        chunked_rides.groupBy("driver", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 25_000
    )
    assert_rows(
        chunked_rides.filter(isnotnull(CHUNK_COLUMN)).select("driver").distinct(),
        [(-1,)],
    )


def test_quantiles_from_value_counts_are_exact(rows, either_route):
    probabilities = [Fraction(1, 20), Fraction(1, 2), Fraction(1)]
    counts = with_positions(
        rows.groupBy("driver", "fare").count(), ["driver"], ["fare"], "count"
    )
    actual = counts.groupBy("driver").agg(
        exact_median("fare"), *[exact_quantile("fare", p) for p in probabilities]
    )
    expected = []
    for driver in {row[0] for row in ROWS}:
        fares = sorted(row[2] for row in ROWS if row[0] == driver)
        quantiles = [fares[math.ceil(p * len(fares)) - 1] for p in probabilities]
        expected.append((driver, statistics.median(fares), *quantiles))
    assert_rows(actual, expected)


def test_levels_match_sequential_recurrence(spark, either_route):
    steps = sorted(
        (driver, position, (tip or 0) / 7, fare) for driver, position, fare, tip in ROWS
    )
    levels, expected = {}, []
    for driver, position, decay, increment in steps:
        previous_level = levels.get(driver, 0.0)
        levels[driver] = decay * previous_level + increment
        expected.append((position, previous_level, levels[driver]))
    series = table(spark, "driver int, place bigint, memory double, gain double", steps)
    actual = with_levels(series, "driver", last_place=10_000)
    assert_rows(actual.select("place", "level_before", "level_after"), expected)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 13])
def test_bucket_index_matches_bisect_right(spark, size):
    bounds = [i // 2 * 2 for i in range(size)]
    df = table(spark, "value int", [[value] for value in [None, *range(-1, 15)]])
    expected = [
        (None, None),
        *[(value, bisect.bisect_right(bounds, value)) for value in range(-1, 15)],
    ]
    assert (
        to_tuples(with_bucket_index(df, "interval", col("value"), bounds)) == expected
    )


def test_join_summaries_matches_inner_join(rows, either_route):
    summaries = materialize(rows.filter("driver <> 3").groupBy("driver").count())
    assert_same_rows(
        join_summaries(rows, summaries, "driver", size="count"),
        rows.join(summaries, "driver"),
    )


def test_as_of_join_selects_effective_version(spark, either_route):
    versions = table(
        spark,
        "since timestamp, version int",
        [(at(f"{hour}:00:00"), hour) for hour in range(10, 16)],
    )
    cases = [
        ("09:59:59.999999", None),
        ("10:00:00", 10),
        ("12:59:59", 12),
        ("13:00:00", 13),
        ("23:00:00", 15),
    ]
    expected = [
        (i, at(time_of_day), version)
        for i, (time_of_day, version) in enumerate(cases * 5)
    ]
    rides_df = table(spark, "id int, time timestamp", [row[:2] for row in expected])
    assert_rows(join_as_of(rides_df, "time", "id", versions, "since"), expected)
