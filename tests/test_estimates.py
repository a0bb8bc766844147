"""Tests that sketch estimates stay within their error bounds of the exact values."""

import math

import pytest
from pyspark.sql.functions import col

from ridemeter.functions.sketches import (
    approximate_median,
    distinct_sketch,
    estimate_distinct,
)
from ridemeter.plans.anomalies import deviation_quantiles_approx
from ridemeter.plans.deliveries import (
    count_from_sketches,
    distinct_trips_rollup_approx,
    store_daily_sketches,
)
from ridemeter.sources.tables import RideTables
from ridemeter.streaming.trends import active_drivers_stream, median_fare_trend_stream
from tests.comparing import assert_same_rows, to_pandas, query_typed_tables


def join_exact_values(estimates, data_dir, exact_sql):
    """Join estimates to exact values on their shared columns, asserting that every row matches."""
    joined = to_pandas(estimates).merge(
        query_typed_tables(data_dir, exact_sql), how="outer", indicator="found_in"
    )
    assert set(joined.found_in) == {"both"}
    return joined.itertuples()


def assert_near_quantile(estimate, sorted_values, quantile, error):
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + error) * len(sorted_values)), len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_daily_deviation_quantiles(spark, data_dir):
    exact_sql = """SELECT event_time::DATE AS event_date, count(*) AS rides,
                      list_sort(list(deviation)) AS ascending
               FROM scored_events WHERE deviation IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    for day in join_exact_values(
        deviation_quantiles_approx(spark, data_dir), data_dir, exact_sql
    ):
        for estimate, quantile in [(day.p50, 0.5), (day.p90, 0.9), (day.p99, 0.99)]:
            assert_near_quantile(estimate, day.ascending, quantile, error=0.001)


def test_median_fares_of_closed_windows(spark, data_dir):
    exact_sql = """WITH fares AS (SELECT * FROM windowed_events WHERE fare_amount IS NOT NULL)
               SELECT window_start, window_end, count(*) AS rides, list_sort(list(fare_amount)) AS ascending
               FROM fares WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM fares)
               GROUP BY ALL"""
    for window in join_exact_values(
        median_fare_trend_stream(spark, data_dir), data_dir, exact_sql
    ):
        assert math.isclose(window.avg_fare, window.ascending.mean(), abs_tol=1e-9)
        assert_near_quantile(window.median_fare, window.ascending, 0.5, error=0.01)


def test_active_drivers_of_closed_windows(spark, data_dir):
    exact_sql = """SELECT window_start, window_end, count(*) AS rides, count(DISTINCT driver_id) AS drivers
               FROM windowed_events
               WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events)
               GROUP BY ALL"""
    for window in join_exact_values(
        active_drivers_stream(spark, data_dir), data_dir, exact_sql
    ):
        tolerance = max(0.05 * window.drivers, 2) if window.drivers else 0
        assert abs(window.active_drivers - window.drivers) <= tolerance


def test_distinct_trips_and_drivers_per_period(spark, data_dir):
    exact_sql = """SELECT grain, coalesce(period, min(received_at))::DATE AS period_start, count(*) AS deliveries,
                      count(DISTINCT trip_id) AS exact_trips, count(DISTINCT driver_id) AS exact_drivers
               FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                            unnest([received_at::DATE, date_trunc('week', received_at), NULL]) AS period
                     FROM events)
               GROUP BY grain, period"""
    for period in join_exact_values(
        distinct_trips_rollup_approx(spark, data_dir), data_dir, exact_sql
    ):
        expected = pytest.approx(
            [period.exact_trips, period.exact_drivers], rel=0.05, abs=2
        )
        assert [period.trips, period.drivers] == expected


def test_overlapping_daily_sketch_loads_match_full_rollup(
    spark, table_folders, tmp_path
):
    events = RideTables(spark, table_folders["awkward"]).events()
    for date_filter in [
        "< TIMESTAMP '2025-03-11 00:00:00Z'",
        ">= TIMESTAMP '2025-03-09 00:00:00Z'",
    ]:
        store_daily_sketches(events.where(f"received_at {date_filter}"), str(tmp_path))
    full_rollup = distinct_trips_rollup_approx(spark, table_folders["awkward"])
    assert_same_rows(count_from_sketches(spark, str(tmp_path)), full_rollup)


def test_sketches_of_high_cardinality_window(spark):
    df = spark.range(500_000).withColumn("fare", col("id") / 500_000)
    approx_distinct = estimate_distinct(distinct_sketch("id"))
    median, count = df.agg(approximate_median("fare"), approx_distinct).first()
    assert median == pytest.approx(0.5, abs=0.01)
    assert count == pytest.approx(500_000, rel=0.05)
    assert df.union(df).coalesce(1).agg(approx_distinct).first()[0] == count
