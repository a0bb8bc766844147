"""Tests for mean fare curves, smoothing and forecasts against brute-force references."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr, when

from ridemeter.plans.forecasts import (
    forecast_day_ahead,
    trend_cyclic_model,
    trend_day_ahead_forecast,
)
from ridemeter.plans.smoothing import smooth_fares, trend_exponential_smoothing
from ridemeter.sources.tables import FARE_TIME_COLUMNS, RideTables
from tests.comparing import (
    assert_rows,
    assert_same_frames,
    assert_same_rows,
    to_pandas,
    read_non_null_rides,
)
from tests.made_up import at, table, make_tariff_rows, write_tables


def test_cyclic_model_matches_row_level_fit(spark, data_dir):
    def build_fourier_features(minutes):
        angles = np.outer(minutes, [1, 2, 3]) * 2 * np.pi / 1440
        return np.column_stack([np.ones(len(minutes)), np.sin(angles), np.cos(angles)])

    rides = read_non_null_rides(data_dir, "history", *FARE_TIME_COLUMNS)
    minute = rides.event_time.dt.hour * 60 + rides.event_time.dt.minute // 5 * 5
    buckets = pd.Index(range(0, 1440, 5), name="minute_of_day")
    expected = (
        rides.fare_amount.groupby(minute)
        .agg(rides="size", avg_fare="mean")
        .reindex(buckets)
    )
    expected["predicted_avg_fare"] = (
        build_fourier_features(buckets)
        @ np.linalg.lstsq(build_fourier_features(minute), rides.fare_amount)[0]
    )
    assert_same_frames(
        to_pandas(trend_cyclic_model(spark, data_dir)),
        expected.fillna({"rides": 0}).reset_index(),
    )


def test_exponential_smoothing_matches_pandas_ewm(spark, data_dir):
    rides = read_non_null_rides(data_dir, "events", *FARE_TIME_COLUMNS)
    means = rides.fare_amount.groupby(
        rides.event_time.dt.floor("5min").rename("window_start")
    ).mean()
    levels = {
        tenths / 10: means.ewm(alpha=tenths / 10, adjust=False).mean()
        for tenths in range(1, 10)
    }
    alpha, level = min(
        levels.items(),
        key=lambda candidate: ((means - candidate[1].shift()) ** 2).sum(),
    )
    expected = pd.DataFrame(
        {
            "avg_fare": means,
            "alpha": alpha,
            "smoothed_fare": level,
            "forecast_fare": level.shift(),
        }
    )
    assert_same_frames(
        to_pandas(trend_exponential_smoothing(spark, data_dir)), expected.reset_index()
    )


def test_smoothing_breaks_ties_with_smallest_alpha(spark):
    first_time = at("23:55:00", day=1)
    second_time = at("10:00:00")
    rides = table(
        spark,
        "event_time timestamp, fare_amount double",
        [(first_time, 10), (second_time, 20)],
    )
    assert_rows(
        smooth_fares(rides),
        [(first_time, 10, 0.1, 10, None), (second_time, 20, 0.1, 11, 10)],
    )


def test_rounding_error_does_not_affect_alpha_for_constant_series(spark):
    rides = [(at("10:00:00", day), 19.99) for day in range(1, 30)]
    smoothed = smooth_fares(
        table(spark, "event_time timestamp, fare_amount double", rides)
    )
    assert_rows(smoothed.select("alpha", "smoothed_fare"), [(0.1, 19.99)] * len(rides))


def test_day_ahead_forecast_covers_every_hour_of_each_arrival_date(spark, data_dir):
    rides = read_non_null_rides(data_dir, "events", "received_at")
    days = rides.received_at.dt.floor("D").unique()
    hours = pd.Index(
        [day + pd.Timedelta(hours=hour) for day in days for hour in range(24)],
        name="hour_start",
    )
    hourly_stats = rides.fare_amount.groupby(rides.event_time.dt.floor("h")).agg(
        rides="count", avg_fare="mean"
    )
    forecasts = to_pandas(trend_day_ahead_forecast(spark, data_dir))
    assert np.isfinite(forecasts.pop("forecast_fare")).all()
    assert_same_frames(
        forecasts,
        hourly_stats.reindex(hours.as_unit("us")).fillna({"rides": 0}).reset_index(),
    )


def test_day_ahead_forecast_outperforms_historical_mean(spark, table_folders):
    data_dir = table_folders["sample"]
    history = (
        read_non_null_rides(data_dir, "history", *FARE_TIME_COLUMNS)
        .set_index("event_time")
        .fare_amount
    )
    events = (
        read_non_null_rides(data_dir, "events", "fare_amount")
        .set_index("received_at")
        .fare_amount
    )
    observed_fares = pd.concat([history, events])
    forecasts = to_pandas(trend_day_ahead_forecast(spark, data_dir)).query("rides > 0")
    baseline = [
        observed_fares[observed_fares.index < start.floor("D")].mean()
        for start in forecasts.hour_start
    ]

    def weighted_rmse(predictions):
        return np.sqrt(
            np.average((forecasts.avg_fare - predictions) ** 2, weights=forecasts.rides)
        )

    assert weighted_rmse(forecasts.forecast_fare) < 0.9 * weighted_rmse(baseline)


def test_day_ahead_forecast_learns_weekday_only_rush_hour(spark, tmp_path):
    forecasts = to_pandas(
        trend_day_ahead_forecast(spark, write_tables(tmp_path, **make_tariff_rows()))
    ).query("rides > 0")
    assert (forecasts.forecast_fare - forecasts.avg_fare).pow(
        2
    ).mean() < 0.1 * forecasts.avg_fare.var()


def test_future_fares_do_not_leak_into_forecast(spark, table_folders):
    tables = RideTables(spark, table_folders["awkward"])
    events = tables.events()
    cutoff = expr("TIMESTAMP '2025-03-10 00:00:00Z'")

    def forecast(factor):
        def scale_future_fares(time_col):
            is_future = col(time_col) >= cutoff
            return events.withColumn(
                "fare_amount", col("fare_amount") * when(is_future, factor).otherwise(1)
            )

        forecasts = forecast_day_ahead(
            scale_future_fares("received_at"),
            scale_future_fares("event_time").dropna(subset=FARE_TIME_COLUMNS),
        )
        return forecasts.where("hour_start < TIMESTAMP '2025-03-11 00:00:00Z'").drop(
            "avg_fare"
        )

    assert_same_rows(forecast(factor=5), forecast(factor=1))


def test_forecast_is_null_without_prior_fares(spark):
    events = table(
        spark,
        "ride_events",
        [(day, at("10:00:00", day), "t", 1, 1, 12, None) for day in (1, 2)],
    )
    forecasts = forecast_day_ahead(events, history=events.limit(0))
    assert_rows(forecasts.groupBy("forecast_fare").count(), [(None, 24), (12, 24)])
