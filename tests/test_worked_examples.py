"""Check job outputs against hand-computed results for small synthetic edge cases."""

import math
from datetime import date

import pytest

from ridemeter.catalog import discover_table_jobs
from tests.comparing import assert_rows
from tests.made_up import at, line, write_tables

DAY = date(2025, 3, 10)
NOON = at("12:00:00", day=10)


def past(km, fare, timestamp="2025-03-01 08:00:00", trip="h"):
    return (trip, "1", str(km), str(fare), timestamp)


# The fitted fare model is 4 + 2 * km with an RMSE of 5, so it predicts 24 for 10 km.
# The trend model predicts a constant 14.
HISTORY = [past(0, -1), past(0, 9), past(10, 19), past(10, 29)]


def ride(
    fare, clock="10:00:00", day=10, km=10, driver=1, trip=None, received="12:00:00"
):
    return (at(received, day), trip, driver, km, fare, at(clock, day))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name, assigning arrival IDs to rides in input order."""

    def run_job(job_name, rides=(), history=HISTORY, **tables):
        events = [(arrival_id, *fields) for arrival_id, fields in enumerate(rides)]
        input_dir = write_tables(
            tmp_path, ride_history=history, ride_events=events[::-1], **tables
        )
        return discover_table_jobs()[job_name](spark, input_dir)

    return run_job


def test_quality_report_counts_parsed_values(run):
    history = [
        ("a", " 7", "7.5", "0", "2025-03-01 08:00:00"),
        ("A", "007", " 7.50", "-1", "2025-03-01T10:00:00+02:00"),
        (" ", "D7", "7 km", None, "2025-02-30 08:00:00"),
    ]
    expected = [
        (column, 3, 0, 1, 2, 0, 1)
        for column in ("driver_id", "distance_km", "timestamp")
    ]
    expected += [("trip_id", 3, 1, 0, 2, 0, 2), ("fare_amount", 3, 1, 0, 2, 2, 2)]
    assert_rows(run("history_quality_report", history=history), expected)


def test_null_and_nan_fares_count_as_one_trip_version(run):
    rides = [ride(fare, trip="a") for fare in (math.nan, None, 30)] + [
        ride(9, trip="A"),
        ride(9),
        ride(9),
    ]
    assert_rows(
        run("repeated_trips_report", rides), [("a", 3, 2, NOON, NOON, None, 30)]
    )


def test_imputes_missing_fare_from_distance_with_trend_fallback(run):
    assert_rows(
        run("daily_revenue_estimate", [ride(30), ride(None), ride(None, km=None)]),
        [(DAY, 3, 30, 1, 1, 68)],
    )


def test_deviation_rank_breaks_ties_by_arrival_id(run):
    ranked_df = run("top_deviations_daily", [*[ride(30)] * 22, ride(0)])
    assert_rows(
        ranked_df.select("deviation_rank", "arrival_id"), enumerate([22, *range(19)], 1)
    )


def test_median_deviation_averages_middle_values_for_even_count(run):
    assert_rows(
        run("driver_deviation_scorecard", map(ride, (25, 21, 44, 4))),
        [(1, 4, -0.5, 11, 11.5, 1, 1, 0.5)],
    )


def test_overcharge_run_requires_three_rides_and_skips_null_fares(run):
    rides = [
        ride(fare, f"10:0{minute}:00")
        for minute, fare in enumerate([30, 30, 24, 30, None, 31, 32, 24])
    ]
    assert_rows(
        run("driver_overcharge_runs", rides),
        [(1, 3, at("10:03:00", 10), at("10:06:00", 10), 3, 21)],
    )


def test_driver_baseline_requires_twenty_rides(run):
    fares = [*[23, 25] * 10, 44]
    rides = [*map(ride, fares), *[ride(fare, driver=2) for fare in fares[1:]]]
    stddev = math.sqrt(20 / 19)
    assert_rows(
        run("driver_baseline_outliers", rides), [(20, 1, 20, 0, stddev, 20 / stddev)]
    )


def test_distance_band_with_zero_mad_has_no_outliers(run):
    rides = [
        *map(ride, (20, 22, 24, 100)),
        *[ride(fare, km=3) for fare in (5, 5, 5, 99)],
    ]
    assert_rows(
        run("distance_band_outliers", rides), [(3, 10, 100, 23, 2, 77 / (2 * 1.4826))]
    )


def test_surge_episode_spans_midnight_but_not_empty_windows(run):
    rides = [
        ride(21, "23:59:59"),
        *[ride(28, "00:00:00", day=11)] * 2,
        ride(70),
        ride(70, "10:10:00"),
    ]
    assert_rows(
        run("fare_surge_episodes", rides),
        [(at("23:55:00", 10), at("00:05:00", 11), 2, 3, 77 / 3, 2)],
    )


def test_fare_model_r2_can_be_negative(run):
    expected = [
        ("history", 4, 5, 5, 5, 0.8),
        ("events", 2, math.sqrt(12.5), 3.5, 4, 1 - 25 / 24.5),
    ]
    assert_rows(run("fare_model_evaluation", [ride(27), ride(20)]), expected)


def test_trend_evaluation_requires_adjacent_previous_window(run):
    metrics_df = run(
        "trend_model_evaluation", [ride(10), ride(20, "10:05:00"), ride(99, "10:15:00")]
    )
    assert_rows(
        metrics_df, [("trend", 1, 6, 6), ("constant", 1, 6, 6), ("previous", 1, 10, 10)]
    )


def test_error_breakdown_includes_subtotals(run):
    band_metrics = {
        10: (1, 27, 3, 3),
        50: (1, 140, -4, 4),
        -1: (2, 83.5, -0.5, math.sqrt(12.5)),
    }
    expected = [
        (band, hour, *metrics)
        for band, metrics in band_metrics.items()
        for hour in (10, -1)
    ]
    assert_rows(run("fare_error_breakdown", [ride(27), ride(140, km=70)]), expected)


def test_walk_forward_retraining_uses_seven_day_lookback(run):
    rides = [ride(5, day=2, km=1), ride(8, day=2, km=2), ride(30, day=9), ride(30)]
    assert_rows(
        run("fare_model_walk_forward", rides), [(date(2025, 3, 9), 2, 1, 2, 3, 2, 6)]
    )


def test_drift_psi_includes_empty_bins(run):
    bin_shares = [(1.5 / 6, 2.5 / 9), (0.5 / 6, 2.5 / 9), *[(0.5 / 6, 0.5 / 9)] * 8]
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in bin_shares
    )
    assert_rows(run("ride_drift_report", [ride(None)]), [("distance_km", DAY, 1, psi)])


def test_flags_high_fare_outlier_as_influential(run):
    history = [*[past(0, 0)] * 4, past(0, 10), *[past(10, 20)] * 5]
    assert_rows(
        run("influential_training_rides", history=history), [("h", 0, 10, 8, 0.2, 1)]
    )


def test_band_with_twenty_rides_uses_its_own_prediction_interval(run):
    history = [
        *[past(10, 14.5 + offset) for offset in range(20)],
        past(0, -16),
        past(0, 24),
    ]
    quotes_df = run(
        "fare_quote_intervals", [ride(33), ride(13, km=0), ride(None)], history
    )
    assert_rows(
        quotes_df,
        [
            (0, 24, 14.5, 32.5, False),
            (1, 4, -5.5, 13.5, True),
            (2, 24, 14.5, 32.5, None),
        ],
    )


def test_forecast_requires_all_three_lag_features(run):
    rides = [
        ride(9, day=9),
        ride(9, "08:59:59"),
        ride(9, "09:00:00"),
        ride(30),
        ride(9, "11:00:00"),
    ]
    assert_rows(run("trend_lag_forecast", rides), [(at("10:00:00", 10), 30, None)])


def test_level_shift_starts_at_non_empty_hour(run):
    rides = [
        ride(24, "08:30:00"),
        ride(26, "09:30:00"),
        ride(34, "11:30:00"),
        ride(36, "12:30:00"),
    ]
    assert_rows(run("fare_level_shift", rides), [(at("11:00:00", 10), 2, 2, 1, 11)])


def test_window_ending_exactly_at_watermark_is_missed(run):
    expected = [
        (0, 2, 0, 1, 5),
        (1, 2, 0, 1, 5),
        (5, 2, 1, 0, 1),
        *[(delay, 2, 0, 0, 0) for delay in (15, 60, 1440)],
    ]
    assert_rows(
        run("watermark_delay_study", [ride(9, "10:06:00"), ride(9, "10:00:30")]),
        expected,
    )


def test_time_gap_must_exceed_five_minutes(run):
    ride_times = ["10:00:00", "10:05:00", "10:10:00.5", "10:20:00"]
    _, second_ts, third_ts, fourth_ts = (at(clock, 10) for clock in ride_times)
    gaps_df = run("ride_time_gaps", [ride(9, clock) for clock in ride_times])
    assert_rows(gaps_df, [(second_ts, third_ts, 300, 0), (third_ts, fourth_ts, 599, 5)])


def test_fixed_price_requires_ten_rides(run):
    rides = [
        *[ride(65, km=km) for km in range(5, 15)],
        *[ride(65.5 + cents / 100) for cents in range(10)],
    ]
    assert_rows(
        run("fixed_price_report", rides + [ride(7)] * 9), [(65, 10, 5, 14, 42, 0.5)]
    )


def test_alert_count_decreases_as_threshold_increases(run):
    expected = [(1, 5, 2, 1, 2, 59), (2, 10, 1, 1, 1, 52), (10, 50, 0, 0, 0, 0)]
    expected += [(multiplier, 5 * multiplier, 1, 0, 1, 40) for multiplier in (3, 4, 6)]
    assert_rows(
        run("alert_threshold_study", [ride(31), ride(12), ride(64, day=11)]), expected
    )


def test_audit_excludes_reverted_fare_corrections(run):
    fares_by_trip = {"a": [24, 30], "b": [None, 40, 25], "c": [24, 30, 24]}
    rides = [
        ride(fare, trip=trip) for trip in fares_by_trip for fare in fares_by_trip[trip]
    ]
    assert_rows(run("fare_correction_audit", rides), [(1, 1, 1, -9, 1)])


def test_arrival_delays_and_percentile_ranks_round_up(run):
    rides = [ride(9, received=f"10:00:0{second}.1") for second in range(10)]
    assert_rows(run("arrival_delay_profile", rides), [(DAY, 10, 5, 9, 10, 10)])


def test_training_spans_count_calendar_days(run):
    history = [
        past(km, base_fare + 2 * km, f"2025-03-{day} 08:00:00")
        for day, base_fare in ((20, 4), (14, 6))
        for km in (0, 10)
    ]
    spans_df = run(
        "training_span_study",
        [ride(24)],
        [*history, past(5, 999, "2000-01-01 00:00:00")],
    )
    assert_rows(
        spans_df,
        [(days, 2, 4, 2, 0, 0) for days in (1, 2, 4)]
        + [(days, 4, 5, 2, 1, 1) for days in (7, 14, 28)],
    )


def test_fare_corrections_raise_revise_and_withdraw_alerts(run):
    rides = [ride(fare, trip="a") for fare in (24, 50, 50, None, 60, 25, 26, 0)]
    rides += [ride(99), ride(24, trip="A")]
    expected = [
        (1, "a", "raised", 50, 26),
        (4, "a", "revised", 60, 36),
        (5, "a", "withdrawn", 25, 1),
    ]
    assert_rows(
        run("alert_lifecycle_stream", rides), [*expected, (7, "a", "raised", 0, 24)]
    )


def test_retraining_upserts_latest_feed_record_with_fare_into_history(run):
    history = [
        past(0, 4, trip=None),
        past(0, 4),
        past(0, 4),
        past(3, 99, trip="a"),
        past(4, 99, trip="a"),
        past(1, "?"),
    ]
    fares = {3: 34, 2: 77, 4: None}
    feed = [
        (line_id, NOON, line(trip_id="a", distance_km=10, fare_amount=fare))
        for line_id, fare in fares.items()
    ]
    expected = [
        ("fare", "intercept", 4, 4),
        ("fare", "distance_km", 3, 4),
        ("trend", "intercept", 4, 1),
    ]
    expected += [("trend", "hour_of_day", 0, 1), ("trend", "minute_of_hour", 0, 1)]
    assert_rows(run("retrain_from_feed", history=history, ride_feed=feed), expected)


@pytest.mark.parametrize(
    "job, start, first",
    [
        ("fare_trend_stream", "window_start", "19:56"),
        ("fare_trend_restart", "window_start", "19:56"),
        ("fare_trend_saved_model", "window_start", "19:56"),
        ("trend_console_stream", "window_start", "19:56"),
        ("median_fare_trend_stream", "window_start", "19:56"),
        ("active_drivers_stream", "window_start", "19:56"),
        ("closed_event_windows", "window_start", "19:56"),
        ("windows_without_late_rides", "window_start", "19:56"),
        ("next_window_forecast_stream", "window_start", "20:00"),
        ("trend_alert_stream", "window_start", "20:00"),
        ("fare_error_monitor_stream", "hour_start", "20:00"),
        ("fare_model_shadow_stream", "hour_start", "20:00"),
        ("driver_escalation_stream", "hour_start", "20:00"),
        ("driver_shift_stream", "first_ride", "20:00"),
    ],
)
def test_streams_keep_rides_before_unix_epoch(run, job, start, first):
    timestamps = [*[NOON.replace(1969, 12, 31, 20)] * 3, NOON]
    rides = [(NOON, "t", 1, 10, 500, ts) for ts in timestamps]
    feed = [
        (line_id, NOON, line(timestamp=ts, fare_amount=500))
        for line_id, ts in enumerate(timestamps)
    ]
    result_df = run(
        job, rides, [*HISTORY, past(5, 14, "2025-03-01 08:05:00")], ride_feed=feed
    )
    assert_rows(
        result_df.selectExpr(f"min({start})"), [(at(first).replace(1969, 12, 31),)]
    )
