"""Tests that reports detect patterns injected into synthetic rides without false positives."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.linear import LinearModel
from ridemeter.plans.anomalies import summarize_alert_causes
from ridemeter.plans.drift import decompose_fare_change, find_markup_shifts
from ridemeter.plans.drivers import shared_account_report, find_shared_accounts
from ridemeter.plans.outages import find_fare_outages, hourly_volumes
from ridemeter.plans.tariffs import fit_piecewise_tariffs
from ridemeter.sources.feed import open_feed
from ridemeter.streaming.alerts import start_trend_alerts
from ridemeter.streaming.sinks import run_available_now
from tests.comparing import assert_rows
from tests.made_up import at, line, table

FARE_MODEL = LinearModel(FARE_SPEC, 4.0, (2.0,), {"rmse": 5.0})


def ride(time_str="10:00:00", day=10, driver=1, km=10, fare=24):
    return (0, at(time_str, day), "t", driver, km, fare, at(time_str, day))


@pytest.fixture
def events(spark):
    return lambda rides: table(spark, "ride_events", rides)


def test_account_is_flagged_as_shared_only_with_frequent_overlaps(events):
    back_to_back = [
        ride("10:00:00"),
        ride("10:00:00", fare=30),
        ride("10:05:00", km=50),
        ride("10:30:00"),
    ]
    single_overlap = [ride("10:00:00", driver=2, km=80), ride("10:30:00", driver=2)]
    fleet_rides = [
        ride(f"10:{minute:02}:00", driver=42) for minute in (*range(0, 22, 2), 59)
    ]
    expected = [(2, 2, 1, 2, 0.5, False), (42, 12, 10, 3, 10 / 12, True)]
    assert_rows(
        find_shared_accounts(events(back_to_back + single_overlap + fleet_rides)),
        expected,
    )


def test_only_fleet_account_is_flagged_in_sample_data(spark, table_folders):
    assert_rows(
        shared_account_report(spark, table_folders["sample"])
        .filter("is_shared")
        .select("driver_id"),
        [(42,)],
    )


def test_markup_shift_far_above_training_rmse_is_not_clipped(events):
    markups = {(7, day): 7 if day < 6 else 50 for day in range(1, 11)}
    rides = [
        ride(day=day, driver=driver, fare=24 + noise + markups.get((driver, day), 0))
        for driver in range(30)
        for day in range(1, 11)
        for noise in (-1, 0, 1)
    ]
    flagged_df = find_markup_shifts(events(rides), FARE_MODEL).filter(
        "abs(z_score) > 4"
    )
    assert_rows(flagged_df.drop("z_score"), [(7, date(2025, 3, 6), 15, 15, 7, 50)])


def test_tariff_breakpoint_is_found_despite_invalid_distances_and_flat_fares(events):
    distances = [tenths / 10 for tenths in range(400)]
    metered_rides = [ride(km=km, fare=min(4 + 3 * km, 24 + km)) for km in distances]
    outliers = [ride(km=km, fare=65) for km in distances[::25]] + [
        ride(km=km, fare=12) for km in (0, 350, 900, 1e9)
    ]
    best_fit = (
        fit_piecewise_tariffs(events(metered_rides + outliers))
        .orderBy("error_per_km")
        .first()
    )
    assert (
        best_fit.break_km,
        best_fit.short_slope,
        best_fit.long_slope,
    ) == pytest.approx((10, 3, 1), abs=0.02)


def test_markup_shift_detection_ignores_citywide_increase_and_single_outlier(events):
    rides = [
        ride(
            day=day,
            driver=driver,
            fare=24 + noise + (day >= 4) + 2 * (driver == 7 and day >= 6),
        )
        for driver in range(30)
        for day in range(1, 11)
        for noise in (-1, 0, 1)
    ]
    shifts_df = find_markup_shifts(
        events([*rides, ride(day=9, driver=3, fare=9000)]), FARE_MODEL
    )
    flagged_df = shifts_df.filter("abs(z_score) > 4").selectExpr(
        "driver_id", "day(shift_date)"
    )
    assert_rows(flagged_df, [(7, 6)])


def test_fare_change_decomposes_into_distance_timing_and_price_effects(events):
    history = [ride(km=1, fare=10), ride("18:00:00", km=1, fare=20), ride(fare=45)]
    longer_rides = [ride(day=11, fare=45)]
    later_rides = [
        *[ride("18:00:00", day=12, km=1, fare=20)] * 2,
        ride(day=12, fare=45),
    ]
    repriced_rides = [
        ride(day=13, km=1, fare=13),
        ride("18:00:00", day=13, km=1, fare=23),
        ride(day=13, fare=48),
    ]
    daily_df = decompose_fare_change(
        events(longer_rides + later_rides + repriced_rides), events(history)
    )
    effects_df = daily_df.selectExpr(
        "day(event_date)", "distance_effect", "timing_effect", "price_effect"
    )
    assert_rows(effects_df, [(11, 20, 0, 0), (12, 0, 10 / 3, 0), (13, 0, 0, 3)])


def test_fare_outage_spans_midnight_and_isolated_null_fare_is_ignored(events):
    outage_rides = [
        ride("23:56:00", fare=None),
        *[ride("00:04:59", day=11, km=km, fare=None) for km in (3, None)],
    ]
    other_rides = [ride("00:01:00", day=11), ride("00:05:00", day=11), ride(fare=None)]
    expected = [(at("23:55:00", day=10), at("00:05:00", day=11), 4, 3, 34)]
    assert_rows(
        find_fare_outages(events(outage_rides + other_rides), FARE_MODEL), expected
    )


@pytest.mark.parametrize("growth", [1, 100])
def test_outage_is_distinguished_from_normal_variation_at_any_scale(events, growth):
    def make_daily_rides(day, overrides):
        baseline = dict.fromkeys(range(10, 20), 20)
        return [
            ride(f"{hour}:30:00", day)
            for hour, count in (baseline | overrides).items()
            for _ in range(count)
        ]

    def make_scaled_df(rides):
        clock_reset_rides = [(*ride()[:-1], datetime(2000, 1, 1))] * 9
        return events(rides + clock_reset_rides).withColumn(
            "copy", explode(lit([0] * growth))
        )

    history = (
        make_daily_rides(3, {18: 10})
        + make_daily_rides(4, {18: 40})
        + make_daily_rides(5, {})
    )
    hourly_df = hourly_volumes(
        make_scaled_df(make_daily_rides(10, {14: 0, 11: 22, 18: 42})),
        make_scaled_df(history),
    )
    assert_rows(
        hourly_df.filter("abs(z_score) > 3").select("hour_start", "rides"),
        [(at("14:00:00", day=10), 0)],
    )
    assert hourly_df.filter("sparse_date").count() == 24


def test_each_alert_is_assigned_one_cause(events):
    anomalies = {
        "refund": ride(fare=-24),
        "free_ride": ride(fare=0),
        "no_distance": ride(km=0),
        "overcharge": ride(km=200, fare=900),
        "distance_too_long": ride(km=900),
        "undercharge": ride(fare=5),
    }
    causes_df = summarize_alert_causes(
        events([ride(), ride(km=200, fare=404), *anomalies.values()]), FARE_MODEL
    )
    assert_rows(
        causes_df.select("cause", "alerts"), [(cause, 1) for cause in anomalies]
    )


@pytest.mark.parametrize("growth", [5, 500])
def test_only_surge_triggers_window_alert_at_any_scale(spark, events, tmp_path, growth):
    history = [
        ride(time_str, day=2, fare=fare + noise)
        for time_str, fare in [("08:00:00", 45), ("10:00:00", 25)]
        for noise in (-2, 2)
    ]
    rush_hour = {"08:00:00": 46}
    small_deviation = {"10:00:00": 25, "10:01:00": 29}
    surge = {"10:05:00": 39, "10:06:00": 41}
    fares = [
        *(rush_hour | small_deviation | surge | {"11:00:00": 25}).items()
    ] * growth + [("10:02:00", 9000)]
    (tmp_path / "rides.txt").write_text(
        "\n".join(
            line(timestamp=at(time_str), fare_amount=fare) for time_str, fare in fares
        )
    )
    alerts_df = run_available_now(
        start_trend_alerts, open_feed(spark, str(tmp_path)), events(history * 15)
    )
    assert_rows(
        alerts_df.select("window_start", "avg_fare", "usual_avg_fare"),
        [(at("10:05:00"), 40, 25)],
    )
