"""Tests that streams match an uninterrupted run after a restart or a mid-batch failure."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.registry import load_model
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import RideTables
from ridemeter.streaming import live_models, sinks
from ridemeter.streaming.services import start_service
from ridemeter.streaming.sinks import PROCESSING_TIME_TRIGGER, read_output
from tests.comparing import assert_rows, assert_same_rows
from tests.made_up import at, make_edge_case_rows, line, write_table

ROWS = make_edge_case_rows()
LATEST_MODEL_ROW = (
    99,
    "fare",
    at("00:00:00", day=11),
    '{"measures": {"rmse": 5}}',
    4.0,
    [2.0],
)

# Jobs that process a ride regardless of how late it arrives.
ORDER_INDEPENDENT_JOBS = [
    "archive",
    "health",
    "unique-rides",
    "alerts",
    "live-trend",
    "driver-totals",
    "online-model",
    "model-swap",
]
# Jobs that finalize windows, so their output is reproducible only when there is no late data.
TIME_ORDERED_JOBS = [
    "median-trend",
    "active-drivers",
    "surge-adjustment",
    "model-errors",
    "driver-shifts",
    "driver-escalations",
    "shadow-model",
    "next-window",
]


@pytest.fixture
def tables(spark, tmp_path):
    """Return tables seeded with history and saved models. Each test writes its own feed and events."""
    write_table(tmp_path / "ride_history.parquet", "ride_history", ROWS["ride_history"])
    write_table(
        tmp_path / "saved_models.parquet",
        "saved_models",
        [*ROWS["saved_models"], LATEST_MODEL_ROW],
    )
    return RideTables(spark, str(tmp_path))


def run(job_name, tables, output_dir):
    """Run a job until it has processed all available input."""
    start_service(
        job_name, tables, tables.path("saved_models"), output_dir
    ).awaitTermination()


def write_input_batch(tables, table_name, batch_index, rows):
    write_table(f"{tables.path(table_name)}/{batch_index}.parquet", table_name, rows)


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def assert_recovers(job_name, tables):
    events = ROWS["ride_events"]
    if job_name == "alert-log":
        events = sorted(events, key=lambda event: (event[1], event[0]))
    elif job_name in TIME_ORDERED_JOBS:
        events = sorted(events, key=lambda event: event[-1] or at("00:00:00"))

    recovered_dir = f"{tables.folder}/disturbed"
    baseline_dir = f"{tables.folder}/calm"
    for batch_index, batch_slice in enumerate([slice(None, 300), slice(300, None)]):
        write_input_batch(
            tables, "ride_feed", batch_index, ROWS["ride_feed"][batch_slice]
        )
        write_input_batch(tables, "ride_events", batch_index, events[batch_slice])
        run(job_name, tables, recovered_dir)
    remove_last_commit(recovered_dir)
    run(job_name, tables, recovered_dir)
    run(job_name, tables, baseline_dir)

    expected_df = read_output(tables.spark, baseline_dir)
    assert not expected_df.isEmpty()
    assert_same_rows(read_output(tables.spark, recovered_dir), expected_df)


@pytest.mark.parametrize(
    "name", [*ORDER_INDEPENDENT_JOBS, *TIME_ORDERED_JOBS, "alert-log"]
)
def test_restarts_and_replays_are_idempotent(tables, name):
    assert_recovers(name, tables)


@pytest.mark.parametrize("name", ["driver-totals", "driver-shifts"])
def test_jobs_recover_with_cluster_state_store(tables, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sinks, "runs_on_one_machine", lambda _: False)
    assert_recovers(name, tables)
    assert any(tmp_path.rglob("*.changelog"))


def test_replayed_batch_is_not_marked_late_by_its_own_watermark(
    spark, tables, tmp_path
):
    output_dir = f"{tmp_path}/late"
    for batch_index, times in enumerate(
        [{1: "10:03:00"}, {2: "10:00:40", 3: "10:02:00", 4: "11:00:00"}]
    ):
        lines = [
            (line_id, at("12:00:00"), line(timestamp=at(time_str)))
            for line_id, time_str in times.items()
        ]
        write_input_batch(tables, "ride_feed", batch_index, lines)
        run("late-rides", tables, output_dir)
    remove_last_commit(output_dir)
    run("late-rides", tables, output_dir)
    assert_rows(
        read_output(spark, output_dir),
        [(2, None, None, at("10:00:40"), at("10:02:00"), 2)],
    )


def test_window_alert_includes_rides_from_before_restart(spark, tables, tmp_path):
    output_dir = f"{tmp_path}/alerts"
    # The baseline fare is about 30, so only the second window is anomalous.
    before_restart = [("10:00:30", 20), ("10:01:00", 30), ("10:05:00", 90)] * 5
    after_restart = [
        ("10:09:59", 90),
        ("10:09:59", None),
        ("10:10:00", 30),
        ("11:00:00", 25),
    ] * 5
    for batch_index, rides in enumerate([before_restart, after_restart]):
        lines = [
            (0, at("12:00:00"), line(timestamp=at(time_str), fare_amount=fare))
            for time_str, fare in rides
        ]
        write_input_batch(tables, "ride_feed", batch_index, lines)
        run("trend-alerts", tables, output_dir)
    assert_rows(
        read_output(spark, output_dir).select("window_start", "rides"),
        [(at("10:05:00"), 10)],
    )


@pytest.mark.parametrize("name, hours", [("unique-rides", 1), ("live-trend", 24)])
def test_folders_read_per_batch_stay_bounded_as_table_grows(
    tables, tmp_path, monkeypatch, name, hours
):
    folder_counts = []
    original_read = StoredTable.read

    def counting_read(self, snapshot=None):
        folder_counts.append(len((snapshot or self.snapshot()).folders))
        return original_read(self, snapshot)

    for batch_index in range(5):
        ts = at("10:30:00") + timedelta(hours=batch_index * hours)
        write_input_batch(
            tables,
            "ride_feed",
            batch_index,
            [(batch_index, ts, line(trip_id="t", distance_km=1, timestamp=ts))],
        )
        os.utime(
            f"{tables.path('ride_feed')}/{batch_index}.parquet",
            (1e9 + batch_index, 1e9 + batch_index),
        )
    monkeypatch.setattr(StoredTable, "read", counting_read)
    run(name, replace(tables, batch_bytes=1), f"{tmp_path}/output")
    assert len(folder_counts) >= 5 and max(folder_counts) <= 1


def test_online_model_is_loadable_and_matches_batch_fit(spark, tables, tmp_path):
    write_input_batch(tables, "ride_events", 0, ROWS["ride_events"])
    run("online-model", tables, f"{tmp_path}/online")
    online_model = load_model(spark, f"{tmp_path}/online/model", FARE_SPEC)
    batch_model = fit_fare_model(
        tables.history().unionByName(tables.events(), allowMissingColumns=True)
    )
    for name in ("intercept", "slope", "rmse", "observations"):
        assert getattr(online_model, name) == pytest.approx(getattr(batch_model, name))


def test_driver_totals_are_independent_of_batch_size(spark, tables, tmp_path):
    for batch_index in range(3):
        write_input_batch(
            tables, "ride_events", batch_index, ROWS["ride_events"][batch_index::3]
        )
    run("driver-totals", replace(tables, batch_bytes=1), f"{tmp_path}/paced")
    run("driver-totals", tables, f"{tmp_path}/whole")
    assert len(list((tmp_path / "paced/checkpoint/commits").glob("[0-9]*"))) == 3
    assert_same_rows(
        read_output(spark, f"{tmp_path}/paced"), read_output(spark, f"{tmp_path}/whole")
    )


def make_event(arrival_id, time_str, km=3.0, fare=10.0):
    return (arrival_id, at(time_str), "t", 7, km, fare, at(time_str))


def test_gap_of_exactly_one_hour_does_not_end_shift(spark, tables, tmp_path):
    times = ["08:00:00", "09:00:00", "10:00:01", "11:01:01"]
    write_input_batch(
        tables,
        "ride_events",
        0,
        [make_event(*id_and_time) for id_and_time in enumerate(times)],
    )
    run("driver-shifts", tables, f"{tmp_path}/shifts")
    shifts_df = read_output(spark, f"{tmp_path}/shifts").select("first_ride", "rides")
    assert_rows(shifts_df, [(at("08:00:00"), 2), (at("10:00:01"), 1)])


def test_surge_adjustment_recovers_from_crash_between_table_writes(
    spark, tables, tmp_path, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("power cut")

    output_dir = f"{tmp_path}/adjusted"
    write_input_batch(
        tables,
        "ride_events",
        0,
        [make_event(1, "10:00:00", fare=15), make_event(2, "10:06:00", fare=5)],
    )
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="power cut"):
        patcher.setattr(StoredTable, "replace", simulate_crash)
        run("surge-adjustment", tables, output_dir)
    write_input_batch(
        tables,
        "ride_events",
        1,
        [make_event(3, "10:01:00", fare=99), make_event(4, "10:11:00")],
    )
    run("surge-adjustment", tables, output_dir)
    price_levels_df = read_output(spark, output_dir).select("arrival_id", "price_level")
    assert_rows(price_levels_df, [(1, 1.5), (2, 0.5), (3, 1.5)])


def test_running_stream_loads_newly_saved_model(spark, tables, tmp_path):
    models_dir = tmp_path / "models"
    output_dir = f"{tmp_path}/scored"
    write_input_batch(tables, "ride_events", 0, [make_event(1, "10:00:00")])
    query = live_models.start_model_swapping(
        tables.event_stream("distance_km"),
        str(models_dir),
        output_dir,
        PROCESSING_TIME_TRIGGER,
    )
    try:
        query.processAllAvailable()
        write_table(
            models_dir / "0.parquet",
            "saved_models",
            [(8, "fare", at("09:00:00"), "{}", 1.0, [2.0])],
        )
        write_input_batch(tables, "ride_events", 1, [make_event(2, "10:01:00")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(read_output(spark, output_dir), [(1, None, None, None), (2, 8, 7, 3)])
