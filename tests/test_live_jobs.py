"""End-to-end tests for the fare and trend jobs, using synthetic rides and malformed lines."""

import json
import time
from dataclasses import replace
from pathlib import Path

import pytest

from ridemeter.sources import feed
from ridemeter.streaming.console import read_console_transcript
from ridemeter.streaming.scoring import JobSettings, start_fare_job, start_trend_job
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    append_stream_sink,
    read_output,
    read_quarantine,
    read_rides,
)
from tests.comparing import assert_rows
from tests.made_up import HEADER, at, line


@pytest.fixture
def job(tmp_path):
    """Return job settings for a history where fare = 3 + 2 * km and the only window has an average fare of 7."""
    rides = [f"h,1,{km},{3 + 2 * km},2025-03-01 08:00:00" for km in (1, 2, 3)]
    (tmp_path / "history.csv").write_text("\n".join([HEADER, *rides]))
    (tmp_path / "feed").mkdir()
    return JobSettings(
        *[f"{tmp_path}/{name}" for name in ("history.csv", "feed", "model", "output")]
    )


def write_feed_file(job, *lines):
    staging_path = Path(job.feed).with_name("draft")
    staging_path.write_text("".join(f"{text}\n" for text in lines))
    staging_path.rename(Path(job.feed) / f"{time.time_ns()}.txt")


def run_trend_job(spark, job, *batches):
    """Run the trend job once per ``{time of day: fare}`` batch and return each window's average fare."""
    for fares in batches:
        write_feed_file(
            job,
            *[
                line(timestamp=at(time_str), fare_amount=fare)
                for time_str, fare in fares.items()
            ],
        )
        start_trend_job(spark, job).awaitTermination()
    return read_output(spark, job.output).select("window_start", "avg_fare")


def test_every_line_is_scored_or_quarantined(spark, job):
    invalid_lines = [
        "",
        "PING",
        line(trip_id="c", distance_km="2"),
        '{"distance_km": 2',
    ]
    write_feed_file(
        job,
        line(trip_id="a", driver_id=7, distance_km=10, fare_amount=20),
        line(distance_km=0),
        *invalid_lines,
    )
    start_fare_job(spark, job).awaitTermination()
    assert_rows(
        read_rides(spark, job.output),
        [("a", 7, 10, 20, 23, 3), (None, None, 0, None, 3, None)],
    )
    assert_rows(
        read_quarantine(spark, job.output).select("raw_line"),
        [(text,) for text in invalid_lines],
    )


def test_restart_does_not_read_history_or_duplicate_rides(spark, job):
    write_feed_file(job, line(distance_km=1))
    start_fare_job(spark, job).awaitTermination()
    write_feed_file(job, line(distance_km=1), line(distance_km=2))
    for _ in range(2):
        start_fare_job(
            spark, replace(job, history="/no/such/history")
        ).awaitTermination()
    assert_rows(
        read_rides(spark, job.output).select("predicted_fare"), [(5,), (5,), (7,)]
    )


def test_batch_bytes_splits_backlog_into_micro_batches(spark, job):
    for km in (1, 2):
        write_feed_file(job, line(distance_km=km))
    query = start_fare_job(spark, replace(job, batch_bytes=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert_rows(read_rides(spark, job.output).select("predicted_fare"), [(5,), (7,)])


@pytest.mark.parametrize("start", [start_fare_job, start_trend_job])
def test_strict_mode_fails_on_invalid_line(spark, job, start):
    write_feed_file(
        job, line(distance_km=1, timestamp=at("10:00:00")), line(distance_km=2)
    )
    start(spark, replace(job, strict=True)).awaitTermination()
    write_feed_file(job, line(timestamp="teatime"))
    with pytest.raises(Exception, match="teatime"):
        start(spark, replace(job, strict=True)).awaitTermination()


@pytest.mark.parametrize("start", [start_fare_job, start_trend_job])
def test_strict_mode_fails_on_invalid_history_row(spark, job, start):
    Path(job.history).write_text(f"{Path(job.history).read_text()}\nh,1,far,9,teatime")
    with pytest.raises(Exception, match="teatime"):
        start(spark, replace(job, strict=True))
    assert not Path(job.model).exists()


def parse_console_batches(capsys):
    """Parse the captured console output into rows keyed by batch ID."""
    batches = [
        text.strip().split("\n")
        for text in capsys.readouterr().out.split("Batch: ")[1:]
    ]
    return {int(batch_id): list(map(json.loads, rows)) for batch_id, *rows in batches}


def test_job_without_output_path_prints_full_batches_until_stopped(spark, job, capsys):
    trip_ids = {0: [f"{i}\n{'x' * 1000}" for i in range(30)], 1: [None, "b"]}
    query = start_fare_job(
        spark, replace(job, output=None, trigger=PROCESSING_TIME_TRIGGER)
    )
    try:
        for batch in trip_ids.values():
            write_feed_file(
                job,
                "PING",
                *[line(trip_id=trip_id, distance_km=1) for trip_id in batch],
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    printed = parse_console_batches(capsys)
    assert {
        batch_id: [row["trip_id"] for row in rows] for batch_id, rows in printed.items()
    } == trip_ids


def test_each_closed_window_is_printed_once_across_restarts(spark, job, capsys):
    for minutes in (range(30), range(30, 60), []):
        write_feed_file(
            job,
            *[
                line(timestamp=at(f"10:{minute:02}:00"), fare_amount=1 / 3)
                for minute in minutes
            ],
        )
        start_trend_job(spark, replace(job, printed=True)).awaitTermination()
    ends = [at(f"10:{minute:02}:00") for minute in range(1, 59)]
    printed = [
        row["window_end"]
        for rows in parse_console_batches(capsys).values()
        for row in rows
    ]
    assert sorted(printed) == list(map(str, ends))
    assert_rows(
        read_console_transcript(spark, job.output).drop("window_start"),
        [(end, 1 / 3, 7) for end in ends],
    )


def test_append_sink_writes_full_batches_to_console(spark, job):
    write_feed_file(job, *["PING"] * 30)
    query = append_stream_sink(
        feed.open_feed(spark, job.feed), trigger=AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    sink = query.lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 30


def test_tcp_address_selects_socket_source(spark, monkeypatch):
    assert feed.open_feed(spark, "tcp://").columns == ["value"]
    monkeypatch.setattr(
        feed, "line_stream_source", lambda _, format, **options: (format, options)
    )
    assert feed.open_feed(spark, "tcp://rides.example:7") == (
        "socket",
        {"host": "rides.example", "port": 7},
    )


@pytest.mark.parametrize(
    "newest, closed", [("10:02:00", [(at("09:56:00"), 10)]), ("10:01:59", [])]
)
def test_watermark_closes_window_exactly_one_minute_after_its_end(
    spark, job, newest, closed
):
    assert_rows(run_trend_job(spark, job, {"10:00:30": 10, newest: 20}), closed)


def test_window_without_fares_has_prediction_and_null_average(spark, job):
    run_trend_job(spark, job, {"10:00:30": None, "10:02:00": None})
    assert_rows(
        read_output(spark, job.output), [(at("09:56:00"), at("10:01:00"), None, 7)]
    )


def test_late_ride_is_dropped_only_from_closed_windows(spark, job):
    late_fares = {"10:00:40": 100, "09:50:00": 999}
    windows_df = run_trend_job(
        spark, job, {"10:00:30": 10, "10:03:00": 25}, late_fares, {"10:20:00": 1}
    )
    expected_averages = {
        "09:56": 10,
        "09:57": 10,
        "09:58": 55,
        "09:59": 45,
        "10:00": 45,
        "10:01": 25,
        "10:02": 25,
        "10:03": 25,
    }
    assert_rows(windows_df, zip(map(at, expected_averages), expected_averages.values()))


def test_closed_windows_are_evicted_from_state(spark, job):
    write_feed_file(
        job,
        *[line(timestamp=at(f"{hour}:00:30"), fare_amount=9) for hour in range(10, 20)],
    )
    query = start_trend_job(spark, job)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5
