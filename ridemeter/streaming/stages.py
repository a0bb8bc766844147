"""The source, sink and watermark stages of the two live jobs, each run in isolation on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemeter.operators.projections import decode_lines
from ridemeter.operators.windows import sliding_avg, watermark_finalize, window_bounds
from ridemeter.session import new_work_dir
from ridemeter.sources.feed import json_lines_feed, line_stream_source, open_feed
from ridemeter.sources.replay import replay_daily_batches, feed_as_text
from ridemeter.sources.tables import FARE_TIME_COLUMNS, RideTables
from ridemeter.streaming.feed_care import decode_export
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    append_to_table,
    run_available_now,
    read_output,
)


def streamed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed lines read through the streaming text source."""
    feed_dir = feed_as_text(RideTables(spark, data_dir))
    return run_available_now(
        append_to_table, line_stream_source(spark, "text", path=feed_dir)
    )


def appended_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned archived rides through the append sink and read them back."""
    return run_available_now(
        append_to_table, RideTables(spark, data_dir).event_stream()
    )


def exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived rides as JSON Lines and read them back."""
    export_dir = new_work_dir(spark, "feed-export")
    json_lines_feed(RideTables(spark, data_dir).raw("ride_events"), export_dir)
    return decode_export(spark.read.text(export_dir))


def closed_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows over archived rides that the watermark has closed."""
    return run_available_now(
        append_to_table,
        _closed_windows(RideTables(spark, data_dir).event_stream("event_time")),
    )


def windows_without_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in daily batches and return the closed windows, which exclude late rides."""
    output = new_work_dir(spark, "closed-windows")
    for input_dir in replay_daily_batches(RideTables(spark, data_dir)):
        windows = _closed_windows(decode_lines(open_feed(spark, input_dir)))
        append_to_table(windows, output, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return read_output(spark, output)


def _closed_windows(rides: DataFrame) -> DataFrame:
    return window_bounds(
        watermark_finalize(rides.select(*FARE_TIME_COLUMNS), sliding_avg)
    )
