"""Live scoring jobs: fare prediction per ride and mean fare prediction per window.

Each job trains its model on the history if no saved model exists, loads it once, and then scores the feed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions.values import read_number, read_time
from ridemeter.models.fare import FARE_SPEC, fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import find_model, fit_if_absent
from ridemeter.models.trend import TREND_SPEC, fit_trend_model, score_windows
from ridemeter.operators.projections import (
    decode_lines,
    fail_on_invalid_rows,
    type_history,
)
from ridemeter.operators.windows import sliding_avg, watermark_finalize, window_bounds
from ridemeter.session import new_work_dir
from ridemeter.sources.feed import open_feed
from ridemeter.sources.history import open_history
from ridemeter.sources.replay import replay_daily_batches, feed_as_text, history_as_csv
from ridemeter.sources.tables import RideTables
from ridemeter.streaming.console import read_console_transcript, start_console_sink
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    read_output,
    read_rides,
    with_quarantine,
)

FARE_COLUMNS = (
    "trip_id",
    "driver_id",
    "distance_km",
    "fare_amount",
    "predicted_fare",
    "deviation",
)
TREND_COLUMNS = ("window_start", "window_end", "avg_fare", "predicted_next_avg_fare")


@dataclass(frozen=True)
class JobSettings:
    """Input, output and runtime settings for a live scoring job.

    history: CSV files with a header, or a ``*.parquet`` table. Read only if a model must be trained.
    feed: ``tcp://host:port``, a directory of JSON Lines files, or a recorded ``*.parquet`` feed.
    model: path to the saved models.
    output: dedicated directory for the job's results and checkpoint. If unset, results are printed.
    strict: fail on the first invalid row instead of skipping it.
    refit: train and save a model even if a saved model exists.
    multi_line: allow line breaks in quoted CSV fields.
    batch_bytes: process pending files in batches of about this size instead of all at once.
    printed: print the results even if ``output`` is set, and store a transcript there.
    """

    history: str
    feed: str
    model: str
    output: str | None = None
    strict: bool = False
    refit: bool = False
    multi_line: bool = False
    batch_bytes: int | None = None
    trigger: Trigger = field(default_factory=lambda: AVAILABLE_NOW_TRIGGER)
    printed: bool = False

    def prints(self) -> bool:
        return self.printed or self.output is None


def score_fares(
    lines: DataFrame, model: LinearModel, strict: bool = False
) -> DataFrame:
    """Decode and score feed lines, marking those without a distance for quarantine.

    Preserves ``line_id`` if the feed has that column.
    """
    rides = decode_lines(lines)
    if strict:
        rides = fail_on_invalid_rows(
            rides, isnull("distance_km"), "A feed line has no distance", "value"
        )
    scored_rides = with_quarantine(score_rides(rides, model), isnotnull("distance_km"))
    id_columns = ["line_id"] if "line_id" in lines.columns else []
    return scored_rides.select(*id_columns, *FARE_COLUMNS, "raw_line", "section")


def start_fare_scoring(
    lines: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    strict: bool = False,
) -> StreamingQuery:
    """Append scored rides and quarantined lines to ``output``."""
    return append_to_table(
        score_fares(lines, model, strict), output, trigger, partition_by=["section"]
    )


def start_fare_job(spark: SparkSession, job: JobSettings) -> StreamingQuery:
    """Start the fare job. Read its output with ``read_rides`` and ``read_quarantine``."""

    def train() -> LinearModel:
        history = open_history(spark, job.history, job.multi_line)
        if job.strict:
            is_invalid = isnull(read_number("distance_km")) | isnull(
                read_number("fare_amount")
            )
            history = fail_on_invalid_rows(
                history, is_invalid, "A history row is unusable", to_json(struct("*"))
            )
        return fit_fare_model(type_history(history))

    model = fit_if_absent(spark, job.model, FARE_SPEC, train, job.refit)
    lines = open_feed(spark, job.feed, job.batch_bytes)
    if job.prints():
        rides = score_fares(lines, model, job.strict).filter("section = 'rides'")
        return start_console_sink(rides.select(*FARE_COLUMNS), job.output, job.trigger)
    return start_fare_scoring(lines, model, job.output, job.trigger, job.strict)


def score_trend(
    lines: DataFrame, model: LinearModel, strict: bool = False
) -> DataFrame:
    """Return the actual and predicted mean fare per sliding window. Streams emit each window once it closes."""
    rides = decode_lines(lines)
    if strict:
        rides = _fail_on_invalid_timestamp(rides)
    windows = watermark_finalize(rides.select("event_time", "fare_amount"), sliding_avg)
    return score_windows(window_bounds(windows), model).select(*TREND_COLUMNS)


def start_trend_scoring(
    lines: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    strict: bool = False,
) -> StreamingQuery:
    """Append closed windows to ``output``."""
    return append_to_table(score_trend(lines, model, strict), output, trigger)


def start_trend_job(spark: SparkSession, job: JobSettings) -> StreamingQuery:
    """Start the trend job. Read its output with ``read_output``."""

    def train() -> LinearModel:
        history = open_history(spark, job.history, job.multi_line)
        return fit_trend_model(
            type_history(_fail_on_invalid_timestamp(history) if job.strict else history)
        )

    model = fit_if_absent(spark, job.model, TREND_SPEC, train, job.refit)
    lines = open_feed(spark, job.feed, job.batch_bytes)
    if job.prints():
        return start_console_sink(
            score_trend(lines, model, job.strict), job.output, job.trigger
        )
    return start_trend_scoring(lines, model, job.output, job.trigger, job.strict)


def _fail_on_invalid_timestamp(df: DataFrame) -> DataFrame:
    is_unparseable = isnotnull("timestamp") & isnull(read_time("timestamp"))
    return fail_on_invalid_rows(df, is_unparseable, "A time is unreadable", "timestamp")


def fare_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on CSV history, then score every ride in a text feed."""
    return read_rides(
        spark, _run_from_text(start_fare_job, RideTables(spark, data_dir))
    )


def fare_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the trend model on CSV history, then score every closed window of a text feed."""
    return read_output(
        spark, _run_from_text(start_trend_job, RideTables(spark, data_dir))
    )


def _run_from_text(
    start_job: Callable[[SparkSession, JobSettings], StreamingQuery], tables: RideTables
) -> str:
    work_dir = new_work_dir(tables.spark, "live-job")
    job = JobSettings(
        history_as_csv(tables),
        feed_as_text(tables),
        f"{work_dir}/model",
        f"{work_dir}/output",
        multi_line=True,
    )
    start_job(tables.spark, job).awaitTermination()
    return job.output


def fare_prediction_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job once per daily delivery, resuming from its checkpoint each time."""
    return read_rides(spark, _run_daily(start_fare_job, RideTables(spark, data_dir)))


def fare_trend_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job once per daily delivery, restoring open window state without reopening closed windows."""
    return read_output(spark, _run_daily(start_trend_job, RideTables(spark, data_dir)))


def _run_daily(
    start_job: Callable[[SparkSession, JobSettings], StreamingQuery], tables: RideTables
) -> str:
    work_dir = new_work_dir(tables.spark, "daily-job")
    output = f"{work_dir}/output"
    for input_dir in replay_daily_batches(tables):
        job = JobSettings(
            tables.path("ride_history"), input_dir, f"{work_dir}/model", output
        )
        start_job(tables.spark, job).awaitTermination()
    return output


def fare_prediction_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the latest complete saved fare model, training one only if none exists."""
    tables = RideTables(spark, data_dir)
    model = find_model(spark, tables.path("saved_models"), FARE_SPEC) or fit_fare_model(
        tables.history()
    )
    output = new_work_dir(spark, "fare_scoring")
    start_fare_scoring(
        tables.raw_stream("ride_feed").select("value"), model, output
    ).awaitTermination()
    return read_rides(spark, output)


def fare_trend_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score closed windows with the latest complete saved trend model, training one only if none exists."""
    tables = RideTables(spark, data_dir)
    model = find_model(
        spark, tables.path("saved_models"), TREND_SPEC
    ) or fit_trend_model(tables.history())
    return run_available_now(
        start_trend_scoring, tables.raw_stream("ride_feed").select("value"), model
    )


def live_console_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job on the recorded feed with the console sink, and return the printed scores."""
    return _run_with_console_sink(start_fare_job, RideTables(spark, data_dir))


def trend_console_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job on the recorded feed with the console sink, and return the printed closed windows."""
    return _run_with_console_sink(start_trend_job, RideTables(spark, data_dir))


def _run_with_console_sink(
    start_job: Callable[[SparkSession, JobSettings], StreamingQuery], tables: RideTables
) -> DataFrame:
    work_dir = new_work_dir(tables.spark, "console-job")
    history = tables.path("ride_history")
    feed = tables.path("ride_feed")
    job = JobSettings(
        history, feed, f"{work_dir}/model", f"{work_dir}/output", printed=True
    )
    start_job(tables.spark, job).awaitTermination()
    return read_console_transcript(tables.spark, job.output)
