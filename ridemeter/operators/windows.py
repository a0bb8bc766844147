"""Event-time window aggregations over fares.

Windows are aligned to UTC, with an inclusive start and an exclusive end. All aggregates use map-side
partial aggregation, so shuffle cost does not grow with the number of rides in a window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, struct, when, window

from ridemeter.functions import clock
from ridemeter.operators.ordered import running_total
from ridemeter.session import materialize

# The fare trend uses 5-minute windows that slide every minute, with a 1-minute event-time
# watermark delay.
WINDOW_MINUTES = 5
DELAY_MINUTES = 1

WINDOW_SECONDS = WINDOW_MINUTES * clock.MINUTE
WINDOW_SIZE = f"{WINDOW_MINUTES} minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = f"{DELAY_MINUTES} minutes"
# Large enough to shift year 1 past the Unix epoch, and a whole number of days to keep windows aligned.
EPOCH_OFFSET_SECONDS = 719_163 * clock.DAY


def sliding_window(time: str = "event_time") -> Column:
    """Return a grouping key that assigns ``time`` to every sliding trend window containing it."""
    return window(time, WINDOW_SIZE, WINDOW_SLIDE)


def sliding_avg(
    rides: DataFrame,
    time: str = "event_time",
    value: str = "fare_amount",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return ``window``, the ``rides`` count and ``avg_fare`` for each non-empty sliding window.

    Rides with a null timestamp are dropped. Null values count as rides but are excluded from the mean.
    """
    return rides.groupBy(window(time, size, slide)).agg(
        count("*").alias("rides"), avg(value).alias("avg_fare")
    )


def tumbling_avg(
    rides: DataFrame,
    time: str = "event_time",
    value: str = "fare_amount",
    size: str = WINDOW_SIZE,
) -> DataFrame:
    """Compute the same aggregates as :func:`sliding_avg` over tumbling windows."""
    return sliding_avg(rides, time, value, size, slide=size)


def watermark_finalize(
    stream: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    time: str = "event_time",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Apply a windowed aggregation with a watermark that trails the maximum event time by ``delay``.

    In append mode, a closed window is emitted once and its state is evicted. A late ride is dropped
    from closed windows but still counts in any of its windows that remain open.

    Spark's initial watermark closes all windows before 1970. Event times are therefore shifted forward
    by ``EPOCH_OFFSET_SECONDS`` for ``aggregate_fn``, and all timestamps in its result are shifted back.
    """
    shifted_df = stream.withColumn(time, clock.add_seconds(time, EPOCH_OFFSET_SECONDS))
    result = aggregate_fn(shifted_df.withWatermark(time, delay))
    restored_cols = {
        name: clock.add_seconds(name, -EPOCH_OFFSET_SECONDS)
        for name, dtype in result.dtypes
        if dtype == "timestamp"
    }
    if "window" in result.columns:
        bounds = [
            clock.add_seconds(f"window.{name}", -EPOCH_OFFSET_SECONDS).alias(name)
            for name in ("start", "end")
        ]
        restored_cols["window"] = struct(*bounds)
    return result.withColumns(restored_cols)


def aggregate_closed_windows(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, which must include an ``event_time`` window, emitting each window when it closes."""
    return watermark_finalize(
        stream, lambda rides: rides.groupBy(*keys).agg(*aggregates)
    )


def hourly_report(
    rides: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``keys``, ``hour_start``, ``rides`` and the aggregates per hour. Streams emit only closed hours."""
    hour_start = col("window.start").alias("hour_start")
    ride_count = count("*").alias("rides")
    hourly_df = aggregate_closed_windows(
        rides,
        [*keys, window("event_time", "1 hour")],
        hour_start,
        ride_count,
        *aggregates,
    )
    return hourly_df.drop("window")


def closed_until(max_event_time: Column | str) -> Column:
    """Return the watermark for ``max_event_time``. Windows ending at or before the watermark are closed."""
    return clock.add_seconds(max_event_time, -DELAY_MINUTES * clock.MINUTE)


def window_bounds(windows: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    other_cols = [name for name in windows.columns if name != "window"]
    return windows.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *other_cols,
    )


def time_features(
    windows: DataFrame, start: Column | str = "window_start"
) -> DataFrame:
    """Add ``hour_of_day`` (0-23) and ``minute_of_hour`` (0-59) from each window's start time."""
    return windows.withColumns(
        {
            "hour_of_day": clock.hour_of_day(start),
            "minute_of_hour": clock.minute_of_hour(start),
        }
    )


def fare_series(rides: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """Return the bounds, ``rides`` and ``avg_fare`` of each non-empty tumbling window of ``length`` seconds."""
    return window_bounds(tumbling_avg(rides, size=f"{length} seconds"))


def with_shifted_fares(series: DataFrame, **lag_seconds: int) -> DataFrame:
    """Add a lagged mean fare column for each keyword argument, given as ``column_name=lag_in_seconds``.

    A negative lag acts as a lead. Windows missing any requested value are dropped. Unlike
    ``lag``, this never crosses a gap in the series and needs no global sort.
    """
    shifts = {"avg_fare": 0, **lag_seconds}
    exploded_df = series.withColumn("shift", explode(lit(list(shifts.values()))))
    fare_aggs = [
        F.max(when(col("shift") == shift, col("avg_fare"))).alias(name)
        for name, shift in shifts.items()
    ]
    shifted_start = clock.add_seconds("window_start", col("shift"))
    return (
        exploded_df.groupBy(shifted_start.alias("window_start"))
        .agg(*fare_aggs)
        .dropna()
    )


def with_episode_ids(windows: DataFrame) -> DataFrame:
    """Add an ``episode`` id shared by each run of consecutive 5-minute windows."""
    numbered_df = running_total(
        materialize(windows), [], ["window_start"], windows=lit(1)
    )
    # Gaps and islands: the window index minus the count of preceding windows is constant within a run.
    episode_id = clock.period_number("window_start", WINDOW_SECONDS) - col(
        "windows_before"
    )
    return numbered_df.select(*windows.columns, episode_id.alias("episode"))
