"""Feed maintenance jobs: export, archival, health metrics, late data capture and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions import clock
from ridemeter.functions.values import clamp, is_blank
from ridemeter.models.fare import fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.operators.projections import (
    RIDE_COLUMNS,
    decode_lines,
    parse_json,
    select_rename,
)
from ridemeter.operators.windows import DELAY_MINUTES, WINDOW_MINUTES, closed_until
from ridemeter.session import cached, materialize, new_work_dir
from ridemeter.sources.feed import json_lines_feed, open_feed
from ridemeter.sources.replay import replay_daily_batches
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    for_each_batch,
    output_table,
    read_output,
    upsert_to_table,
    with_quarantine,
)


def decode_export(lines: DataFrame) -> DataFrame:
    """Parse exported JSON lines, reading driver IDs as bigint and keeping timestamps as raw strings."""
    columns = {
        name: name for name in ("trip_id", "driver_id", *DISTANCE_FARE_COLUMNS)
    } | {"time_text": "timestamp"}
    return select_rename(parse_json(lines, driver_id_type="bigint"), columns)


def ride_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived rides as JSON Lines files, read them back as a stream and return the result."""
    export_dir = new_work_dir(spark, "feed-export")
    json_lines_feed(RideTables(spark, data_dir).raw("ride_events"), export_dir)
    return run_available_now(
        append_to_table, decode_export(open_feed(spark, export_dir))
    )


def start_feed_archive(
    lines: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append typed rides partitioned by ``event_date``, and quarantine lines that are not JSON objects.

    Each line's ``status`` is 'ok', 'incomplete' (at least one null field), 'malformed' or 'blank'.
    """
    status = (
        when(is_blank("value"), "blank")
        .when(~col("is_object"), "malformed")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in RIDE_COLUMNS)), "incomplete"
        )
        .otherwise("ok")
    )
    archive = with_quarantine(decode_lines(lines), col("is_object")).select(
        "line_id",
        *RIDE_COLUMNS,
        clock.utc_date("event_time").alias("event_date"),
        status.alias("status"),
        "raw_line",
        "section",
    )
    return append_to_table(
        archive, output, trigger, partition_by=["section", "event_date"]
    )


def feed_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw feed as typed rides, and return both archived and quarantined rows."""
    lines = RideTables(spark, data_dir).raw_stream("ride_feed")
    return run_available_now(start_feed_archive, lines).drop("raw_line", "section")


def start_feed_health(
    lines: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert data quality counts for the recorded feed by arrival hour, including the current hour."""
    is_object = col("is_object")
    arrival_deadline = clock.add_seconds("event_time", DELAY_MINUTES * clock.MINUTE)
    hourly_counts = (
        decode_lines(lines)
        .groupBy(clock.period_start("received_at", clock.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(~is_object).alias("not_objects"),
            count_if(is_object & isnull("distance_km")).alias("no_distance"),
            count_if(is_object & isnull("fare_amount")).alias("no_fare"),
            count_if(is_object & isnull("event_time")).alias("no_time"),
            count_if(col("received_at") > arrival_deadline).alias("delayed"),
            count_if(col("received_at") < col("event_time")).alias("ahead"),
        )
    )
    return upsert_to_table(hourly_counts, ["hour_start"], output, trigger)


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete and delayed feed lines by arrival hour."""
    return run_available_now(
        start_feed_health, RideTables(spark, data_dir).raw_stream("ride_feed")
    )


def start_late_rides(
    lines: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append rides from the recorded feed that belong to windows closed by earlier batches.

    The max event time is committed with each batch's rows, so it survives restarts. The output is exactly
    the rides that the trend job drops when run once per delivery. When that job runs continuously,
    Spark accepts late rides for one more batch, so it may drop fewer.
    """
    rides = decode_lines(lines).select(
        "line_id", "trip_id", "fare_amount", "event_time"
    )
    table = output_table(lines.sparkSession, output).create(
        _with_missed_windows(rides, None).schema
    )

    def append_late_rides(batch: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        prev_max_micros = table.notes().get("newest_micros")
        # Use one group per late line and one for all on-time lines, so the feed is parsed only once.
        late_ride = when(col("windows_missed") > 0, struct("*")).alias("late")
        groups = materialize(
            _with_missed_windows(batch, prev_max_micros)
            .select(late_ride, "event_time")
            .groupBy("late")
            .agg(F.max(unix_micros("event_time")).alias("newest"))
        )
        (max_micros,) = groups.agg(
            greatest(F.max("newest"), lit(prev_max_micros))
        ).first()
        table.append(
            groups.dropna(subset="late").select("late.*"),
            batch_id=batch_id,
            newest_micros=max_micros,
        )

    return for_each_batch(rides, append_late_rides, output, trigger)


def _with_missed_windows(rides: DataFrame, max_event_micros: int | None) -> DataFrame:
    watermark = closed_until(timestamp_micros(lit(max_event_micros).cast("bigint")))
    # A ride's sliding windows end on the minute boundaries after its event time.
    minutes_late = clock.period_number(watermark, clock.MINUTE) - clock.period_number(
        "event_time", clock.MINUTE
    )
    windows_missed = clamp(zeroifnull(minutes_late), 0, WINDOW_MINUTES).cast("int")
    return rides.withColumns(
        {"closed_until": watermark, "windows_missed": windows_missed}
    )


def late_rides_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the late rides that the trend job drops from closed windows when run daily."""
    output = new_work_dir(spark, "late_rides")
    for input_dir in replay_daily_batches(RideTables(spark, data_dir)):
        start_late_rides(open_feed(spark, input_dir), output).awaitTermination()
    return read_output(spark, output)


def start_unique_scoring(
    lines: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Deduplicate and score rides, regardless of how often or how late they are redelivered.

    Lines are duplicates if they have a non-null trip ID and event time and match on all five ride columns.
    The output table serves as the deduplication state: each batch is checked against stored rides from
    the same event minutes. Streaming ``dropDuplicates`` would either keep unbounded state or drop late
    rides, and it shuffles all duplicates of a ride to one task.
    """
    rides = decode_lines(lines).filter(isnotnull("distance_km")).select(*RIDE_COLUMNS)
    time_buckets = {
        "event_hour": clock.period_number("event_time", clock.HOUR),
        "event_minute": clock.period_number("event_time", clock.MINUTE),
    }

    def score_with_time_buckets(new_rides: DataFrame) -> DataFrame:
        return score_rides(new_rides, model).withColumns(time_buckets)

    table = output_table(lines.sparkSession, output, "event_hour").create(
        score_with_time_buckets(rides).schema
    )
    has_dedup_key = isnotnull("trip_id") & isnotnull("event_time")
    # A struct join key makes the field comparisons null-safe.
    dedup_key = struct(*RIDE_COLUMNS).alias("ride")

    def append_new_rides(batch: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        with cached(batch):
            keyed_rides = batch.filter(has_dedup_key)
            hours, minutes = keyed_rides.agg(
                *map(collect_set, time_buckets.values())
            ).first()
            # Prune partitions by hour, and push down the minute filter to skip most rows within them.
            minute_filter = expr(
                f"event_minute IN ({', '.join(map(str, minutes)) or 'NULL'})"
            )
            stored_rides = table.read_partitions(hours).filter(
                has_dedup_key & minute_filter
            )
            batch_keys = keyed_rides.select(dedup_key).distinct()
            # Keep the batch on the right so a small one can be broadcast without shuffling the stored rides.
            seen_keys = stored_rides.select(dedup_key).join(batch_keys, "ride", "semi")
            unseen_rides = (
                batch_keys.join(seen_keys, "ride", "anti")
                .select("ride.*")
                .unionByName(batch.filter(~has_dedup_key))
            )
            table.append(
                score_with_time_buckets(unseen_rides).hint("rebalance", "event_hour"),
                batch_id=batch_id,
            )

    return for_each_batch(rides, append_new_rides, output, trigger)


def ride_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ride feed and score each ride once."""
    tables = RideTables(spark, data_dir)
    model = fit_fare_model(tables.history())
    rides = run_available_now(
        start_unique_scoring, tables.raw_stream("ride_feed"), model
    )
    return rides.drop("event_hour", "event_minute")
