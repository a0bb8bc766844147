"""Data quality profiling and upserts for the training history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from ridemeter.functions.clock import utc_date
from ridemeter.functions.fares import total
from ridemeter.functions.lookup import create_literal_df
from ridemeter.functions.values import is_blank, read_driver_id, read_number, read_time
from ridemeter.operators.projections import MEASURES, RIDE_COLUMNS
from ridemeter.session import new_work_dir
from ridemeter.sources.stored_table import StoredTable, partition_values
from ridemeter.sources.tables import RideTables

# Sort key that determines the latest record for a trip. History rows have null arrival columns, and
# nulls sort first, so any event takes precedence over them.
VERSION_ORDER = (
    "received_at",
    "arrival_id",
    "event_time",
    "fare_amount",
    "distance_km",
    "driver_id",
)


def profile_history(history: DataFrame) -> DataFrame:
    """Count missing, unparseable, parseable, non-positive and distinct values per raw history column.

    Values are compared after parsing, so ``" 7.50"`` equals ``"7.5"``. All counts are exact and come from
    a single scan, with partial aggregation before the shuffle.
    """
    parsed_columns = {
        "trip_id": {"text": col("trip_id")},
        "driver_id": {"whole": read_driver_id("driver_id")},
        **{name: {"measure": read_number(name)} for name in MEASURES},
        "timestamp": {"whole": unix_micros(read_time("timestamp"))},
    }
    field_types = {"text": "string", "whole": "bigint", "measure": "double"}
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            is_blank(name).alias("blank"),
            *[
                parsed.get(field, lit(None)).cast(dtype).alias(field)
                for field, dtype in field_types.items()
            ],
        )
        for name, parsed in parsed_columns.items()
    ]
    value_counts = (
        history.select(inline(array(column_structs)))
        .groupBy("column_name", "blank", *field_types)
        .count()
    )
    all_columns = create_literal_df(
        history.sparkSession, [[name] for name in parsed_columns], "column_name string"
    )

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    is_missing = col("blank")
    has_value = expr(" OR ".join(f"{field} IS NOT NULL" for field in field_types))
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            count_rows_where(is_missing).alias("missing"),
            count_rows_where(~is_missing & ~has_value).alias("unreadable"),
            count_rows_where(~is_missing & has_value).alias("readable"),
            count_rows_where(col("measure") <= 0).alias("not_positive"),
            count_if(~is_missing & has_value).alias("distinct_values"),
        )
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and non-positive values in each column of the training history."""
    return profile_history(RideTables(spark, data_dir).raw("ride_history"))


class TripHistory:
    """A table of the latest record per trip, plus a quarantine table for rows without a trip id.

    Each row records its source arrival, so merges are idempotent and independent of event order and
    batching. Trips are partitioned by date. Since corrections affect recent trips, a merge rewrites
    only a few partitions of a long history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._trips = StoredTable(spark, f"{path}/trips", partition_by="event_date")
        self._set_aside = StoredTable(spark, f"{path}/without_trip_id")

    def exists(self) -> bool:
        return self._trips.exists()

    def load(self, history: DataFrame) -> None:
        """Overwrite both tables with a full load of typed historical rides."""
        records = history.select(*RIDE_COLUMNS).withColumns(
            {
                "driver_id": col("driver_id").cast("bigint"),
                "received_at": lit(None).cast("timestamp"),
                "arrival_id": lit(None).cast("bigint"),
            }
        )
        self._set_aside.replace(records.filter(isnull("trip_id")))
        self._trips.replace(
            _get_latest_records(records.withColumn("in_history", lit(True)))
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert ride events. If the merge is interrupted, readers still see the previous table version."""
        updates = events.select(*RIDE_COLUMNS, "received_at", "arrival_id")
        null_key_rows = updates.filter(isnull("trip_id"))
        self._set_aside.append(
            null_key_rows.join(self._set_aside.read(), "arrival_id", "left_anti")
        )

        affected_dates = _find_affected_dates(self._trips.read(), updates)
        existing = self._trips.read_partitions(affected_dates).drop("event_date")
        candidates = existing.unionByName(updates.withColumn("in_history", lit(False)))
        self._trips.replace_partitions(_get_latest_records(candidates), affected_dates)

    def trips(self) -> DataFrame:
        """Return each trip's latest record with its ``merge_action``: 'updated', 'inserted' or 'kept'."""
        action = expr(
            "CASE WHEN arrival_id IS NULL THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted' END"
        )
        return self._trips.read().select(*RIDE_COLUMNS, action.alias("merge_action"))

    def set_aside(self) -> DataFrame:
        return self._set_aside.read()


def _find_affected_dates(existing: DataFrame, updates: DataFrame) -> list[str | None]:
    """Return the date partitions that already contain trips in ``updates``.

    Only 8-byte hashes are shuffled. A hash collision only causes an unnecessary partition rewrite.
    """
    trip_hash = xxhash64("trip_id").alias("trip")
    update_keys = updates.select(trip_hash).distinct()
    matched = existing.select("event_date", trip_hash).join(
        update_keys, "trip", "left_semi"
    )
    return partition_values(matched, col("event_date"))


def _get_latest_records(df: DataFrame) -> DataFrame:
    return (
        df.filter(isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("current"),
            F.max("in_history").alias("in_history"),
        )
        .select(
            "trip_id",
            "current.*",
            "in_history",
            utc_date("current.event_time").alias("event_date"),
        )
        # Rebalance to avoid writing a small file per task and date. Spark splits skewed partitions.
        .hint("rebalance", "event_date")
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed rides and fare corrections into the history, keeping the latest record per trip."""
    tables = RideTables(spark, data_dir)
    history = TripHistory(spark, new_work_dir(spark, "trip-history"))
    history.load(tables.history())
    history.merge(tables.events())
    return history.trips()
