"""Schemas and readers for the ride tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ridemeter.functions.values import finite, is_finite
from ridemeter.operators.projections import MEASURES, filter_not_null, type_history
from ridemeter.sources.feed import RECORDED_FEED_SCHEMA, parquet_stream
from ridemeter.sources.history import HISTORY_SCHEMA

SCHEMAS = {
    "ride_history": HISTORY_SCHEMA,
    "history_files": "file_name string, content string",
    "ride_feed": RECORDED_FEED_SCHEMA,
    "ride_events": (
        "arrival_id bigint, received_at timestamp, trip_id string, driver_id bigint, "
        "distance_km double, fare_amount double, event_time timestamp"
    ),
    "saved_models": (
        "model_id bigint, model_name string, saved_at timestamp, metadata string, "
        "intercept double, coefficients array<double>"
    ),
}

# Column sets that jobs commonly require to be non-null.
DISTANCE_FARE_COLUMNS = ("distance_km", "fare_amount")
FARE_TIME_COLUMNS = ("fare_amount", "event_time")
DISTANCE_FARE_TIME_COLUMNS = ("distance_km", "fare_amount", "event_time")


@dataclass(frozen=True)
class RideTables:
    """Readers for the tables in ``folder``.

    Typed readers convert unparseable and non-finite values to null, and drop rows with a null in any
    ``required`` column. Streams read all pending files in one micro-batch, so that no row is late,
    unless ``batch_bytes`` limits the batch size.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a table as stored, without cleaning."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def raw_stream(self, table: str) -> DataFrame:
        """Return the streaming equivalent of :meth:`raw`."""
        return parquet_stream(
            self.spark, self.path(table), SCHEMAS[table], self.batch_bytes
        )

    def history(self, *required: str) -> DataFrame:
        """Read the training history with typed columns."""
        return filter_not_null(type_history(self.raw("ride_history")), *required)

    def events(self, *required: str) -> DataFrame:
        """Read the archived feed, with one typed row per ride event, including redeliveries."""
        return open_events(self.spark, self.path("ride_events"), *required)

    def event_stream(self, *required: str) -> DataFrame:
        """Return the streaming equivalent of :meth:`events`."""
        return clean_events(self.raw_stream("ride_events"), *required)


def open_events(spark: SparkSession, location: str, *required: str) -> DataFrame:
    """Read the archived events at ``location`` that have a valid value in every ``required`` column."""
    return clean_events(
        spark.read.schema(SCHEMAS["ride_events"]).parquet(location), *required
    )


def clean_events(events: DataFrame, *required: str) -> DataFrame:
    """Null out non-finite measures, filtering on the raw ``required`` columns for predicate pushdown."""
    for name in required:
        events = events.filter(is_finite(name) if name in MEASURES else isnotnull(name))
    return events.withColumns(
        {name: finite(name) for name in MEASURES if name not in required}
    )
