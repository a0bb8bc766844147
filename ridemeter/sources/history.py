"""Ride history: the table that models are trained on. All columns are strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_SCHEMA = "trip_id string, driver_id string, distance_km string, fare_amount string, timestamp string"


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files that share the same header, with all columns as strings.

    ``multi_line`` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    return spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write a new directory of CSV files for :func:`csv_scan`, preserving whitespace around values."""
    history.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def open_history(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Read the ride history as Parquet if ``location`` ends in ``.parquet``, otherwise as CSV."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(HISTORY_SCHEMA).parquet(location)
    return csv_scan(spark, location, multi_line)
