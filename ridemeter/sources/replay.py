"""Replay stored tables to the live jobs in their original input formats."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.functions import lit, replace

from ridemeter.functions.clock import utc_date
from ridemeter.session import new_work_dir
from ridemeter.sources.files import Folder
from ridemeter.sources.history import write_history_csv
from ridemeter.sources.tables import RideTables

# Each date is written by only a few tasks. Capping the file size lets all cores parse it in parallel.
LINES_PER_FILE = 100_000


def history_as_csv(tables: RideTables) -> str:
    """Write the history as CSV and return its path. Quoted fields may contain line breaks."""
    path = new_work_dir(tables.spark, "history-csv")
    write_history_csv(tables.raw("ride_history"), path)
    return path


def feed_as_text(tables: RideTables) -> str:
    """Write the recorded feed as text files and return their directory."""
    path = new_work_dir(tables.spark, "feed-text")
    # Replace embedded LF with CR: JSON treats them alike, but only LF delimits feed records.
    tables.raw("ride_feed").select(replace("value", lit("\n"), lit("\r"))).write.text(
        path
    )
    return path


def replay_daily_batches(tables: RideTables) -> Iterator[str]:
    """Replay the recorded feed into a landing directory, one batch per arrival date, in date order.

    Yields the directory's path after each batch, or once if the feed is empty.
    """
    work_dir = Folder(tables.spark, new_work_dir(tables.spark, "deliveries"))
    feed_with_date = tables.raw("ride_feed").withColumn(
        "delivery", utc_date("received_at")
    )
    writer = feed_with_date.write.partitionBy("delivery").option(
        "maxRecordsPerFile", LINES_PER_FILE
    )
    writer.parquet(f"{work_dir.location}/waiting")

    landing_dir = "inbox.parquet"
    work_dir.create(landing_dir)
    partitions = work_dir.names("waiting")
    if not partitions:
        yield f"{work_dir.location}/{landing_dir}"
    for partition in partitions:
        work_dir.move(
            f"waiting/{partition}",
            f"{landing_dir}/{partition.removeprefix('delivery=')}",
        )
        yield f"{work_dir.location}/{landing_dir}"
