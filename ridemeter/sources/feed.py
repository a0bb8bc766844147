"""The ride feed: an unbounded stream of text lines, each expected to contain one ride as JSON."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from ridemeter.functions.json_lines import encode_json
from ridemeter.sources.files import Folder

# Schema of feed lines as recorded by a receiver, with an id and an arrival timestamp.
RECORDED_FEED_SCHEMA = "line_id bigint, received_at timestamp, value string"

# Default socket address of the live feed.
DEFAULT_HOST = "localhost"
DEFAULT_PORT = 9999


def line_stream_source(
    spark: SparkSession, format: str = "socket", **options: object
) -> DataFrame:
    """Return a streaming DataFrame with one row per text line, in the ``value`` column.

    ``socket`` reads a live TCP feed, which cannot be replayed after a restart. ``text`` reads the files
    that appear under ``path``, in parallel and exactly once.
    """
    defaults = {
        "socket": {"host": DEFAULT_HOST, "port": DEFAULT_PORT},
        "text": {"lineSep": "\n"},
    }
    return spark.readStream.load(
        format=format, **{**defaults.get(format, {}), **options}
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream rows from a single Parquet file, or from the files that appear under a directory."""
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file path but accepts a glob that matches it.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return spark.readStream.load(
        path,
        "parquet",
        schema,
        recursiveFileLookup=True,
        **_rate_limit_options(batch_bytes),
    )


def open_feed(
    spark: SparkSession, location: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from ``tcp://host:port``, a recorded ``*.parquet`` table or a directory of text files.

    By default, all pending files form one micro-batch, so none of their rides is late. ``batch_bytes``
    splits a backlog into batches of about that size, oldest files first. Only the failed batch is then
    reprocessed after a failure, but windows close between batches, as they would on the live feed.
    """
    if location.startswith("tcp://"):
        address = urlsplit(location)
        return line_stream_source(
            spark,
            "socket",
            host=address.hostname or DEFAULT_HOST,
            port=address.port or DEFAULT_PORT,
        )
    if location.rstrip("/").endswith(".parquet"):
        return parquet_stream(spark, location, RECORDED_FEED_SCHEMA, batch_bytes)
    return line_stream_source(
        spark, "text", path=location, **_rate_limit_options(batch_bytes)
    )


def _rate_limit_options(batch_bytes: int | None) -> dict[str, int]:
    return {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}


def json_lines_feed(rides: DataFrame, path: str) -> None:
    """Write typed rides as JSON Lines to a new directory that the streaming jobs can replay."""
    rides.select(encode_json()).write.text(path)
