"""Ingestion of CSV ride exports whose schema varies between files.

Spark's CSV source applies one file's header to all files and does not report line numbers. Exports are
therefore read as numbered text lines, and each line is parsed using its own file's header.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    first,
    floor,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from ridemeter.functions.csv_lines import split_fields, unquote
from ridemeter.functions.json_lines import RIDE_FIELDS
from ridemeter.functions.values import is_blank, read_driver_id, read_number, read_time
from ridemeter.operators.projections import RIDE_COLUMNS
from ridemeter.session import materialize, new_work_dir
from ridemeter.sources.feed import line_stream_source
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import RideTables
from ridemeter.streaming.sinks import AVAILABLE_NOW_TRIGGER, for_each_batch

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINES_PER_CHUNK = 1000
ARCHIVE_SCHEMA = (
    "file_name string, line_no bigint, trip_id string, driver_id int, distance_km double, "
    "fare_amount double, event_time timestamp, status string, raw_line string, section string"
)


def parse_header_layout(header: Column) -> Column:
    """Parse a header into its column count, ``width``, and the index of each ride field (-1 if absent)."""
    col_names = transform(
        split_fields(regexp_replace(header, f"^{BYTE_ORDER_MARK}", "")), unquote
    )
    field_indexes = [
        (array_position(col_names, name) - 1).cast("int").alias(name)
        for name in RIDE_FIELDS
    ]
    return struct(size(col_names).alias("width"), *field_indexes)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each row of a text source as ``raw_line``, with its source ``file_name`` and ``block`` offset."""
    return text_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``raw_line`` and the file's ``layout``. Input must be in read order.

    Large files are split into blocks and read by multiple tasks. Lines are numbered within each block,
    so only the per-block line counts need to be sorted.
    """
    lines = materialize(lines.withColumn("serial", monotonically_increasing_id()))
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.min(struct("serial", "raw_line")).alias("first")
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    first_line_no = F.sum("size").over(file_window) - col("size") + 1
    block_offsets = blocks.withColumn(
        "header", first("first.raw_line").over(file_window)
    ).select(
        "file_name",
        "block",
        (first_line_no - col("first.serial")).alias("shift"),
        parse_header_layout(col("header")).alias("layout"),
    )
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", expr("serial + shift").alias("line_no"), "raw_line", "layout"
    )


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode a table of ``file_name`` and full ``content`` into the same output as :func:`number_lines`.

    Lines are repartitioned in chunks so that a large file is not parsed by a single task.
    """
    content = replace("content", lit("\r\n"), lit("\n"))
    lines = (
        files.withColumn("header", substring_index(content, "\n", 1))
        .withColumn("layout", parse_header_layout(col("header")))
        .select(
            "file_name",
            "layout",
            posexplode(split(content, "\n")).alias("index", "raw_line"),
        )
        .select(
            "file_name",
            (col("index").cast("bigint") + 1).alias("line_no"),
            "raw_line",
            "layout",
        )
    )
    return lines.repartition("file_name", floor(col("line_no") / LINES_PER_CHUNK))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ride with a ``status``, skipping headers and blank lines.

    The status is 'ragged' if the field count differs from the header's, 'unreadable' if a non-blank
    driver id, number or timestamp fails to parse, and 'ok' otherwise.
    """
    split_df = lines.filter((col("line_no") > 1) & ~is_blank("raw_line")).withColumn(
        "fields", split_fields(col("raw_line"))
    )
    quoted_df = split_df.withColumns(
        {name: get("fields", col("layout")[name]) for name in RIDE_FIELDS}
    )
    unquoted_df = quoted_df.withColumns(
        {f"{name}_text": unquote(col(name)) for name in RIDE_FIELDS}
    )
    parsers = {
        "driver_id": (read_driver_id, "driver_id_text"),
        "distance_km": (read_number, "distance_km_text"),
        "fare_amount": (read_number, "fare_amount_text"),
        "event_time": (read_time, "timestamp_text"),
    }
    typed_df = unquoted_df.withColumns(
        {
            "trip_id": col("trip_id_text"),
            **{name: parse(raw_col) for name, (parse, raw_col) in parsers.items()},
        }
    )
    has_parse_error = greatest(
        *[isnull(name) & ~is_blank(raw_col) for name, (_, raw_col) in parsers.items()]
    )
    status = (
        when(size("fields") != col("layout.width"), "ragged")
        .when(has_parse_error, "unreadable")
        .otherwise("ok")
    )
    return typed_df.select(
        "file_name", "line_no", *RIDE_COLUMNS, status.alias("status"), "raw_line"
    )


class ExportArchive:
    """Archive of typed rides from CSV exports, with a quarantine for invalid lines.

    Both are partitions of one stored table, so each file is loaded atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._table = StoredTable(spark, path, partition_by="section").create(
            ARCHIVE_SCHEMA
        )

    def load_folder(self, source_dir: str) -> None:
        """Load new files from a directory. The stream checkpoint avoids reopening processed files."""
        # Exports may keep old modification times; by default Spark skips files a week older than the newest.
        text_df = line_stream_source(
            self._spark, "text", path=source_dir, maxFileAge="36500d"
        )
        checkpoint_dir = (
            f"{self._path}/_progress/{uuid.uuid5(uuid.NAMESPACE_URL, source_dir)}"
        )

        def load_batch(batch_df: DataFrame, _: int) -> None:
            self.load(number_lines(batch_df))

        for_each_batch(
            with_file_metadata(text_df),
            load_batch,
            checkpoint_dir,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    def load(self, lines: DataFrame) -> None:
        """Parse and append numbered lines, skipping files already in the archive."""
        loaded_files = self._table.read().select("file_name").distinct()
        lines = lines.join(loaded_files, "file_name", "left_anti")
        is_valid = col("status") == "ok"
        self._table.append(
            parse_export_lines(lines).withColumns(
                {
                    "raw_line": when(~is_valid, col("raw_line")),
                    "section": when(is_valid, "rides").otherwise("quarantine"),
                }
            )
        )

    def lines(self) -> DataFrame:
        """Return all loaded lines, valid and quarantined, with their status."""
        return self._table.read().drop("raw_line", "section")

    def rides(self) -> DataFrame:
        return (
            self._table.read()
            .filter("section = 'rides'")
            .select("file_name", "line_no", *RIDE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        quarantined_df = self._table.read().filter("section = 'quarantine'")
        return quarantined_df.select("file_name", "line_no", "status", "raw_line")


def history_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV ride exports into a typed history table and quarantine invalid lines."""
    archive = ExportArchive(spark, new_work_dir(spark, "export-archive"))
    archive.load(explode_file_lines(RideTables(spark, data_dir).raw("history_files")))
    return archive.lines()
