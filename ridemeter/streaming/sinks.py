"""Streaming sinks with exactly-once table writes, including across restarts.

Each job owns one output directory, with its results in ``table`` and its progress in ``checkpoint``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridemeter.session import (
    overriding,
    runs_on_one_machine,
    shuffle_partitions,
    new_work_dir,
)
from ridemeter.sources.files import Folder
from ridemeter.sources.keyed_table import KeyedTable
from ridemeter.sources.stored_table import StoredTable

# Arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})
# Start each micro-batch as soon as the previous one ends, until stopped.
PROCESSING_TIME_TRIGGER: Trigger = MappingProxyType({"processingTime": "0 seconds"})

# On a local disk, Spark's default checkpoint file manager spawns several shell commands per rename,
# although a plain rename is just as atomic there. The local file system also writes its own checksums.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Use RocksDB on a cluster, where per-driver state outgrows the executor heap used by the default state store.
LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream_sink(
    stream: DataFrame,
    format: str = "console",
    checkpoint: str | None = None,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    **options: object,
) -> StreamingQuery:
    """Write a stream in append mode. The console sink prints all rows without truncation.

    ``checkpoint`` defaults to a new directory in the shared work directory, so a restart begins from scratch.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("append").format(format)
    if format == "console":
        writer = writer.options(truncate=False, numRows=2**31 - 1)
    return _start_query(
        spark, writer, checkpoint or new_work_dir(spark, "progress"), trigger, **options
    )


def append_to_table(
    stream: DataFrame,
    output: str,
    trigger: Trigger,
    partition_by: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append a stream to the Parquet table in an output directory."""
    folder = Folder(stream.sparkSession, output)
    if not folder.exists("schema.json"):
        # Save the schema, since it cannot be inferred until the first data file is written.
        folder.publish_text("schema.json", stream.schema.json())
    return append_stream_sink(
        stream,
        "parquet",
        f"{output}/checkpoint",
        trigger,
        path=f"{output}/table",
        partitionBy=partition_by,
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. An interrupted batch is replayed on restart."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, f"{output}/checkpoint", trigger)


def upsert_to_table(
    aggregated_df: DataFrame, keys: Sequence[str], output: str, trigger: Trigger
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the rows that each batch changes.

    The rows hold full totals rather than deltas, so replaying a batch is idempotent.
    """
    table = KeyedTable.create(
        output_table(aggregated_df.sparkSession, output), aggregated_df.schema, keys
    )
    return for_each_batch(aggregated_df, table.upsert, output, trigger, "update")


def output_table(
    spark: SparkSession, output: str, partition_by: str | None = None
) -> StoredTable:
    """Return the output table of a job that commits its own batches."""
    return StoredTable(spark, f"{output}/table", partition_by)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows that a streaming job has committed to its output directory."""
    folder = Folder(spark, output)
    if not folder.exists("schema.json"):
        table = output_table(spark, output)
        return (
            KeyedTable(table).read() if KeyedTable.is_kept_in(table) else table.read()
        )
    schema = StructType.fromJson(json.loads(folder.read_text("schema.json")))
    return spark.read.schema(schema).parquet(f"{output}/table").select(schema.names)


def run_available_now(
    start: Callable[..., StreamingQuery], stream: DataFrame, *args: object
) -> DataFrame:
    """Run a ``start_*`` function on all available data in a new work directory and return its output."""
    output = new_work_dir(stream.sparkSession, start.__name__.removeprefix("start_"))
    start(
        stream, *args, output=output, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_output(stream.sparkSession, output)


def with_quarantine(lines: DataFrame, is_valid: Column) -> DataFrame:
    """Add ``section`` ('rides' or 'quarantine') and, for lines that fail ``is_valid``, ``raw_line``.

    A sink partitioned by ``section`` can then write both in a single pass over the feed and a single commit.
    """
    return lines.withColumns(
        {
            "section": when(is_valid, "rides").otherwise("quarantine"),
            "raw_line": when(~is_valid, col("value")),
        }
    )


def read_rides(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid rides from an output that has a quarantine section."""
    return (
        read_output(spark, output)
        .filter("section = 'rides'")
        .drop("section", "raw_line")
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined records from an output, including their ``raw_line``."""
    return read_output(spark, output).filter("section = 'quarantine'").drop("section")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    **options: object,
) -> StreamingQuery:
    settings = _state_settings(spark)
    if Folder(spark, checkpoint).is_local():
        settings |= LOCAL_DISK_SETTINGS
    with overriding(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start(**options)
        )


def _state_settings(spark: SparkSession) -> dict[str, object]:
    """Return the state store settings for a new query. An existing checkpoint keeps its original settings."""
    if runs_on_one_machine(spark):
        # Every state partition writes files in every batch, so more partitions than cores only add overhead.
        cores = spark.sparkContext.defaultParallelism
        return {"spark.sql.shuffle.partitions": min(shuffle_partitions(spark), cores)}
    return {
        key: spark.conf.get(key, default)
        for key, default in LARGE_STATE_DEFAULTS.items()
    }
