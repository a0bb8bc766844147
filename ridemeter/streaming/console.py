"""Console sink that prints every row of every micro-batch without truncation.

Spark's built-in console sink collects the whole batch to the driver. This sink only fetches small batches,
such as those from a live feed. Large batches are printed in parallel to each executor's stdout, which in
local mode is the driver's console. Rows are printed as JSON Lines, so they can be parsed back losslessly.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    encode,
    from_json,
    java_method,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions.json_lines import TIME_FORMAT
from ridemeter.operators.projections import flatten_struct
from ridemeter.session import cached, new_work_dir
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    for_each_batch,
    output_table,
)

LINE_FORMAT = {
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Maximum batch size, in bytes, to fetch and print on the driver.
CONSOLE_BYTES = 16 << 20
CONSOLE_SETTING = "spark.ridemeter.consoleBytes"


def start_console_sink(
    results: DataFrame,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Print each micro-batch under a header with its batch ID.

    If set, the ``output`` directory stores the checkpoint and a transcript of the printed rows, so a
    restart only reprints a batch that was interrupted.
    """
    spark = results.sparkSession
    lines = results.select(to_json(struct("*"), LINE_FORMAT).alias("line"))
    if output is None:
        return for_each_batch(
            lines, _cache_and_print, new_work_dir(spark, "printing"), trigger
        )
    transcript = output_table(spark, output).create(
        lines.schema, columns=results.schema.simpleString()
    )

    def append_and_print(batch: DataFrame, batch_id: int) -> None:
        if transcript.holds_batch(batch_id):
            _cache_and_print(batch, batch_id)
        else:
            _print_batch(
                transcript.append(batch, batch_id=batch_id).read_last_append(), batch_id
            )

    return for_each_batch(lines, append_and_print, output, trigger)


def _cache_and_print(lines: DataFrame, batch_id: int) -> None:
    with cached(lines):
        _print_batch(lines, batch_id)


def _print_batch(lines: DataFrame, batch_id: int) -> None:
    """Print a batch on the driver or on the executors, depending on its size.

    ``lines`` should be stored or cached because it is scanned twice: to measure it and to print it.
    """
    max_bytes = int(lines.sparkSession.conf.get(CONSOLE_SETTING, str(CONSOLE_BYTES)))
    row_count, size_bytes = lines.select(
        count("*"), F.sum(octet_length("line"))
    ).first()
    header = f"Batch: {batch_id}"
    print(header, flush=True)
    if row_count and size_bytes > max_bytes:
        print(
            f"The executors print these {row_count} rows, which exceed {CONSOLE_SETTING}.",
            file=sys.stderr,
        )
        _print_on_executors(lines, header)
    else:
        for (line,) in lines.toLocalIterator():
            print(line)
    print(flush=True)


def _print_on_executors(lines: DataFrame, header: str) -> None:
    """Print each partition on its executor, preceded by the header. Task retries produce duplicate output."""
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    text = concat_ws("\n", when(is_first_row, header), _escape_non_ascii(col("line")))
    # The JVM prints each line atomically. Python workers share one log pipe, where long lines interleave.
    print_expr = java_method(lit("scala.Console"), lit("println"), text)
    lines.select(print_expr).write.format("noop").mode("append").save()


def _escape_non_ascii(line: Column) -> Column:
    """Escape non-ASCII characters in a JSON line, as an executor's locale might print them as '?'."""

    def is_ascii(text: Column) -> Column:
        return octet_length(text) == length(text)

    def escape_segment(segment: Column) -> Column:
        code_units = F.hex(encode(segment, "UTF-16BE"))
        return when(is_ascii(segment), segment).otherwise(
            regexp_replace(code_units, "....", r"\\u$0")
        )

    segments = regexp_extract_all(line, lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    return when(is_ascii(line), line).otherwise(
        array_join(transform(segments, escape_segment), "")
    )


def read_console_transcript(spark: SparkSession, output: str) -> DataFrame:
    """Parse the transcript in ``output`` and return the rows that the stream printed."""
    transcript = output_table(spark, output)
    return flatten_struct(
        transcript.read(), from_json("line", transcript.notes()["columns"], LINE_FORMAT)
    )
