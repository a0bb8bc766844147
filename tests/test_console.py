"""Tests for printing batches too large to collect to the driver. All rides are synthetic."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from ridemeter.session import overriding
from ridemeter.sources.feed import open_feed
from ridemeter.streaming.console import read_console_transcript, start_console_sink
from tests.comparing import assert_rows
from tests.made_up import HEADER, line


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def score_in_subprocess(work_dir, *options):
    """Run the fare job in an ASCII locale and return its stdout and total task result size in bytes."""
    rides = [f"h,1,{km},{3 + 2 * km},2025-03-01 08:00:00" for km in (1, 2, 3)]
    (work_dir / "history.csv").write_text("\n".join([HEADER, *rides]))
    (work_dir / "events").mkdir()
    log_conf = {
        "enabled": "true",
        "dir": work_dir / "events",
        "compress": "false",
        "rolling.enabled": "false",
    }
    conf_args = [
        f"--conf spark.eventLog.{key}={value}" for key, value in log_conf.items()
    ]
    submit_args = " ".join(["--master local[4]", *conf_args, "pyspark-shell"])
    input_args = [
        f"--history={work_dir}/history.csv",
        f"--feed={work_dir}/feed",
        f"--model={work_dir}/model",
    ]
    stdout = subprocess.check_output(
        [
            sys.executable,
            "-m",
            "ridemeter",
            "score",
            "fare",
            "--once",
            *input_args,
            *options,
        ],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"LC_ALL": "C", "PYSPARK_SUBMIT_ARGS": submit_args},
        text=True,
        timeout=300,
    )
    (event_log,) = (work_dir / "events").glob("local-*")
    task_metrics = [
        json.loads(event).get("Task Metrics")
        for event in event_log.read_bytes().splitlines()
    ]
    return stdout, sum(metrics["Result Size"] for metrics in task_metrics if metrics)


@pytest.mark.parametrize("with_transcript", [False, True])
def test_prints_full_backlog_without_collecting_to_driver(
    spark, tmp_path, feed, with_transcript
):
    trip_ids = [f"{i}\n{'x' * 10_000}{'prüf-🚕' * (i % 3)}" for i in range(2000)]
    for part in range(4):
        lines = [line(trip_id=trip_id, distance_km=1) for trip_id in trip_ids[part::4]]
        (feed / f"{part}.txt").write_text("\n".join(lines), "utf-8")
    output = f"{tmp_path}/output"
    options = ["--print", f"--output={output}"] if with_transcript else []

    stdout, result_bytes = score_in_subprocess(tmp_path, *options)

    assert stdout.startswith("Batch: 0\n")
    rows = [
        json.loads(text) for text in stdout.splitlines() if text not in ("Batch: 0", "")
    ]
    assert sorted(row["trip_id"] for row in rows) == sorted(trip_ids)
    assert result_bytes < 1_000_000
    # The header is printed by the driver and by each of the four tasks, which may run on different machines.
    assert stdout.count("Batch: 0\n") == 5
    if with_transcript:
        assert_rows(
            read_console_transcript(spark, output).select("trip_id"),
            [(trip_id,) for trip_id in trip_ids],
        )


@pytest.mark.parametrize("limit, fetched", [(14, True), (13, False)])
def test_batch_is_computed_once_and_collected_only_within_byte_limit(
    spark, feed, capsys, limit, fetched
):
    (feed / "0.txt").write_text("ü\n", "utf-8")
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value)
    with overriding(spark, {"spark.ridemeter.consoleBytes": limit}):
        start_console_sink(
            open_feed(spark, str(feed)).select(counting_udf("value").alias("value"))
        ).awaitTermination()
    captured = capsys.readouterr()
    assert captured.out == (
        'Batch: 0\n{"value":"ü"}\n\n' if fetched else "Batch: 0\n\n"
    )
    assert ("executors" in captured.err) != fetched
    assert call_count.value == 1
