"""End-to-end tests for the CLI. All rides and malformed records are synthetic."""

from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel

from ridemeter.catalog import discover_table_jobs
from ridemeter.cli import build_parser, main
from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.registry import load_model
from ridemeter.plans.csv_exports import ExportArchive
from ridemeter.plans.history_upkeep import TripHistory
from ridemeter.sources.stored_table import StoredTable
from ridemeter.streaming.sinks import read_output, read_rides
from tests.comparing import assert_rows
from tests.made_up import HEADER, at, table, write_table


@pytest.fixture
def ridemeter(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    (tmp_path / "history").mkdir()
    rides = [f"h{km},1,{km},{3 + 2 * km},2025-03-01 08:00:00" for km in (1, 2, 3)]
    (tmp_path / "history" / "march.csv").write_text(
        "\n".join([HEADER, *rides, "bad,1,far,7,never"])
    )
    events = [
        (1, at("10:00:31", day=8), "h1", 1, 1.0, 13.0, at("10:00:30", day=8)),
        (2, at("10:00:41", day=8), "e2", 1, 2.0, 16.0, at("10:00:40", day=8)),
        (3, at("10:00:01"), "e3", 2, 3.0, 19.0, at("10:00:00")),
    ]
    write_table(tmp_path / "events", "ride_events", events)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_fare_and_trend_jobs_score_exported_feed(spark, tmp_path, ridemeter):
    ridemeter("export-feed --events @events --output @feed")
    for kind in ("fare", "trend"):
        ridemeter(
            f"score {kind} --history @history --model @models --feed @feed --output @{kind} --once"
        )
    scored = read_rides(spark, f"{tmp_path}/fare").select(
        "trip_id", "predicted_fare", "deviation"
    )
    assert_rows(scored, [("h1", 5.0, 8.0), ("e2", 7.0, 9.0), ("e3", 9.0, 10.0)])
    windows = read_output(spark, f"{tmp_path}/trend").select(
        "avg_fare", "predicted_next_avg_fare"
    )
    assert_rows(windows, [(14.5, 7.0)] * 5)


def test_score_defaults_to_streaming_from_local_socket():
    options = build_parser().parse_args(
        ["score", "fare", "--history", "h.csv", "--model", "m"]
    )
    assert (options.feed, options.output, options.once) == (
        "tcp://localhost:9999",
        None,
        False,
    )


def test_rescores_single_date_after_model_refresh(spark, tmp_path, ridemeter):
    ridemeter("train fare --history @history --model @models --rejected @rejected")
    ridemeter("rescore-rides --events @events --model @models --output @scored")
    ridemeter("refresh --events @events --model @models")
    assert load_model(spark, f"{tmp_path}/models", FARE_SPEC).slope == pytest.approx(3)

    ridemeter(
        "rescore-rides --events @events --model @models --output @scored --date 2025-03-09"
    )
    scored = (
        StoredTable(spark, f"{tmp_path}/scored")
        .read()
        .select("event_date", "predicted_fare")
    )
    assert_rows(
        scored,
        [(date(2025, 3, 8), 5.0), (date(2025, 3, 8), 7.0), (date(2025, 3, 9), 19.0)],
    )
    assert_rows(
        StoredTable(spark, f"{tmp_path}/rejected").read(),
        [("bad", "1", "far", "7", "never")],
    )


def test_rebuild_trend_requires_saved_model_and_is_idempotent(
    spark, tmp_path, ridemeter
):
    with pytest.raises(FileNotFoundError, match="trend"):
        ridemeter("rebuild-trend --events @events --model @models --output @trend")
    ridemeter("train trend --history @history --model @models --rejected @rejected")
    for _ in range(2):
        ridemeter("rebuild-trend --events @events --model @models --output @trend")
    assert StoredTable(spark, f"{tmp_path}/trend").read().count() == 10


def test_exports_robust_model_in_mllib_format(tmp_path, ridemeter):
    ridemeter("train-robust trimmed --history @history --model @models")
    ridemeter("export-model fare --model @models --output @mllib")
    assert LinearRegressionModel.load(f"{tmp_path}/mllib").predict(
        Vectors.dense(10)
    ) == pytest.approx(23)


@pytest.mark.parametrize(
    "command, rows",
    [("repair-trend", 10), ("roll-up", 6), ("fit-drivers", 2), ("count-trips", 2)],
)
def test_table_builds_from_archived_rides_are_idempotent(
    spark, tmp_path, ridemeter, command, rows
):
    for _ in range(2):
        ridemeter(f"{command} --events @events --output @built")
    assert StoredTable(spark, f"{tmp_path}/built").read().count() == rows


def test_compaction_preserves_rows_partitioning_and_batch_progress(
    spark, tmp_path, ridemeter
):
    stored_table = StoredTable(spark, f"{tmp_path}/table", partition_by="part")
    for batch_id in range(3):
        stored_table.append(
            table(spark, "batch int, part int", [(batch_id, 7)]), batch_id=batch_id
        )
    ridemeter("compact --table @table")
    assert_rows(stored_table.read_partitions([7]), [(0, 7), (1, 7), (2, 7)])
    assert len(stored_table.snapshot().folders) == 1 and stored_table.holds_batch(2)


def test_history_maintenance_commands(spark, tmp_path, ridemeter, capsys):
    ridemeter("check --history @history")
    assert "distinct_values" in capsys.readouterr().out
    for _ in range(2):
        ridemeter("load-exports --exports @history --output @archive")
        ridemeter("merge-trips --history @history --events @events --output @trips")
    assert ExportArchive(spark, f"{tmp_path}/archive").rides().count() == 3
    action_counts = (
        TripHistory(spark, f"{tmp_path}/trips").trips().groupBy("merge_action").count()
    )
    assert_rows(action_counts, [("kept", 3), ("updated", 1), ("inserted", 2)])


def test_alerts_require_model_with_rmse(spark, tmp_path, table_folders, ridemeter):
    tables_dir = table_folders["sample"]
    with pytest.raises(ValueError, match="without its rmse"):
        ridemeter(f"follow alerts --tables {tables_dir} --output @alerts --once")
    ridemeter("train fare --history @history --model @models --rejected @rejected")
    ridemeter(
        f"follow alerts --tables {tables_dir} --model @models --output @alerts --once"
    )
    assert not read_output(spark, f"{tmp_path}/alerts").isEmpty()


def test_lists_jobs_and_runs_job_by_name(
    spark, tmp_path, table_folders, ridemeter, capsys
):
    ridemeter("list-jobs")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_table_jobs())
    ridemeter(
        f"run fare_model_evaluation --tables {table_folders['sample']} --output @errors"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/errors").select("dataset"),
        [("history",), ("events",)],
    )
