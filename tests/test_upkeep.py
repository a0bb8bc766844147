"""Tests that loads, merges and backfills are idempotent and incremental. All malformed files are synthetic."""

import os

import pytest
from pyspark.sql.functions import isnull, raise_error

from ridemeter.operators.windows import sliding_avg, window_bounds
from ridemeter.plans.backfills import publish_on_time_trend, repair_trend
from ridemeter.plans.csv_exports import (
    ExportArchive,
    explode_file_lines,
    parse_export_lines,
)
from ridemeter.plans.evaluation import compare_saved_models
from ridemeter.plans.history_upkeep import TripHistory, history_upsert
from ridemeter.session import overriding
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables
from tests.comparing import assert_rows, assert_same_rows
from tests.made_up import at, table


@pytest.fixture
def tables(spark, table_folders):
    return RideTables(spark, table_folders["awkward"])


def test_each_export_is_parsed_with_its_own_header(spark, tmp_path):
    content = '\N{BYTE ORDER MARK}fare_amount,note,trip_id\r\n 9.5,x,"a,""b"""\r\n\r\nlots,x,c\r\n7\r\n'
    archive = ExportArchive(spark, str(tmp_path))
    archive.load(
        explode_file_lines(table(spark, "history_files", [("a.csv", content)]))
    )
    archive.load(
        explode_file_lines(
            table(
                spark, "history_files", [("a.csv", content), ("b.csv", "driver_id\n+7")]
            )
        )
    )
    expected_rides = [
        ("a.csv", 2, 'a,"b"', None, None, 9.5, None),
        ("b.csv", 2, None, 7, None, None, None),
    ]
    assert_rows(archive.rides(), expected_rides)
    assert_rows(
        archive.quarantine(),
        [("a.csv", 4, "unreadable", "lots,x,c"), ("a.csv", 5, "ragged", "7")],
    )


def test_misplaced_quotes_do_not_drop_or_merge_lines(spark):
    files_df = table(
        spark,
        "history_files",
        [("a.csv", 'trip_id,fare_amount\n"open,1\nmid"dle,2\n"a"b,3\n"\nfine,4')],
    )
    lines_df = parse_export_lines(explode_file_lines(files_df))
    assert lines_df.count() == 5
    assert_rows(
        lines_df.filter("line_no = 6").select("trip_id", "fare_amount", "status"),
        [("fine", 4, "ok")],
    )


def test_load_folder_preserves_line_numbers_across_splits_and_loads_each_file_once(
    spark, tables, tmp_path
):
    files_df = tables.raw("history_files")
    archive = ExportArchive(spark, f"{tmp_path}/archive")
    for folder, file_count, mtime in [
        ("monday", 1, 1e9),
        ("tuesday", 2, 1e9),
        ("tuesday", files_df.count(), 0),
    ]:
        (tmp_path / folder).mkdir(exist_ok=True)
        for filename, content in files_df.take(file_count):
            (tmp_path / folder / filename).write_bytes(content.encode())
            os.utime(tmp_path / folder / filename, (mtime, mtime))
        with overriding(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
            archive.load_folder(f"{tmp_path}/{folder}")
    assert_same_rows(
        archive.lines(),
        parse_export_lines(explode_file_lines(files_df)).drop("raw_line"),
    )


def test_trip_merge_is_incremental_and_idempotent(spark, tables, tmp_path):
    trip_history = TripHistory(spark, str(tmp_path))
    events_df = tables.events()
    trip_history.load(tables.history())
    for predicate in ["arrival_id > 2000", "arrival_id < 3000", "arrival_id > 2000"]:
        trip_history.merge(events_df.filter(predicate))
    assert_same_rows(trip_history.trips(), history_upsert(spark, tables.folder))
    null_id_count = sum(
        df.filter(isnull("trip_id")).count() for df in (tables.history(), events_df)
    )
    assert trip_history.set_aside().count() == null_id_count


def test_correction_rewrites_one_partition_and_can_move_trip_to_another(
    spark, tmp_path
):
    def make_rides_df(*trip_days):
        rows = [
            (day, at("12:00:00"), trip_id, 7, 1, day, at("10:00:00", day))
            for trip_id, day in trip_days
        ]
        return table(spark, "ride_events", rows)

    trip_history = TripHistory(spark, str(tmp_path))
    trip_history.load(make_rides_df(("a", 1), ("b", 2), ("c", 2)))
    with pytest.raises(Exception, match="lost"):
        trip_history.merge(
            make_rides_df(("b", 3)).withColumn(
                "fare_amount", raise_error("lost").cast("double")
            )
        )
    assert_rows(
        trip_history.trips().select("trip_id", "fare_amount"),
        [("a", 1), ("b", 2), ("c", 2)],
    )

    trip_history.merge(make_rides_df(("b", 1)))
    assert_rows(
        trip_history.trips().select("trip_id", "fare_amount"),
        [("a", 1), ("b", 1), ("c", 2)],
    )
    (superseded_folder,) = StoredTable(spark, f"{tmp_path}/trips").unused_folders()
    assert superseded_folder.endswith("2025-03-02")


def test_merge_writes_one_file_per_date_partition(spark, tables, tmp_path):
    trip_history = TripHistory(spark, str(tmp_path))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overriding(spark, shuffle_conf):
        trip_history.load(tables.history())
        trip_history.merge(tables.events())
    assert {
        len(list(folder.glob("part-*")))
        for folder in tmp_path.glob("trips/write=*/event_date=*")
    } == {1}


def test_repaired_trend_matches_full_recompute(spark, tables, tmp_path):
    rides_df = tables.events("event_time")
    path = str(tmp_path)
    publish_on_time_trend(rides_df, path)
    assert_same_rows(repair_trend(rides_df, path), repair_trend(rides_df, path))
    expected_df = window_bounds(sliding_avg(rides_df))
    assert_same_rows(
        StoredTable(spark, path).read().select(expected_df.columns), expected_df
    )


def test_saved_model_ranking_is_independent_of_pass_count(tables):
    rides_df = tables.events(*DISTANCE_FARE_COLUMNS)
    models_df = tables.raw("saved_models")
    assert_same_rows(
        compare_saved_models(rides_df, models_df, per_pass=3),
        compare_saved_models(rides_df, models_df),
    )
