"""Tests for atomic writes to stored tables."""

from datetime import date

import pytest
from pyspark.sql.functions import date_sub, expr

from ridemeter.sources import keyed_table
from ridemeter.sources.keyed_table import KeyedTable
from ridemeter.sources.stored_table import StoredTable
from tests.comparing import assert_rows
from tests.made_up import table

SCHEMA = "day date, trip string, fare double"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [(MONDAY, "a", 1.0), (MONDAY, "b", 2.0), (TUESDAY, "c", 3.0), (None, "d", 4.0)]


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), partition_by="day").replace(
        table(spark, SCHEMA, ROWS)
    )


def test_read_fails_before_create_and_create_is_idempotent(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored.read()
    assert_rows(stored.create(SCHEMA).read(), [])
    assert_rows(stored.append(table(spark, SCHEMA, ROWS)).create(SCHEMA).read(), ROWS)


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, stored):
    stored.replace_partitions(table(spark, SCHEMA, [(None, "e", 5.0)]), [MONDAY, None])
    assert_rows(stored.read(), [(TUESDAY, "c", 3.0), (None, "e", 5.0)])


def test_upsert_rewrites_only_affected_partitions(spark, stored):
    original_df = stored.read()
    updates = [(MONDAY, "a", 9.0), (MONDAY, "z", 8.0)]
    assert_rows(
        stored.upsert(table(spark, SCHEMA, updates), ["trip"]).read(),
        updates + ROWS[1:],
    )
    assert [folder.rpartition("/")[2] for folder in stored.unused_folders()] == [
        "day=2025-03-03"
    ]
    assert_rows(original_df, ROWS)


def test_upsert_handles_partition_dates_before_year_one(spark, stored):
    for fare in (1.0, 2.0):
        updates_df = table(spark, SCHEMA, [(date.min, "reset", fare)])
        stored.upsert(updates_df.withColumn("day", date_sub("day", 1)), ["trip"])
    assert_rows(stored.read().filter("trip = 'reset'").select("fare"), [(2.0,)])


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(
    spark, tmp_path, stored
):
    failing_df = stored.read().withColumn(
        "fare", expr("if(trip = 'c', raise_error('disk full'), 0D)")
    )
    with pytest.raises(Exception, match="disk full"):
        stored.replace(failing_df, batch_id=1)
    reopened = StoredTable(spark, str(tmp_path))
    assert_rows(reopened.read(), ROWS)
    assert not reopened.holds_batch(1)


def test_reader_finds_latest_commit(spark, tmp_path, stored):
    for batch_id in range(9):
        stored.append(table(spark, SCHEMA, []), batch_id=batch_id)
        assert StoredTable(spark, str(tmp_path)).notes() == {"batch_id": batch_id}


def test_append_commit_lists_only_new_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "_write", lambda *_: ["write=w"])
    empty_df = table(spark, SCHEMA, [])
    for batch_id in range(10, 60):
        StoredTable(spark, str(tmp_path)).append(empty_df, batch_id=batch_id)
    assert (tmp_path / "_commits/50.json").stat().st_size == (
        tmp_path / "_commits/10.json"
    ).stat().st_size
    assert len(StoredTable(spark, str(tmp_path)).snapshot().folders) == 50


def test_keyed_table_returns_latest_row_per_key_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_REWRITE", 3)
    stored = StoredTable(spark, str(tmp_path))
    keyed = KeyedTable.create(stored, table(spark, SCHEMA, []).schema, ["trip"])
    expected = {}
    for version in [0, 1, 1, 2, 2, 3]:
        updates = {
            "a": (MONDAY, "a", None if version == 2 else -version),
            str(version): (None, str(version), 1.0),
        }
        keyed.upsert(table(spark, SCHEMA, updates.values()), version)
        expected |= updates
        assert_rows(keyed.read(), expected.values())
        assert len(stored.snapshot().folders) <= 3
