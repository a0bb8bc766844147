"""A merge-on-read table for frequent upserts whose keys are spread across the whole table.

No partitioning confines such changes to a few files, and a full rewrite per upsert would be expensive.
Instead, changed rows are appended with a version number, readers select the latest row per key, and
periodic compaction removes the superseded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from ridemeter.sources.stored_table import StoredTable

VERSION_COLUMN = "row_version"
UPSERTS_PER_REWRITE = 20


class KeyedTable:
    """A table with one row per key, backed by a :class:`StoredTable` initialized with :meth:`create`."""

    def __init__(self, table: StoredTable) -> None:
        self._table = table
        self._keys = table.notes()["keys"]

    @classmethod
    def create(
        cls, table: StoredTable, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Create an empty table if it does not exist."""
        return cls(
            table.create(
                StructType([*schema, StructField(VERSION_COLUMN, LongType())]),
                keys=list(keys),
            )
        )

    @staticmethod
    def is_kept_in(table: StoredTable) -> bool:
        return "keys" in table.notes()

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must have one row per key. Replaying a version is idempotent."""
        rows = changes.withColumn(VERSION_COLUMN, lit(version).cast("bigint"))
        snapshot = self._table.snapshot()
        if len(snapshot.folders) < UPSERTS_PER_REWRITE:
            self._table.append(rows)
        else:
            self._table.replace(
                self._newest(self._table.read(snapshot).unionByName(rows))
            )

    def read(self) -> DataFrame:
        snapshot = self._table.snapshot()
        rows = self._table.read(snapshot)
        return (self._newest(rows) if len(snapshot.folders) > 1 else rows).drop(
            VERSION_COLUMN
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*rows.drop(*self._keys).columns), VERSION_COLUMN
        ).alias("newest")
        return (
            rows.groupBy(*self._keys)
            .agg(latest_row)
            .select(*self._keys, "newest.*")
            .select(rows.columns)
        )
