"""Parquet tables that support overwrite, append and upsert with snapshot isolation for readers.

Spark's overwrite mode deletes the old files before the new ones exist and cannot read the table
that it writes. Instead, each write goes to a new directory, and a numbered commit file then lists the
directories that make up the table::

    <path>/write=<id>/[<partition>=<value>/]part-*.parquet
    <path>/_commits/<number>.json

A failed write is never committed and leaves the table unchanged. Concurrent writers are not
supported. Files are never deleted; :meth:`StoredTable.unused_folders` lists what can be cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ridemeter.session import materialize
from ridemeter.sources.files import Folder

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(rows: DataFrame, partition_col: Column) -> list[str | None]:
    """Return the distinct partition values as strings, which also support dates outside Python's range."""
    return [
        value
        for (value,) in rows.select(partition_col.cast("string")).distinct().collect()
    ]


@dataclass(frozen=True)
class Snapshot:
    """The contents of a commit file. Number 0 represents a table that has never been written.

    An append commit lists only the directories that it adds to the previous snapshot.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: Sequence[str] = ()
    notes: dict = field(default_factory=dict)
    is_append: bool = False

    def only(self, values: Sequence[object]) -> Snapshot:
        """Return a copy of this snapshot pruned to the given partition values."""
        partition_dirs = {
            f"{self.partition_by}={NULL_PARTITION if value is None else value}"
            for value in values
        }
        return replace(
            self,
            folders=[
                name
                for name in self.folders
                if name.partition("/")[2] in partition_dirs
            ],
        )


class StoredTable:
    """A table at ``path``, optionally partitioned by one date, numeric or path-safe string column.

    Keyword arguments of a write are commit metadata (see :meth:`notes`): small values, such as a streaming
    batch id, that are committed atomically with the rows and persist until a later write changes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._last_seen = self._last_whole = Snapshot()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, resolving append commits into the full list of data directories."""
        commits = [self._last_commit()]
        if commits[0].number > self._last_whole.number:
            while commits[-1].is_append:
                parent_number = commits[-1].number - 1
                commits.append(
                    self._last_whole
                    if parent_number == self._last_whole.number
                    else self._load(parent_number)
                )
            data_dirs = [
                name for commit in reversed(commits) for name in commit.folders
            ]
            self._last_whole = replace(commits[0], folders=data_dirs, is_append=False)
        return self._last_whole

    def _load(self, number: int) -> Snapshot:
        return Snapshot(**json.loads(self._folder.read_text(f"_commits/{number}.json")))

    def _last_commit(self) -> Snapshot:
        """Find the latest commit by exponential search, which relies on contiguous commit numbers."""
        number, stride = self._last_seen.number, 1
        while stride:
            if self._folder.exists(f"_commits/{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > self._last_seen.number:
            self._last_seen = self._load(number)
            self._partition_by = self._last_seen.partition_by
        return self._last_seen

    def exists(self) -> bool:
        return self._last_commit().number > 0

    def notes(self) -> dict:
        return self._last_commit().notes

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, meaning the stream is replaying it."""
        return batch_id <= self.notes().get("batch_id", -1)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table as of ``snapshot`` (default: latest). Later writes do not affect the result."""
        snapshot = snapshot or self.snapshot()
        root = self._folder.location
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written at {root}")
        schema = StructType.fromJson(snapshot.schema)
        reader = self._spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{name}" for name in snapshot.folders]).select(
            schema.names
        )

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the given partitions. Unlike a filter, this avoids listing files in other partitions."""
        return self.read(self.snapshot().only(values))

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the latest commit, assuming it was an append."""
        return self.read(self._last_commit())

    def create(self, schema: StructType | str, **metadata: object) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(Snapshot(), parsed_schema, [], metadata)
        return self

    def replace(self, rows: DataFrame, **metadata: object) -> StoredTable:
        """Overwrite the table with ``rows``. Use ``replace(read())`` to compact many small appends."""
        self._commit(self.snapshot(), rows.schema, self._write(rows), metadata)
        return self

    def append(self, rows: DataFrame, **metadata: object) -> StoredTable:
        """Append ``rows``. The cost is independent of the number of previous appends."""
        self._commit(
            self._last_commit(),
            rows.schema,
            self._write(rows),
            metadata,
            is_append=True,
        )
        return self

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[object], **metadata: object
    ) -> StoredTable:
        """Drop the partitions with the given values and insert ``rows`` in a single commit."""
        base = self.snapshot()
        replaced_dirs = set(base.only(values).folders)
        retained_dirs = [name for name in base.folders if name not in replaced_dirs]
        self._commit(base, rows.schema, retained_dirs + self._write(rows), metadata)
        return self

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], **metadata: object
    ) -> StoredTable:
        """Upsert ``changes``, replacing existing rows with matching non-null keys.

        Only affected partitions are rewritten, so a key must not move between partitions.
        """
        if not self.snapshot().folders:
            return self.replace(changes, **metadata)
        changes = materialize(changes)

        def merge_changes(existing_rows: DataFrame) -> DataFrame:
            return changes.unionByName(
                existing_rows.join(changes, list(keys), "left_anti")
            )

        if self._partition_by is None:
            return self.replace(merge_changes(self.read()), **metadata)
        affected_partitions = partition_values(changes, col(self._partition_by))
        merged = merge_changes(self.read_partitions(affected_partitions)).hint(
            "rebalance", self._partition_by
        )
        return self.replace_partitions(merged, affected_partitions, **metadata)

    def unused_folders(self) -> list[str]:
        """List directories of superseded or failed writes, for a retention job to remove between writes."""
        active_dirs = set(self.snapshot().folders)
        all_dirs = (
            leaf
            for write_dir in self._folder.names()
            for leaf in self._leaf_folders(write_dir)
        )
        return [
            f"{self._folder.location}/{name}"
            for name in all_dirs
            if name not in active_dirs
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self._folder.location}/{write_dir}", partitionBy=self._partition_by
        )
        return self._leaf_folders(write_dir)

    def _leaf_folders(self, write_dir: str) -> list[str]:
        if self._partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{partition}" for partition in self._folder.names(write_dir)
        ]

    def _commit(
        self,
        base: Snapshot,
        schema: StructType,
        data_dirs: list[str],
        metadata: dict,
        is_append: bool = False,
    ) -> None:
        """Publish the commit that follows ``base``. Fails if a concurrent writer committed first."""
        commit = Snapshot(
            base.number + 1,
            schema.jsonValue(),
            self._partition_by,
            data_dirs,
            base.notes | metadata,
            is_append,
        )
        self._folder.publish_text(
            f"_commits/{commit.number}.json", json.dumps(asdict(commit))
        )
        self._last_seen = commit
