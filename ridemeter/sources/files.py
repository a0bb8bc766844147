"""File utilities for any Hadoop-compatible file system. None of them deletes data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A base path such as ``/data/rides`` or ``hdfs://...``. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List directory entries in sorted order, excluding hidden ones and markers like ``_SUCCESS``."""
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._path(name))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(f"{self.location}/{target}")
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.location}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")
