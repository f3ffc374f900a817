"""Metadata file I/O on any file system that Spark is configured to use."""

import json
import os
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with another writer."""


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """List a directory, skipping entries that Spark treats as hidden. For a file, list the file itself."""
        entries = (
            status.getPath().toString()
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(
            entry
            for entry in entries
            if not posixpath.basename(entry).startswith(("_", "."))
        )

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically, raising `ConcurrentWriteError` if it already exists."""
        temp_path = self._path(f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        try:
            if not self._claim(temp_path, self._path(path)):
                raise ConcurrentWriteError(f"{path} was written by another run")
        finally:
            self._system.delete(temp_path, False)

    def _claim(self, temp_path: Any, target_path: Any) -> bool:
        if self._system.getUri().getScheme() != "file":
            return self._system.rename(temp_path, target_path)
        # A POSIX rename overwrites its target, whereas a hard link fails if the target exists.
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        except OSError:
            # Some mounts do not support hard links.
            return not self._system.exists(target_path) and self._system.rename(
                temp_path, target_path
            )
        return True


class Journal:
    """An append-only log of JSON files numbered from 1. Only one writer can commit each version."""

    def __init__(self, fs: HadoopFileSystem, log_dir: str):
        self._files = fs
        self._folder = log_dir

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its entry without listing the directory, or (0, {}) if the log is empty."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._entry(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, self._files.read_json(self._entry(version)) if version else {}

    def add(self, version: int, entry: dict) -> None:
        self._files.create_json(self._entry(version), entry)

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
