"""Manage directories and small marker files on any file system that Spark can access."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from fleetfeed.errors import OutputExistsError


class StorageUsage(NamedTuple):
    """File count and total size of a directory tree."""

    n_files: int
    n_bytes: int


class Storage:
    """Wrapper for the Hadoop file system at `location`. Feed data never passes through it."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self.own_folders: set[str] = set()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise OutputExistsError(f"{path} exists already")

    def names(self, folder: str) -> list[str]:
        """List a directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, folder: str) -> StorageUsage:
        summary = self._fs.getContentSummary(self._path(folder))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, creating parent directories as needed."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        self.require_absent(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def can_concatenate(self, folder: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same directory. On HDFS, no data is copied."""
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.write_text(target, "")
        self._fs.concat(self._path(target), sources)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a directory whose name is `prefix` plus a random suffix."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        self.require_absent(folder)
        self._fs.mkdirs(self._path(folder))
        self.own_folders.add(folder)
        return folder

    def remove_own(self, folder: str) -> None:
        """Delete a directory tracked in `own_folders`. Other paths cannot be deleted."""
        self.own_folders.remove(folder)
        self._fs.delete(self._path(folder), True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory under `parent` and delete it on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.remove_own(folder)
