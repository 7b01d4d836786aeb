"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillhouse.errors import StorageError


@contextmanager
def replacing_export(spark: SparkSession, target_dir: str) -> Iterator[str]:
    """Yield a staging path for an export, which replaces ``target_dir`` only if the block succeeds.

    The previous export is kept as a hidden sibling folder. Raise ``StorageError`` if the target contains anything
    other than Spark output.
    """
    fs = HadoopFileSystem(spark, target_dir)
    unexpected_names = [
        name
        for name in fs.names_in(target_dir)
        if not name.startswith("part-") and "=" not in name
    ]
    if unexpected_names:
        raise StorageError(
            f"{target_dir} is not replaced, because {unexpected_names[0]} inside it is not part of an export"
        )
    parent, _, name = fs.qualified(target_dir).rpartition("/")
    with fs.temporary_folder(parent, f"_{name}-pending") as staging_dir:
        yield f"{staging_dir}/export"
        if fs.exists(target_dir):
            fs.rename(target_dir, f"{parent}/_{name}-replaced-{uuid.uuid4().hex}")
        fs.rename(f"{staging_dir}/export", target_dir)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path: Any = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names(path))

    def is_empty(self, path: str) -> bool:
        """Return whether the folder is missing or has no visible entries."""
        return not any(self._visible_names(path))

    def bytes_in(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def make(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise StorageError(f"cannot create the folder {path}")

    def write_file(self, path: str, contents: bytes) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(contents)
        finally:
            stream.close()

    def read_file(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def arrow_uri(self, path: str) -> str:
        """Convert the path to a PyArrow file system URI, for tasks that open files directly."""
        return quote(self.qualified(path).replace("s3a://", "s3://", 1), safe=":/@")

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise StorageError(f"cannot rename {source} to {target}")

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a folder that is deleted when the Spark application exits."""
        path = self._new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a folder that is deleted recursively when the block exits."""
        path = self._new_folder(parent, prefix)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def _visible_names(self, path: str) -> Iterator[str]:
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def _new_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make(path)
        return path
