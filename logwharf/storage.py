"""Small-file access through the Hadoop FileSystem API, which supports any path that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the same path."""


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a folder or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on shared storage. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(path)
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root_path).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._fs.listStatus(self._locate(name)) if self.exists(name) else []
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def files_and_bytes(self, name: str = ".") -> tuple[int, int]:
        """Return a subfolder's recursive file count and total size in bytes."""
        if not self.exists(name):
            return 0, 0
        summary = self._fs.getContentSummary(self._locate(name))
        return summary.getFileCount(), summary.getLength()

    def last_in_series(self, format_name: Callable[[int], str]) -> int:
        """Return the highest number in the sequence 1, 2, 3... whose path exists, or 0 if there is none.

        Uses exponential search to avoid listing the folder.
        """
        upper_bound = 1
        while self.exists(format_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self.exists(format_name(number)),
        )

    def files(self, name: str) -> Iterator[str]:
        """Recursively yield the files under a subfolder."""
        for entry in self._fs.listStatus(self._locate(name)):
            child = f"{name}/{entry.getPath().getName()}"
            yield from self.files(child) if entry.isDirectory() else [child]

    @contextmanager
    def draft(self, prefix: str = "_draft") -> Iterator[str]:
        """Yield a unique name for a staging subfolder, and delete anything left there on exit."""
        name = unique_name(prefix)
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        staging_name = unique_name(f"{name}.draft")
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        self._fs.mkdirs(self._locate(name).getParent())
        if self.exists(name) or not self._fs.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise ConcurrentWriteError(
                f"{self.path_of(name)} was written by someone else"
            )
