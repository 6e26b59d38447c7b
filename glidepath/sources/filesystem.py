"""I/O for metadata files and saved models on any file system the Spark session can write to."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

BYTES_PER_CALL = 1 << 24


def make_timestamped_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y-%m-%dT%H.%M.%S.%f}Z-{uuid.uuid4().hex[:8]}"


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self.has(""):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries matching a Hadoop glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self.path_of(pattern)))
        return [status.getPath().toString() for status in statuses or ()]

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(self.path_of(f"_{name}.{uuid.uuid4().hex}"))
        with closing(self._files.create(temp_path, False)) as stream:
            for offset in range(0, len(content), BYTES_PER_CALL):
                stream.write(content[offset : offset + BYTES_PER_CALL])
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path_of(name))
        ):
            raise FileExistsError(self.path_of(name))

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._hadoop_path(self.path_of(name)))) as stream:
            return b"".join(iter(lambda: bytes(stream.readNBytes(BYTES_PER_CALL)), b""))

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=1, default=str).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.path_of(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(path))
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Yield a new ``temporary_folder`` and delete it when the context exits."""
        path = self.temporary_folder(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
