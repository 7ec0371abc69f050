"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a Hadoop glob pattern."""
        hadoop = self._jvm.org.apache.hadoop
        root = self._files.makeQualified(self._path).toString()
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
        matches = hadoop.fs.FileUtil.stat2Paths(
            self._files.globStatus(hadoop.fs.Path(f"{escaped_root}/{pattern}"))
        )
        # Fetch all paths as one string, "{first,second}", to avoid a JVM round trip per path.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(matches)
        return f",{joined_paths[1:-1]}".split(f",{root}/")[1:]

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def rename_to(self, target: Location) -> None:
        self._rename(self._path, target._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, self._path)

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.create()
        self._files.deleteOnExit(self._path)

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")
