"""File operations for any Hadoop-compatible file system. None of them deletes data."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Location:
    """A file or folder identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Format the listing on the JVM as {path,path} to avoid one Py4J call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(r"/([^/,]+)(?:,|}$)", listing)

    def rename_child(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this folder. Raise ``OSError`` if the target exists or the rename fails."""
        source = self._path.suffix(f"/{old_name}")
        target = self._path.suffix(f"/{new_name}")
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
