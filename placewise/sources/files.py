"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, file_uri: str) -> int:
        """Return a file's size in bytes, given its URI as listed by `DataFrame.inputFiles`."""
        return self._system.getFileStatus(self._path(unquote(file_uri))).getLen()

    def stamp(self, path: str) -> str:
        """Return a fingerprint that changes when the file, or the set of files in the directory, changes."""
        status = self._system.getFileStatus(self._path(path))
        summary = self._system.getContentSummary(self._path(path))
        return f"{status.getModificationTime()}-{summary.getFileCount()}-{summary.getLength()}"

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path(pattern)) or []
        ]

    def list(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read(self, path: str) -> str:
        return self.head(path, 2**31 - 1).decode()

    def head(self, path: str, max_bytes: int) -> bytes:
        """Read up to `max_bytes` from the start of a file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise RuntimeError(f"Another writer changed the table first: {path}")


def is_small_input(df: DataFrame, max_bytes: int, max_files: int = 64) -> bool:
    """Return whether `df` reads 1 to `max_files` files totalling at most `max_bytes`, without scanning any data."""
    files = df.inputFiles()
    sizes = (FileSystem(df.sparkSession, file).size(file) for file in files)
    return 0 < len(files) <= max_files and sum(sizes) <= max_bytes
