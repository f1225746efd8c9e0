"""File utilities built on the Hadoop FileSystem API."""

import re
import time
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, so that any cluster URI works."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically via rename, or raise `FileExistsError` if it exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            self._hadoop.delete(temp_path, False)
            raise FileExistsError(path)

    def date_by_name(self, folder: str) -> None:
        """Set modification times one second apart so a stream reads the files in name order."""
        names = sorted(self.names(folder))
        now = int(time.time())
        for mtime_seconds, name in enumerate(names, now - len(names)):
            self._hadoop.setTimes(
                self._path(f"{folder}/{name}"), 1000 * mtime_seconds, -1
            )

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Callers must have created it in the current run."""
        self._hadoop.delete(self._path(path), True)
