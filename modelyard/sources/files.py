"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the session's Hadoop file systems. Never overwrites or deletes a file."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme, as Spark's file sources report it."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def is_file(self, path: str) -> bool:
        filesystem, hadoop_path = self._locate(path)
        return filesystem.isFile(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``."""
        filesystem, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return sorted(
            status.getPath().toString()
            for status in filesystem.globStatus(hadoop_path) or ()
        )

    def create(self, path: str, content: bytes) -> None:
        """Write a new file; fails if ``path`` exists."""
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str, max_bytes: int = 1 << 30) -> bytes:
        """Read a whole file; raises ``ValueError`` if it is larger than ``max_bytes``."""
        filesystem, hadoop_path = self._locate(path)
        if filesystem.getFileStatus(hadoop_path).getLen() > max_bytes:
            raise ValueError(f"{path} is larger than {max_bytes} bytes")
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
