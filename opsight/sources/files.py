"""Minimal file system operations for jobs, on any file system that Spark is configured for."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Files:
    """Lists directories, renames paths, and reads and writes small control files. Never deletes."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def mounted(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Hadoop."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def subfolders(self, folder: str, paths: Iterable[str], column: str) -> list[str]:
        """List the `<column>=<value>` partitions under each path, all relative to `folder`."""
        if root := self.mounted(folder):
            listings = ((path, os.listdir(f"{root}/{path}")) for path in paths)
        else:
            listings = ((path, self.names(f"{folder}/{path}")) for path in paths)
        prefix = f"{column}="
        return [
            f"{path}/{n}"
            for path, names in listings
            for n in names
            if n.startswith(prefix)
        ]

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")
