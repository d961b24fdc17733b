"""File and folder operations on any file system that Spark is configured for."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def scanned_bytes(df: DataFrame) -> int:
    """Return the input size of a plain file scan, using Spark's existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class FileSystem:
    """Wrapper for the Hadoop file system of the ``anchor`` path: local, HDFS or an object store.

    Used only for listings and marker files; data is always read and written by Spark tasks.
    """

    def __init__(self, spark: SparkSession, anchor: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(anchor).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """List the paths under ``folder`` that match ``pattern``, sorted by name."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return [
            matches[index].getPath().toString() for index in range(len(matches or ()))
        ]

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file via a temporary path, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _make_new(self, path: str):
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return self._fs.makeQualified(self._path(path))

    def make_own_folder(self, path: str) -> ManagedFolder:
        """Create a managed folder. The path must not already exist."""
        return ManagedFolder(self._fs, self._make_new(path))

    def make_temporary_folder(self, path: str) -> TemporaryFolder:
        """Create a folder that is deleted when Spark exits. The path must not already exist."""
        return TemporaryFolder(self._fs, self._make_new(path))


class ManagedFolder:
    """A folder created by this run. The library never deletes any other kind of path."""

    def __init__(self, hadoop_fs, hadoop_path):
        self._fs, self._path = hadoop_fs, hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """Context manager that returns the folder's path on entry and deletes the folder on exit."""

    def __init__(self, hadoop_fs, hadoop_path):
        super().__init__(hadoop_fs, hadoop_path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self._path.toString()

    def __exit__(self, *exc_info) -> None:
        self.remove()
        self._fs.cancelDeleteOnExit(self._path)
