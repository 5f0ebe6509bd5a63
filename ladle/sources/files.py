"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that exposes a few Hadoop FileSystem operations that PySpark does not wrap."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.getFileStatus(self._path).isFile()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` for HDFS and object store paths."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size in bytes of the path itself."""
        if not self._files.exists(self._path):
            raise FileNotFoundError(f"{self.path} does not exist")
        status = self._files.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small text file in the folder."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small file in the folder. Fails if it exists."""
        with closing(
            self._files.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())


class ManagedFolder(HadoopPath):
    """A uniquely named temporary folder that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
