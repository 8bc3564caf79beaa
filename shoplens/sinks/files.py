"""Small files and folder lists on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """The files under ``root``, by paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        context = spark.sparkContext
        self.root = root.rstrip("/")
        self._jvm = context._jvm
        self._fs = self._path("").getFileSystem(context._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        if not self._fs.exists(self._path(folder)):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Puts a new file in place by one rename, so that no reader ever sees
        half of it."""
        draft = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(draft))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        folder = self._path(name).getParent()
        self._fs.mkdirs(folder)
        if not self._fs.rename(self._path(draft), self._path(name)):
            raise OSError(f"could not write {self.root}/{name}")

    def delete(self, name: str) -> None:
        self._fs.delete(self._path(name), True)
