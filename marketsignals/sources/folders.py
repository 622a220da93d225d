"""Directory listings and small marker files on any file system configured for Spark."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(""))
        )

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if overwriting the folder would delete anything other than Spark output."""
        if self.exists():
            spark_files = self._files.globStatus(self._child("{part-,_,.}*")) or ()
            if len(spark_files) < len(self._files.listStatus(self._child(""))):
                raise FileExistsError(
                    f"{self.path} holds files that are not an earlier output; choose another folder"
                )

    def write_json(self, name: str, content: Any) -> None:
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Parse a JSON file. Return None if it is missing or malformed, such as after a partial write."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._created = self._child("")
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def remove(self) -> None:
        self._files.delete(self._created, True)
        self._files.cancelDeleteOnExit(self._created)
