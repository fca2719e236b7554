"""Lightweight metadata operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that are unaware of Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".pending-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str) -> Any:
        return self._new_path(self._path, name)

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus(self._child(pattern)) or []


class HadoopTempDirectory(HadoopDirectory):
    """A uniquely named temporary directory, deleted on application exit or by calling :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.location = f"{parent_dir}/{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
