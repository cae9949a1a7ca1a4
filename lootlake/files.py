"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. File names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        statuses = self._matches(pattern)
        return self._relative(statuses[-1]) if statuses else None

    def last_nested(self, directory: str, *patterns: str) -> str | None:
        """Return the last path matching one pattern per level, without listing every directory."""
        for status in reversed(self._matches(f"{directory}/{patterns[0]}")):
            name = self._relative(status)
            if name := self.last_nested(name, *patterns[1:]) if patterns[1:] else name:
                return name
        return None

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a temporary file and rename it into place. Return False if the target exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._resolve(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._files.exists(target) and self._files.rename(temp_path, target)

    def publish_as(self, path: str) -> None:
        """Publish this directory, written by the current job, by renaming it to a new path."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self.path), target
        ):
            raise OSError(f"cannot publish {path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on the current job's own scratch directories."""
        self._files.delete(self._new_path(self.path), True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the Spark application exits."""
        self._files.deleteOnExit(self._new_path(self.path))
