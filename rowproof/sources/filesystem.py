"""File operations missing from the DataFrame API, using the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper for inspecting paths and creating small files. Never overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Avoid the local file system's hidden checksum files, which make a file unreadable once it is edited.
        if spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(
            self._hadoop
        ):
            self._hadoop = self._hadoop.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, in the format Spark uses for file URIs."""
        return (
            self._path(self._hadoop.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        """List the entry names in a directory, excluding dotfiles."""
        statuses = (
            self._hadoop.listStatus(self._path(path)) if self.exists(path) else []
        )
        return [
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(".")
        ]

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create(self, path: str, text: str = "") -> None:
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Delete a path recursively. Use only on paths that this application created."""
        self._hadoop.delete(self._path(path), True)

    def delete_at_exit(self, path: str) -> None:
        """Like ``delete``, but deferred until the application exits."""
        self._hadoop.deleteOnExit(self._path(path))

    def read_json(self, path: str) -> Any:
        """Read a small JSON document, such as a rule list."""
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
