"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop URI, used to manage small metadata files alongside Spark output."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._path_class(self._path, name)

    def is_at(self, uri: str) -> bool:
        """Return whether ``uri`` refers to this directory, comparing fully qualified paths."""
        other_path = self._path_class(uri)
        qualified_path = other_path.getFileSystem(self._fs.getConf()).makeQualified(
            other_path
        )
        return self._fs.makeQualified(self._path).equals(qualified_path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._fs.exists(self._child(name))

    def size_of(self, name: str) -> int | None:
        """Return the recursive size of ``name`` in bytes, or ``None`` if it does not exist."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else None
        )

    def subfolders(self, name: str) -> list[str]:
        """List the immediate subdirectories of ``name``, excluding those Spark treats as hidden."""
        if not self.has(name):
            return []
        entries = self._fs.listStatus(self._child(name))
        dir_names = (
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return sorted(
            dir_name for dir_name in dir_names if not dir_name.startswith(("_", "."))
        )

    def read_json(self, name: str) -> Any:
        """Read a small JSON file; raise ``ValueError`` if it is truncated or corrupt."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            raise ValueError(
                f"{self.uri}/{name} does not match its checksum"
            ) from error
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, overwriting any existing file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_name, content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a path within this directory; raise ``FileExistsError`` instead of overwriting."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"cannot rename {name} to {self.uri}/{new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only use this on directories the caller created."""
        self._fs.delete(self._child(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        uri = self.make_temporary(prefix)
        try:
            yield uri
        finally:
            temp_path = self._path_class(uri)
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)
