"""Utilities for folders and small files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tillstar.errors import ConfigurationError


def validate_table_name(table: str) -> None:
    """Reject names that could resolve to another folder, since replacing a table overwrites its subfolder."""
    if not re.fullmatch(r"[A-Za-z]\w*", table):
        raise ConfigurationError(f"{table!r} is not a table name")


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._path(name))

    def is_folder(self, name: str) -> bool:
        return self._system.isDirectory(self._path(name))

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def move_into(self, source: str, target: str) -> None:
        """Recursively move the contents of `source` into `target` without overwriting existing files."""
        if not self.exists(target):
            if not self._system.rename(self._path(source), self._path(target)):
                raise OSError(f"cannot move {self / source} to {self / target}")
        elif self.is_folder(source):
            for name in [
                status.getPath().getName()
                for status in self._system.listStatus(self._path(source))
            ]:
                self.move_into(f"{source}/{name}", f"{target}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in ascending order."""
        return [
            self._name_of(status)
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        statuses = self._system.globStatus(self._path(pattern))
        return self._name_of(statuses[-1]) if statuses else None

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(self / name)


class ScratchFolder(Folder):
    """A randomly named temporary folder under `parent`. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillstar-scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path_class(self.uri), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path_class(self.uri))


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a folder URI, for use within a task."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def write_file_atomically(folder_uri: str, name: str, content: bytes) -> None:
    """Write a file atomically from within a task. A retry overwrites the same file."""
    fs, folder = get_task_file_system(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{name}")
