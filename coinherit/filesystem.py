"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaGateway, JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARS_PATTERN = re.compile(r"[\\*?\[\]{}]")

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop and Spark's readers match `path` literally."""
    return _GLOB_CHARS_PATTERN.sub(r"\\\g<0>", path)


class FileStatus(NamedTuple):
    """A file's full path, size in bytes (None for a folder) and modification time."""

    path: str
    size: int | None
    modified: int


def _hadoop_class(gateway: JavaGateway, name: str) -> JavaClass:
    return JavaClass(f"org.apache.hadoop.fs.{name}", gateway._gateway_client)


class _HadoopBackend:
    """Per-file operations on any Hadoop file system."""

    def __init__(self, gateway: JavaGateway, fs: JavaObject):
        self._gateway = gateway
        self._fs = fs
        self._path = _hadoop_class(gateway, "Path")

    def expand(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def entries(self, path: str) -> Iterator[FileStatus]:
        for status in self._fs.listStatus(self._path(path)):
            size = None if status.isDirectory() else status.getLen()
            yield FileStatus(
                status.getPath().toString(), size, status.getModificationTime()
            )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        source_path = self._path(source)
        target_path = self._path(target)
        if self._fs.exists(target_path):
            rename_enum, file_util = (
                _hadoop_class(self._gateway, name)
                for name in ("Options$Rename", "FileUtil")
            )
            file_util.rename(
                self._fs,
                source_path,
                target_path,
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )
        elif not self._fs.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")

    def concatenate(self, parts: list[str], target: str) -> None:
        self.write(target, b"")
        self._fs.concat(
            self._path(target), self._array(self._path, [*map(self._path, parts)])
        )

    def _array(self, java_class: JavaClass, items: list) -> JavaArray:
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


class _MountedBackend(_HadoopBackend):
    """Per-file operations on a locally mounted file system, avoiding a dozen JVM calls per file."""

    @cached_property
    def _working_folder(self) -> str:
        return self._fs.getWorkingDirectory().toUri().getPath()

    def _local(self, path: str) -> Path:
        path = re.sub("^file:(//)?", "", str(path))
        return Path(
            os.path.normpath(
                path if path.startswith("/") else f"{self._working_folder}/{path}"
            )
        )

    def expand(self, pattern: str) -> list[str]:
        if _GLOB_CHARS_PATTERN.search(pattern):
            return super().expand(pattern)
        return [f"file:{self._local(pattern)}"] * self.exists(pattern)

    def entries(self, path: str) -> Iterator[FileStatus]:
        for entry in (
            self._local(path).iterdir() if self.is_folder(path) else [self._local(path)]
        ):
            stat = entry.stat()
            yield FileStatus(
                f"file:{entry}",
                None if entry.is_dir() else stat.st_size,
                stat.st_mtime_ns,
            )

    def exists(self, path: str) -> bool:
        return self._local(path).exists()

    def is_folder(self, path: str) -> bool:
        return self._local(path).is_dir()

    def read(self, path: str) -> bytes:
        return self._local(path).read_bytes()

    def write(self, path: str, content: bytes) -> None:
        self._local(path).parent.mkdir(parents=True, exist_ok=True)
        self._local(path).write_bytes(content)

    def move(self, source: str, target: str) -> None:
        self._local(source).replace(self._local(target))

    def concatenate(self, parts: list[str], target: str) -> None:
        with self._local(target).open("wb") as target_file:
            for path in parts:
                with self._local(path).open("rb") as part_file:
                    shutil.copyfileobj(part_file, target_file)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        gateway = spark.sparkContext._gateway
        self._path = _hadoop_class(gateway, "Path")
        self._fs = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_mounted = self._fs.getUri().getScheme() == "file"
        self._on_one_machine = bool(
            re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        )
        self._files = (_MountedBackend if self._is_mounted else _HadoopBackend)(
            gateway, self._fs
        )

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match `pattern`."""
        return self.expand(f"{escape_glob(folder)}/{pattern}")

    def expand(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        return sorted(self._files.expand(pattern))

    def walk(self, path: str) -> Iterator[FileStatus]:
        """Recursively yield the files at or under `path`, skipping hidden files as Spark's readers do."""
        for entry in self._files.entries(path):
            if not _HIDDEN_FILE_PATTERN.search(entry.path):
                yield from self.walk(entry.path) if entry.size is None else [entry]

    def exists(self, path: str) -> bool:
        return self._files.exists(path)

    def is_folder(self, path: str) -> bool:
        return self._files.is_folder(path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read(self, path: str) -> str:
        """Read a small text file."""
        return self._files.read(path).decode()

    def write(self, path: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        self._files.write(path, text.encode())

    def publish(self, path: str, text: str) -> None:
        """Write a small text file atomically, so that readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.write(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename the file `source` to `target`, atomically replacing any existing file."""
        self._files.move(source, target)

    def can_concatenate(self, folder: str) -> bool:
        """Return whether files can be concatenated without streaming a cluster's output through the driver."""
        if self._is_mounted:
            return self._on_one_machine
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: list[str], target: str) -> None:
        """Concatenate `parts` into a new file `target`, all in the same folder. On HDFS no data is copied."""
        self._files.concatenate(parts, target)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder in `parent` that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Only for folders the caller just created under a new, random name."""
        self._fs.delete(self._path(folder), True)
