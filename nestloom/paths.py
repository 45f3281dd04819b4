"""Lightweight file operations on any Hadoop-compatible file system. Not used for table data."""

from __future__ import annotations

import os
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores, where a write becomes visible atomically on close but a rename is a copy.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


class Path:
    """A file or directory that is accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str | Path):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Path:
        return Path(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know the cluster's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> float:
        """Return the last modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def last(self, pattern: str) -> Path | None:
        """Return the lexicographically last child that matches a glob pattern, or ``None`` if nothing matches."""
        statuses = self._system.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def children(self) -> list[Path]:
        return [
            self / status.getPath().getName()
            for status in self._system.globStatus((self / "*")._path) or []
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._system.create(self._path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Write this file atomically, so readers never see a partial write. The parent directory must exist."""
        temp_path = Path(self.spark, f"{self}.{uuid4().hex}.draft")
        scheme = self._system.getUri().getScheme()
        if scheme == "file":
            # Bypass Hadoop, whose checksum sidecar file cannot be replaced atomically with the data file.
            with open(temp_path._path.toUri().getPath(), "w", encoding="utf-8") as file:
                file.write(text)
            os.replace(file.name, self._path.toUri().getPath())
        elif scheme in OBJECT_STORE_SCHEMES:
            self.write_text(text, overwrite=True)
        else:
            temp_path.write_text(text)
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self.spark._jsc.hadoopConfiguration()
            )
            context.rename(temp_path._path, self._path, options)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, destination: Path) -> None:
        """Move this path to ``destination``, which must not already exist."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not rename {self} to {destination}")

    def remove(self) -> None:
        """Delete this path recursively. Use only for files and directories that the caller has just created."""
        self._system.delete(self._path, True)
