"""Files and directories on shared storage, addressed the same way by Spark and by Python tasks."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """An absolute URI such as ``s3a://bucket/key``, ``hdfs://host/path`` or ``file:///path``."""

    uri: str

    @staticmethod
    def of(spark: SparkSession, path: PathLike) -> Location:
        """Resolve a path as Spark would, using the default file system if it has no scheme."""
        path_str = str(path)
        if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:/", path_str):
            return Location(path_str.rstrip("/"))
        default_fs = spark.sql("SET fs.defaultFS").collect()[0]["value"]
        if default_fs.startswith("file:"):
            return Location("file://" + os.path.abspath(path_str))
        if not path_str.startswith("/"):
            raise ValueError(f"a path on {default_fs} must be absolute: {path_str}")
        return Location(default_fs.rstrip("/") + path_str.rstrip("/"))

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri}/{name}")

    def is_file(self) -> bool:
        return self.info().is_file

    def info(self) -> fs.FileInfo:
        filesystem, path = self._resolve()
        return filesystem.get_file_info(path)

    def entries(self) -> list[fs.FileInfo]:
        """List the directory's direct children, or return an empty list if there is no such directory."""
        filesystem, path = self._resolve()
        is_dir = filesystem.get_file_info(path).type == fs.FileType.Directory
        return filesystem.get_file_info(fs.FileSelector(path)) if is_dir else []

    def names(self) -> list[str]:
        return sorted(entry.base_name for entry in self.entries())

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.create_dir(path)

    def open_read(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_input_file(path)

    def open_write(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_output_stream(path, compression=None)

    def move_to(self, target: Location) -> None:
        """Rename a completed file to its final path; readers never see a partial file. Driver only."""
        if self.uri.startswith("file:"):
            filesystem, path = self._resolve()
            filesystem.move(path, target._resolve()[1])
        else:
            rename_with_hadoop(SparkSession.active(), self, target)

    def discard(self) -> None:
        """Delete an incomplete file written by this run, if it still exists."""
        if self.is_file():
            filesystem, path = self._resolve()
            filesystem.delete_file(path)

    def discard_folder(self) -> None:
        """Delete a scratch directory named and created by this run, if it exists. Driver only."""
        if not self.uri.startswith("file:"):
            delete_with_hadoop(SparkSession.active(), self)
        elif self.info().type == fs.FileType.Directory:
            filesystem, path = self._resolve()
            filesystem.delete_dir(path)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory for in-progress files and delete it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.discard_folder()

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip(
                "/"
            )
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))


def rename_with_hadoop(spark: SparkSession, source: Location, target: Location) -> None:
    """Rename a file, overwriting the target.

    On an object store a rename is a copy. Hadoop's connectors use multipart copy, so any file size is supported.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    src = hadoop.Path(source.uri)
    dst = hadoop.Path(target.uri)
    hadoop.FileContext.getFileContext(
        src.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(src, dst, overwrite)


def delete_with_hadoop(spark: SparkSession, directory: Location) -> None:
    """Recursively delete a scratch directory on any file system Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory.uri)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


PathLike = str | os.PathLike | Location
