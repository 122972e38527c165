"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"

# Writer options that suppress the success marker, so staged output does not look complete before it is moved.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A folder that is written to a staging location and published to its final path only when complete."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def qualified(self) -> Folder:
        """This folder with a fully qualified path, including the scheme, that resolves the same on every node."""
        return Folder(self.spark, self._files.makeQualified(self._path).toString())

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child matches a glob pattern."""
        return (
            len(
                self._files.listStatus(
                    self._path, self._hadoop_class("GlobFilter")(pattern)
                )
            )
            > 0
        )

    def parquet_columns(self) -> list[str]:
        """Return the column names from the footer of one Parquet file at or under this path, or [] if none exists."""
        files = self._files.listFiles(self._path, True) if self.exists() else None
        while files and files.hasNext():
            file = files.next()
            if file.getPath().getName().endswith(".parquet"):
                reader_class = getattr(
                    self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                with closing(
                    reader_class.open(
                        self.spark._jsc.hadoopConfiguration(), file.getPath()
                    )
                ) as reader:
                    return [
                        field.getName()
                        for field in reader.getFileMetaData()
                        .getSchema()
                        .getFields()
                        .toArray()
                    ]
        return []

    def is_complete(self) -> bool:
        return (self / _SUCCESS_MARKER).exists()

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder owned by this run."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(child._path)
        child._is_own = True
        return child

    def discard(self) -> None:
        """Delete this folder. Only folders returned by `new_child` can be deleted."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._path, True)

    def new_session_child(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a staging subfolder that is hidden from Spark's readers and deleted when the context exits."""
        child = self.new_child("_staging")
        try:
            yield child
        finally:
            child.discard()

    def publish_as(self, target: Folder) -> None:
        """Move this fully written folder to `target`, unless the target is already complete.

        Output from earlier runs is never deleted: an incomplete target is renamed as a backup.
        The success marker is written after the move, so an interrupted move never looks complete.
        """
        if target.is_complete():
            return
        if self._files.isFile(target._path):
            raise FileExistsError(
                f"{target.path} is a file, where a table's folder should go"
            )
        parent = target.parent
        self._files.mkdirs(parent._path)
        if target.exists():
            backup = parent / f"_unfinished-{uuid.uuid4().hex}"
            log.warning("%s is incomplete; keeping it as %s", target.path, backup.path)
            target._move_to(backup)
        self._move_to(target)
        self._files.create((target / _SUCCESS_MARKER)._path).close()

    def write_once(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Stage a DataFrame as Parquet and publish it here. An already complete folder is left unchanged."""
        with self.parent.staging() as staging:
            staged_folder = staging / "rows"
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                *partition_by
            ).parquet(staged_folder.path)
            staged_folder.publish_as(self)

    def write_text_once(self, name: str, text: str) -> None:
        """Publish this folder with one small text file. An already complete folder is left unchanged."""
        with self.parent.staging() as staging:
            staged_folder = staging / "text"
            staged_folder.write_bytes(name, text.encode())
            staged_folder.publish_as(self)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        overwrite = False
        with closing(self._files.create((self / name)._path, overwrite)) as stream:
            stream.write(bytearray(content))

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._path)) as stream:
            return stream.readAllBytes().decode()

    def _move_to(self, target: Folder) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
