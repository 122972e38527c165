"""Direct file I/O from tasks, on any file system supported by both Hadoop and Arrow.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits these rows as the
directory's manifest, so files from failed or duplicate attempts are never listed or read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.sources.folders import Folder

MANIFEST = "manifest"

_WRITE_BUFFER_BYTES = 1 << 20


def open_for_writing(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a seekable file. Files on a mounted file system are memory-mapped for zero-copy Arrow reads."""
    filesystem, fs_path = _resolve_path(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )


def make_task_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then by `file_index`."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the absolute path of `output_dir`, raising an error if it already has a committed manifest."""
    target = Folder(spark, output_dir).qualified
    if (target / MANIFEST).is_complete():
        raise FileExistsError(f"{target.path} already holds a finished output")
    return target.path


def commit_manifest(entries_df: DataFrame, output_dir: str) -> DataFrame:
    """Run the tasks that write the files and commit `entries_df` as the manifest."""
    (Folder(entries_df.sparkSession, output_dir) / MANIFEST).write_once(entries_df)
    return read_manifest(entries_df.sparkSession, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest, resolving each `file` to its current `path` so that the directory can be relocated."""
    target = Folder(spark, output_dir).qualified
    if not (target / MANIFEST).is_complete():
        raise FileNotFoundError(f"{target.path} holds no finished output")
    return spark.read.parquet((target / MANIFEST).path).withColumn(
        "path", F.concat(F.lit(f"{target.path}/"), "file")
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it.

    Hadoop does not percent-encode paths, so only the scheme and authority are parsed as a URI.
    """
    remote_match = re.fullmatch(r"(?!file:)([a-z][a-z0-9+.-]*)://([^/]*)(/.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    scheme, authority, uri_path = remote_match.groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path
