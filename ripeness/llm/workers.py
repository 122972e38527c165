"""Helpers for running this library's Python code in Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ripeness.operators.scratch import create_application_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "ripeness-modules.zip"
_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    is_zip_import = not _PACKAGE_DIR.is_dir()
    with _shipping_lock:
        if is_zip_import or sc.applicationId in _shipped_app_ids:
            return
        folder = create_application_folder(spark, "code")
        folder.write_bytes(_ARCHIVE_NAME, _zip_modules())
        sc.addPyFile((folder / _ARCHIVE_NAME).path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. The output batches must match `schema`."""

    @wraps(func)
    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        release_unused_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(run_task, from_arrow_schema(schema))


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks, and allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
