"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss.

Everything is written to one application-specific subdirectory. It is deleted by `cleanup_scratch`,
or at the latest when the application exits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A `CountedFrame` holds a few numbers or short keys per row, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_own_folders: dict[tuple[str, str], Folder] = {}
_scratch_roots_lock = Lock()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is cleaned up with the other intermediate results."""
    return _get_scratch_root(spark).new_child(label).path


def create_application_folder(spark: SparkSession, label: str) -> Folder:
    """Create a shared directory that survives `cleanup_scratch` and lasts until the application exits."""
    return _get_scratch_root(spark).parent.new_session_child(f"ripeness-{label}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but as Parquet: slower to write, but reads get column pruning and size statistics."""
    path = (_get_scratch_root(rows.sparkSession).new_child("table") / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a large temporary table that is deleted on exit. Materialize any dependent results before then.

    The table is stored as ORC because Spark writes and reads long arrays faster in ORC than in Parquet.
    """
    folder = _get_scratch_root(rows.sparkSession).new_child("table")
    path = (folder / "rows").path
    try:
        rows.write.orc(path, compression="lz4")
        yield rows.sparkSession.read.schema(rows.schema).orc(path)
    finally:
        folder.discard()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate results. DataFrames that depend on them become unreadable."""
    with _scratch_roots_lock:
        for key in [
            key for key in _own_folders if key[0] == spark.sparkContext.applicationId
        ]:
            _own_folders.pop(key).discard()


@dataclass(frozen=True)
class CountedFrame:
    """A narrow DataFrame that is cheap to re-read, together with its row count."""

    rows: DataFrame
    count: int

    @property
    def fits_broadcast(self) -> bool:
        return self.count <= MAX_BROADCAST_ROWS

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough. AQE handles skewed joins of larger tables."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def store(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> CountedFrame:
    """Materialize a DataFrame and count its rows."""
    materialized_df = materialize(rows)
    return CountedFrame(materialized_df, materialized_df.count())


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    with _scratch_roots_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or _get_checkpoint_root(checkpoint_dir)
            or _get_default_checkpoint_root(spark)
        )
        key = (sc.applicationId, root)
        if key not in _own_folders:
            _own_folders[key] = Folder(spark, root).qualified.new_session_child(
                "ripeness"
            )
        folder = _own_folders[key]
        if checkpoint_dir is None or folder.name not in checkpoint_dir:
            sc.setCheckpointDir(folder.path)
        return folder


def _get_checkpoint_root(checkpoint_dir: str | None) -> str | None:
    """Return the checkpoint directory, without any suffix from this module's earlier `setCheckpointDir` call."""
    return checkpoint_dir and re.sub(
        r"/ripeness-[0-9a-f]{32}/[^/]+$", "", checkpoint_dir
    )


def _get_default_checkpoint_root(spark: SparkSession) -> str:
    """Return Hadoop's temporary directory. This fallback is only allowed in local mode."""
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
