"""Spark session setup tuned for the library's jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 6

# Default Parquet row group size: how much a writer buffers before flushing.
_ROW_GROUP_BYTES = 128 * 2**20

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE split skewed partitions and choose broadcast or hash joins from runtime shuffle sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Names and requirements are repetitive and compress well, so a small file or shuffle block holds many rows.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every event ID, so keep it on disk in RocksDB and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The reports share most of their generated code, and build many column expressions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it comes from `spark-submit`.

    `settings` override the library defaults, which in turn override those passed to `spark-submit`.
    """
    builder = SparkSession.builder.appName("ripeness").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

    def run(action: Callable[[], Result]) -> Result:
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def with_concurrent_writers(df: DataFrame, folders: int) -> DataFrame:
    """Prepare `df` for a write to a small number of partition directories (`folders`) without a per-task sort.

    Each task instead keeps one writer open per directory, and splits the default row group size among them. Spark
    only supports this as a session-level setting, and changing it breaks other in-flight writes, so the returned
    DataFrame is bound to a cloned session.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    cloned_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", folders + 1)
    cloned_session.conf.set("parquet.block.size", _ROW_GROUP_BYTES // folders)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )
